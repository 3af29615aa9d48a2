"""Base class for streaming jobs: storage, checkpointing and exactly-once micro-batches.

Readings can arrive months late and must never be dropped, so there is no watermark that would let
Spark evict operator state. Jobs keep their state in time-partitioned tables instead. Each
micro-batch appends only its own pre-aggregated changes, which are merged on read or during
compaction.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.sources.table import Grain, Table


class StreamJob(ABC):
    """A streaming job that maintains an ``output`` table under ``job_dir``.

    On restart, Spark replays the last uncommitted batch with the same tag, so ``apply`` must be
    idempotent, even after a partial attempt. The job's tables are tied to its checkpoint and must
    only be moved together with it.

    Attributes:
        inputs: Streaming input tables, mapped to their required columns.
        fixed_inputs: Static input tables that are read in full, passed by name in ``fixed``.
        time_columns: The job's output and state tables, mapped to the time column that partitions
            them, if any.
        folds: The reduce function that merges the rows of each change table.
        compact_every: The number of batches between small-file compactions.
    """

    inputs: ClassVar[Mapping[str, Sequence[str]]]
    fixed_inputs: ClassVar[Sequence[str]] = ()
    time_columns: ClassVar[Mapping[str, str | None]] = {"output": "datetime_utc"}
    folds: ClassVar[Mapping[str, Callable[[DataFrame], DataFrame]]] = {}
    compact_every = 100

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        grain: Grain = "day",
        fixed: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = job_dir
        self.settings = settings
        self.fixed = {name: (fixed or {})[name] for name in self.fixed_inputs}
        self.tables = {
            name: Table(spark, f"{job_dir}/{name}", time_column, grain)
            for name, time_column in self.time_columns.items()
        }
        self.output = self.tables["output"]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations to the streams, one per entry in ``inputs``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        Triggers indefinitely at ``interval`` if given; otherwise stops once caught up.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the ``current`` result."""
        self.start(*streams).awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Return the result as of the last completed batch.

        Use this instead of reading ``output`` directly, which may contain unmerged changes.
        """
        df = self.output.read()
        return self.folds["output"](df) if "output" in self.folds else df

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, f"batch-{batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            for name, table in self.tables.items():
                table.compact(self.folds.get(name))


def unseen(
    state_table: Table, df: DataFrame, keys: Sequence[str], tag: str
) -> DataFrame:
    """Record and return rows with keys not seen in earlier batches. Idempotent on retry."""
    if not state_table.has_tag(tag):
        state_table.append_missing(df, keys, tag)
    return state_table.last_added()
