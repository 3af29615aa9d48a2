"""Warehouse layout: table paths under a root folder, and their partitioning."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellframe.sources.files import Folder
from swellframe.sources.inputs import ALL_SERIES
from swellframe.sources.scratch import create_scratch_folder
from swellframe.sources.table import FileFormat, Grain, MissingTableError, Table

# Maps table name prefixes to layers. Tables with any other prefix belong to the audit layer.
LAYERS = {
    "bronze": "bronze",
    "stg": "silver",
    "dim": "gold",
    "fact": "gold",
    "mart": "mart",
}
AUDIT_LAYER = "audit"

# Per-spot tables at hourly or finer grain, which are partitioned by ``datetime_utc``.
HOURLY_TABLES = frozenset(
    {
        "bronze_rating",
        "bronze_surf",
        "bronze_swells",
        "bronze_wind",
        "bronze_tides",
        "stg_rating",
        "stg_surf",
        "stg_swells",
        "stg_wind",
        "stg_tides",
        "stg_weather",
        "fact_surf_conditions",
        "fact_scored_hours",
        "mart_session_recommendations",
        "mart_ideal_conditions",
        "mart_surf_alerts",
    }
)

# Tables that users and external tools read directly. All other tables use Parquet.
TEXT_TABLES: dict[str, FileFormat] = {"bronze_weather": "csv", "run_summary": "json"}

# Columns that identify a delivered record, in sort precedence. Only rows imported from existing
# bronze data have a ``record_id``, and they sort before all rows loaded later. Only rows added by
# a refresh have a ``load_number``, and they sort after all rows that existed before that refresh.
_DELIVERY_ORDER = {
    "record_id": "record_id IS NULL AS is_loaded, record_id",
    "load_number": "load_number",
    "fetch_id": "fetch_id",
    "record_pos": "record_pos",
    "line_id": "line_id",
}


def get_table_layer(table_name: str) -> str:
    """Return the warehouse layer for a table name."""
    return LAYERS.get(table_name.partition("_")[0], AUDIT_LAYER)


def with_delivery_order(df: DataFrame) -> DataFrame:
    """Set ``record_id`` on bronze rows to a struct that sorts in delivery order."""
    sort_exprs = [
        expr for column, expr in _DELIVERY_ORDER.items() if column in df.columns
    ]
    return df.withColumn("record_id", F.expr(f"struct({', '.join(sort_exprs)})"))


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored at ``<root>/<layer>/<table>``.

    ``grain`` is the time span of one partition, the smallest unit that an update rewrites.
    """

    spark: SparkSession
    root: str
    grain: Grain = "month"

    @classmethod
    def temporary(cls, spark: SparkSession, grain: Grain = "whole") -> Self:
        """Create an empty warehouse in shared scratch space, deleted when the application exits.

        Defaults to unpartitioned, as partitioning does not help tables that are written once and
        read in full.
        """
        return cls(spark, create_scratch_folder(spark, "warehouse"), grain)

    def table(self, name: str, bulk: bool = False) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.root}/{get_table_layer(name)}/{name}",
            time_column="datetime_utc" if name in HOURLY_TABLES else None,
            grain=self.grain,
            file_format=TEXT_TABLES.get(name, "parquet"),
            bulk=bulk,
        )

    def names(self) -> list[str]:
        """List the names of all existing tables, ordered by layer."""
        return [
            name
            for layer in dict.fromkeys([*LAYERS.values(), AUDIT_LAYER])
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
            if self.table(name).exists()
        ]

    def unfinished(self, names: Iterable[str], run_id: str | None) -> list[str]:
        """Return the tables in ``names`` that the run has not yet committed."""
        return [name for name in names if not self.table(name).has_tag(run_id)]

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables by name. If any are missing, raise a single error listing all of them."""
        dfs, missing_names = {}, []
        for name in names:
            try:
                dfs[name] = self.table(name).read()
            except MissingTableError:
                missing_names.append(name)
        if missing_names:
            raise MissingTableError(
                f"not stored below {self.root}: {', '.join(missing_names)}"
            )
        return dfs

    def bronze(self, series_names: Iterable[str] = ALL_SERIES) -> dict[str, DataFrame]:
        """Read bronze tables, keyed by series, with a ``record_id`` that sorts in delivery order.

        Loaded rows are identified by fetch ID and position, or by line ID, because assigning a
        global sequence number would require a full pass over the data.
        """
        return {
            name.removeprefix("bronze_"): with_delivery_order(df)
            for name, df in self.read(
                f"bronze_{series}" for series in series_names
            ).items()
        }

    def register_views(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> list[str]:
        """Register every existing table as a temporary view with the same name.

        ``start_date`` and ``end_date`` limit hourly tables to an inclusive UTC date range and skip
        file listing for other partitions. Partitioned tables also expose a ``period`` column, such
        as 202103, for partition pruning.
        """
        names = self.names()
        date_range = (start_date or date.min, end_date or date.max)
        for name in names:
            self.table(name).read_between(
                *date_range, with_period=True
            ).createOrReplaceTempView(name)
        return names
