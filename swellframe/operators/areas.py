"""Repartition readings by area (a spot ID range and a date range) in one compressed shuffle.

Spark shuffles readings row by row, at several times their Parquet size, and does so again for every
window, join and partitioned write. This module shuffles them once, as compressed columnar batches.
Downstream operations that include ``AREA_COLUMN`` in their keys need no further shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from swellframe.functions.times import to_local_date
from swellframe.operators.frames import AREA_COLUMN, get_area_keys, union_all
from swellframe.operators.ranking import range_bucket
from swellframe.session import ROWS_PER_SORT

MIN_ROWS = 100_000
ROWS_PER_PACKET = 32_768
BUFFER_BYTES = 32 << 20

_SPOT_TIME_KEY = ("spot_id", "datetime_utc")
_MAX_DAYS_PER_MONTH = 31


@dataclass(frozen=True)
class AreaPartitioning:
    """Partitioning spec: spot bucket expression, days per area within a month, and task count."""

    spots: Column
    days: int
    tasks: int

    def number(self) -> Column:
        """Return the row's area ID, which is non-decreasing in ``spot_id`` within a UTC day."""
        day = to_local_date("datetime_utc")
        first_day = F.unix_date(day).cast("long") - (F.day(day) - 1) % self.days
        spot_bucket = F.when(F.isnull("spot_id"), 0).otherwise(self.spots)
        return F.shiftleft(F.coalesce(first_day, F.lit(0)), 32) + spot_bucket


class SizeStats(NamedTuple):
    """Row counts: total, largest month, mean per spot in that month, and largest spot-month."""

    total: int
    fullest_month: int
    per_spot: float
    busiest_spot: int


class SizedFrame(NamedTuple):
    """A DataFrame with a known size or upper bound, so ``plan_partitioning`` need not count it."""

    rows: DataFrame
    size: SizeStats


def compute_size_stats(*dfs: DataFrame) -> SizeStats:
    """Compute row count statistics by spot and month in one scan of the spot and time columns."""
    month = F.trunc(to_local_date("datetime_utc"), "month").alias("month")
    spot_counts = _union_spot_times(dfs).groupBy(month, "spot_id").count()
    monthly_stats = spot_counts.groupBy("month").agg(
        F.sum("count").alias("size"),
        F.max("count").alias("most"),
        F.count("*").alias("n"),
    )
    agg_exprs = "sum(size)", "max(size)", "max_by(size / n, size)", "max(most)"
    return SizeStats(
        *(stat or 0 for stat in monthly_stats.selectExpr(*agg_exprs).first())
    )


def with_size_bound(rows: DataFrame, size: SizeStats | None) -> DataFrame | SizedFrame:
    """Attach the pre-filter ``size``, if known, as an upper bound for ``plan_partitioning``.

    If one spot exceeded a task's capacity, the skew may have come from duplicates that have since
    been removed, so the rows are returned without a bound and will be recounted.
    """
    return (
        SizedFrame(rows, size) if size and size.busiest_spot <= ROWS_PER_SORT else rows
    )


def plan_partitioning(*frames: DataFrame | SizedFrame) -> AreaPartitioning | None:
    """Plan areas small enough for one task to sort. Unsized inputs are counted, so should be scans.

    Return None when Spark's native shuffle is better: for small inputs, or when even one spot-day
    is too large for a task, as with heavy duplication, which Spark collapses before shuffling.
    """
    sized_frames = [frame for frame in frames if isinstance(frame, SizedFrame)]
    if unsized_dfs := [frame for frame in frames if not isinstance(frame, SizedFrame)]:
        sized_frames.append(
            SizedFrame(_union_spot_times(unsized_dfs), compute_size_stats(*unsized_dfs))
        )
    sizes = (frame.size for frame in sized_frames)
    total_rows, max_month_rows, rows_per_spot, max_spot_rows = map(
        sum, zip(*sizes, strict=True)
    )
    if total_rows < MIN_ROWS or max_spot_rows > _MAX_DAYS_PER_MONTH * ROWS_PER_SORT:
        return None
    keys_df = _union_spot_times([frame.rows for frame in sized_frames])
    spot_bucket = F.lit(0)
    if max_month_rows > ROWS_PER_SORT:
        spot_bucket = range_bucket(
            keys_df, "spot_id", max(int(ROWS_PER_SORT / rows_per_spot), 1)
        )
    days = min(
        _MAX_DAYS_PER_MONTH * ROWS_PER_SORT // max_spot_rows, _MAX_DAYS_PER_MONTH
    )
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    return AreaPartitioning(
        spot_bucket, days, max(total_rows // ROWS_PER_SORT + 1, parallelism)
    )


def repartition_by_area(
    rows: DataFrame | Sequence[DataFrame], areas: AreaPartitioning | None
) -> DataFrame:
    """Add ``AREA_COLUMN`` and repartition by it. Both steps are skipped if ``areas`` is None.

    Multiple inputs are combined with ``union_all``, but each shuffles only its own columns.

    Spark underestimates the result's size from the compressed packets, so join it with a merge hint.
    """
    dfs = [rows] if isinstance(rows, DataFrame) else rows
    union_df = union_all(dfs)
    if areas is None:
        return union_df
    schema = union_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(ArrayType(schema))
    def deserialize(packets: pa.Array) -> pa.Scalar:
        decoded = pq.ParquetFile(packets[0].as_buffer()).read(use_threads=False)
        table = pa.concat_tables(
            [arrow_schema.empty_table(), decoded], promote_options="permissive"
        )
        structs = table.to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays([0, len(structs)], structs)[0]

    # Deserialize each packet in its own window: a window preserves partitioning, a map does not.
    return (
        union_all(
            _serialize_by_area(df.withColumn(AREA_COLUMN, areas.number())) for df in dfs
        )
        .repartition(areas.tasks, AREA_COLUMN)
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn(
            "rows",
            deserialize("packet").over(Window.partitionBy(AREA_COLUMN, "number")),
        )
        .select(F.inline("rows"), AREA_COLUMN)
    )


def join_on_spot_time(
    dfs: Mapping[str, DataFrame], areas: AreaPartitioning | None
) -> DataFrame:
    """Return one row per spot and time in the first input, with a struct named after each input.

    Each struct holds the non-key columns of that input's minimum matching row, or null if there is
    no match. As in a join, a null spot or time matches nothing.
    """
    base_name, *_ = dfs

    def nest_columns(name: str) -> DataFrame:
        df = dfs[name] if name == base_name else dfs[name].dropna(subset=_SPOT_TIME_KEY)
        return df.select(
            *_SPOT_TIME_KEY, F.struct(*df.drop(*_SPOT_TIME_KEY).columns).alias(name)
        )

    df = repartition_by_area([nest_columns(name) for name in dfs], areas)
    joined_df = df.groupBy(*get_area_keys(df), *_SPOT_TIME_KEY).agg(
        *(F.min(n).alias(n) for n in dfs)
    )
    return joined_df.where(F.isnotnull(base_name))


def _union_spot_times(dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(df.select(*_SPOT_TIME_KEY) for df in dfs)


def _serialize_by_area(rows: DataFrame) -> DataFrame:
    """Serialize each partition to Parquet packets by area. Executors do not need this package."""
    packet_rows = ROWS_PER_PACKET
    buffer_bytes = BUFFER_BYTES
    # Parquet rejects a null struct if any of its fields is non-nullable.
    nullable_schema = to_arrow_schema(rows.schema.toNullable())

    def to_parquet_bytes(table: pa.Table) -> bytes:
        flat_schema = table.flatten().schema
        delta_cols = [
            f.name
            for f in flat_schema
            if f.type == pa.int64() or pa.types.is_timestamp(f.type)
        ]
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=[
                name for name in flat_schema.names if name not in delta_cols
            ],
            column_encoding=dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending, pending_bytes = [], 0
        for batch in batches:
            pending.append(batch)
            pending_bytes += batch.nbytes
            if pending_bytes >= buffer_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.Table.from_batches(pending)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffer_batches(batches):
            table = table.cast(nullable_schema).sort_by(AREA_COLUMN)
            start = 0
            for group in table[AREA_COLUMN].value_counts().to_pylist():
                area_table = table.slice(start, group["counts"]).drop_columns(
                    AREA_COLUMN
                )
                start += len(area_table)
                for offset in range(0, len(area_table), packet_rows):
                    packet = to_parquet_bytes(area_table.slice(offset, packet_rows))
                    yield pa.record_batch(
                        {AREA_COLUMN: [group["values"]], "packet": [packet]}
                    )

    return rows.mapInArrow(serialize, f"{AREA_COLUMN} bigint NOT NULL, packet binary")
