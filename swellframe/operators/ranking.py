"""Top-N selection, ranking and row numbering without shuffling a large group to a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.cases import band

Ordering = Sequence[Column | str]

_MAX_RANGES = 1_000


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``n``
    rows per key, regardless of skew. (This applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.)
    """
    top_df = _with_row_number(rows, keys, order, rank_col).filter(f"{rank_col} <= {n}")
    return top_df.withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Each task shuffles one row per key.

    Unlike ``dropDuplicates``, the choice of row is deterministic.
    """
    return (
        _with_row_number(rows, keys, order, "_position")
        .filter("_position = 1")
        .drop("_position")
    )


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Ordering, name: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.select("*", F.row_number().over(window).alias(name))


def rank_descending(value: Column | str, partition_by: Sequence[str] = ()) -> Column:
    """Rank in descending order, nulls last; ties share a rank and leave a gap.

    Each group is sorted by one task, so this is for aggregates with a fixed number of rows, such
    as the 24 hours of the day. Use ``number_in_blocks`` when the row count grows with the data.
    """
    return (
        F.rank()
        .over(Window.partitionBy(*partition_by).orderBy(F.desc(value)))
        .cast("long")
    )


def compute_block_offsets(
    rows: DataFrame, keys: Sequence[str], block: str, size_expr: Column
) -> DataFrame:
    """Compute ``block_size`` and ``block_offset`` (sum of preceding sizes) per key and block."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = rows.groupBy(*keys, block).agg(size_expr.alias("block_size"))
    return sizes.withColumn(
        "block_offset", F.coalesce(F.sum("block_size").over(preceding), F.lit(0))
    )


def number_in_blocks(
    rows: DataFrame,
    name: str,
    block: Column,
    order: Ordering,
    keys: Sequence[str] = (),
    numbering: Callable[[], Column] = F.row_number,
    counted: DataFrame | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Assign 1-based row numbers (or ranks, with ``F.rank``) per key, sorting blocks in parallel.

    ``block`` must be non-decreasing in ``order``, e.g. a date when ordering by timestamp. Each block
    is sorted independently and offset by the row count of preceding blocks; only those counts go to
    a single task. Keys and blocks must not be null. Counting takes a second pass over ``rows``,
    or over ``counted``, an optional cheaper DataFrame with the same row count in each block.

    ``part`` subdivides the blocks and must be non-decreasing within each. Part counts are first
    summed per block, so the single task still receives only one count per block.
    """
    block_cols = {"_block": block} if part is None else {"_block": block, "_part": part}
    sizing_df = (rows if counted is None else counted).withColumns(block_cols)
    size_expr = F.count("*")
    if part is None:
        offsets = compute_block_offsets(sizing_df, keys, "_block", size_expr)
    else:
        part_offsets = compute_block_offsets(
            sizing_df, [*keys, "_block"], "_part", size_expr
        )
        block_offsets = compute_block_offsets(
            part_offsets, keys, "_block", F.sum("block_size")
        )
        offsets = part_offsets.withColumnRenamed("block_offset", "_within").join(
            block_offsets, [*keys, "_block"]
        )
        offsets = offsets.selectExpr(
            *keys, *block_cols, "block_offset + _within AS block_offset"
        )
    local_rank = numbering().over(
        Window.partitionBy(*keys, *block_cols).orderBy(*order)
    )
    joined_df = rows.withColumns(block_cols).join(offsets, [*keys, *block_cols], "left")
    return joined_df.select(
        *rows.columns, (local_rank + F.col("block_offset")).alias(name)
    )


def range_bucket(rows: DataFrame, column: str, values_per_range: int) -> Column:
    """Return a bucket ID that splits ``column`` into ranges with similar distinct value counts.

    The bounds are quantiles of the distinct values, so sparse values do not skew the buckets.
    """
    percentiles = ", ".join(f"{i / _MAX_RANGES}D" for i in range(_MAX_RANGES))
    agg_exprs = "count(*)", f"percentile_approx({column}, array({percentiles}))"
    distinct_count, quantiles = (
        rows.select(column).distinct().selectExpr(*agg_exprs).first()
    )
    num_ranges = min(math.ceil(distinct_count / values_per_range), _MAX_RANGES)
    bounds = [quantiles[i * _MAX_RANGES // num_ranges] for i in range(1, num_ranges)]
    if not bounds:
        return F.lit(0)
    return band(
        column, {f"<= {bound}": i for i, bound in enumerate(bounds)}, len(bounds)
    )
