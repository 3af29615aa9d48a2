"""Lag and gaps-and-islands operators, partitioned by time to spread skewed keys across tasks.

A window over a whole key puts all its rows in one task. These operators process each time block
independently, then resolve block boundaries using at most a few rows per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.times import DAY, time_bucket
from swellframe.operators.counting import partial_runs
from swellframe.operators.frames import get_area_keys

BLOCK_SECONDS = 32 * DAY

Aggregators = Mapping[str, Callable[[str], Column]]

# A number of seconds, or a SQL expression that computes it from the key columns.
Seconds = int | str


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    name: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add column ``name`` with ``value_col`` from the key's previous row, with unbounded lookback.

    Timestamps must be unique within a key. The first row of each key gets null.
    """
    block_window = Window.partitionBy(*get_area_keys(df), *keys, "_block").orderBy(
        time_col
    )
    lagged_df = df.withColumn(
        "_block", time_bucket(time_col, block_seconds)
    ).withColumns(
        {
            name: F.lag(value_col).over(block_window),
            "_opens": F.lag(time_col).over(block_window).isNull(),
            "_closes": F.lead(time_col).over(block_window).isNull(),
        }
    )
    boundary_df = lagged_df.filter("_opens OR _closes").withColumn(
        name, F.lag(value_col).over(Window.partitionBy(*keys).orderBy(time_col))
    )
    return (
        lagged_df.filter("NOT _opens")
        .unionByName(boundary_df.filter("_opens"))
        .select(*df.columns, name)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: Seconds,
    combine: Aggregators,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Merge each key's spans (``start_utc`` to ``end_utc``) into the longest possible runs.

    Spans are merged when they overlap or are at most ``max_gap_seconds`` apart. ``combine`` maps
    each additional column to an aggregate function. The function is reapplied to its own partial
    results, so it must support that, as ``F.sum`` and ``F.max`` do.
    """
    # Explode each span into every block it overlaps; only the first block keeps its values.
    first_block, last_block = (
        time_bucket(column, block_seconds) for column in ("start_utc", "end_utc")
    )
    exploded_df = spans.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    ).withColumns(
        {
            column: F.when(F.col("_block") == first_block, F.col(column))
            for column in combine
        }
    )
    group_keys = [*keys, "_block"]
    runs = _merge_spans_in_groups(exploded_df, group_keys, max_gap_seconds, combine)

    # Only a block's first and last run can be near a boundary. Null their block so they can merge.
    is_interior = F.expr(
        f"unix_seconds(start_utc) - {max_gap_seconds} >= _block * {block_seconds}"
        f" AND unix_seconds(end_utc) + {max_gap_seconds} < (_block + 1) * {block_seconds}"
    )
    regrouped_df = runs.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_spans_in_groups(
        regrouped_df, group_keys, max_gap_seconds, combine
    ).drop("_block")


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, step_seconds: Seconds
) -> DataFrame:
    """Find consecutive timestamps per key, truncated to seconds, that are more than one step apart.

    Timestamps exactly one step apart are collapsed into spans before the first shuffle, so the
    work after the scan scales with the number of irregularities rather than the row count.
    """
    phased_df = df.selectExpr(
        *keys,
        f"unix_seconds({time_col}) AS _second",
        f"pmod(unix_seconds({time_col}), {step_seconds}) AS _phase",
    )
    step_index = F.expr(f"(_second - _phase) DIV {step_seconds}")
    spans = partial_runs(phased_df, [*keys, "_phase"], step_index).selectExpr(
        *keys,
        f"timestamp_seconds(first * {step_seconds} + _phase) AS start_utc",
        f"timestamp_seconds(last * {step_seconds} + _phase) AS end_utc",
    )
    runs = merge_spans(spans, keys, step_seconds, combine={})
    return (
        with_lag(runs, keys, "start_utc", "end_utc", name="gap_start")
        .filter("gap_start IS NOT NULL")
        .selectExpr(
            *keys,
            "gap_start",
            "start_utc AS gap_end",
            "unix_seconds(start_utc) - unix_seconds(gap_start) AS gap_seconds",
        )
    )


def _merge_spans_in_groups(
    spans: DataFrame,
    group_keys: Sequence[str],
    max_gap_seconds: Seconds,
    combine: Aggregators,
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("start_utc")
    prev_max_end = F.max("end_utc").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_seconds("start_utc") - F.unix_seconds(prev_max_end)
    return (
        spans.withColumn("_breaks", gap > F.expr(str(max_gap_seconds)))
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*group_keys, "_run")
        .agg(
            F.min("start_utc").alias("start_utc"),
            F.max("end_utc").alias("end_utc"),
            *(aggregate(column).alias(column) for column, aggregate in combine.items()),
        )
        .drop("_run")
    )
