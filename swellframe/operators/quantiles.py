"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This
module builds a fine-grained histogram, finds the buckets that contain the target ranks,
and sorts only those buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.operators.ranking import compute_block_offsets

# Log-scale buckets: each is about 0.1% of its values wide, regardless of the measure's unit.
_BUCKETS_PER_LOG_UNIT = 1_000


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per key. Rows with null keys are dropped."""
    return (
        df.select(*keys, F.col(value).cast("double").alias("value"))
        .filter(" AND ".join(f"{column} IS NOT NULL" for column in (*keys, "value")))
        .groupBy(*keys, "value")
        .count()
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key that has a non-null value, with a column for each named quantile.

    Quantile p is at zero-based position p * (n - 1) of the n sorted non-null values, and
    is linearly interpolated between adjacent values.
    """
    return quantiles_from_counts(value_counts(df, keys, value), keys, quantiles)


def quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` from precomputed ``value_counts``."""
    counts_df = counts_df.withColumn("_bucket", _bucket(F.col("value")))
    positions = {
        name: f"({float(p)!r}D * (_total - 1))" for name, p in quantiles.items()
    }
    contains_quantile = " OR ".join(
        f"(ceil({position}) >= block_offset AND floor({position}) < block_offset + block_size)"
        for position in positions.values()
    )
    target_buckets = (
        compute_block_offsets(counts_df, keys, "_bucket", F.sum("count"))
        .withColumn("_total", F.sum("block_size").over(Window.partitionBy(*keys)))
        .filter(contains_quantile)
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("value")
    ranked_df = counts_df.join(target_buckets, [*keys, "_bucket"]).withColumn(
        "_through", F.col("block_offset") + F.sum("count").over(bucket_window)
    )
    return ranked_df.groupBy(*keys).agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value``."""
    # The logarithm of a double is never below -745, so the offset keeps every magnitude positive.
    magnitude = F.ceil((F.log(F.abs(value)) + 746) * _BUCKETS_PER_LOG_UNIT)
    return F.coalesce(F.signum(value).cast("long") * magnitude, F.lit(0))


def _interpolate(position: str) -> Column:
    lower = f"min(value) FILTER (WHERE _through > floor({position}))"
    upper = f"min(value) FILTER (WHERE _through > ceil({position}))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
