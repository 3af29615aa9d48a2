"""Deterministic random sampling with an exact sample size."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 14


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample ``fraction`` of the distinct keys, rounded half to even, returning one row per key.

    Keys with the lowest seeded hashes are selected, so the sample is independent of row order, file
    layout and task retries. Rows that share a key are treated as duplicates. A histogram of
    the hashes (at most 16,384 buckets) locates the cutoff, which avoids a global sort.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), key)).withColumn(
        "_bucket", F.shiftright("_draw", 64 - _BUCKET_BITS)
    )
    histogram = sorted(
        hashed_df.select(key, "_bucket").distinct().groupBy("_bucket").count().collect()
    )
    remaining = round(Fraction(str(fraction)) * sum(count for _, count in histogram))

    for cutoff_bucket, count in histogram:
        if remaining <= count:
            candidates_df = hashed_df.filter(
                F.col("_bucket") <= cutoff_bucket
            ).dropDuplicates([key])
            row_number = F.row_number().over(
                Window.partitionBy("_bucket").orderBy("_draw", key)
            )
            cutoff_df = candidates_df.filter(
                F.col("_bucket") == cutoff_bucket
            ).withColumn("_place", row_number)
            remainder_df = cutoff_df.filter(F.col("_place") <= remaining).drop("_place")
            return (
                candidates_df.filter(F.col("_bucket") < cutoff_bucket)
                .union(remainder_df)
                .select(*df.columns)
            )
        remaining -= count
    return df.limit(0)
