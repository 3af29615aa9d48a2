"""Utilities for reshaping and combining DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partition column added by ``areas.repartition_by_area``.
AREA_COLUMN = "_area"


def get_area_keys(rows: DataFrame) -> list[str]:
    """Return ``[AREA_COLUMN]`` if present. Adding it to the spot and time keys avoids a shuffle."""
    return [AREA_COLUMN] if AREA_COLUMN in rows.columns else []


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast columns to ``schema``, filling missing ones with null and dropping extras."""
    rows = rows.withColumnsRenamed(dict(renames or {}))
    existing_cols = set(rows.columns)
    return rows.select(
        [
            (rows[field.name] if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the query plan."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``existing_df``, deduplicating its keys before the shuffle."""
    unmatched_df = rows.join(
        existing_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return unmatched_df.select(*rows.columns)


def prefilter_by_area(
    large_df: DataFrame,
    small_df: DataFrame,
    area_cols: Sequence[Column | str],
    max_areas: int = 1_000_000,
) -> DataFrame:
    """Filter ``large_df`` to the areas present in ``small_df`` with a broadcast semi join.

    This keeps most of a stored table out of the shuffle that compares it with an incremental batch.
    The batch's areas are counted and then broadcast as 8-byte hashes. If there are more than
    ``max_areas``, ``large_df`` is returned unfiltered. ``small_df`` is read twice, so cache it.
    """
    area_hashes = small_df.select(F.xxhash64(*area_cols).alias("_area")).distinct()
    if area_hashes.count() > max_areas:
        return large_df
    return large_df.join(
        F.broadcast(area_hashes), F.xxhash64(*area_cols) == F.col("_area"), "left_semi"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
