"""Helpers for materializing, joining and sampling corpus-sized tables with heavily skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellframe.session import session_settings
from swellframe.sources.scratch import materialize, materialized_meanwhile

MAX_BROADCAST_ROWS = 1_000_000

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_WRITE_SETTINGS = {
    # Size estimates use compressed file sizes and ignore that one text may yield thousands of rows.
    _BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Upstream shuffle files are no longer needed once the rows are written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows in the shared checkpoint directory so they survive executor loss.

    A join side is broadcast only if it has a broadcast hint or runtime statistics show it is small.
    """
    with _use_write_settings(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def stored_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows like ``stored``, but delete the files on exit. Read them only in the block."""
    with ExitStack() as stack:
        with _use_write_settings(rows.sparkSession):
            materialized = stack.enter_context(materialized_meanwhile(rows, purpose))
        yield materialized


def _use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    return session_settings(
        spark, {**_WRITE_SETTINGS, _AQE_BROADCAST_THRESHOLD_KEY: threshold}
    )


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a compact key from the ID and text hash to distinguish rows with null or duplicate IDs."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text_hash"))


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs get a sort-merge hint, or Spark would still broadcast them if they compress well.
    """
    return rows.hint("broadcast" if rows.count() <= max_rows else "merge")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows``, salting the join key to spread hot keys across all partitions.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no
    copies. ``salt_by`` names a column that varies among rows with the same key. Both sides grow
    with the corpus, so neither is broadcast, regardless of file size.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated_lookup = (
        salted.select(key, "_salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def balanced_sample(
    rows: DataFrame, label: str, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with non-null labels, roughly balanced across labels.

    Selection depends only on the values of ``keys``, not on row order or partitioning.
    The added ``label_rows`` column holds the number of input rows with that label.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    label_counts = labelled.groupBy(label).agg(F.count("*").alias("label_rows"))
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53 * F.col("label_rows")
    )
    return (
        labelled.join(broadcast_if_small(label_counts), label)
        .filter(approx_rank < max_rows)
        .distinct()
        .orderBy(approx_rank, label)
        .limit(max_rows)
    )
