"""SparkSession creation and configuration helpers. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Sorting readings takes roughly 20x their Parquet size in memory.
SPLIT_BYTES = 8 << 20
ROWS_PER_SORT = 500_000

# With dictionary encoding off, Parquet delta-encodes these columns. Deltas are nearly constant.
_MONOTONIC_COLUMNS = (
    "record_id",
    "record_pos",
    "epoch_s",
    "timestamp_epoch",
    "datetime_utc",
    "datetime_local",
)

# With any lower byte limit, Spark recomputes the size of every Arrow column after each row.
# Limit batches by row count instead, matching the batch size of Spark's Parquet reader.
_ROW_LIMITED_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run generates several hundred distinct classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-user, so streaming and batch jobs can share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "swellframe",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session, leaving cluster sizing to ``spark-submit`` unless ``conf`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits and shuffle partitions small enough for a task to sort in memory."""
    sizes = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SPLIT_BYTES * 2,
    }
    return session_settings(spark, {key: str(size) for key, size in sizes.items()})


def use_row_limited_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by rows, not bytes. Use for narrow rows, e.g. unaggregated readings."""
    return session_settings(spark, _ROW_LIMITED_BATCH_CONF)


def use_bulk_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure compact Parquet output, splits small enough to sort, and co-partitioned joins."""
    settings = {
        **_ROW_LIMITED_BATCH_CONF,
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES * 2),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // 32),
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "parquet.writer.version": "v2",
        **{
            f"parquet.enable.dictionary#{column}": "false"
            for column in _MONOTONIC_COLUMNS
        },
    }
    return session_settings(spark, settings)


@contextmanager
def small_sorts(*inputs: DataFrame) -> Iterator[None]:
    """Bound per-task sort size with small splits and shuffle partitions scaled to the row count.

    Calls ``count()`` on each input, so inputs should be plain scans or cached.
    """
    spark = inputs[0].sparkSession
    key = "spark.sql.shuffle.partitions"
    with use_small_splits(spark):
        min_partitions = sum(df.count() for df in inputs) // ROWS_PER_SORT + 1
        with session_settings(
            spark, {key: str(max(min_partitions, int(spark.conf.get(key))))}
        ):
            yield
