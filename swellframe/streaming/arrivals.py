"""Streaming Parquet file sources for the input tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swellframe.sources.inputs import SCHEMAS, input_path, read_input
from swellframe.sources.scratch import create_scratch_folder

_MAX_ROWS_PER_FILE = 5_000_000


def read_file_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    max_rows: int = 500_000_000,
    min_batches: int = 3,
) -> DataFrame:
    """Replay an entire input table as a stream, with at most ``max_rows`` rows per micro-batch.

    Small tables are still split into roughly ``min_batches`` batches. Batches consist of whole
    files, so a table with a single file, or with files too large for a batch, is first rewritten
    as smaller files in shared scratch space, keeping only ``columns``.
    """
    source_df = read_input(spark, data_dir, table_name)
    source_dir = input_path(data_dir, table_name)
    file_count, row_count, max_file_rows = _get_file_stats(source_df)
    rows_per_batch = min(max_rows, math.ceil(row_count / min_batches))
    if file_count <= 1 or max_file_rows > rows_per_batch:
        source_dir = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
        max_file_rows = min(rows_per_batch, _MAX_ROWS_PER_FILE)
        source_df.select(*columns).write.option(
            "maxRecordsPerFile", max_file_rows
        ).parquet(source_dir)
        file_count = len(
            spark.read.schema(source_df.schema).parquet(source_dir).inputFiles()
        )
    files_per_batch = min(
        math.ceil(file_count / min_batches), max_rows // max(max_file_rows, 1)
    )
    return read_file_stream(spark, source_dir, table_name, files_per_batch).select(
        *columns
    )


def _get_file_stats(df: DataFrame) -> tuple[int, int, int]:
    """Return the file count, total row count and maximum rows per file."""
    rows_per_file_df = df.groupBy("_metadata.file_path").count()
    file_count, row_count, max_file_rows = rows_per_file_df.selectExpr(
        "count(*)", "sum(count)", "max(count)"
    ).first()
    return file_count, row_count or 0, max_file_rows or 0
