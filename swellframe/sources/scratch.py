"""Per-application scratch storage in a directory shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swellframe.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when the application exits.

    If no checkpoint directory is set, local mode falls back to the system temp directory. On a
    cluster this raises an error, because each executor would write to its own local disk.
    """
    return _get_scratch_root(spark).create_temporary(f"swellframe-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and reload it from shared storage, so it survives executor loss."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a temporary directory that is deleted when the context exits."""
    with _get_scratch_root(rows.sparkSession).temporary(
        f"swellframe-{purpose}"
    ) as scratch_dir:
        yield _write_and_reload(rows, scratch_dir)


def _get_scratch_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root.rstrip("/"))


def _write_and_reload(rows: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
