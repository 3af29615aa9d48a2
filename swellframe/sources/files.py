"""I/O helpers for delimited text and small control files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# These options let values round-trip through CSV or JSON in any session time zone. Other formats
# ignore them. Reads omit the timestamp format because Spark's built-in parser is faster.
READ_OPTIONS = {"header": "true", "timeZone": "UTC"}
WRITE_OPTIONS = {
    **READ_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header. Columns are matched to the schema by position."""
    return spark.read.options(**READ_OPTIONS).csv(path, schema=schema, sep=separator)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files with a header. The output directory must not already exist."""
    df.write.options(**WRITE_OPTIONS).csv(path, sep=separator)


def extract_spot_id(path_column: str, default: int) -> Column:
    """Extract the ID from a ``spot_id=<id>`` path segment, for raw files with no spot column."""
    spot_id = F.regexp_extract(path_column, "/spot_id=(-?[0-9]+)/", 1).try_cast(
        "bigint"
    )
    return F.coalesce(spot_id, F.lit(default))


class Folder:
    """A directory on a Hadoop-compatible file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._fs.exists(self._hadoop_path(self._location, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(self._location, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        src, dst = (
            self._hadoop_path(self._location, entry) for entry in (name, new_name)
        )
        if self._fs.exists(dst) or not self._fs.rename(src, dst):
            raise FileExistsError(f"{self.path}/{new_name} already exists")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._hadoop_path(self._location, name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.create_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._hadoop_path(temp_dir), True)
