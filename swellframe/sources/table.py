"""A versioned table with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones exist, so a job that fails
midway loses the table. Instead, Spark writes every change to a new folder, and the change is then
committed with a small version file that lists the folders in the table::

    <table>/versions/000000000002.json
    <table>/data/<write id>/period=202103/part-*.parquet

Readers always see a consistent snapshot. Nothing is deleted; ``unused_folders`` lists what a
retention job can safely remove. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swellframe.functions.times import to_local_date
from swellframe.operators.frames import conform_to_schema, create_empty_df, anti_join
from swellframe.sources.files import READ_OPTIONS, WRITE_OPTIONS, Folder

Grain = Literal["whole", "year", "month", "day"]
FileFormat = Literal["parquet", "csv", "json"]

# Partition values, such as 202103 at monthly grain. None selects all partitions.
Periods = Collection[int] | None

_PERIOD = "period"
_PERIOD_DIGITS_TO_DROP = {"year": 4, "month": 2, "day": 0}

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}


class MissingTableError(LookupError):
    """Raised when a required table has no committed version."""


class TableVersion(NamedTuple):
    """A committed table snapshot: folders ``kept`` from earlier writes and newly ``added`` ones.

    ``tag`` identifies the run or batch that wrote it.
    """

    number: int
    tag: str | None
    grain: Grain
    schema: dict
    kept: list[str]
    added: list[str]

    def folders(self, periods: Periods = None) -> list[str]:
        """Return the data folders for the given partitions."""
        return [
            folder
            for folder in self.kept + self.added
            if periods is None or _parse_period(folder) in periods
        ]


@dataclass(frozen=True)
class Table:
    """A table at ``path``, partitioned by ``time_column`` (in UTC) at the given ``grain``.

    The table is unpartitioned if it has no time column or its grain is 'whole', which suits tables
    that are always read and rewritten in full. An existing table keeps its grain until replaced.

    Use ``bulk`` for rows that are already clustered by period or come straight from a scan. It
    skips the shuffle before the write and gzips text formats.
    """

    spark: SparkSession
    path: str
    time_column: str | None = None
    grain: Grain = "month"
    file_format: FileFormat = "parquet"
    bulk: bool = False

    def version(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        versions_dir = Folder(self.spark, f"{self.path}/versions")

        def is_missing(version_number: int) -> bool:
            return not versions_dir.has(_get_version_filename(version_number))

        # Versions are contiguous from 1, so binary search avoids listing the thousands of version
        # files that a stream can produce.
        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            TableVersion(
                **json.loads(versions_dir.read_text(_get_version_filename(latest)))
            )
            if latest
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version. Partial writes do not count."""
        return self.version() is not None

    def has_tag(self, tag: str | None) -> bool:
        """Return whether run or batch ``tag`` made the latest write, so a retry can skip it."""
        version = self.version() if tag is not None else None
        return version is not None and version.tag == tag

    def read(self, periods: Periods = None, like: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or raise
        ``MissingTableError`` if ``like`` is not given.
        """
        version = self._required_version() if like is None else self.version()
        if version is None:
            return create_empty_df(self.spark, like.schema)
        return self._scan(version, version.folders(periods))

    def last_added(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        version = self._required_version()
        return self._scan(version, version.added)

    def periods_of(self, rows: DataFrame) -> Periods:
        """Return the partition values in ``rows``. Triggers a Spark job unless unpartitioned."""
        grain = self._grain_after(self.version())
        if grain == "whole":
            return None
        return {
            period
            for (period,) in rows.select(self._period(grain)).distinct().collect()
        }

    def periods_between(self, start_date: date, end_date: date) -> Periods:
        """Return the existing partitions that overlap the inclusive UTC date range."""
        version = self.version()
        if version is None or version.grain == "whole":
            return None
        low, high = (
            (day.year * 10_000 + day.month * 100 + day.day)
            // 10 ** _PERIOD_DIGITS_TO_DROP[version.grain]
            for day in (start_date, end_date)
        )
        return {
            period
            for period in map(_parse_period, version.folders())
            if low <= period <= high
        }

    def read_between(
        self, start_date: date, end_date: date, with_period: bool = False
    ) -> DataFrame:
        """Read an inclusive UTC date range, scanning only the matching partitions.

        A table without a time column is read in full. ``with_period`` adds the ``period`` column
        if the table is partitioned, so downstream filters and joins can use partition pruning.
        """
        version = self._required_version()
        df = self._scan(
            version,
            version.folders(self.periods_between(start_date, end_date)),
            with_period,
        )
        if self.time_column is None or (start_date, end_date) == (date.min, date.max):
            return df
        return df.filter(
            to_local_date(self.time_column).between(
                start_date.isoformat(), end_date.isoformat()
            )
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(self.version(), [], rows, self._grain_after(None), tag)

    def replace_periods(
        self, periods: Periods, rows: DataFrame, tag: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions untouched."""
        base_version = self.version()
        retained_folders = (
            sorted({*base_version.folders()} - {*base_version.folders(periods)})
            if base_version
            else []
        )
        self._publish(
            base_version, retained_folders, rows, self._grain_after(base_version), tag
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows without rewriting existing data. Columns missing on either side are null."""
        base_version = self.version()
        retained_folders = base_version.folders() if base_version else []
        self._publish(
            base_version, retained_folders, rows, self._grain_after(base_version), tag
        )

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the table. A key must always map to one partition."""
        if not self.exists():
            return rows
        return anti_join(rows, self.read(self.periods_of(rows)), keys)

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Idempotently append the rows whose key is not already in the table."""
        self.append(self.missing(rows, keys), tag)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        periods = self.periods_of(updates_df)
        self.replace_periods(
            periods, merge_fn(self.read(periods, like=updates_df), updates_df), tag
        )

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact partitions that appends have fragmented across multiple folders.

        ``reduce_fn`` optionally merges their rows during the rewrite. The latest write and its tag
        are preserved, so a job can still be retried after compaction.
        """
        version = self._required_version()
        folders_per_period = Counter(map(_parse_period, version.kept))
        fragmented_folders = [
            folder
            for folder in version.kept
            if folders_per_period[_parse_period(folder)] > 1
        ]
        if fragmented_folders:
            df = self._scan(version, fragmented_folders)
            compacted_folders = self._write(
                reduce_fn(df) if reduce_fn else df, version.grain
            )
            retained_folders = sorted(
                {*version.kept, *compacted_folders} - {*fragmented_folders}
            )
            self._commit(
                version._replace(number=version.number + 1, kept=retained_folders)
            )

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. Do not call during a write."""
        version = self.version()
        active_write_ids = (
            {folder.split("/")[1] for folder in version.folders()} if version else set()
        )
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in active_write_ids
        ]

    def _required_version(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise MissingTableError(f"no table is stored at {self.path}")
        return version

    def _grain_after(self, version: TableVersion | None) -> Grain:
        if version is not None:
            return version.grain
        return "whole" if self.time_column is None else self.grain

    def _period(self, grain: Grain) -> Column:
        day = to_local_date(self.time_column)
        date_key = F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.day(day)
        return F.floor(date_key / 10 ** _PERIOD_DIGITS_TO_DROP[grain])

    def _scan(
        self, version: TableVersion, folders: Sequence[str], with_period: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        options = dict(READ_OPTIONS)
        if with_period and version.grain != "whole":
            schema = schema.add(_PERIOD, "long")
            # Partitions span multiple write folders, which partition discovery rejects by default.
            options.update(
                basePath=f"{self.path}/data", ignoreInvalidPartitionPaths="true"
            )
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(paths, self.file_format, schema, **options)

    def _publish(
        self,
        base_version: TableVersion | None,
        retained_folders: list[str],
        rows: DataFrame,
        grain: Grain,
        tag: str | None,
    ) -> None:
        if retained_folders:
            rows = conform_to_schema(
                rows,
                _merge_schemas(StructType.fromJson(base_version.schema), rows.schema),
            )
        version_number = base_version.number + 1 if base_version else 1
        added_folders = self._write(rows, grain)
        self._commit(
            TableVersion(
                version_number,
                tag,
                grain,
                rows.schema.jsonValue(),
                retained_folders,
                added_folders,
            )
        )

    def _write(self, rows: DataFrame, grain: Grain) -> list[str]:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        gzip_options = (
            _GZIP_OPTIONS if self.bulk and self.file_format != "parquet" else {}
        )
        if grain == "whole":
            rows.write.save(path, self.file_format, **WRITE_OPTIONS, **gzip_options)
            return [folder]
        output_df = rows.withColumn(_PERIOD, self._period(grain))
        if not self.bulk:
            # Without rebalancing, every task would write a small file to each partition. The hint
            # produces a few evenly sized files per partition and splits skewed partitions.
            output_df = output_df.hint("rebalance", _PERIOD)
        output_df.write.save(
            path, self.file_format, partitionBy=_PERIOD, **WRITE_OPTIONS, **gzip_options
        )
        entry_names = Folder(self.spark, path).names()
        return [
            f"{folder}/{name}" for name in entry_names if name.startswith(f"{_PERIOD}=")
        ]

    def _commit(self, version: TableVersion) -> None:
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        versions_dir.create_text(
            _get_version_filename(version.number), json.dumps(version._asdict())
        )


def _get_version_filename(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _parse_period(folder: str) -> int | None:
    period = folder.partition(f"/{_PERIOD}=")[2]
    return int(period) if period else None


def _merge_schemas(existing_schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column changes type."""
    for field in new_schema:
        if field.name in existing_schema.names:
            old_type = existing_schema[field.name].dataType.simpleString()
            new_type = field.dataType.simpleString()
            if old_type != new_type:
                raise TypeError(
                    f"column {field.name} is stored as {old_type}, not {new_type}"
                )
    return StructType(
        [
            *existing_schema,
            *(field for field in new_schema if field.name not in existing_schema.names),
        ]
    )
