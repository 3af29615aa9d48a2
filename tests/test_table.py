"""Tests for stored tables: version commits, partitioning and atomicity on write failure."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from typing import get_args

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from swellframe.functions.times import to_local_timestamp
from swellframe.operators.ranking import first_per_key
from swellframe.sources.files import Folder, read_delimited, write_delimited
from swellframe.sources.scratch import CHECKPOINT_DIR_KEY, create_scratch_folder
from swellframe.sources.table import FileFormat, MissingTableError, Table
from tests.tables import create_df, collect_sorted_tuples, parse_utc, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "at")


@pytest.fixture
def rows(spark):
    def make_df(*readings):
        records = [
            (key, parse_utc(timestamp), value) for key, timestamp, value in readings
        ]
        return create_df(spark, "key int, at timestamp, value string", records)

    return make_df


def inject_write_failure(df):
    return df.withColumn(
        "value", F.expr("IF(key = 2, raise_error('disk full'), value)")
    )


def highest_value(stored, changes):
    return first_per_key(stored.unionByName(changes), ["key"], [F.desc("value")])


def test_table_does_not_exist_after_failed_initial_write(table, rows):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            inject_write_failure(
                rows((1, "2021-01-01", "a"), (2, "2021-02-01", "b")).repartition(2)
            )
        )
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("change", [Table.replace, Table.append])
def test_failed_write_preserves_existing_rows(table, rows, change):
    table.replace(rows((1, "2021-01-01", "old")), tag="first")
    with pytest.raises(Exception, match="disk full"):
        change(
            table,
            inject_write_failure(rows((2, "2021-01-01", "new")).repartition(2)),
            "second",
        )
    assert values(table.read(), "value") == ["old"]
    assert table.has_tag("first")


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2)
    table = Table(spark, str(tmp_path))
    table.replace(df.mapInArrow(fail_first_attempt, df.schema))
    assert values(table.read(), "id") == list(range(50_000))


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, "2021-01-01", "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("new")))
    assert (values(snapshot_df, "value"), values(table.read(), "value")) == (
        ["old"],
        ["new"],
    )
    assert len(table.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(table, rows):
    timestamps = ("2021-01-31 23:59", "2021-02-01", "2021-02-02")
    table.replace(
        rows(
            *(
                (key, timestamp, "a")
                for key, timestamp in enumerate(timestamps, start=1)
            )
        )
    )
    january_files = table.read([202101]).inputFiles()
    table.upsert(rows((2, "2021-02-01", "b"), (4, "2021-03-01", "b")), highest_value)
    assert values(table.read(), "value", "key") == ["a", "b", "a", "b"]
    assert table.read([202101]).inputFiles() == january_files
    assert table.periods_between(date(2021, 2, 28), date.max) == {202102, 202103}


@pytest.mark.parametrize("grain", ["whole", "year", "day"])
def test_existing_table_preserves_partition_grain(spark, table, rows, grain):
    original_table = Table(spark, table.path, "at", grain)
    original_table.replace(rows((1, "2021-01-01", "a"), (2, "2021-06-01", "a")))
    table.upsert(rows((2, "2021-06-01", "b")), highest_value)
    assert values(table.read(), "value", "key") == ["a", "b"]
    assert table.version().grain == grain


def test_append_missing_is_idempotent(table, rows):
    table.append_missing(rows((1, "2021-01-01", "kept")), ["key"])
    for _ in range(2):
        table.append_missing(
            rows((1, "2021-01-01", "late"), (2, "2021-01-01", "new")), ["key"]
        )
    table.compact()
    assert values(table.read(), "value", "key") == ["kept", "new"]
    assert len(table.read().inputFiles()) == 1


def test_version_returns_latest_commit(table, rows):
    empty_df = rows().limit(0)
    for expected_version in range(1, 10):
        table.append(empty_df)
        assert table.version().number == expected_version


def test_uncommitted_version_is_ignored(table, rows):
    versions_dir = Path(table.path, "versions")
    versions_dir.mkdir(parents=True)
    (versions_dir / ".draft-1").write_text("{")
    assert not table.exists()
    table.replace(rows((1, "2021-01-01", "a")))
    assert values(table.read(), "key") == [1]


def test_compaction_skips_already_compact_partitions_and_latest_write(table, rows):
    table.append(rows((0, "2020-12-01", "a")))
    december_files = table.read([202012]).inputFiles()
    for key in (1, 2, 3):
        table.append(rows((key, "2021-01-01", "a")), tag=f"batch-{key}")
    table.compact()
    assert values(table.read(), "key") == [0, 1, 2, 3]
    assert table.read([202012]).inputFiles() == december_files
    assert len(table.read([202101]).inputFiles()) == 2
    assert values(table.last_added(), "key") == [3]
    assert table.has_tag("batch-3")


@pytest.mark.parametrize("file_format", get_args(FileFormat))
def test_append_allows_new_columns_but_rejects_type_changes(
    spark, tmp_path, rows, file_format
):
    table = Table(spark, str(tmp_path), "at", file_format=file_format)
    table.replace(rows((1, "2021-01-01", "a")))
    table.append(rows((2, "2021-01-01", "b")).withColumnRenamed("value", "note"))
    assert collect_sorted_tuples(table.read(), "key", "value", "note") == [
        (1, "a", None),
        (2, None, "b"),
    ]
    with pytest.raises(TypeError, match="value"):
        table.append(rows((3, "2021-01-01", "c")).withColumn("value", F.lit(1)))


@pytest.mark.parametrize("file_format", get_args(FileFormat))
def test_values_round_trip_in_every_file_format(spark, tmp_path, file_format):
    edge_case_rows = [
        (parse_utc("1969-12-31 23:59:59.999999"), 0.1 + 0.2, ' é;"x", '),
        (None, 1e-300, None),
    ]
    df = create_df(spark, "at timestamp, number double, text string", edge_case_rows)
    df = df.withColumn("local", to_local_timestamp("at", "America/Sao_Paulo"))
    table = Table(spark, str(tmp_path), file_format=file_format)
    table.replace(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_delimited_files_have_a_header_and_are_never_overwritten(spark, tmp_path):
    df = create_df(spark, "a int, b double", [(1, None)]).toDF("validdate", "t_2m:C")
    path = str(tmp_path / "out")
    write_delimited(df.coalesce(1), path, ";")
    assert next(Path(path).glob("*.csv")).read_text() == "validdate;t_2m:C\n1;\n"
    assert collect_sorted_tuples(read_delimited(spark, path, df.schema, ";")) == [
        (1, None)
    ]
    with pytest.raises(Exception, match="already exists"):
        write_delimited(df, path)


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_warehouse_reports_all_missing_tables_and_registers_existing_as_views(
    spark, warehouse
):
    warehouse.table("dim_date").replace(spark.range(3))
    with pytest.raises(MissingTableError, match="stg_wind, stg_surf"):
        warehouse.read(["stg_wind", "dim_date", "stg_surf"])
    assert warehouse.register_views() == ["dim_date"]
    assert collect_sorted_tuples(spark.sql("SELECT count(*) FROM dim_date")) == [(3,)]


def test_period_filter_prunes_partitions(spark, warehouse, rows):
    table = warehouse.table("stg_wind")
    for key in (1, 2):
        batch_df = rows((key, "2021-01-31 23:59", "a"), (key, "2021-02-01", "b"))
        table.append(batch_df.withColumnRenamed("at", "datetime_utc"))
    warehouse.register_views()
    assert values(spark.table("stg_wind"), "period") == [202101, 202101, 202102, 202102]
    # Corrupt the January partition's files so that any query that reads them fails.
    for file in Path(table.path).glob("data/*/period=202101/*.parquet"):
        file.write_bytes(b"?" * file.stat().st_size)
    february_df = spark.sql("SELECT key, value FROM stg_wind WHERE period = 202102")
    assert collect_sorted_tuples(february_df) == [(1, "b"), (2, "b")]
    with pytest.raises(Exception, match="period=202101"):
        spark.table("stg_wind").collect()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY, None) or "/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )
