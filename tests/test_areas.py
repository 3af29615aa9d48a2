"""Tests for area partitioning, which matches Spark's native shuffle but moves far fewer bytes."""

import pytest
from pyspark.sql import functions as F
from swellframe.functions.times import DAY, HOUR
from swellframe.jobs import layers
from swellframe.operators import areas
from swellframe.operators.frames import AREA_COLUMN, union_all
from swellframe.plans import hourly
from swellframe.sources.inputs import read_bronze
from swellframe.sources.table import Table
from tests.tables import create_df, from_epoch_seconds, collect_sorted_tuples, values


@pytest.fixture
def any_size(monkeypatch):
    monkeypatch.setattr(areas, "MIN_ROWS", 1)


def test_repartition_by_area_preserves_values(spark, monkeypatch):
    monkeypatch.setattr(areas, "ROWS_PER_PACKET", 2)
    monkeypatch.setattr(areas, "BUFFER_BYTES", 1)
    edge_cases = [
        (2**63 - 1, from_epoch_seconds(-0.000001), float("nan"), "é"),
        (-(2**63), from_epoch_seconds(40 * DAY), -0.0, ""),
        (1, from_epoch_seconds(40 * DAY), 0.0, None),
        (None, None, None, "x"),
    ]
    df = create_df(
        spark,
        "spot_id bigint, datetime_utc timestamp, x double, text string",
        edge_cases * 5,
    )
    df = df.selectExpr(
        "*", "IF(text <> '', struct(x IS NULL AS a, spot_id), NULL) AS nested"
    )
    repartitioned_df = areas.repartition_by_area(
        df, areas.AreaPartitioning(F.lit(0), days=7, tasks=3)
    ).drop(AREA_COLUMN)
    row_json = F.to_json(F.struct("*"))
    assert collect_sorted_tuples(
        repartitioned_df.select(row_json)
    ) == collect_sorted_tuples(df.select(row_json))


def test_each_join_input_serializes_only_its_own_columns(spark, capsys):
    df = create_df(
        spark,
        "spot_id bigint, datetime_utc timestamp, x double",
        [(1, from_epoch_seconds(0), 1.0)],
    )
    areas.join_on_spot_time(
        {"wind": df, "tides": df}, areas.AreaPartitioning(F.lit(0), days=7, tasks=2)
    ).explain()
    arrow_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    ]
    columns_per_node = [
        [name for name in ("wind", "tides") if f"{name}#" in line]
        for line in arrow_nodes
    ]
    assert columns_per_node == [["wind"], ["tides"]]


def test_repartition_matches_union_with_nulls_duplicates_and_empty_input(spark):
    key_schema = "spot_id bigint, datetime_utc timestamp"
    text_df = create_df(
        spark,
        f"{key_schema}, text string",
        [(1, from_epoch_seconds(0), ""), (None, from_epoch_seconds(DAY), None)],
    )
    dfs = [
        create_df(
            spark,
            f"{key_schema}, x double",
            [(1, from_epoch_seconds(0), float("nan")), (2, None, None)] * 2,
        ),
        text_df.selectExpr("struct(text, 1 AS one) AS nested", *hourly.SPOT_HOUR_KEY),
        create_df(spark, f"{key_schema}, flag boolean", []),
    ]
    repartitioned_df = areas.repartition_by_area(
        dfs, areas.AreaPartitioning(F.lit(0), days=7, tasks=2)
    ).drop(AREA_COLUMN)
    row_json = F.to_json(F.struct("*"))
    assert collect_sorted_tuples(
        repartitioned_df.select(row_json)
    ) == collect_sorted_tuples(union_all(dfs).select(row_json))


def test_silver_and_gold_writes_limit_arrow_batches_by_row_count(
    spark, warehouse, empty_data, monkeypatch
):
    original_replace = Table.replace
    batch_limits = set()
    original_conf = spark.conf.getAll

    def spy_replace(table, rows, tag=None):
        conf_keys = (
            f"spark.sql.execution.arrow.max{unit}PerBatch"
            for unit in ("Bytes", "Records")
        )
        batch_limits.add(tuple(map(spark.conf.get, conf_keys)))
        original_replace(table, rows, tag)

    monkeypatch.setattr(Table, "replace", spy_replace)
    layers.build_silver(warehouse, read_bronze(spark, empty_data))
    layers.build_gold(warehouse)
    assert batch_limits == {(str(2**31 - 1), "4096")}
    assert spark.conf.getAll == original_conf


def test_area_size_is_bounded_with_many_spots_and_key_skew(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(areas, "ROWS_PER_SORT", 500)
    df = spark.range(12_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS spot_id",
        "timestamp_seconds(id * 200) AS datetime_utc",
    )
    area_sizes_df = df.groupBy(areas.plan_partitioning(df).number()).count()
    assert max(values(area_sizes_df, "count")) <= 500


def test_heavily_duplicated_keys_fall_back_to_native_shuffle(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(areas, "ROWS_PER_SORT", 10)
    duplicates_df = spark.range(1_000).selectExpr(
        "1L AS spot_id", "timestamp_seconds(0) AS datetime_utc"
    )
    assert areas.plan_partitioning(duplicates_df) is None


def test_size_stats_bound_area_size_unless_inflated_by_duplicates(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(areas, "ROWS_PER_SORT", 500)
    df = spark.range(3_000).selectExpr(
        "id % 100 AS spot_id", "timestamp_seconds(id * 200) AS datetime_utc"
    )
    bounded_df = areas.with_size_bound(df, areas.compute_size_stats(df))
    area_sizes_df = (
        df.union(df)
        .groupBy(areas.plan_partitioning(bounded_df, bounded_df).number())
        .count()
    )
    assert 400 < max(values(area_sizes_df, "count")) <= 500
    duplicates_df = df.union(df.selectExpr("1L", "timestamp_seconds(0)"))
    assert (
        areas.plan_partitioning(
            areas.with_size_bound(df, areas.compute_size_stats(duplicates_df))
        ).days
        == 31
    )
