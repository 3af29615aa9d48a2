"""Test that query plans scale on a cluster: few shuffles, pruned scans and no task skew."""

import re

import pytest
from pyspark.sql import functions as F

from swellframe.functions.times import HOUR
from swellframe.jobs import layers
from swellframe.operators.frames import conform_to_schema
from swellframe.operators.ranking import range_bucket
from swellframe.plans import hourly, quality, silver, star
from swellframe.queries import shared
from swellframe.queries.catalog import QUERIES
from swellframe.sources.inputs import input_path, read_input
from swellframe.sources.scratch import materialize
from tests.stages import stages_run
from tests.tables import create_bronze_tables, collect_sorted_tuples, values


@pytest.fixture
def fixed_plans(spark):
    """Return a session with auto-broadcast and AQE disabled, for static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def plan_of(fixed_plans, awkward_data, capsys):
    def explain_query(name):
        QUERIES[name](fixed_plans, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fetch_outcomes", 0),
        ("flatten_hourly_feeds", 0),
        ("flatten_swell_components", 0),
        ("stg_wind", 1),
        ("stg_swells", 2),
        ("classify_swell_measures", 1),
        ("classify_surf_quality", 2),
        ("source_consistency", 2),
        ("mart_session_recommendations", 6),
        ("scored_hours", 8),
    ],
)
def test_row_level_queries_have_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "stg_tides",
        "series_gaps",
        "series_outliers",
        "ideal_session_windows",
        "where_to_surf",
    ],
)
def test_unbounded_data_avoids_broadcast_and_single_partition(plan_of, name):
    assert not re.search("SinglePartition|Broadcast|Cartesian", plan_of(name))


def test_fact_broadcasts_only_the_two_bounded_dimensions(plan_of):
    plan = plan_of("fact_surf_conditions")
    assert len(re.findall(r"\(\d+\) BroadcastExchange", plan)) == 2
    assert re.search(
        r"row_number\(\) windowspecdefinition\(_block#\d+, [^)]*spot_id", plan
    )


def test_fact_ids_are_assigned_before_joining_other_series(plan_of):
    exchanges = re.findall(
        r"\) Exchange\n(Input .*)\nArguments: (.*)", plan_of(layers.FACT_TABLE)
    )
    shuffled_columns = " ".join(
        columns for columns, keys in exchanges if "_block" in keys
    )
    assert "wave_height_avg_m" in shuffled_columns and not re.search(
        "swell|wind|temperature", shuffled_columns
    )


def test_fact_materializes_only_swells(fixed_plans, awkward_data, monkeypatch):
    materialized = []

    def materialize_spy(df, purpose):
        materialized.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr(shared, "materialize", materialize_spy)
    QUERIES[layers.FACT_TABLE](fixed_plans, awkward_data)
    assert materialized == ["swells"]


def test_fact_ids_with_null_keys_and_duplicate_readings(spark):
    keys = [(2, 0), (2, 0), (2, 60), (None, 0), (None, 0), (1, None), (1, HOUR), (1, 0)]
    surf = [
        {"spot_id": spot, "epoch_s": epoch_s, "surf_max": float(index)}
        for index, (spot, epoch_s) in enumerate(keys)
    ]
    wind = [{**row, "speed": row["surf_max"]} for row in surf]
    series = silver.build_readings(
        create_bronze_tables(spark, surf=surf, wind=wind), swell_power=True
    )
    fact = star.fact_surf_conditions(series, *star.build_dimensions(series))
    assert collect_sorted_tuples(
        fact, "fact_id", "spot_id", "wave_height_max_m", "wind_speed_kph"
    ) == [
        (None, 1, 5.0, None),
        (2, None, 3.0, None),
        (3, 1, 7.0, 7.0),
        (4, 2, 0.0, 0.0),
        (5, 1, 6.0, 6.0),
    ]


def test_skewed_hour_is_numbered_across_range_buckets(spark, monkeypatch):
    monkeypatch.setattr(star, "SPOTS_PER_SORT", 10)
    spots = [(-7) ** (n % 20) + n for n in range(40)]
    surf = [{"spot_id": spot, "epoch_s": HOUR} for spot in spots]
    surf += [
        {"spot_id": max(spots), "epoch_s": 0},
        {"spot_id": min(spots), "epoch_s": 2 * HOUR},
    ]
    series = silver.build_readings(
        create_bronze_tables(spark, surf=surf), swell_power=True
    )
    bucket_counts = (
        series["surf"].groupBy(range_bucket(series["surf"], "spot_id", 10)).count()
    )
    assert values(bucket_counts, "count") == [10, 10, 11, 11]
    fact = star.fact_surf_conditions(series, *star.build_dimensions(series))
    expected_order = [max(spots), *sorted(spots), min(spots)]
    assert collect_sorted_tuples(fact, "fact_id", "spot_id") == list(
        enumerate(expected_order, start=1)
    )


@pytest.mark.parametrize(
    "name", ["fact_surf_conditions", "mart_swell_patterns", "forecast_features"]
)
def test_largest_table_is_scanned_once(plan_of, monkeypatch, name):
    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    monkeypatch.setattr(shared, "materialize", explain_and_materialize)
    assert len(re.findall("Location: .*bronze_swells", plan_of(name))) == 1


def test_scans_prune_unused_columns(plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of("mart_best_surf_times"))
    )
    assert not re.search(
        "human_relation|loaded_at|swell_power|gust|pressure|rating_key", read_schemas
    )


@pytest.mark.parametrize("name", ["upcoming_surfable_hours", "weekly_outlook"])
def test_time_range_filter_is_pushed_down_to_every_scan(plan_of, name):
    pushed_filters = re.findall("PushedFilters: .*", plan_of(name))
    assert len(pushed_filters) == 3
    assert all(
        re.search(r"GreaterThanOrEqual\((epoch_s|validdate)", filters)
        for filters in pushed_filters
    )


@pytest.mark.parametrize("record_id", ["1L", "id"], ids=["copies", "refetches"])
@pytest.mark.parametrize(
    "job",
    [
        silver.stg_tides,
        lambda tides: hourly.first_reading_per_hour(
            silver.tide_readings(tides), ["tide_height_m"]
        ),
        lambda tides: quality.series_gaps({"tides": tides}),
        lambda tides: quality.run_quality_tests({"bronze_tides": tides}),
    ],
    ids=["silver", "hourly", "gaps", "tests"],
)
def test_hot_key_is_aggregated_before_shuffle(fixed_plans, job, record_id):
    hot_key_tides = fixed_plans.range(50_000, numPartitions=4).selectExpr(
        f"{record_id} AS record_id",
        "id % 1 AS spot_id",
        "id % 1 AS epoch_s",
        "'LOW' AS tide_type",
        "1D AS height_m",
    )
    assert count_shuffled_rows(job(hot_key_tides)) < 20


def test_swell_records_are_deduplicated_before_shuffle(fixed_plans, awkward_data):
    swells = read_input(fixed_plans, awkward_data, "bronze_swells")
    duplicated = swells.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    assert count_shuffled_rows(silver.stg_swells(duplicated)) == count_shuffled_rows(
        silver.stg_swells(swells)
    )


def test_backfill_sort_parallelism_scales_with_input_size(
    fixed_plans, empty_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("swellframe.session.SPLIT_BYTES", 32 << 10, raising=False)
    monkeypatch.setattr("swellframe.session.ROWS_PER_SORT", 4_000, raising=False)
    readings = fixed_plans.range(60_000).selectExpr(
        "id AS record_id", "1 AS spot_id", "id epoch_s"
    )
    for name, df in {
        "bronze_swells": readings,
        "feed_payloads": readings.limit(0),
    }.items():
        writer = conform_to_schema(
            df, read_input(fixed_plans, empty_data, name).schema
        ).write
        writer.option("parquet.block.size", 16 << 10).parquet(
            input_path(str(tmp_path), name)
        )
    original_conf = fixed_plans.conf.getAll

    with stages_run(fixed_plans) as stages:
        merged = QUERIES["backfill_swells"](fixed_plans, str(tmp_path))
    assert merged.count() == 60_000 and fixed_plans.conf.getAll == original_conf
    assert (
        1_000
        < max(stage.shuffleWriteRecords() / stage.numTasks() for stage in stages)
        < 5_000
    )
    assert (
        1_000
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        < 5_000
    )


def test_series_coverage_shuffles_few_rows_for_regular_series(fixed_plans):
    hours = fixed_plans.range(32_000).selectExpr(
        "1L AS spot_id", f"id * {HOUR} AS epoch_s", "1D AS speed"
    )
    assert count_shuffled_rows(quality.series_coverage({"wind": hours})) < 1_100
