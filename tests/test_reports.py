"""Test marts, summaries and profiles on small inputs with hand-computed results."""

from datetime import date

import pytest

from swellframe.plans import agreement, changes, marts, profiles, spots, summaries
from swellframe.queries.catalog import QUERIES
from tests.tables import (
    create_df,
    create_input_df,
    make_payload,
    collect_sorted_tuples,
    parse_utc,
    values,
    write_input_tables,
)

FACT_SCHEMA = """spot_id bigint, datetime_utc timestamp, swell_key bigint, weather_key bigint,
    surf_quality_index double, session_potential_score double, rating_score int,
    wave_height_avg_m double, wind_speed_kph double, temperature_2m_celsius double,
    precipitation_1h_mm double, pressure_msl_hpa double, is_good_surf boolean,
    is_surfable_size boolean, is_good_wind boolean, is_no_rain boolean"""
SWELL_DIM_SCHEMA = """swell_key bigint, height_category string, direction_category string,
    period_category string, swell_quality string"""
WEATHER_DIM_SCHEMA = """weather_key bigint, wind_category string, wind_direction_category string,
    temperature_category string, pressure_category string, precipitation_category string,
    weather_rating string, avg_weather_score double, is_ideal_surf_weather boolean"""


def hour(quality, timestamp="2021-01-15 12:00", **overrides):
    defaults = {
        "spot_id": 1,
        "datetime_utc": parse_utc(timestamp),
        "is_good_surf": False,
    }
    return {**defaults, "surf_quality_index": quality, **overrides}


def make_rainy_hour(rain_mm, quality, wind_kph, **overrides):
    return hour(
        quality,
        precipitation_1h_mm=rain_mm,
        wind_speed_kph=wind_kph,
        weather_key=1,
        **overrides,
    )


def build_weather_mart(spark, hours):
    dim_weather = create_df(
        spark,
        WEATHER_DIM_SCHEMA,
        [{"weather_key": 1, "wind_direction_category": "Oeste"}],
    )
    return marts.mart_weather_insights(
        create_df(spark, FACT_SCHEMA, hours), dim_weather
    )


def test_rain_buckets_include_upper_bounds_and_share_tied_ranks(spark):
    hours = [
        make_rainy_hour(0, 60, 5),
        make_rainy_hour(0, 80, 10),
        make_rainy_hour(1, 70, 4),
        make_rainy_hour(5, 60, None),
    ]
    hours += [
        make_rainy_hour(10, 59.9, 2),
        make_rainy_hour(10.1, 10, 3),
        make_rainy_hour(None, 99, 1),
    ]
    rain_mart = marts.mart_rain_analysis(create_df(spark, FACT_SCHEMA, hours))
    assert collect_sorted_tuples(
        rain_mart, "quality_rank", "rain_category", "avg_wind_speed", "rain_insight"
    ) == [
        (1, "Chuva Leve (0-1mm)", 4.0, "Chuva Boa para Surf!"),
        (1, "Sem Chuva", 7.5, "Clássico Sem Chuva"),
        (3, "Chuva Moderada (1-5mm)", None, "Surfável"),
        (4, "Chuva Forte (5-10mm)", 2.0, "Condições Ruins"),
        (5, "Chuva Intensa (>10mm)", 3.0, "Condições Ruins"),
    ]


def test_swell_pattern_requires_at_least_ten_hours(spark):
    directions = {1: "Sul", 2: "Leste"}
    dim_rows = [
        (key, "Médio", direction, "Período Médio", "Swell Bom")
        for key, direction in directions.items()
    ]
    hours = [hour(80, swell_key=1)] * 9 + [
        hour(80, "2021-11-01", swell_key=1, is_good_surf=True)
    ]
    hours += [hour(90, swell_key=2)] * 9 + [
        hour(62.5, swell_key=1, rating_score=3)
    ] * 99
    patterns = marts.mart_swell_patterns(
        create_df(spark, FACT_SCHEMA, hours),
        create_df(spark, SWELL_DIM_SCHEMA, dim_rows),
    )
    columns = (
        "session_classification",
        "preference_score",
        "best_months",
        "recommendation",
    )
    assert collect_sorted_tuples(patterns, *columns) == [
        ("Sessão Boa", 125.0, "1", "Swell OK"),
        ("Sessão Fraca", 83.3, "1, 11", "HUNT THIS SWELL!"),
    ]
    # The average over patterns is unweighted, and 71.25 is rounded half to even.
    assert collect_sorted_tuples(summaries.summary_by_swell_direction(patterns)) == [
        ("Sul", 71.2, 5.0, 109, 1)
    ]


def test_weather_combination_requires_at_least_five_hours_to_be_ranked(spark):
    mart = build_weather_mart(
        spark, [make_rainy_hour(0, 75, 15)] * 5 + [make_rainy_hour(0, 99, 15.1)] * 4
    )
    columns = ("rain_wind_combo", "quality_rank", "weather_insight", "recommendation")
    assert collect_sorted_tuples(mart, *columns) == [
        ("Sem Chuva + Vento Calmo", 1, "Offshore Magic", "Condição Boa")
    ]


@pytest.mark.parametrize(
    ("wet", "verdicts"),
    [
        ([make_rainy_hour(1, 76, 10)], ["confirmed", "partial"]),
        ([make_rainy_hour(1, 75.9, 9)], ["partial", "confirmed"]),
        ([make_rainy_hour(1, 75.9, 10)], ["not_confirmed", "partial"]),
        ([], []),
    ],
)
def test_check_rain_theory_returns_expected_verdicts(spark, wet, verdicts):
    hours = [make_rainy_hour(0, 80, 10), *wet] * 5
    rain_mart = marts.mart_rain_analysis(create_df(spark, FACT_SCHEMA, hours))
    actual = summaries.check_rain_theory(rain_mart, build_weather_mart(spark, hours))
    assert values(actual, "verdict", "test_name") == verdicts


@pytest.mark.parametrize(
    ("is_good", "listed"),
    [
        (True, [("premium_month", "January")]),
        (False, [("best_month", name) for name in ("February", "January", "March")]),
    ],
)
def test_months_are_ranked_and_highlights_fall_back_to_best_months(
    spark, is_good, listed
):
    hours = [hour(70, is_good_surf=is_good), hour(80, "2022-01-31")]
    hours += [
        hour(65, f"2021-0{n}-01", wave_height_avg_m=min(n, 3) - 1) for n in (2, 3, 4)
    ]
    fact = create_df(spark, FACT_SCHEMA, hours)
    months = marts.mart_seasonal_insights(fact)
    assert collect_sorted_tuples(
        months, "month", "quality_rank", "size_rank", "consistency_score"
    ) == [
        (1, 1, 4, 7.1),
        (2, 2, 3, None),
        (3, 2, 1, None),
        (4, 2, 1, None),
    ]
    empty_patterns = marts.mart_swell_patterns(
        fact, create_df(spark, SWELL_DIM_SCHEMA, [])
    )
    highlights = summaries.mart_highlights(
        create_df(spark, WEATHER_DIM_SCHEMA, []), empty_patterns, months
    )
    assert collect_sorted_tuples(highlights, "list_name", "entry") == listed


def test_spots_with_null_region_are_ranked_together_but_never_recommended(spark):
    spot_data = {
        1: ("A", 50),
        2: ("A", 70),
        3: ("A", 70),
        4: ("A", 50),
        5: (None, 90),
        6: (None, 60),
    }
    fact = create_df(
        spark,
        FACT_SCHEMA,
        [hour(quality, spot_id=n) for n, (_, quality) in spot_data.items()],
    )
    catalog_rows = (
        {"spot_id": n, "region_name": region} for n, (region, _) in spot_data.items()
    )
    catalog = create_input_df(spark, "spots", *catalog_rows)
    ranked = spots.rank_spots(spots.spot_scores(fact, catalog))
    ranks = [
        row[1:]
        for row in collect_sorted_tuples(
            ranked, "spot_id", "overall_rank", "region_rank"
        )
    ]
    assert ranks == [(5, 3), (2, 1), (2, 1), (5, 3), (1, 1), (4, 2)]
    recommended = collect_sorted_tuples(
        spots.where_to_surf(fact, catalog), "spot_rank", "spot_id", "spots_compared"
    )
    assert recommended == [(1, 2, 4), (2, 3, 4), (3, 1, 4)]


def test_source_consistency_compares_ratings_on_common_scale(spark):
    readings = [
        ("POOR", 1.8),
        ("fair", 1.0),
        ("FAIR_TO_GOOD", 0.49),
        ("FLAT", 1.0),
        ("GOOD", None),
    ]
    schema = """spot_id bigint, datetime_utc timestamp, rating_category string,
        significant_wave_height_m double"""
    df = create_df(
        spark,
        schema,
        [(n, parse_utc("2021-03-01"), *reading) for n, reading in enumerate(readings)],
    )
    consistency = agreement.source_consistency(df, df)
    assert collect_sorted_tuples(
        consistency, "rating_numeric", "height_derived_rating", "consistency_level"
    ) == [
        (1, 4, "Alta Discrepância"),
        (2, 3, "Consistente"),
        (3, 1, "Moderada Discrepância"),
    ]
    correlations = values(agreement.source_correlation(consistency), "correlation")
    assert correlations == [pytest.approx(-3 / (2 * 14 / 3) ** 0.5)]


def test_daily_tide_range_groups_by_local_date(spark):
    levels = {
        "03-01 03:00": -0.5,
        "03-02 02:59": 1.5,
        "03-02 03:00": 1.0,
        "03-02 09:00": None,
    }
    rows = [
        (1, parse_utc(f"2021-{timestamp}"), level)
        for timestamp, level in levels.items()
    ]
    tides = create_df(
        spark, "spot_id bigint, datetime_utc timestamp, tide_height_m double", rows
    )
    assert collect_sorted_tuples(profiles.daily_tide_range(tides)) == [
        (1, date(2021, 3, 1), 2, -0.5, 1.5, 0.5, 2.0, 1.0, 2.0),
        (1, date(2021, 3, 2), 1, 1.0, 1.0, 1.0, 0.0, 1.0, 2.0),
    ]


def test_summaries_weight_mart_rows_equally(spark):
    schema = """time_period string, season string, avg_surf_quality double, pct_good_surf double,
        avg_wave_height double, biggest_waves double, total_observations bigint,
        total_sessions bigint"""
    rows = [
        ("Dawn", "Verão", 60, 10, 1, 2.25, 1, 1),
        ("Dawn", "Verão", 70.5, 25, 2.5, 2, 99, 9),
    ]
    mart = create_df(
        spark, schema, [*rows, ("Night", "Outono", 40, 0, None, None, 5, 4)]
    )
    assert collect_sorted_tuples(summaries.summary_by_time_period(mart)) == [
        ("Dawn", 65.2, 17.5, 1.8, 100),
        ("Night", 40.0, 0.0, None, 5),
    ]
    assert collect_sorted_tuples(summaries.summary_by_season(mart)) == [
        ("Outono", 40.0, 0.0, None, None, 4),
        ("Verão", 65.2, 17.5, 1.8, 2.2, 10),
    ]


def test_each_weather_combination_counts_under_both_factors(spark):
    schema = """wind_effect string, temp_comfort string, avg_surf_quality double,
        success_rate_pct double, total_sessions bigint"""
    mart = create_df(
        spark,
        schema,
        [("Offshore", "Ideal", 80, 50, 5), ("Onshore", "Ideal", 41, 0, 7)],
    )
    assert collect_sorted_tuples(summaries.summary_by_weather_factor(mart)) == [
        ("temp_comfort", "Ideal", 60.5, 25.0, 12),
        ("wind_effect", "Offshore", 80.0, 50.0, 5),
        ("wind_effect", "Onshore", 41.0, 0.0, 7),
    ]


def test_swell_rows_are_counted_per_spot_and_timestamp(spark):
    rows = [{"epoch_s": 0}] * 4 + [{"epoch_s": 1}, {"epoch_s": 0, "spot_id": 2}]
    histogram = profiles.components_per_timestamp(
        create_input_df(spark, "bronze_swells", *rows)
    )
    assert collect_sorted_tuples(histogram) == [(1, 2, 1, 4, 2.0), (4, 1, 1, 4, 2.0)]


def test_height_bias_ignores_pairs_with_nulls(spark):
    schema = """spot_id bigint, wave_height_min_m double, wave_height_raw_min_m double,
        wave_height_max_m double, wave_height_raw_max_m double"""
    surf = create_df(
        spark, schema, [(1, 1, 0.7, 2, 2.5), (1, 1, 0.9, 9, None), (2, None, 1, 1, 1)]
    )
    assert collect_sorted_tuples(profiles.raw_height_bias(surf)) == [
        (1, 2, 0.2, 1, -0.5),
        (2, 0, None, 1, 0.0),
    ]


def test_swell_with_null_period_is_excluded_only_where_period_is_required(spark):
    schema = """spot_id bigint, swell_1_height_m double, swell_1_period_s double,
        swell_2_height_m double, swell_3_height_m double, primary_swell_category string,
        primary_swell_direction string"""
    rows = [
        (1, 1, 8, 0.5, None, "Médio", "Sul"),
        (1, 2, 12, None, None, "Grande", "Sul"),
    ]
    swells = create_df(
        spark, schema, [*rows, (1, 6, None, 1.5, None, "Grande", "Leste")]
    )
    assert collect_sorted_tuples(profiles.swell_statistics(swells)) == [
        (1, 3, 1.0, 2.0, 1.5, 8.0, 12.0, 10.0, pytest.approx(1), 3.0, 1.0, None)
    ]
    assert collect_sorted_tuples(profiles.swell_category_frequency(swells)) == [
        ("combination", "Grande", "Sul", "Período Longo", 1),
        ("combination", "Médio", "Sul", "Período Médio", 1),
        ("direction", "ALL", "Leste", "ALL", 1),
        ("direction", "ALL", "Sul", "ALL", 2),
        ("height", "Grande", "ALL", "ALL", 2),
        ("height", "Médio", "ALL", "ALL", 1),
    ]


def test_day_with_null_daylight_is_counted_but_excluded_from_statistics(spark):
    days = [
        (1, "Verão", 13),
        (1, "Verão", 14),
        (1, "Verão", None),
        (1, "Inverno", None),
    ]
    sunlight = create_df(
        spark, "spot_id bigint, season string, daylight_duration_hours double", days
    )
    assert collect_sorted_tuples(profiles.daylight_by_season(sunlight)) == [
        (1, "Inverno", 1, 0, None, None, None),
        (1, "Verão", 3, 2, 13.5, 13.0, 14.0),
    ]


@pytest.mark.parametrize(("largest", "days"), [(True, [2, 3]), (False, [4, 2])])
def test_top_readings_break_ties_by_earliest_timestamp(spark, largest, days):
    rows = [
        (1, parse_utc(f"2021-01-0{day}"), level)
        for day, level in enumerate([None, 2, 2, -1], 1)
    ]
    tides = create_df(
        spark, "spot_id bigint, datetime_utc timestamp, level double", rows[::-1]
    )
    top_readings = profiles.top_readings_per_spot(tides, "level", 2, largest)
    assert [
        timestamp.day
        for timestamp in values(top_readings, "datetime_utc", "list_position")
    ] == days


def test_data_drift_reports_statistics_per_side_and_distribution_gap(spark):
    stored = create_df(
        spark, "x double, y double", [(1, 7), (2, None), (2.000001, None), (5, None)]
    )
    landed = create_df(spark, "x double, y double", [(2.000001, None), (9, None)])
    drift = changes.data_drift([(stored, ["x", "y"])], [(landed, ["x", "y"])])
    assert drift.columns[:3] == ["measure", "side", "value_count"]
    assert collect_sorted_tuples(
        drift, "measure", "side", "value_count", "p25", "distribution_gap"
    ) == [
        ("x", "landed", 2, 3.75000075, 0.5),
        ("x", "stored", 4, 1.75, 0.5),
        ("y", "landed", 0, None, None),
        ("y", "stored", 1, 7.0, None),
    ]


def test_label_with_no_rows_has_zero_count(spark, tmp_path):
    record = {"record_id": 1, "spot_id": 1}
    tables = {
        "bronze_sunlight": [
            {**record, "midnight": 10_800, "sunrise": 0, "sunset": 36_000}
        ],
        "bronze_swells": [
            {**record, "epoch_s": 0, "slot": 0, "height_m": 1, "direction_deg": 180}
        ],
    }
    rows = collect_sorted_tuples(
        QUERIES["silver_label_counts"](spark, write_input_tables(tmp_path, tables))
    )
    assert ("daylight_category", "Dia Curto", 0, 0.0) in rows
    assert [row[:2] for row in rows if row[2:] == (1, 100.0)] == [
        ("daylight_category", "Dia Normal"),
        ("primary_swell_category", "Médio"),
        ("primary_swell_direction", "Sul"),
        ("season", "Verão"),
        ("surf_light_condition", "Limitado para Surf"),
    ]


@pytest.mark.parametrize(
    ("name", "rank"),
    [
        ("mart_rain_analysis", "quality_rank"),
        ("mart_weather_insights", "quality_rank"),
        ("surfable_hours_summary", "ranking_periodo"),
    ],
)
def test_ranked_report_is_sorted_by_rank(spark, small_data, name, rank):
    ranks = [row[rank] for row in QUERIES[name](spark, small_data).collect()]
    assert ranks == sorted(ranks) and len(set(ranks)) > 2


def test_unit_change_in_landed_data_is_detected_as_drift(spark, tmp_path):
    stored = [
        {"record_id": n, "spot_id": 1, "epoch_s": n, "speed": 18 * n} for n in (1, 2)
    ]
    landed = make_payload(1, "wind", [{"timestamp": n, "speed": 5 * n} for n in (1, 2)])
    data_dir = write_input_tables(
        tmp_path, {"bronze_wind": stored, "feed_payloads": [landed]}
    )
    drift = QUERIES["landed_data_drift"](spark, data_dir)
    rows = collect_sorted_tuples(
        drift, "measure", "side", "mean_value", "distribution_gap"
    )
    assert len(rows) == 18
    assert [row for row in rows if row[2:] != (None, None)] == [
        ("wind_speed_kph", "landed", 7.5, 1.0),
        ("wind_speed_kph", "stored", 27.0, 1.0),
    ]
