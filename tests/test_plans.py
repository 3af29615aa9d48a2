"""Test silver, gold and mart transformations on small inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from swellframe.config import DEFAULT_THRESHOLDS, LOCAL_ZONE
from swellframe.functions.times import DAY, HOUR
from swellframe.plans import (
    condition_marts,
    conditions,
    daytime,
    hourly,
    ideal_hours,
    marts,
    silver,
    star,
)
from swellframe.queries.marts import best_local_hours_by_spot
from swellframe.queries.shared import load_scored_hours
from tests.compare import assert_same_rows
from tests.tables import (
    create_bronze_tables,
    to_epoch_seconds,
    create_df,
    create_input_df,
    from_epoch_seconds,
    collect_sorted_tuples,
    parse_utc,
    values,
)

NOON = to_epoch_seconds("2021-03-06 12:00")

CONDITIONS_SCHEMA = """spot_id bigint, datetime_utc timestamp, wave_height_avg_m double, rating_score int,
    rating_description_pt string, primary_swell_height_m double, primary_swell_period_s double,
    tide_height_m double, wind_speed_kph double, wind_speed_10m_ms double,
    temperature_2m_celsius double, precipitation_1h_mm double, daylight_duration_hours double"""
IDEAL_CONDITIONS = {
    "wave_height_avg_m": 1.0,
    "wind_speed_10m_ms": 4.0,
    "precipitation_1h_mm": 0.0,
}


def build_scored_hours(spark, *row_overrides):
    """Build scored hourly rows, defaulting to spot 1 and consecutive hours from noon."""
    rows = [
        {
            "spot_id": 1,
            "datetime_utc": from_epoch_seconds(NOON + HOUR * offset),
            **overrides,
        }
        for offset, overrides in enumerate(row_overrides)
    ]
    return hourly.with_scores(create_df(spark, CONDITIONS_SCHEMA, rows))


def test_swells_keep_top_six_components_by_height_from_first_record(spark):
    heights = [None, 1.0, 2.0, 2.0, 0.5, 0.4, 0.3, 0.2]
    first_record = [
        {
            "record_id": 1,
            "epoch_s": NOON,
            "slot": slot,
            "height_m": height,
            "swell_power": 2**slot,
        }
        for slot, height in enumerate(heights)
    ]
    later_record = {"record_id": 2, "epoch_s": NOON, "slot": 8, "height_m": 9.0}
    df = create_input_df(
        spark, "bronze_swells", later_record, *first_record, first_record[2]
    )
    power_columns = (
        "swell_1_power",
        "swell_2_power",
        "swell_6_power",
        "total_swell_power",
    )
    assert collect_sorted_tuples(silver.stg_swells(df), *power_columns) == [
        (4, 8, 64, 126)
    ]
    assert values(silver.dominant_swells(df), "swell_1_power") == [4]


def test_tide_trend_ignores_duplicate_timestamps_and_spans_gaps(spark):
    readings = [(0, 1.0), (HOUR, 1.5), (HOUR, 0.0), (400 * DAY, 0.5), (401 * DAY, None)]
    rows = (
        {"epoch_s": NOON + offset, "height_m": height} for offset, height in readings
    )
    tides = silver.stg_tides(create_input_df(spark, "bronze_tides", *rows))
    assert values(tides, "tide_change_rate_mh", "datetime_utc") == [
        None,
        0.5,
        -1.0,
        None,
    ]
    trends = values(tides, "tide_trend", "datetime_utc")
    assert trends == ["Estável", "Enchendo", "Secando", "Estável"]


def test_hourly_conditions_use_earliest_reading_even_if_null(spark):
    bronze_tables = create_bronze_tables(
        spark,
        surf=[{"epoch_s": NOON + 59}, {"epoch_s": NOON + HOUR}],
        wind=[
            {"epoch_s": NOON + 1_800, "speed": 30.0, "gust": 40.0},
            {"epoch_s": NOON + 1, "gust": 9.0},
            {"epoch_s": NOON + 2 * HOUR, "speed": 5.0},
        ],
    )
    hours = hourly.hourly_conditions(silver.build_readings(bronze_tables))
    assert collect_sorted_tuples(
        hours, "datetime_utc", "wind_speed_kph", "wind_gust_kph"
    ) == [
        (from_epoch_seconds(NOON), None, 9.0),
        (from_epoch_seconds(NOON + HOUR), None, None),
    ]


@pytest.mark.parametrize(
    ("zone", "first_hour", "hours"),
    [
        ("UTC", "2018-11-04 00:00", 24),
        (LOCAL_ZONE, "2018-11-04 03:00", 23),
        ("Pacific/Kiritimati", "2018-11-03 10:00", 24),
    ],
)
def test_daylight_duration_applies_to_every_hour_of_its_date(
    spark, zone, first_hour, hours
):
    day = {
        "midnight": to_epoch_seconds("2018-11-04 03:00"),
        "sunrise": 0,
        "sunset": 13 * HOUR,
    }
    sunlight = silver.stg_sunlight(create_input_df(spark, "bronze_sunlight", day))
    assert collect_sorted_tuples(hourly.daylight_by_hour(sunlight, zone)) == [
        (1, from_epoch_seconds(to_epoch_seconds(first_hour) + HOUR * offset), 13.0)
        for offset in range(hours)
    ]


def test_columns_of_excluded_series_are_omitted_rather_than_null(spark, awkward_data):
    hours = load_scored_hours(spark, awkward_data, hourly.QUALITY_SERIES)
    assert "surf_quality_index" in hours.columns
    assert not {"wind_speed_kph", "is_good_wind", "session_potential_score"} & set(
        hours.columns
    )


def test_weekend_defaults_to_saturday_and_sunday_and_is_configurable(spark):
    rows = ({"epoch_s": NOON + DAY * offset} for offset in (0, 1, 2, 10))
    surf = silver.stg_surf(create_input_df(spark, "bronze_surf", *rows))
    assert collect_sorted_tuples(
        star.dim_date(surf), "date_key", "day_name", "day_of_week", "is_weekend"
    ) == [
        (1, "Saturday", 6, True),
        (2, "Sunday", 0, True),
        (3, "Monday", 1, False),
        (4, "Tuesday", 2, False),
    ]
    custom_dim_date = star.dim_date(surf, weekend_days=(1,))
    assert values(custom_dim_date, "is_weekend", "date_key") == [
        False,
        False,
        True,
        False,
    ]


def test_dim_swell_averages_score_over_distinct_swells(spark):
    east_swell = {"slot": 0, "period_s": 8.0, "direction_deg": 90.0}
    rows = (
        {**east_swell, "epoch_s": NOON + HOUR * offset, "height_m": height}
        for offset, height in enumerate([1.0, 1.0, 1.0, 1.4])
    )
    dim_swell = star.dim_swell(
        silver.stg_swells(create_input_df(spark, "bronze_swells", *rows))
    )
    assert collect_sorted_tuples(dim_swell, "swell_description", "avg_swell_score") == [
        ("Médio - Leste - Período Médio", 48.0)
    ]


@pytest.mark.parametrize(
    ("fan_out", "expected"),
    [(False, [(1, 1), (2, 2)]), (True, [(1, 1), (2, 2), (3, 1), (4, 2)])],
)
def test_fact_duplicates_hours_only_when_fan_out_is_enabled(spark, fan_out, expected):
    pressure_by_time = {NOON: 1015.0, NOON + HOUR: 1000.0}
    bronze_tables = create_bronze_tables(
        spark,
        surf=[{"epoch_s": epoch_s} for epoch_s in pressure_by_time],
        wind=[{"epoch_s": epoch_s, "speed": 5.0} for epoch_s in pressure_by_time],
        weather=[
            {
                "validdate": from_epoch_seconds(epoch_s),
                "t_2m_c": 22.0,
                "pressure_2m_hpa": pressure,
            }
            for epoch_s, pressure in pressure_by_time.items()
        ],
    )
    series = silver.build_readings(bronze_tables, swell_power=True)
    fact = star.fact_surf_conditions(
        series, *star.build_dimensions(series), fan_out=fan_out
    )
    assert collect_sorted_tuples(fact, "fact_id", "weather_key") == expected


def test_ranks_use_unrounded_values(spark):
    hours = build_scored_hours(
        spark, *({"primary_swell_period_s": p} for p in (10.01, 10.02, 10.02, 1.0))
    )
    ranked = marts.mart_best_surf_times(hours)
    assert collect_sorted_tuples(
        ranked, "hour_of_day", "avg_surf_quality", "rank_by_quality"
    ) == [
        (12, 20.0, 3),
        (13, 20.0, 1),
        (14, 20.0, 1),
        (15, 2.0, 4),
    ]


def test_best_local_hours_by_spot_match_single_spot_mart(spark, awkward_data):
    spot_hours = load_scored_hours(spark, awkward_data).filter("spot_id = 2")
    expected = marts.mart_best_surf_times(spot_hours, zone=LOCAL_ZONE)
    by_spot = best_local_hours_by_spot(spark, awkward_data)
    assert_same_rows(by_spot.filter("spot_id = 2").drop("spot_id"), expected)
    local_mart = marts.mart_best_surf_times(
        build_scored_hours(spark, {}), zone=LOCAL_ZONE
    )
    assert collect_sorted_tuples(local_mart, "hour_of_day", "time_period") == [
        (9, "Manhã")
    ]


def test_custom_thresholds_change_classification(spark):
    hours = build_scored_hours(spark, IDEAL_CONDITIONS)
    strict_thresholds = DEFAULT_THRESHOLDS.updated(
        {
            "surf_quality": {"excellent_min_wave": 1.1},
            "conditions": {"ideal_max_wind": 3},
        }
    )
    columns = ("surf_quality", "condition_class")
    assert collect_sorted_tuples(conditions.with_surf_classes(hours), *columns) == [
        ("Excelente", "Ideais")
    ]
    assert collect_sorted_tuples(
        conditions.with_surf_classes(hours, strict_thresholds), *columns
    ) == [("Bom", "Boas")]


def test_session_ends_at_first_non_ideal_hour(spark):
    bigger_waves = {**IDEAL_CONDITIONS, "wave_height_avg_m": 2.0}
    mart = condition_marts.mart_ideal_conditions(
        build_scored_hours(
            spark, IDEAL_CONDITIONS, bigger_waves, bigger_waves, {}, IDEAL_CONDITIONS
        )
    )
    sessions = ideal_hours.ideal_session_windows(mart)
    assert collect_sorted_tuples(
        sessions, "start_utc", "end_utc", "hours_count", "peak_utc"
    ) == [
        (
            from_epoch_seconds(NOON),
            from_epoch_seconds(NOON + 3 * HOUR),
            3,
            from_epoch_seconds(NOON + HOUR),
        ),
        (
            from_epoch_seconds(NOON + 4 * HOUR),
            from_epoch_seconds(NOON + 5 * HOUR),
            1,
            from_epoch_seconds(NOON + 4 * HOUR),
        ),
    ]


def test_weekly_outlook_applies_filters(spark):
    monday = {"datetime_utc": parse_utc("2021-03-08 12:00"), "rating_score": 5}
    hours = build_scored_hours(spark, {"rating_score": 4}, {"rating_score": 3}, monday)
    detail = daytime.surfable_hours_detail(hours)
    today = date(2021, 3, 6)

    def get_ratings(**filters):
        return values(daytime.weekly_outlook(detail, today, **filters), "rating_score")

    assert get_ratings() == [3, 4, 5]
    assert get_ratings(excellent_only=True) == [4, 5]
    assert get_ratings(weekend_only=True) == get_ratings(days=1) == [3, 4]


def test_upcoming_surfable_hours_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        daytime.upcoming_surfable_hours(
            build_scored_hours(spark, {}), datetime(2021, 3, 6)
        )
