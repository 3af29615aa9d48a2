"""Tests for bronze load, backfill, repair and late-arriving weather. Bad inputs are synthetic."""

from datetime import date

import pytest

from swellframe.config import Settings
from swellframe.functions.times import DAY, HOUR
from swellframe.jobs import late_weather
from swellframe.plans import hourly, silver
from swellframe.queries.ingestion import flatten_hourly_feeds
from swellframe.sources.feeds import SUNLIGHT, WIND
from tests.tables import (
    create_bronze_tables,
    to_epoch_seconds,
    create_input_df,
    from_epoch_seconds,
    make_payload,
    collect_sorted_tuples,
    values,
    write_input_tables,
)

START = to_epoch_seconds("2021-08-31 03:00")
NEXT_WINDOW = date(2021, 9, 16)


@pytest.fixture
def landed(spark):
    return lambda *responses: create_input_df(spark, "feed_payloads", *responses)


@pytest.fixture
def lines(spark):
    def create_weather_lines_df(*texts):
        rows = ({"file_name": "a.csv", "line_text": text} for text in texts)
        return create_input_df(spark, "weather_lines", *rows)

    return create_weather_lines_df


def wind(fetch_id, speed_by_hour, **overrides):
    records = [
        {"timestamp": START + HOUR * hour, "speed": speed}
        for hour, speed in speed_by_hour.items()
    ]
    return make_payload(fetch_id, "wind", records, **overrides)


def make_swell_payload(fetch_id, heights_by_hour, **overrides):
    records = [
        {
            "timestamp": START + HOUR * hour,
            "swells": [{"height": height} for height in heights],
        }
        for hour, heights in heights_by_hour.items()
    ]
    return make_payload(fetch_id, "swells", records, **overrides)


def read_stored_rows(warehouse, table, *columns):
    return collect_sorted_tuples(warehouse.table(table).read(), *columns)


def test_late_weather_upsert_updates_only_hours_missing_weather(
    spark, warehouse, lines, break_once
):
    bronze_tables = create_bronze_tables(
        spark,
        surf=[{"epoch_s": START + offset} for offset in (0, HOUR, 40 * DAY)],
        weather=[{"validdate": from_epoch_seconds(START)}],
    )
    late_weather.store_scored_hours(
        warehouse, hourly.scored_hours(silver.build_readings(bronze_tables))
    )
    weather_lines_df = lines(
        *(f"2021-08-31T0{hour}:30:00Z;20;;;;;0;;" for hour in (3, 4, 5))
    )

    break_once(late_weather.SCORED_HOURS_TABLE)
    with pytest.raises(OSError, match="power cut"):
        late_weather.upsert_late_weather(warehouse, weather_lines_df)
    assert (
        read_stored_rows(warehouse, late_weather.SCORED_HOURS_TABLE, "refreshed")
        == [(False,)] * 3
    )

    for _ in range(2):
        scored_hours_df = late_weather.upsert_late_weather(warehouse, weather_lines_df)
        assert values(scored_hours_df, "session_potential_score", "datetime_utc") == [
            15.0,
            40.0,
            15.0,
        ]
        assert values(scored_hours_df, "refreshed", "datetime_utc") == [
            False,
            True,
            False,
        ]


def test_query_end_date_is_configurable(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, {"feed_payloads": [wind(1, {0: 5, 600 * 24: 6})]}
    )
    assert values(flatten_hourly_feeds(spark, data_dir), "speed") == [5.0]
    extended_settings = Settings(end_date=date(2023, 12, 31))
    assert values(
        flatten_hourly_feeds(spark, data_dir, extended_settings), "speed"
    ) == [5.0, 6.0]
