"""Explicit schemas and readers for the input tables in a data directory.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "spots": """
        spot_id bigint, spot_name string, region_name string, latitude double, longitude double""",
    "feed_payloads": """
        fetch_id bigint, spot_id bigint, feed string, start_date date, fetched_at timestamp,
        status_code int, content_type string, duration_ms bigint, body string, error_text string""",
    "weather_lines": """
        line_id bigint, spot_id bigint, file_name string, line_text string""",
    "ingestion_log": """
        fetch_id bigint, spot_id bigint, feed string, start_date date, status string,
        row_count bigint, duration_ms bigint, error_text string, raw_file string,
        ingested_at timestamp""",
    "bronze_rating": """
        record_id bigint, spot_id bigint, epoch_s bigint, rating_key string, rating_value double,
        fetch_id bigint, loaded_at timestamp""",
    "bronze_surf": """
        record_id bigint, spot_id bigint, epoch_s bigint, surf_min double, surf_max double,
        surf_plus boolean, human_relation string, raw_min double, raw_max double,
        fetch_id bigint, loaded_at timestamp""",
    "bronze_swells": """
        record_id bigint, spot_id bigint, epoch_s bigint, slot int, utc_offset int,
        total_power double, height_m double, period_s double, direction_deg double,
        swell_power double, impact double, fetch_id bigint, loaded_at timestamp""",
    "bronze_wind": """
        record_id bigint, spot_id bigint, epoch_s bigint, speed double, gust double,
        direction_deg double, direction_type string, fetch_id bigint, loaded_at timestamp""",
    "bronze_tides": """
        record_id bigint, spot_id bigint, epoch_s bigint, tide_type string, height_m double,
        fetch_id bigint, loaded_at timestamp""",
    "bronze_sunlight": """
        record_id bigint, spot_id bigint, midnight bigint, dawn bigint, sunrise bigint,
        sunset bigint, dusk bigint, fetch_id bigint, loaded_at timestamp""",
    "bronze_weather": """
        record_id bigint, spot_id bigint, validdate timestamp, t_2m_c double,
        wind_dir_10m_d double, wind_speed_10m_ms double, mean_wave_direction_d double,
        mean_wave_period_s double, precip_1h_mm double, pressure_2m_hpa double,
        significant_wave_height_m double, loaded_at timestamp""",
}

HOURLY_SERIES = ("rating", "surf", "swells", "wind", "tides", "weather")
ALL_SERIES = (*HOURLY_SERIES, "sunlight")

TimeRange = tuple[datetime, datetime]


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_bronze(
    spark: SparkSession,
    data_dir: str,
    series: Iterable[str] = ALL_SERIES,
    time_range: TimeRange | None = None,
) -> dict[str, DataFrame]:
    """Read the bronze tables in a data directory, keyed by series name.

    ``time_range`` filters readings to an inclusive range. The filter applies directly to the stored
    time column, so predicate pushdown can skip Parquet row groups outside the range.
    """
    tables = {name: read_input(spark, data_dir, f"bronze_{name}") for name in series}
    if time_range is None:
        return tables
    return {
        name: df.filter(_in_time_range(name, time_range)) for name, df in tables.items()
    }


def _in_time_range(series: str, time_range: TimeRange) -> Column:
    bounds = (
        time_range
        if series == "weather"
        else [math.floor(dt.timestamp()) for dt in time_range]
    )
    return F.col(time_column(series)).between(*bounds)


def time_column(series: str) -> str:
    """Return the bronze event-time column name (a timestamp for weather, else epoch seconds)."""
    return {"weather": "validdate", "sunlight": "midnight"}.get(series, "epoch_s")


def reading_time(series: str) -> Column:
    """Return the event time of a bronze series as a timestamp column."""
    event_time = F.col(time_column(series))
    return event_time if series == "weather" else F.timestamp_seconds(event_time)
