"""Gold-layer queries that compute hourly conditions, scores and the star schema from bronze."""

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.plans import conditions, hourly, silver, star
from swellframe.plans.hourly import SPOT_HOUR_KEY
from swellframe.queries.shared import load_scored_hours, materialize_series
from swellframe.sources.inputs import read_bronze, read_input


def _read_wind_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        silver.wind_readings(read_input(spark, data_dir, "bronze_wind")),
        silver.weather_readings(read_input(spark, data_dir, "bronze_weather")),
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the dates with surf readings."""
    return star.dim_date(
        silver.surf_readings(read_input(spark, data_dir, "bronze_surf"))
    )


def dim_swell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of observed dominant swell classes, each with a mean score and key."""
    return star.dim_swell(
        silver.swell_candidates(read_input(spark, data_dir, "bronze_swells"))
    )


def weather_hour_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both providers' wind and weather by hour, then classify and score them for surfing."""
    return star.weather_hour_classes(*_read_wind_and_weather(spark, data_dir))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of observed wind and weather classes, with mean score, rating and key."""
    return star.dim_weather(*_read_wind_and_weather(spark, data_dir))


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all seven series into one row per spot and surf hour."""
    series = silver.build_readings(read_bronze(spark, data_dir), swell_power=True)
    return hourly.hourly_conditions(series).drop("has_weather")


def scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surf quality and session potential scores, plus four flags, per spot and hour."""
    return load_scored_hours(spark, data_dir).select(*hourly.SCORED_COLUMNS)


def fact_surf_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table.

    Each row has measures, scores, three dimension keys and a consecutive ID in time order.
    """
    # Sharing a series adds a shuffle, which is only worthwhile for the swell ranking.
    series = materialize_series(spark, data_dir, shared=["swells"], swell_power=True)
    fact = star.fact_surf_conditions(series, *star.build_dimensions(series))
    return fact.select(*star.FACT_COLUMNS)


def classify_surf_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify surf quality and overall conditions for each spot and hour."""
    hours = load_scored_hours(spark, data_dir, conditions.CLASS_SERIES)
    return conditions.with_surf_classes(hours, settings.thresholds).select(
        *SPOT_HOUR_KEY,
        "wave_height_avg_m",
        "wind_speed_10m_ms",
        "precipitation_1h_mm",
        "surf_quality",
        "condition_class",
    )
