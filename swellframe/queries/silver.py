"""Queries for the seven cleaned series and their classification into configurable bands."""

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.plans import conditions, silver
from swellframe.sources.inputs import read_input


def stg_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wind reading per spot and timestamp, with UTC and local time."""
    return silver.stg_wind(read_input(spark, data_dir, "bronze_wind"))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spot and timestamp with the eight weather and sea-state measures."""
    return silver.stg_weather(read_input(spark, data_dir, "bronze_weather"))


def stg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rating per spot and timestamp: integer score, 10-point score, Portuguese label."""
    return silver.stg_rating(read_input(spark, data_dir, "bronze_rating"))


def stg_surf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wave-height reading per spot and timestamp, with its midpoint, range and size."""
    return silver.stg_surf(read_input(spark, data_dir, "bronze_surf"))


def stg_swells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six highest swells per spot and timestamp, pivoted into columns."""
    return silver.stg_swells(read_input(spark, data_dir, "bronze_swells"))


def stg_tides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tide reading per spot and timestamp, with its category and trend."""
    return silver.stg_tides(read_input(spark, data_dir, "bronze_tides"))


def stg_sunlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day length, twilight span, solar noon and season per spot and day."""
    return silver.stg_sunlight(read_input(spark, data_dir, "bronze_sunlight"))


def classify_weather_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the measures of each weather reading into bands."""
    return conditions.classify_weather_measures(
        stg_weather(spark, data_dir), settings.thresholds
    )


def classify_swell_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify dominant swells into bands and flag quality, big and surfable swells."""
    dominant_df = silver.dominant_swells(read_input(spark, data_dir, "bronze_swells"))
    return conditions.classify_swell_measures(dominant_df, settings.thresholds)
