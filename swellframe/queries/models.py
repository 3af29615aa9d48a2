"""Queries that fit a model to the data and return its output."""

from pyspark.sql import DataFrame, SparkSession

from swellframe.models import calibration, features, good_surf
from swellframe.models import rating_forecast as forecast
from swellframe.models import swell_regimes as regimes
from swellframe.plans import hourly, silver
from swellframe.plans.star import DIMENSION_SERIES
from swellframe.queries.shared import (
    load_scored_hours,
    materialize_series,
    build_star_from_hours,
)
from swellframe.sources.inputs import read_input
from swellframe.sources.scratch import materialize, create_scratch_folder


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly wind, pressure, wave and calendar features, with the good-surf label."""
    series = materialize_series(spark, data_dir, (*DIMENSION_SERIES, "rating"))
    return features.forecast_features(
        build_star_from_hours(series, hourly.scored_hours(series))
    )


def good_surf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a good-surf classifier on the first two years and score the remaining hours."""
    labeled_df = forecast_features(spark, data_dir).filter("surf_rating IS NOT NULL")
    train_df, test_df = features.split_by_time(
        materialize(labeled_df, "features"), features.TRAINING_CUTOFF
    )
    return good_surf.score(
        test_df, good_surf.train(train_df, _create_model_path(spark))
    )


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a day-ahead rating model on the first two years and predict on the remaining data."""
    examples = materialize(
        forecast.build_examples(load_scored_hours(spark, data_dir, forecast.SERIES)),
        "examples",
    )
    train_df, test_df = features.split_by_time(examples, features.TRAINING_CUTOFF)
    return forecast.predict(
        test_df, forecast.train(train_df, _create_model_path(spark))
    )


def swell_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dominant swells into four regimes."""
    swells = read_input(spark, data_dir, "bronze_swells")
    return regimes.cluster_swells(silver.dominant_swells(swells))


def wind_source_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression per spot of the surf provider's wind on the weather provider's."""
    wind_pairs = calibration.pair_wind_speeds(
        silver.wind_readings(read_input(spark, data_dir, "bronze_wind")),
        silver.weather_readings(read_input(spark, data_dir, "bronze_weather")),
    )
    return calibration.fit_huber_lines(wind_pairs)
