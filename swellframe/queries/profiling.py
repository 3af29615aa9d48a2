"""Data quality tests, health reports and descriptive statistics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.functions import labels
from swellframe.functions.cases import map_labels
from swellframe.jobs.bronze import build_bronze
from swellframe.jobs.storing import raise_on_failures, store_tables
from swellframe.operators.sampling import exact_sample
from swellframe.plans import (
    audit,
    changes,
    hourly,
    profiles,
    quality,
    sessions,
    silver,
    star,
)
from swellframe.queries.shared import materialize_series
from swellframe.sources.feeds import FEED_NAMES
from swellframe.sources.files import read_delimited, write_delimited
from swellframe.sources.inputs import ALL_SERIES, HOURLY_SERIES, read_bronze, read_input
from swellframe.sources.scratch import create_scratch_folder
from swellframe.sources.warehouse import Warehouse


def _read_bronze_table(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    return read_input(spark, data_dir, f"bronze_{series}")


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"bronze_{series}": _read_bronze_table(spark, data_dir, series)
        for series in ALL_SERIES
    }


def _build_silver_table(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    return silver.clean_series(series, _read_bronze_table(spark, data_dir, series))


def quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows that fail each uniqueness, spot referential integrity and range test."""
    spots = read_input(spark, data_dir, "spots")
    return quality.run_quality_tests(_read_bronze_tables(spark, data_dir), spots)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingestion log against the bronze tables for each fetch."""
    log = read_input(spark, data_dir, "ingestion_log")
    return audit.load_reconciliation(log, read_bronze(spark, data_dir, FEED_NAMES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of every bronze table."""
    return quality.profile_nulls(_read_bronze_tables(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time span and completeness of each spot's hourly series."""
    return quality.series_coverage(read_bronze(spark, data_dir, HOURLY_SERIES))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each spot's time series."""
    return quality.series_gaps(read_bronze(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each spot's weather and sea readings."""
    return quality.series_outliers(_build_silver_table(spark, data_dir, "weather"))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct spot and spot-hour counts per hourly series and month."""
    return quality.approx_monthly_coverage(read_bronze(spark, data_dir, HOURLY_SERIES))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categorical values in the bronze feeds to reveal inconsistent spellings."""
    categorical_columns = {
        "rating": ["rating_key"],
        "surf": ["human_relation"],
        "wind": ["direction_type"],
        "tides": ["tide_type"],
    }
    return profiles.category_counts(
        [
            (_read_bronze_table(spark, data_dir, series), columns)
            for series, columns in categorical_columns.items()
        ]
    )


def silver_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per derived silver label, including labels with no readings."""
    expected_labels = {
        "rating": {"rating_description_pt": list(labels.RATING_NAMES.values())},
        "surf": {"wave_size_category": labels.WAVE_SIZES.outcomes()},
        "swells": {
            "primary_swell_category": labels.SWELL_SIZES.outcomes(),
            "primary_swell_direction": labels.SWELL_DIRECTIONS.outcomes(),
        },
        "tides": {
            "tide_category": labels.TIDE_LEVELS.outcomes(),
            "surf_condition": labels.TIDE_SUITABILITIES.outcomes(),
            "tide_trend": labels.TIDE_TRENDS.outcomes(),
        },
        "sunlight": {
            "daylight_category": labels.DAY_LENGTHS.outcomes(),
            "surf_light_condition": labels.SURF_DAYLIGHT_LEVELS.outcomes(),
            "season": labels.SEASONS.outcomes(),
        },
    }
    return profiles.class_counts(
        [
            (_build_silver_table(spark, data_dir, series), list(columns))
            for series, columns in expected_labels.items()
        ],
        {
            column: values
            for columns in expected_labels.values()
            for column, values in columns.items()
        },
    )


def gold_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session recommendation and alert, and each label in the three dimensions."""
    series = materialize_series(spark, data_dir, HOURLY_SERIES)
    dim_date, dim_swell, dim_weather = star.build_dimensions(series)
    recommendations = sessions.mart_session_recommendations(hourly.scored_hours(series))
    tables = {
        "mart_session_recommendations": (
            recommendations,
            ["final_recommendation", "special_alert"],
        ),
        "dim_date": (dim_date, ["season", "surf_season"]),
        "dim_swell": (dim_swell, ["swell_quality", "surf_potential"]),
        "dim_weather": (dim_weather, ["weather_rating"]),
    }
    table_by_column = {
        column: name for name, (_, columns) in tables.items() for column in columns
    }
    counts = profiles.category_counts(list(tables.values()))
    return counts.select(
        map_labels("column_name", table_by_column).alias("table_name"), "*"
    )


def rating_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the provider's rating keys and values before and after cleaning."""
    bronze_ratings = _read_bronze_table(spark, data_dir, "rating")
    return profiles.rating_cross_counts(
        bronze_ratings, silver.stg_rating(bronze_ratings)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast revisions across fetches of the same timestamp, by spot and lead days."""
    return changes.forecast_revisions(
        read_bronze(spark, data_dir, changes.FORECAST_MEASURES)
    )


def landed_data_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure distribution drift between newly landed data and the stored history."""
    payloads, lines = (
        read_input(spark, data_dir, t) for t in ("feed_payloads", "weather_lines")
    )
    staging_warehouse = Warehouse.temporary(spark)
    build_bronze(staging_warehouse, payloads, lines, settings)

    def materialize_measures(
        bronze: Mapping[str, DataFrame],
    ) -> profiles.ColumnSelection:
        def build_measures(series: str) -> DataFrame:
            cleaned_df = silver.clean_series(series, bronze[series], settings.time_zone)
            return cleaned_df.select(changes.DRIFT_MEASURES[series])

        warehouse = Warehouse.temporary(spark)
        raise_on_failures(
            store_tables(
                warehouse, {name: partial(build_measures, name) for name in bronze}
            )
        )
        return [(df, df.columns) for df in warehouse.read(bronze).values()]

    return changes.data_drift(
        materialize_measures(read_bronze(spark, data_dir)),
        materialize_measures(staging_warehouse.bronze()),
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles of the main silver measures."""
    measures = {
        "rating": ["rating_score"],
        "surf": ["wave_height_min_m", "wave_height_max_m", "wave_height_avg_m"],
        "swells": ["swell_1_height_m", "swell_1_period_s", "total_swell_power"],
        "sunlight": ["daylight_duration_hours", "civil_twilight_duration_hours"],
    }
    selection = [
        (_build_silver_table(spark, data_dir, name), columns)
        for name, columns in measures.items()
    ]
    tides = silver.tide_levels(_read_bronze_table(spark, data_dir, "tides"))
    return profiles.describe_measures([*selection, (tides, ["tide_height_m"])])


def approx_swell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of swell height, period and power per spot."""
    swells = _read_bronze_table(spark, data_dir, "swells")
    return profiles.approx_quantiles_per_spot(
        swells, ["height_m", "period_s", "swell_power"]
    )


def components_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of bronze swell row counts per spot and timestamp."""
    return profiles.components_per_timestamp(
        _read_bronze_table(spark, data_dir, "swells")
    )


def raw_height_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias between reported and raw wave heights at each spot."""
    return profiles.raw_height_bias(_build_silver_table(spark, data_dir, "surf"))


def daily_tide_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, mean and range of tide height per spot and local day."""
    return profiles.daily_tide_range(
        silver.tide_levels(_read_bronze_table(spark, data_dir, "tides"))
    )


def swell_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each spot's dominant swell and compare it with the secondary and tertiary swells."""
    return profiles.swell_statistics(_build_silver_table(spark, data_dir, "swells"))


def swell_category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dominant swells by height, direction and period class."""
    dominant_swells = silver.dominant_swells(
        _read_bronze_table(spark, data_dir, "swells")
    )
    return profiles.swell_category_frequency(dominant_swells)


def daylight_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daylight duration by spot and season."""
    return profiles.daylight_by_season(_build_silver_table(spark, data_dir, "sunlight"))


def record_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spot's biggest swells, highest and lowest tides, and longest and shortest days."""
    return profiles.record_extremes(
        {
            "swells": silver.dominant_swells(
                _read_bronze_table(spark, data_dir, "swells")
            ),
            "tides": silver.tide_levels(_read_bronze_table(spark, data_dir, "tides")),
            "sunlight": _build_silver_table(spark, data_dir, "sunlight"),
        }
    )


def sample_weather(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Write a reproducible sample of the weather records to CSV and read it back."""
    weather = _read_bronze_table(spark, data_dir, "weather").drop("loaded_at")
    path = f"{create_scratch_folder(spark, 'sample')}/weather"
    write_delimited(exact_sample(weather, "record_id", fraction, seed), path)
    return read_delimited(spark, path, weather.schema)
