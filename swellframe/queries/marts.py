"""Queries for the analysis marts, threshold-driven marts and their summary rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellframe.config import DEFAULT_SETTINGS, LOCAL_ZONE, Settings
from swellframe.plans import (
    condition_marts,
    marts,
    sessions,
    silver,
    spots,
    star,
    summaries,
)
from swellframe.plans.conditions import CLASS_SERIES
from swellframe.plans.hourly import (
    POTENTIAL_MEASURES,
    POTENTIAL_SERIES,
    QUALITY_MEASURES,
    QUALITY_SERIES,
    scored_hours,
)
from swellframe.queries import gold
from swellframe.queries.shared import (
    load_scored_hours,
    materialize_series,
    materialize_hours,
)
from swellframe.sources.inputs import ALL_SERIES, HOURLY_SERIES, read_input
from swellframe.sources.scratch import materialize
from swellframe.sources.warehouse import Warehouse

_VERDICT_COLUMNS = ("weather_insight", "recommendation")


def _with_null_weather(hours: DataFrame) -> DataFrame:
    """Add null weather columns to avoid reading three series for summaries that don't use them."""
    unused_columns = (
        "session_potential_score",
        "wind_speed_kph",
        "temperature_2m_celsius",
    )
    return hours.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in unused_columns)
    )


def _load_hours_and_swell_dim(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_SERIES
) -> tuple[DataFrame, DataFrame]:
    series = materialize_series(spark, data_dir, names, shared=["swells"])
    return scored_hours(series), star.dim_swell(series["swells"])


def _build_swell_mart(hours: DataFrame, dim_swell: DataFrame) -> DataFrame:
    return marts.mart_swell_patterns(star.with_swell_key(hours, dim_swell), dim_swell)


def _build_weather_mart(
    spark: SparkSession, data_dir: str, hours: DataFrame
) -> DataFrame:
    dim_weather = gold.dim_weather(spark, data_dir)
    return marts.mart_weather_insights(
        star.with_weather_key(hours, dim_weather), dim_weather
    )


def mart_best_surf_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank UTC hours of the day by surf conditions across all spots."""
    ranked = marts.mart_best_surf_times(load_scored_hours(spark, data_dir))
    return ranked.orderBy(F.desc("combined_score"), "hour_of_day")


def best_local_hours_by_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank local hours of the day by surf conditions at each spot."""
    return marts.mart_best_surf_times(
        load_scored_hours(spark, data_dir), by=["spot_id"], zone=LOCAL_ZONE
    )


def mart_rain_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate surf quality and wind by rainfall band."""
    bands = marts.mart_rain_analysis(load_scored_hours(spark, data_dir))
    return bands.orderBy("quality_rank", "rain_category")


def mart_swell_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session quality and frequency per swell pattern, ordered by preference score."""
    patterns = _build_swell_mart(*_load_hours_and_swell_dim(spark, data_dir))
    return patterns.orderBy(F.desc("preference_score"), *marts.SWELL_PATTERN_LABELS)


def mart_seasonal_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by quality, success rate and wave size, with a strategy for each."""
    return marts.mart_seasonal_insights(load_scored_hours(spark, data_dir)).orderBy(
        "quality_rank", "month"
    )


def mart_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of waves, weather and surf quality per spot and local day."""
    sunlight = silver.stg_sunlight(read_input(spark, data_dir, "bronze_sunlight"))
    mart = Warehouse.temporary(spark).table("mart_daily_summary")
    mart.replace(
        spots.daily_summary(load_scored_hours(spark, data_dir), sunlight, LOCAL_ZONE)
    )
    return mart.read()


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surfer level, board, session type and alert for each spot and hour."""
    return sessions.session_profiles(load_scored_hours(spark, data_dir, HOURLY_SERIES))


def mart_session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each spot and hour for beginners and experts, with a recommendation and priority."""
    return sessions.mart_session_recommendations(
        load_scored_hours(spark, data_dir, HOURLY_SERIES)
    )


def mart_weather_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of rain, wind, temperature and pressure by surf quality."""
    combos = _build_weather_mart(
        spark, data_dir, load_scored_hours(spark, data_dir)
    ).drop(*_VERDICT_COLUMNS)
    return combos.orderBy("quality_rank", *marts.WEATHER_COMBO_LABELS)


def weather_combo_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation and supporting insight for each weather combination."""
    metric_columns = ("quality_rank", "avg_surf_quality", "success_rate_pct")
    combos = _build_weather_mart(spark, data_dir, load_scored_hours(spark, data_dir))
    return combos.select(
        *marts.WEATHER_COMBO_LABELS, *metric_columns, *_VERDICT_COLUMNS
    )


def summary_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the best surf times mart by period of the day."""
    hours = _with_null_weather(load_scored_hours(spark, data_dir, QUALITY_SERIES))
    return summaries.summary_by_time_period(marts.mart_best_surf_times(hours))


def summary_by_swell_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the swell patterns mart by the direction the swell comes from."""
    hours, dim_swell = _load_hours_and_swell_dim(spark, data_dir, QUALITY_SERIES)
    return summaries.summary_by_swell_direction(
        _build_swell_mart(_with_null_weather(hours), dim_swell)
    )


def summary_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly mart by season."""
    hours = _with_null_weather(load_scored_hours(spark, data_dir, QUALITY_SERIES))
    return summaries.summary_by_season(marts.mart_seasonal_insights(hours))


def summary_by_surfer_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session recommendations by target surfer level."""
    return summaries.summary_by_surfer_level(
        mart_session_recommendations(spark, data_dir)
    )


def summary_by_weather_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather mart separately by wind effect and by thermal comfort."""
    return summaries.summary_by_weather_factor(mart_weather_insights(spark, data_dir))


def rain_theory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether rain brings calmer wind and surf quality comparable to dry weather."""
    measures = (*QUALITY_MEASURES, *POTENTIAL_MEASURES, *star.WEATHER_MEASURES)
    hours = materialize_hours(load_scored_hours(spark, data_dir), *measures)
    return summaries.check_rain_theory(
        marts.mart_rain_analysis(hours), _build_weather_mart(spark, data_dir, hours)
    )


def mart_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ideal weather classes, recommended swell patterns and premium months."""
    measures = (*QUALITY_MEASURES, *star.SWELL_MEASURES, "wave_height_avg_m")
    hours, dim_swell = _load_hours_and_swell_dim(spark, data_dir, QUALITY_SERIES)
    hours = _with_null_weather(materialize_hours(hours, *measures))
    return summaries.mart_highlights(
        gold.dim_weather(spark, data_dir),
        _build_swell_mart(hours, dim_swell),
        marts.mart_seasonal_insights(hours),
    )


def good_condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of hours with good surf, surfable size, good wind and no rain."""
    hours = load_scored_hours(spark, data_dir, ("surf", "rating", "wind", "weather"))
    return summaries.good_condition_shares(hours)


def mart_rain_surf_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the frequency of excellent surf in each configured rain band."""
    hours = load_scored_hours(spark, data_dir, CLASS_SERIES)
    return condition_marts.mart_rain_surf_analysis(hours, settings.thresholds)


def mart_surf_quality_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank calendar months by their share of excellent surf."""
    hours = load_scored_hours(spark, data_dir, CLASS_SERIES)
    return condition_marts.mart_surf_quality_trends(hours, settings.thresholds)


def mart_ideal_conditions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each spot and hour is ideal, with its score, date and period of the day."""
    hours = load_scored_hours(spark, data_dir, POTENTIAL_SERIES)
    return condition_marts.mart_ideal_conditions(hours, settings.thresholds)


def mart_wind_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean surf rating in each configured wind band."""
    hours = load_scored_hours(spark, data_dir, (*CLASS_SERIES, "rating"))
    return condition_marts.mart_wind_analysis(hours, settings.thresholds)


def mart_seasonal_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of excellent surf and mean temperature, waves and wind per season."""
    hours = load_scored_hours(spark, data_dir, CLASS_SERIES)
    return condition_marts.mart_seasonal_patterns(hours, settings.thresholds)


def mart_surf_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate hourly alerts for perfect, excellent, big or good surf, with totals per type."""
    hours = load_scored_hours(spark, data_dir, POTENTIAL_SERIES)
    alerts = condition_marts.surf_alerts(hours, settings.thresholds)
    return condition_marts.with_alert_totals(materialize(alerts, "alerts"))
