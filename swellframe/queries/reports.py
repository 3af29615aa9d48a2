"""Reports for surfers and surf schools: best times and spots, and data source consistency."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.plans import agreement, daytime, ideal_hours, sessions, silver, spots
from swellframe.plans.hourly import QUALITY_SERIES
from swellframe.queries.marts import mart_ideal_conditions, mart_session_recommendations
from swellframe.queries.shared import load_scored_hours
from swellframe.sources.inputs import read_input
from swellframe.sources.scratch import materialize

# Start of the last fetch window in the default period.
LAST_WINDOW_START = datetime(2022, 12, 24, 9, tzinfo=UTC)


def latest_go_surf_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spot's ten latest go-surf hours, or its five best hours if it has none."""
    return sessions.latest_go_surf_sessions(
        mart_session_recommendations(spark, data_dir)
    )


def surf_school_day_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daylight hours suitable for lessons per spot and day, and select the best one."""
    sunlight_df = silver.stg_sunlight(read_input(spark, data_dir, "bronze_sunlight"))
    hours_df = load_scored_hours(spark, data_dir, ("surf", "wind", "weather"))
    return sessions.surf_school_day_plan(hours_df, sunlight_df)


def top_ideal_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each spot's top ten days, ranked by their ideal hours."""
    return ideal_hours.top_ideal_days(mart_ideal_conditions(spark, data_dir, settings))


def weekend_vs_weekday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekend and weekday conditions."""
    return ideal_hours.weekend_vs_weekday(
        mart_ideal_conditions(spark, data_dir, settings)
    )


def score_by_period_of_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize conditions for each of the four periods of the day."""
    return ideal_hours.score_by_period_of_day(
        mart_ideal_conditions(spark, data_dir, settings)
    )


def year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each month's mean score with the mean from twelve observed months earlier."""
    return ideal_hours.year_over_year(mart_ideal_conditions(spark, data_dir, settings))


def ideal_session_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group consecutive ideal hours into surf sessions."""
    return ideal_hours.ideal_session_windows(
        mart_ideal_conditions(spark, data_dir, settings)
    )


def surfable_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dawn, morning and afternoon by rating, with a boost for the early hours."""
    summary_df = daytime.surfable_hours_summary(
        load_scored_hours(spark, data_dir, daytime.SERIES)
    )
    return summary_df.orderBy("ranking_periodo", "periodo_surfavel")


def surfable_hours_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated daytime hour with its period and boosted score."""
    return daytime.surfable_hours_detail(
        load_scored_hours(spark, data_dir, daytime.SERIES)
    )


def upcoming_surfable_hours(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LAST_WINDOW_START,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each spot's next twenty daytime hours within 48 hours of ``now``."""
    time_range = (now, now + daytime.HORIZON + timedelta(hours=1))
    hours_df = load_scored_hours(spark, data_dir, daytime.SERIES, time_range)
    return daytime.upcoming_surfable_hours(
        hours_df, now, thresholds=settings.thresholds
    )


def weekly_outlook(
    spark: SparkSession,
    data_dir: str,
    today: date = LAST_WINDOW_START.date(),
    excellent_only: bool = False,
    weekend_only: bool = False,
) -> DataFrame:
    """Return the coming week's surfable hours, flagging excellent and weekend hours."""
    # Pad the range by a day on each side to cover the local dates in any time zone.
    midnight = datetime.combine(today, time(), UTC)
    week = (
        midnight - timedelta(days=1),
        midnight + timedelta(days=daytime.OUTLOOK_DAYS + 2),
    )
    detail_df = daytime.surfable_hours_detail(
        load_scored_hours(spark, data_dir, daytime.SERIES, week)
    )
    return daytime.weekly_outlook(
        detail_df, today, excellent_only=excellent_only, weekend_only=weekend_only
    )


def spot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spot's scores and good-condition rates, with overall and regional ranks."""
    scores_df = spots.spot_scores(
        load_scored_hours(spark, data_dir), read_input(spark, data_dir, "spots")
    )
    return spots.rank_spots(materialize(scores_df, "spot-scores"))


def where_to_surf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three spots per region and day."""
    hours_df = load_scored_hours(spark, data_dir, QUALITY_SERIES)
    return spots.where_to_surf(hours_df, read_input(spark, data_dir, "spots"))


def source_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly provider ratings with the weather source's wave heights on a common scale."""
    return agreement.source_consistency(
        silver.rating_readings(read_input(spark, data_dir, "bronze_rating")),
        silver.weather_readings(read_input(spark, data_dir, "bronze_weather")),
    )


def source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two sources by month and hour of day."""
    return agreement.source_correlation(source_consistency(spark, data_dir))


def weather_sea_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, temperature, pressure and precipitation with waves and rating per spot."""
    hours_df = load_scored_hours(
        spark, data_dir, ("surf", "rating", "swells", "weather")
    )
    return spots.weather_sea_correlations(hours_df)
