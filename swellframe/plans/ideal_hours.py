"""Reports on the ideal-conditions mart: top days, weekly and daily patterns, trends, sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.aggregates import percent_where
from swellframe.functions.rounding import round_for_comparison
from swellframe.functions.times import HOUR, month_name, add_seconds
from swellframe.operators.ranking import top_n_per_key
from swellframe.operators.series import merge_spans


def top_ideal_days(conditions_df: DataFrame, limit_per_spot: int = 10) -> DataFrame:
    """Return each spot's top days, ranked by the mean score of their ideal hours."""
    daily_df = (
        conditions_df.filter("is_ideal")
        .groupBy("spot_id", "full_date")
        .agg(
            F.count("*").alias("hours_count"),
            F.avg("condition_score").alias("avg_score"),
            F.avg("wave_height").alias("avg_waves"),
            F.avg("wind_speed_ms").alias("avg_wind"),
        )
    )
    order_by = [F.desc(round_for_comparison("avg_score")), "full_date"]
    return top_n_per_key(
        daily_df, ["spot_id"], order_by, limit_per_spot, "day_rank"
    ).select("spot_id", "day_rank", *daily_df.columns[1:])


def weekend_vs_weekday(conditions_df: DataFrame) -> DataFrame:
    """Compute the mean score and percentage of ideal hours for weekends and weekdays."""
    return _aggregate_scores(conditions_df, "is_weekend").drop("max_score")


def score_by_period_of_day(conditions_df: DataFrame) -> DataFrame:
    """Compute the mean score, max score and percentage of ideal hours per quarter of the day."""
    return _aggregate_scores(conditions_df, "period_of_day")


def _aggregate_scores(conditions_df: DataFrame, group_key: str) -> DataFrame:
    return conditions_df.groupBy(group_key).agg(
        F.count("*").alias("total_hours"),
        F.avg("condition_score").alias("avg_score"),
        F.max("condition_score").alias("max_score"),
        percent_where("is_ideal").alias("ideal_percentage"),
    )


def year_over_year(conditions_df: DataFrame) -> DataFrame:
    """Compare each month's mean score with the score twelve observed months earlier.

    The lag is row-based, so a missing month shifts the comparison and makes ``is_year_apart``
    false. The unpartitioned window processes only one row per month.
    """
    monthly_df = conditions_df.groupBy(
        F.trunc("full_date", "month").alias("first_day")
    ).agg(F.avg("condition_score").alias("avg_score"))
    prev_year = F.lag(F.struct("first_day", "avg_score"), 12).over(
        Window.orderBy("first_day")
    )
    return monthly_df.withColumns(
        {"earlier": prev_year, "month_name": month_name(F.month("first_day"))}
    ).selectExpr(
        "bigint(year(first_day)) AS year",
        "bigint(month(first_day)) AS month",
        "month_name",
        "avg_score",
        "earlier.avg_score AS prev_year_score",
        "avg_score - earlier.avg_score AS year_over_year_change",
        "add_months(earlier.first_day, 12) <=> first_day AS is_year_apart",
    )


def ideal_session_windows(conditions_df: DataFrame) -> DataFrame:
    """Sessionize consecutive ideal hours per spot, with mean score, max wave height and peak hour."""
    intervals_df = conditions_df.filter("is_ideal").select(
        "spot_id",
        F.col("datetime_utc").alias("start_utc"),
        add_seconds("datetime_utc", HOUR).alias("end_utc"),
        F.lit(1).alias("hours_count"),
        F.col("condition_score").alias("score_sum"),
        F.col("wave_height").alias("max_wave_height"),
        F.expr("struct(-condition_score AS shortfall, datetime_utc) AS peak"),
    )
    aggregations = {
        "hours_count": F.sum,
        "score_sum": F.sum,
        "max_wave_height": F.max,
        "peak": F.min,
    }
    return merge_spans(
        intervals_df, ["spot_id"], max_gap_seconds=0, combine=aggregations
    ).selectExpr(
        "spot_id",
        "start_utc",
        "end_utc",
        "hours_count",
        "score_sum / hours_count AS avg_score",
        "max_wave_height",
        "peak.datetime_utc AS peak_utc",
    )
