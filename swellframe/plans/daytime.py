"""Reports on surfable daytime hours, from dawn to late afternoon.

Early hours are weighted higher because they tend to have lighter wind and smaller crowds. The
hour of day is evaluated in the ``zone`` time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.config import DEFAULT_THRESHOLDS, LOCAL_ZONE, Thresholds
from swellframe.functions.aggregates import percent_where
from swellframe.functions.cases import band
from swellframe.functions.rounding import round_for_display, round_for_comparison
from swellframe.functions.times import UTC, to_local_date, hour_of_day, is_weekend
from swellframe.operators.ranking import rank_descending, top_n_per_key
from swellframe.plans.conditions import with_surf_classes
from swellframe.plans.hourly import SPOT_HOUR_KEY

# Input series required by these reports.
SERIES = ("surf", "rating", "weather")

FIRST_HOUR = 6
EXCELLENT_RATING = 4
GOOD_RATING = 3
HORIZON = timedelta(hours=48)
OUTLOOK_DAYS = 7


def _select_daytime_hours(hourly_df: DataFrame, last_hour: int, zone: str) -> DataFrame:
    period_bands = {"<= 9": "Dawn Patrol", "<= 12": "Manhã"}
    weight_bands = {"<= 9": 1.1, "<= 12": 1.05}
    return (
        hourly_df.withColumn("hour_of_day", hour_of_day("datetime_utc", zone))
        .filter(f"hour_of_day BETWEEN {FIRST_HOUR} AND {last_hour}")
        .withColumns(
            {
                "periodo_surfavel": band("hour_of_day", period_bands, "Tarde"),
                "surf_score_ajustado": F.col("rating_score")
                * band("hour_of_day", weight_bands, 1.0),
            }
        )
    )


def surfable_hours_summary(
    hourly_df: DataFrame, last_hour: int = 18, zone: str = UTC
) -> DataFrame:
    """Aggregate by period (dawn, morning, afternoon) and rank by mean weighted rating."""
    is_excellent = F.col("rating_score") >= EXCELLENT_RATING
    is_good = F.col("rating_score") >= GOOD_RATING
    decimal_places = {
        "rating_br_medio": 2,
        "score_ajustado_medio": 2,
        "pct_excelente": 1,
        "pct_bom_plus": 1,
        "altura_media_ondas": 2,
        "vento_medio": 1,
        "temp_media": 1,
    }
    return (
        _select_daytime_hours(hourly_df, last_hour, zone)
        .groupBy("periodo_surfavel")
        .agg(
            F.count("*").alias("total_horas"),
            F.avg("rating_score").alias("rating_br_medio"),
            F.avg("surf_score_ajustado").alias("score_ajustado_medio"),
            F.count_if(is_excellent).alias("horas_excelente"),
            F.count_if(is_good).alias("horas_bom_plus"),
            percent_where(is_excellent).alias("pct_excelente"),
            percent_where(is_good).alias("pct_bom_plus"),
            F.avg("wave_height_avg_m").alias("altura_media_ondas"),
            F.avg("wind_speed_10m_ms").alias("vento_medio"),
            F.avg("temperature_2m_celsius").alias("temp_media"),
        )
        .withColumn(
            "ranking_periodo",
            rank_descending(round_for_comparison("score_ajustado_medio")),
        )
        .withColumns(round_for_display(decimal_places))
    )


def surfable_hours_detail(
    hourly_df: DataFrame,
    last_hour: int = 17,
    zone: str = UTC,
    local_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return daytime hours rated above zero, with their local date, period and weighted score."""
    return (
        _select_daytime_hours(hourly_df, last_hour, zone)
        .filter("rating_score > 0")
        .select(
            *SPOT_HOUR_KEY,
            to_local_date("datetime_utc", local_zone).alias("date_br"),
            "periodo_surfavel",
            "rating_score",
            "rating_description_pt",
            "wave_height_avg_m",
            "wind_speed_10m_ms",
            "temperature_2m_celsius",
            "surf_score_ajustado",
        )
    )


def upcoming_surfable_hours(
    hourly_df: DataFrame,
    now: datetime,
    horizon: timedelta = HORIZON,
    limit_per_spot: int = 20,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    zone: str = UTC,
) -> DataFrame:
    """Return each spot's next daytime hours from ``now`` to ``now + horizon``, inclusive.

    ``now`` must be timezone-aware.
    """
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    upcoming_df = hourly_df.filter(F.col("datetime_utc").between(now, now + horizon))
    classified_df = with_surf_classes(
        _select_daytime_hours(upcoming_df, 17, zone), thresholds
    ).selectExpr(
        *SPOT_HOUR_KEY,
        "periodo_surfavel AS periodo",
        "rating_description_pt",
        "wave_height_avg_m",
        "wind_speed_10m_ms",
        "surf_quality",
    )
    return (
        top_n_per_key(
            classified_df, ["spot_id"], ["datetime_utc"], limit_per_spot, "position"
        )
        .drop("position")
        .withColumns(
            round_for_display({"wave_height_avg_m": 1, "wind_speed_10m_ms": 1})
        )
    )


def weekly_outlook(
    detail_df: DataFrame,
    today: date,
    days: int = OUTLOOK_DAYS,
    excellent_only: bool = False,
    weekend_only: bool = False,
) -> DataFrame:
    """Filter ``surfable_hours_detail`` to local dates from ``today`` through ``days`` days later."""
    outlook_df = detail_df.filter(
        F.col("date_br").between(today, today + timedelta(days=days))
    ).select(
        *SPOT_HOUR_KEY,
        "date_br",
        "periodo_surfavel",
        "rating_score",
        "wave_height_avg_m",
        "surf_score_ajustado",
        (F.col("rating_score") >= EXCELLENT_RATING).alias("is_excellent"),
        is_weekend("date_br").alias("is_weekend"),
    )
    if excellent_only:
        outlook_df = outlook_df.filter("is_excellent")
    if weekend_only:
        outlook_df = outlook_df.filter("is_weekend")
    return outlook_df
