"""Marts whose business rules are driven by the configured thresholds.

Each takes the fact table (or the output of ``hourly.build_scored_hours``). Aggregated marts combine
all spots, unless ``by`` specifies additional grouping columns. Output values are not rounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.config import DEFAULT_THRESHOLDS, Thresholds
from swellframe.functions import labels, times
from swellframe.functions.aggregates import percent_where
from swellframe.functions.cases import band, case_when
from swellframe.functions.rounding import round_for_comparison
from swellframe.operators.ranking import rank_descending
from swellframe.plans import conditions
from swellframe.plans.conditions import EXCELLENT, GOOD, IDEAL, with_surf_classes
from swellframe.plans.hourly import POTENTIAL_MEASURES, POTENTIAL_SERIES, SPOT_HOUR_KEY

# The series and measures these marts require from the hourly conditions.
SERIES = (*POTENTIAL_SERIES, "rating")
MEASURES = (*POTENTIAL_MEASURES, "rating_score", "wind_speed_10m_ms")


def _pct_excellent() -> Column:
    return percent_where(F.col("surf_quality") == EXCELLENT).alias("pct_excellent")


def mart_rain_surf_analysis(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of excellent surf per rain band. A day can count in several bands."""
    rain_band = conditions.rain_band("precipitation_1h_mm", thresholds.rain)
    return (
        with_surf_classes(fact, thresholds)
        .filter("precipitation_1h_mm IS NOT NULL")
        .groupBy(*by, rain_band.alias("rain_band"))
        .agg(
            F.count("*").alias("total_hours"),
            F.count_distinct("spot_id", times.to_local_date("datetime_utc")).alias(
                "spot_days"
            ),
            _pct_excellent(),
            F.avg("wave_height_avg_m").alias("avg_wave_height"),
        )
    )


def mart_surf_quality_trends(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Rank calendar months, aggregated across years, by their percentage of excellent surf."""
    return (
        with_surf_classes(fact, thresholds)
        .withColumn("month", times.to_local_month("datetime_utc"))
        .groupBy(*by, "month", labels.season("month").alias("season"))
        .agg(
            F.count("*").alias("total_hours"),
            _pct_excellent(),
            F.avg("wave_height_avg_m").alias("avg_wave_height"),
            F.avg("wind_speed_10m_ms").alias("avg_wind_ms"),
        )
        .withColumn(
            "quality_rank", rank_descending(round_for_comparison("pct_excellent"), by)
        )
    )


def mart_ideal_conditions(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, zone: str = times.UTC
) -> DataFrame:
    """Return each hour with its ``is_ideal`` flag, score, and date and period of day in ``zone``."""
    periods = {"< 6": "Madrugada", "< 12": "Manhã", "< 18": "Tarde"}
    localized_df = with_surf_classes(fact, thresholds).withColumns(
        {
            "full_date": times.to_local_date("datetime_utc", zone),
            "hour_of_day": times.hour_of_day("datetime_utc", zone),
        }
    )
    return localized_df.select(
        *SPOT_HOUR_KEY,
        "full_date",
        times.is_weekend("full_date").alias("is_weekend"),
        band("hour_of_day", periods, "Noite").alias("period_of_day"),
        F.col("wave_height_avg_m").alias("wave_height"),
        F.col("wind_speed_10m_ms").alias("wind_speed_ms"),
        F.col("session_potential_score").alias("condition_score"),
        (F.col("condition_class") == IDEAL).alias("is_ideal"),
    )


def mart_wind_analysis(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean surf rating per wind band."""
    wind_band = conditions.wind_band("wind_speed_10m_ms", thresholds.wind)
    return (
        fact.filter("wind_speed_10m_ms IS NOT NULL")
        .groupBy(*by, wind_band.alias("wind_band"))
        .agg(
            F.count("*").alias("total_hours"),
            F.count("rating_score").alias("rated_hours"),
            F.avg("rating_score").alias("avg_rating"),
        )
    )


def mart_seasonal_patterns(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each season's percentage of excellent surf, weather averages and text description."""
    sea_band = conditions.sea_band("avg_wave_height", thresholds.sea_height)
    wind_band = conditions.wind_band("avg_wind_ms", thresholds.wind)
    description = F.concat_ws(
        " e ",
        F.coalesce(sea_band, F.lit("Mar Sem Dados")),
        F.coalesce(wind_band, F.lit("Vento Sem Dados")),
    )
    return (
        with_surf_classes(fact, thresholds)
        .withColumn("month", times.to_local_month("datetime_utc"))
        .groupBy(*by, labels.season("month").alias("season"))
        .agg(
            F.count("*").alias("total_hours"),
            _pct_excellent(),
            F.avg("temperature_2m_celsius").alias("avg_temperature"),
            F.avg("wave_height_avg_m").alias("avg_wave_height"),
            F.avg("wind_speed_10m_ms").alias("avg_wind_ms"),
        )
        .withColumn("description", description)
    )


def surf_alerts(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert for each hour of perfect, excellent, big or good surf."""
    alert_rules = {
        f"surf_quality = '{EXCELLENT}' AND condition_class = '{IDEAL}'": "Condições Perfeitas",
        f"surf_quality = '{EXCELLENT}'": "Condições Excelentes",
        f"wave_height_avg_m >= {thresholds.swell_height.big_wave}": "Ondas Grandes",
        f"surf_quality = '{GOOD}'": "Boas Condições",
    }
    return (
        with_surf_classes(fact, thresholds)
        .select(
            *SPOT_HOUR_KEY,
            case_when(alert_rules).alias("alert_type"),
            F.col("session_potential_score").alias("condition_score"),
        )
        .filter("alert_type IS NOT NULL")
    )


def alert_totals(alerts_df: DataFrame) -> DataFrame:
    """Compute the alert count and mean score for each of the four alert types."""
    return alerts_df.groupBy("alert_type").agg(
        F.count("*").alias("type_alerts"),
        F.avg("condition_score").alias("type_avg_score"),
    )


def with_alert_totals(alerts_df: DataFrame) -> DataFrame:
    """Add per-type totals to each alert. The input is read twice.

    The totals (at most four rows) are broadcast and joined back, because a window partitioned by
    alert type would shuffle all alerts to four tasks.
    """
    return alerts_df.join(F.broadcast(alert_totals(alerts_df)), "alert_type").select(
        *alerts_df.columns, "type_alerts", "type_avg_score"
    )


def mart_surf_alerts(
    fact: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all alerts with their per-type totals."""
    return with_alert_totals(surf_alerts(fact, thresholds))
