"""Summary rollups of the analysis marts.

The rollups take unweighted averages of the marts' reported metrics, so each hour of the day,
month or pattern has equal weight regardless of its observation count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.aggregates import percent_where
from swellframe.functions.cases import case_when
from swellframe.functions.rounding import half_even
from swellframe.operators.frames import union_with_label, union_all
from swellframe.plans import marts
from swellframe.plans.hourly import FLAGS
from swellframe.plans.sessions import GO_SURF, NO_ALERT
from swellframe.plans.star import WEATHER_LABELS

_WET_IS_CALMER = "round(wet_wind, 6) < round(dry_wind, 6)"


def _mean(column: str, alias: str | None = None) -> Column:
    return half_even(F.avg(column), 1).alias(alias or column)


def _total(column: str) -> Column:
    return F.sum(column).alias(column)


def summary_by_time_period(best_times: DataFrame) -> DataFrame:
    """Aggregate the best surf times mart by period of the day."""
    return best_times.groupBy("time_period").agg(
        _mean("avg_surf_quality"),
        _mean("pct_good_surf"),
        _mean("avg_wave_height"),
        _total("total_observations"),
    )


def summary_by_swell_direction(swell_patterns: DataFrame) -> DataFrame:
    """Aggregate the swell patterns mart by the direction the swell comes from."""
    return swell_patterns.groupBy("direction_category").agg(
        _mean("avg_surf_quality"),
        _mean("success_rate_pct"),
        _total("total_occurrences"),
        _total("epic_sessions"),
    )


def summary_by_season(seasonal_insights: DataFrame) -> DataFrame:
    """Aggregate the monthly mart by season."""
    return seasonal_insights.groupBy("season").agg(
        _mean("avg_surf_quality"),
        _mean("pct_good_surf"),
        _mean("avg_wave_height"),
        half_even(F.max("biggest_waves"), 1).alias("biggest_waves"),
        _total("total_sessions"),
    )


def summary_by_surfer_level(recommendations: DataFrame) -> DataFrame:
    """Aggregate session recommendations by target surfer level."""
    return recommendations.groupBy("target_surfer").agg(
        F.count("*").alias("total_sessions"),
        F.count_if(F.col("final_recommendation") == GO_SURF).alias("go_surf_sessions"),
        F.count_if(F.col("special_alert") != NO_ALERT).alias("alert_sessions"),
        *(
            _mean(column, f"avg_{column}")
            for column in (
                "surf_quality",
                "beginner_score",
                "advanced_score",
                "wave_height",
            )
        ),
    )


def summary_by_weather_factor(weather_insights: DataFrame) -> DataFrame:
    """Aggregate the weather mart separately by wind effect and by thermal comfort."""
    metric_columns = ["avg_surf_quality", "success_rate_pct", "total_sessions"]
    return (
        weather_insights.unpivot(
            metric_columns, ["wind_effect", "temp_comfort"], "factor", "label"
        )
        .groupBy("factor", "label")
        .agg(
            _mean("avg_surf_quality"),
            _mean("success_rate_pct"),
            _total("total_sessions"),
        )
    )


def compare_rain_to_dry(rain_analysis: DataFrame) -> DataFrame:
    """Check whether wind is calmer in rain. Return no rows if wet or dry bands are missing."""
    is_dry = f"rain_category = '{marts.DRY}'"
    comparison = rain_analysis.selectExpr(
        f"max(avg_surf_quality) FILTER (WHERE {is_dry}) AS dry_quality",
        f"max(avg_surf_quality) FILTER (WHERE NOT {is_dry}) AS wet_quality",
        f"max(avg_wind_speed) FILTER (WHERE {is_dry}) AS dry_wind",
        f"avg(avg_wind_speed) FILTER (WHERE NOT {is_dry}) AS wet_wind",
    )
    return _with_verdict(
        comparison, case_when({_WET_IS_CALMER: "confirmed"}, "partial")
    )


def compare_calm_rain_to_calm_dry(weather_insights: DataFrame) -> DataFrame:
    """Check whether the best calm, rainy surf quality is at least 95% of the calm, dry best."""

    def top_ranked_expr(column: str, combo: str) -> str:
        sort_key = "struct(quality_rank, avg_wind_speed)"
        return (
            f"min_by({column}, {sort_key}) FILTER (WHERE rain_wind_combo = '{combo}')"
        )

    comparison = weather_insights.selectExpr(
        f"{top_ranked_expr('avg_surf_quality', marts.CALM_DRY)} AS dry_quality",
        f"{top_ranked_expr('avg_surf_quality', marts.CALM_RAIN)} AS wet_quality",
        f"{top_ranked_expr('avg_wind_speed', marts.CALM_DRY)} AS dry_wind",
        f"{top_ranked_expr('avg_wind_speed', marts.CALM_RAIN)} AS wet_wind",
    )
    verdict_rules = {
        "wet_quality >= round(0.95 * dry_quality, 6)": "confirmed",
        _WET_IS_CALMER: "partial",
    }
    return _with_verdict(comparison, case_when(verdict_rules, "not_confirmed"))


def _with_verdict(comparison: DataFrame, verdict: Column) -> DataFrame:
    return comparison.dropna(subset=["dry_quality", "wet_quality"]).withColumn(
        "verdict", verdict
    )


def check_rain_theory(
    rain_analysis: DataFrame, weather_insights: DataFrame
) -> DataFrame:
    """Run both checks of the hypothesis that rain brings calm wind and good waves."""
    results = {
        "rain_vs_dry": compare_rain_to_dry(rain_analysis),
        "calm_rain_vs_calm_dry": compare_calm_rain_to_calm_dry(weather_insights),
    }
    return union_with_label(results, "test_name")


def mart_highlights(
    dim_weather: DataFrame,
    swell_patterns: DataFrame,
    seasonal_insights: DataFrame,
    fallback_months: int = 3,
) -> DataFrame:
    """List ideal weather classes, recommended swell patterns and premium months.

    Falls back to the top-ranked months if no month is rated premium.
    """
    weather = dim_weather.filter("is_ideal_surf_weather").select(
        F.concat_ws("|", *WEATHER_LABELS).alias("entry"),
        F.col("avg_weather_score").alias("score"),
    )
    swells = swell_patterns.filter(
        F.col("recommendation") == marts.SWELL_TO_HUNT
    ).select(
        F.concat_ws("|", *marts.SWELL_PATTERN_LABELS).alias("entry"),
        F.col("avg_surf_quality").alias("score"),
    )
    is_premium = F.col("month_rating") == marts.PREMIUM_MONTH
    any_premium = F.max(is_premium).over(Window.partitionBy())
    is_top_ranked = (
        F.row_number().over(Window.orderBy("quality_rank", "month")) <= fallback_months
    )
    list_name = F.when(is_premium, "premium_month").when(
        is_top_ranked & ~any_premium, "best_month"
    )
    months = seasonal_insights.select(
        list_name.alias("list_name"),
        F.col("month_name").alias("entry"),
        F.col("avg_surf_quality").alias("score"),
    ).filter("list_name IS NOT NULL")
    class_highlights = union_with_label(
        {"ideal_weather": weather, "swell_to_hunt": swells}, "list_name"
    )
    return union_all([class_highlights, months])


def good_condition_shares(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of hours with each of the four flags set."""
    return (
        fact.unpivot([], list(FLAGS), "flag", "is_set")
        .groupBy("flag")
        .agg(
            F.count("*").alias("total_hours"),
            F.count_if("is_set").alias("flagged_hours"),
            percent_where("is_set").alias("share_pct"),
        )
    )
