"""Spot summaries and rankings, overall and per region and day."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.aggregates import correlation, percent_where
from swellframe.functions.rounding import round_for_comparison
from swellframe.functions.times import UTC, to_local_date, hour_of_day
from swellframe.operators.ranking import number_in_blocks, top_n_per_key
from swellframe.plans.hourly import FLAGS

# Hourly measures used in the weather-sea correlations.
_WEATHER_MEASURES = (
    "wind_speed_10m_ms",
    "temperature_2m_celsius",
    "pressure_msl_hpa",
    "precipitation_1h_mm",
)
_SEA_MEASURES = (
    "rating_score",
    "wave_height_avg_m",
    "primary_swell_height_m",
    "significant_wave_height_m",
    "mean_wave_period_s",
)


def spot_scores(fact: DataFrame, spots: DataFrame) -> DataFrame:
    """Return each spot's mean scores, percentage of hours per condition flag and catalog attributes."""
    spot_stats = fact.groupBy("spot_id").agg(
        F.count("*").alias("total_hours"),
        F.avg("surf_quality_index").alias("avg_surf_quality"),
        F.avg("session_potential_score").alias("avg_session_potential"),
        *(percent_where(flag).alias(flag.replace("is_", "pct_", 1)) for flag in FLAGS),
    )
    return spots.join(spot_stats, "spot_id", "right")


def rank_spots(scores: DataFrame) -> DataFrame:
    """Rank spots by surf quality, overall and per region. Spots with a null region form one group.

    ``scores`` is read several times, so pass a materialized result of ``spot_scores``.
    """
    quality = round_for_comparison("avg_surf_quality")
    rank_kwargs = {
        "block": F.floor(quality * -100),
        "order": [F.desc(quality)],
        "numbering": F.rank,
    }
    ranked = number_in_blocks(scores, "overall_rank", **rank_kwargs)
    # Wrapping the region in a struct makes equality null-safe, so null regions stay in one group.
    with_region = ranked.withColumn("region", F.struct("region_name"))
    return number_in_blocks(
        with_region, "region_rank", keys=["region"], **rank_kwargs
    ).drop("region")


def where_to_surf(
    fact: DataFrame, spots: DataFrame, top_n: int = 3, zone: str = UTC
) -> DataFrame:
    """Return the ``top_n`` spots per region and day by mean surf quality from 06:00 to 17:59.

    Each region and day has one row per spot, so window partitions are bounded by the catalog size.
    """
    daily_scores = (
        fact.filter(hour_of_day("datetime_utc", zone).between(6, 17))
        .groupBy("spot_id", to_local_date("datetime_utc", zone).alias("full_date"))
        .agg(
            F.count("*").alias("hours_count"),
            F.avg("surf_quality_index").alias("avg_surf_quality"),
        )
    )
    partition_keys = ["region_name", "full_date"]
    candidates = daily_scores.join(
        spots.filter("region_name IS NOT NULL"), "spot_id"
    ).withColumn(
        "spots_compared", F.count("*").over(Window.partitionBy(*partition_keys))
    )
    sort_keys = [F.desc(round_for_comparison("avg_surf_quality")), "spot_id"]
    return top_n_per_key(
        candidates, partition_keys, sort_keys, top_n, "spot_rank"
    ).select(
        *partition_keys,
        "spot_rank",
        "spot_id",
        "spot_name",
        "hours_count",
        "avg_surf_quality",
        "spots_compared",
    )


def daily_summary(fact: DataFrame, sunlight: DataFrame, zone: str) -> DataFrame:
    """Aggregate waves, weather and surf quality per spot and local day, with the earliest best hour."""
    daily_stats = fact.groupBy(
        "spot_id", to_local_date("datetime_utc", zone).alias("date_local")
    ).agg(
        F.count("*").alias("hours_count"),
        F.count_if("is_good_surf").alias("good_surf_hours"),
        F.avg("wave_height_avg_m").alias("avg_wave_height"),
        F.max("wave_height_max_m").alias("max_wave_height"),
        F.avg("wind_speed_kph").alias("avg_wind_speed"),
        F.max("wind_gust_kph").alias("max_wind_gust"),
        F.min("temperature_2m_celsius").alias("min_temperature"),
        F.max("temperature_2m_celsius").alias("max_temperature"),
        round_for_comparison(F.sum("precipitation_1h_mm")).alias("total_rain_mm"),
        F.avg("surf_quality_index").alias("avg_surf_quality"),
        F.avg("session_potential_score").alias("avg_session_potential"),
        F.expr(
            "min(struct(-surf_quality_index, datetime_utc)).datetime_utc AS best_hour_utc"
        ),
    )
    daylight = sunlight.select("spot_id", "date_local", "daylight_duration_hours")
    return daily_stats.join(daylight, ["spot_id", "date_local"], "left")


def weather_sea_correlations(hours: DataFrame) -> DataFrame:
    """Correlate each weather measure with each sea measure per spot, using hours that have both."""
    pairs_sql = ", ".join(
        f"struct('{weather_measure}' AS weather_measure, '{sea_measure}' AS sea_measure,"
        f" double({weather_measure}) AS x, double({sea_measure}) AS y)"
        for weather_measure, sea_measure in product(_WEATHER_MEASURES, _SEA_MEASURES)
    )
    return (
        hours.selectExpr("spot_id", f"inline(array({pairs_sql}))")
        .groupBy("spot_id", "weather_measure", "sea_measure")
        .agg(
            F.expr("count(x, y) AS pair_count"),
            F.round(correlation("x", "y"), 12).alias("correlation"),
        )
    )
