"""Agreement between the surf provider's rating and the weather provider's wave height."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.functions.aggregates import correlation
from swellframe.functions.cases import band, band_if_not_null
from swellframe.functions.times import hour_of_day, month_name, to_local_month
from swellframe.plans.hourly import SPOT_HOUR_KEY, join_hourly, first_reading_per_hour

# Rating labels for each score on the 1-4 scale that both sources are mapped to.
RATING_SCALE = {
    1: ("very poor", "poor"),
    2: ("poor to fair", "fair"),
    3: ("fair to good", "good"),
    4: ("good to excellent", "excellent", "very good", "good to epic", "epic"),
}


def harmonize_ratings(rating_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Map both sources' hourly readings to a common scale; missing or unmapped values are null."""
    joined_df = join_hourly(
        first_reading_per_hour(rating_df, ["rating_category"]),
        first_reading_per_hour(weather_df, ["significant_wave_height_m"]),
        how="inner",
    )
    label_bands = {f"IN {labels}": score for score, labels in RATING_SCALE.items()}
    provider_rating = band("lower(replace(rating_category, '_', ' '))", label_bands)
    height_rating = band_if_not_null(
        "significant_wave_height_m", {"< 0.5": 1, "< 1": 2, "< 1.8": 3}, 4
    )
    return joined_df.select(
        *SPOT_HOUR_KEY,
        F.col("rating_category").alias("rating_key"),
        "significant_wave_height_m",
        provider_rating.alias("rating_numeric"),
        height_rating.alias("height_derived_rating"),
    ).withColumn(
        "rating_deviation", F.expr("abs(rating_numeric - height_derived_rating)")
    )


def source_consistency(rating_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Label each hour rated by both sources with a consistency level based on their deviation."""
    levels = {"<= 1": "Consistente", "= 2": "Moderada Discrepância"}
    return (
        harmonize_ratings(rating_df, weather_df)
        .filter("rating_numeric IS NOT NULL AND height_derived_rating IS NOT NULL")
        .withColumn(
            "consistency_level", band("rating_deviation", levels, "Alta Discrepância")
        )
    )


def source_correlation(consistency_df: DataFrame) -> DataFrame:
    """Compute the mean of each rating and their correlation by UTC month and hour of day."""
    rating_corr = correlation("rating_numeric", "height_derived_rating")
    stats_df = consistency_df.groupBy(
        to_local_month("datetime_utc").alias("month"),
        hour_of_day("datetime_utc").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("pair_count"),
        F.avg("rating_numeric").alias("avg_provider_rating"),
        F.avg("height_derived_rating").alias("avg_height_rating"),
        F.round(rating_corr, 12).alias("correlation"),
    )
    return stats_df.select(
        month_name("month").alias("month_name"), *stats_df.columns[1:]
    )
