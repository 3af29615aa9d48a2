"""Changes between loads: forecast revisions and distribution drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.rounding import round_for_comparison
from swellframe.functions.times import DAY
from swellframe.operators.frames import union_with_label
from swellframe.operators.ranking import first_per_key
from swellframe.plans.hourly import SPOT_HOUR_KEY
from swellframe.plans.profiles import (
    ColumnSelection,
    describe_measures,
    unpivot_selection,
)
from swellframe.sources.inputs import reading_time

# The measure used to compare forecasts in each series.
FORECAST_MEASURES = {
    "rating": "rating_value",
    "surf": "surf_max",
    "swells": "height_m",
    "wind": "speed",
    "weather": "significant_wave_height_m",
}

# Silver columns monitored for drift, which would reveal a unit change or a broken feed.
DRIFT_MEASURES = {
    "rating": ["rating_score"],
    "surf": ["wave_height_raw_min_m", "wave_height_raw_max_m"],
    "swells": ["swell_1_height_m", "swell_2_height_m"],
    "tides": ["tide_change_rate_mh"],
    "wind": ["wind_speed_kph"],
    "sunlight": ["daylight_duration_hours"],
    "weather": ["temperature_2m_celsius"],
}


def forecast_revisions(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compare forecasts with the latest record for their timestamp, by series, spot and lead days.

    Each record uses its measure's maximum. Records loaded after their timestamp are not forecasts.
    """

    def aggregate_records(series: str) -> DataFrame:
        event_time = reading_time(series).alias("datetime_utc")
        non_null_df = bronze_dfs[series].filter(
            F.col(FORECAST_MEASURES[series]).isNotNull()
        )
        grouped = non_null_df.groupBy("record_id", "spot_id", event_time, "loaded_at")
        return grouped.agg(F.max(FORECAST_MEASURES[series]).alias("value"))

    records_df = union_with_label(
        {f"bronze_{series}": aggregate_records(series) for series in bronze_dfs},
        "table_name",
    )
    join_keys = ["table_name", *SPOT_HOUR_KEY]
    latest_df = first_per_key(
        records_df, join_keys, [F.desc("loaded_at"), F.desc("record_id")]
    )
    latest_df = latest_df.select(
        *join_keys, F.struct("record_id", "loaded_at", "value").alias("final")
    )
    lead_days = (
        f"(unix_micros(datetime_utc) - unix_micros(loaded_at)) DIV {DAY * 1_000_000}"
    )
    return (
        records_df.filter("loaded_at <= datetime_utc")
        .join(latest_df, join_keys)
        .filter("record_id <> final.record_id OR loaded_at <> final.loaded_at")
        .withColumn("revision", F.expr("final.value - value"))
        .groupBy("table_name", "spot_id", F.expr(lead_days).alias("lead_days"))
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("round(avg(revision), 12) AS mean_revision"),
            F.expr("round(avg(abs(revision)), 12) AS mean_abs_revision"),
            F.expr("round(sqrt(avg(revision * revision)), 12) AS rms_revision"),
        )
    )


def data_drift(stored: ColumnSelection, landed: ColumnSelection) -> DataFrame:
    """Compute per-measure statistics for stored and landed data, and the KS distance between them.

    The selections are read several times, so pass materialized data.
    """
    sides = {"stored": stored, "landed": landed}
    stats_df = union_with_label(
        {side: describe_measures(selection) for side, selection in sides.items()},
        "side",
    )
    rounded_cols = {
        name: F.round(name, 12) for name, dtype in stats_df.dtypes if dtype == "double"
    }
    # One row per measure, so safe to broadcast.
    distances_df = F.broadcast(compute_ks_distances(stored, landed))
    return stats_df.withColumns(rounded_cols).join(distances_df, "measure", "left")


def compute_ks_distances(
    sample_a: ColumnSelection, sample_b: ColumnSelection
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per measure, on rounded values.

    Cumulative counts are computed within narrow value buckets and offset by lower buckets' totals.
    """
    sides = {"a": sample_a, "b": sample_b}
    unpivoted_dfs = {
        side: unpivot_selection(sample, "double", "measure", "value")
        for side, sample in sides.items()
    }
    counts_df = (
        union_with_label(unpivoted_dfs, "side")
        .filter("value IS NOT NULL")
        .groupBy("measure", round_for_comparison("value").alias("value"))
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .withColumn("range", F.floor(F.asinh("value") * 1_000))
    )
    measure_window = Window.partitionBy("measure")
    buckets_df = counts_df.groupBy("measure", "range").agg(
        *(F.sum(side).alias(side) for side in sides)
    )
    buckets_df = buckets_df.select(
        "measure",
        "range",
        *(
            (F.sum(s).over(measure_window.orderBy("range")) - F.col(s)).alias(
                f"{s}_below"
            )
            for s in sides
        ),
        *(F.sum(side).over(measure_window).alias(f"{side}_total") for side in sides),
    )
    bucket_window = Window.partitionBy("measure", "range").orderBy("value")
    cdf_a, cdf_b = (
        F.try_divide(F.col(f"{s}_below") + F.sum(s).over(bucket_window), f"{s}_total")
        for s in sides
    )
    cdf_diffs_df = counts_df.join(buckets_df, ["measure", "range"]).withColumn(
        "gap", F.abs(cdf_a - cdf_b)
    )
    return cdf_diffs_df.groupBy("measure").agg(F.max("gap").alias("distribution_gap"))
