"""Descriptive statistics of the bronze and silver tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.config import LOCAL_ZONE
from swellframe.functions import labels
from swellframe.functions.aggregates import correlation
from swellframe.functions.times import to_local_date
from swellframe.operators.frames import union_with_label, union_all
from swellframe.operators.quantiles import quantiles_from_counts, value_counts
from swellframe.operators.ranking import top_n_per_key

ColumnSelection = Sequence[tuple[DataFrame, Sequence[str]]]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_selection(
    selection: ColumnSelection, dtype: str, variable_column: str, value_column: str
) -> DataFrame:
    """Cast each table's selected columns to ``dtype``, unpivot them and union the results."""
    return union_all(
        df.select([F.col(column).cast(dtype) for column in columns]).unpivot(
            [], None, variable_column, value_column
        )
        for df, columns in selection
    )


def category_counts(selection: ColumnSelection) -> DataFrame:
    """Compute the frequency and percentage of each non-null value per selected string column."""
    counts_df = (
        unpivot_selection(selection, "string", "column_name", "label")
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("frequency"))
    )
    # One row per selected column, so safe to broadcast regardless of label cardinality.
    totals_df = counts_df.groupBy("column_name").agg(F.sum("frequency").alias("total"))
    return counts_df.join(F.broadcast(totals_df), "column_name").selectExpr(
        "column_name", "label", "frequency", "100D * frequency / total AS share_pct"
    )


def class_counts(
    selection: ColumnSelection, expected_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``category_counts`` with zero counts for any ``expected_labels`` not in the data."""
    counts_df = category_counts(selection)
    expected_pairs = [
        [column, label]
        for column, column_labels in expected_labels.items()
        for label in column_labels
    ]
    expected_df = (
        counts_df.sparkSession.range(1)
        .select(F.explode(F.lit(expected_pairs)).alias("entry"))
        .selectExpr("entry[0] AS column_name", "entry[1] AS label")
    )
    return counts_df.join(expected_df, expected_df.columns, "full").fillna(
        0, ["frequency", "share_pct"]
    )


def combination_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each combination of values in ``columns``, excluding those that contain a null."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("frequency"))
    )


def rating_cross_counts(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count the provider's rating key/value pairs in the bronze and silver layers."""
    rating_columns = ["rating_key", "rating_value"]
    renamed_df = silver_df.selectExpr(
        "rating_category AS rating_key", "double(rating_score) AS rating_value", "*"
    )
    counts_by_layer = {
        "silver": combination_counts(
            renamed_df, [*rating_columns, "rating_description_pt"]
        ),
        "bronze": combination_counts(bronze_df, rating_columns),
    }
    return union_with_label(counts_by_layer, "layer")


def describe_measures(selection: ColumnSelection) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    All statistics are derived from a single value-count aggregation. The broadcast DataFrames
    have one row per selected column.
    """
    counts_df = value_counts(
        unpivot_selection(selection, "double", "measure", "value"), ["measure"], "value"
    )
    summary_df = counts_df.groupBy("measure").agg(
        F.expr("sum(count) AS value_count"),
        F.expr("sum(count * value) / sum(count) AS mean_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    variance_sql = "try_divide(sum(count * pow(value - mean_value, 2)), sum(count) - 1)"
    moments_df = (
        counts_df.join(F.broadcast(summary_df), "measure")
        .groupBy(*summary_df.columns)
        .agg(F.expr(f"sqrt({variance_sql}) AS std_value"))
    )
    quartiles_df = quantiles_from_counts(counts_df, ["measure"], QUARTILES)

    # Left-join onto the measure names so that measures with no values still appear in the report.
    measure_names = [column for _, columns in selection for column in columns]
    stat_columns = (
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return (
        counts_df.sparkSession.range(1)
        .select(F.explode(F.lit(measure_names)).alias("measure"))
        .join(F.broadcast(moments_df), "measure", "left")
        .join(F.broadcast(quartiles_df), "measure", "left")
        .fillna(0, ["value_count"])
        .select("measure", *stat_columns)
    )


def approx_quantiles_per_spot(
    df: DataFrame, measures: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles and p99 per spot and measure, with a rank error of 1 / ``accuracy``.

    Scans once and shuffles only small sketches, for quickly profiling tables too large to sort.
    """
    quantiles = {**QUARTILES, "p99": 0.99}
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in quantiles.values()
    )
    summary_exprs = [
        f"""struct('{measure}' AS measure, count({measure}) AS value_count,
                   min({measure}) AS min_value, max({measure}) AS max_value,
                   percentile_approx({measure}, array({probabilities_sql}), {accuracy}) AS estimates)"""
        for measure in measures
    ]
    return (
        df.groupBy("spot_id")
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .select("spot_id", F.inline("summaries"))
        .filter("value_count > 0")
        .selectExpr(
            "spot_id",
            "measure",
            "value_count",
            "min_value",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
            "max_value",
        )
    )


def components_per_timestamp(bronze_swells_df: DataFrame) -> DataFrame:
    """Build a histogram of swell row counts per spot and timestamp, with the min, max and mean.

    n rows yield fewer than sqrt(2n) distinct group sizes, so an unpartitioned window is safe.
    """
    return (
        bronze_swells_df.groupBy("spot_id", "epoch_s")
        .agg(F.count("*").alias("component_rows"))
        .groupBy("component_rows")
        .agg(F.count("*").alias("timestamp_count"))
        .selectExpr(
            "*",
            "min(component_rows) OVER () AS min_rows",
            "max(component_rows) OVER () AS max_rows",
            """sum(component_rows * timestamp_count) OVER () / sum(timestamp_count) OVER ()
               AS mean_rows""",
        )
    )


def raw_height_bias(surf_df: DataFrame) -> DataFrame:
    """Compute the mean wave height bias (reported minus raw) per spot."""
    agg_exprs = []
    for bound in ("min", "max"):
        bias_sql = f"wave_height_{bound}_m - wave_height_raw_{bound}_m"
        agg_exprs += [
            F.expr(f"count({bias_sql}) AS {bound}_pairs"),
            F.expr(f"round(avg({bias_sql}), 12) AS {bound}_bias_m"),
        ]
    return surf_df.groupBy("spot_id").agg(*agg_exprs)


def daily_tide_range(tides_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the min, max, mean and range of tide height per spot and local date.

    Also adds each spot's mean and max daily range. The window runs after aggregation, so each
    partition has one row per day regardless of the number of readings.
    """
    return (
        tides_df.filter("tide_height_m IS NOT NULL")
        .groupBy("spot_id", to_local_date("datetime_utc", zone).alias("date_local"))
        .agg(
            F.count("*").alias("readings"),
            F.min("tide_height_m").alias("min_height_m"),
            F.max("tide_height_m").alias("max_height_m"),
            F.avg("tide_height_m").alias("mean_height_m"),
            F.expr("max(tide_height_m) - min(tide_height_m) AS range_m"),
        )
        .selectExpr(
            "*",
            "avg(range_m) OVER (PARTITION BY spot_id) AS spot_mean_range_m",
            "max(range_m) OVER (PARTITION BY spot_id) AS spot_max_range_m",
        )
    )


def swell_statistics(swells_df: DataFrame) -> DataFrame:
    """Summarize primary swell height and period, and the top three swells' mean heights, per spot."""
    has_height_and_period = (
        "swell_1_height_m IS NOT NULL AND swell_1_period_s IS NOT NULL"
    )
    measures_df = swells_df.selectExpr(
        "*",
        f"IF({has_height_and_period}, swell_1_height_m, NULL) AS height",
        f"IF({has_height_and_period}, swell_1_period_s, NULL) AS period",
    )
    return measures_df.groupBy("spot_id").agg(
        F.count("*").alias("readings"),
        *(
            F.expr(f"{statistic}({measure}) AS {statistic}_{measure}")
            for measure in ("height", "period")
            for statistic in ("min", "max", "avg")
        ),
        correlation("height", "period").alias("height_period_corr"),
        *(
            F.avg(f"swell_{rank}_height_m").alias(f"avg_swell_{rank}_height")
            for rank in (1, 2, 3)
        ),
    )


def swell_category_frequency(swells_df: DataFrame) -> DataFrame:
    """Count primary swells by height, by direction and by height/direction/period combination."""
    counts_df = swells_df.groupBy(
        F.col("primary_swell_category").alias("height"),
        F.col("primary_swell_direction").alias("direction"),
        labels.swell_period("swell_1_period_s").alias("period"),
        F.expr(
            "swell_1_height_m IS NOT NULL AND swell_1_period_s IS NOT NULL AS is_measured"
        ),
    ).count()
    group_keys = (
        "breakdown",
        "height_category",
        "direction_category",
        "period_category",
    )
    breakdowns = F.expr("""stack(3, 'combination', height, direction, period,
                    'height', height, 'ALL', 'ALL',
                    'direction', 'ALL', direction, 'ALL')""")
    return (
        counts_df.select(breakdowns.alias(*group_keys), "is_measured", "count")
        .filter("is_measured OR breakdown <> 'combination'")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("frequency"))
    )


def daylight_by_season(sunlight_df: DataFrame) -> DataFrame:
    """Compute the mean, min and max daylight duration per spot and season."""
    return sunlight_df.groupBy("spot_id", "season").agg(
        F.count("*").alias("day_count"),
        F.count("daylight_duration_hours").alias("measured_days"),
        F.avg("daylight_duration_hours").alias("mean_hours"),
        F.min("daylight_duration_hours").alias("min_hours"),
        F.max("daylight_duration_hours").alias("max_hours"),
    )


def top_readings_per_spot(
    df: DataFrame, measure: str, limit_per_spot: int, largest: bool = True
) -> DataFrame:
    """Return each spot's largest or smallest ``measure`` values, breaking ties by earliest time."""
    values_df = df.selectExpr(
        "spot_id", "datetime_utc", f"{measure} AS measure_value"
    ).dropna()
    order_by = [F.desc("measure_value") if largest else "measure_value", "datetime_utc"]
    return top_n_per_key(
        values_df, ["spot_id"], order_by, limit_per_spot, "list_position"
    )


def record_extremes(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return each spot's biggest swells, highest and lowest tides, and longest and shortest days."""
    sunlight_df = series["sunlight"].withColumnRenamed("date_utc", "datetime_utc")
    rankings = {
        "biggest_swell": top_readings_per_spot(
            series["swells"], "swell_1_height_m", 10
        ),
        "highest_tide": top_readings_per_spot(series["tides"], "tide_height_m", 10),
        "lowest_tide": top_readings_per_spot(
            series["tides"], "tide_height_m", 10, largest=False
        ),
        "longest_day": top_readings_per_spot(sunlight_df, "daylight_duration_hours", 5),
        "shortest_day": top_readings_per_spot(
            sunlight_df, "daylight_duration_hours", 5, largest=False
        ),
    }
    return union_with_label(rankings, "list_name").select(
        "spot_id", "list_name", "list_position", "datetime_utc", "measure_value"
    )
