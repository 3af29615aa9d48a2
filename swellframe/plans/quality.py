"""Data tests and health reports: failures are counted and returned, never raised."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.cases import case_when
from swellframe.functions.rounding import round_for_comparison
from swellframe.functions.times import DAY, HOUR, to_local_date, time_bucket
from swellframe.operators.counting import DISTINCT, partial_distinct_counts
from swellframe.operators.frames import union_with_label
from swellframe.operators.quantiles import exact_quantiles
from swellframe.operators.series import find_gaps
from swellframe.plans.hourly import SPOT_HOUR_KEY
from swellframe.sources.inputs import reading_time
from swellframe.sources.warehouse import get_table_layer


@dataclass(frozen=True)
class Expectations:
    """What a table should satisfy: a unique ``key``, and named conditions on each row.

    The key ends with a time, a date or a whole number that is never null. A row on which a
    condition cannot be judged, because of a null, passes.
    """

    key: tuple[str, ...]
    conditions: Mapping[str, str] = field(default_factory=dict)
    key_test: str = "unique_time"


_READING_KEY = ("spot_id", "epoch_s")
_BEARING_CHECK = {"bearing_range": "direction_deg BETWEEN 0 AND 360"}

EXPECTATIONS = {
    "bronze_rating": Expectations(
        _READING_KEY, {"rating_range": "rating_value BETWEEN 0 AND 5"}
    ),
    "bronze_surf": Expectations(
        _READING_KEY, {"min_not_above_max": "surf_min <= surf_max"}
    ),
    "bronze_swells": Expectations(("spot_id", "slot", "epoch_s"), _BEARING_CHECK),
    "bronze_wind": Expectations(_READING_KEY, _BEARING_CHECK),
    "bronze_tides": Expectations(_READING_KEY),
    "bronze_sunlight": Expectations(
        ("spot_id", "midnight"), {"sun_order": "sunrise < sunset"}
    ),
    "bronze_weather": Expectations(
        ("spot_id", "validdate"), {"rain_not_negative": "precip_1h_mm >= 0"}
    ),
    "stg_rating": Expectations(
        SPOT_HOUR_KEY, {"rating_range": "rating_score BETWEEN 0 AND 5"}
    ),
    "stg_surf": Expectations(
        SPOT_HOUR_KEY, {"min_not_above_max": "wave_height_range_m >= 0"}
    ),
    "stg_swells": Expectations(
        SPOT_HOUR_KEY, {"height_not_negative": "swell_1_height_m >= 0"}
    ),
    "stg_wind": Expectations(
        SPOT_HOUR_KEY, {"bearing_range": "wind_direction_deg BETWEEN 0 AND 360"}
    ),
    "stg_tides": Expectations(SPOT_HOUR_KEY),
    "stg_sunlight": Expectations(
        ("spot_id", "date_local"), {"sun_order": "daylight_duration_hours > 0"}
    ),
    "stg_weather": Expectations(
        SPOT_HOUR_KEY, {"rain_not_negative": "precipitation_1h_mm >= 0"}
    ),
    "dim_date": Expectations(("date_key",), key_test="unique_key"),
    "dim_swell": Expectations(("swell_key",), key_test="unique_key"),
    "dim_weather": Expectations(("weather_key",), key_test="unique_key"),
    "fact_surf_conditions": Expectations(
        SPOT_HOUR_KEY,
        {
            "has_date_key": "date_key IS NOT NULL",
            "quality_range": "surf_quality_index BETWEEN 0 AND 100",
            "potential_range": "session_potential_score BETWEEN 0 AND 100",
        },
    ),
}

# For each type that a key can end with: what makes it a whole number, and its usual step.
_KEY_STEPS_BY_TYPE = {
    "bigint": ("bigint", HOUR),
    "timestamp": ("unix_micros", HOUR * 1_000_000),
    "date": ("unix_date", 1),
}

# The measure that best shows a spike in each hourly series.
MAIN_MEASURES = {
    "rating": "rating_value",
    "surf": "surf_max",
    "swells": "height_m",
    "wind": "speed",
    "tides": "height_m",
    "weather": "precip_1h_mm",
}
OUTLIER_MEASURES = (
    "temperature_2m_celsius",
    "wind_speed_10m_ms",
    "mean_wave_period_s",
    "pressure_msl_hpa",
    "significant_wave_height_m",
)


def _union_bronze_tables(bronze: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {f"bronze_{series}": rows for series, rows in bronze.items()}, "table_name"
    )


def check_table(
    rows: DataFrame, expected: Expectations, spots: DataFrame | None
) -> DataFrame:
    """Run all of one table's tests in a single scan. With ``spots``, its spots must be known."""
    breaches = [
        F.expr(f"count_if(NOT ({condition})) AS {name}")
        for name, condition in expected.conditions.items()
    ]
    tests = [expected.key_test, *expected.conditions]
    *leading, last = expected.key
    whole, step = _KEY_STEPS_BY_TYPE[dict(rows.dtypes)[last]]
    counts = partial_distinct_counts(
        rows,
        [*leading, F.expr(f"{whole}({last}) % {step}")],
        F.expr(f"{whole}({last}) DIV {step}"),
        F.expr("count(*) AS rows_checked"),
        *breaches,
    ).withColumn(expected.key_test, F.expr(f"rows_checked - {DISTINCT}"))
    if spots is not None and "spot_id" in expected.key:
        counts = (
            counts.groupBy("spot_id")
            .agg(*(F.sum(name).alias(name) for name in ("rows_checked", *tests)))
            .join(spots.selectExpr("spot_id", "true AS listed"), "spot_id", "left")
            .withColumn("known_spot", F.expr("IF(listed, 0, rows_checked)"))
        )
        tests.append("known_spot")
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in ("rows_checked", *tests))
    )
    return totals.unpivot("rows_checked", tests, "test_name", "rows_failed").selectExpr(
        "test_name", "rows_checked", "rows_failed", "rows_failed = 0 AS passed"
    )


def run_quality_tests(
    tables: Mapping[str, DataFrame], spots: DataFrame | None = None
) -> DataFrame:
    """One row per table and test, with the number of rows that fail it."""
    results = {
        name: check_table(rows, EXPECTATIONS[name], spots)
        for name, rows in tables.items()
    }
    return union_with_label(results, "table_name")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The number of nulls in every column of every table, from one scan of each."""
    return union_with_label(
        {name: _count_nulls(rows) for name, rows in tables.items()}, "table_name"
    )


def _count_nulls(rows: DataFrame) -> DataFrame:
    nulls = ", ".join(f"count(*) - count(`{column}`)" for column in rows.columns)
    return (
        rows.selectExpr("count(*) AS row_count", f"array({nulls}) AS nulls")
        .select("*", F.posexplode(F.lit(rows.columns)).alias("position", "column_name"))
        .selectExpr(
            "column_name",
            "row_count",
            "bigint(size(nulls)) AS column_count",
            "nulls[position] AS null_count",
            "aggregate(nulls, 0L, (total, part) -> total + part) AS table_null_count",
        )
    )


def build_table_inventory(
    tables: Mapping[str, DataFrame], row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Layer, size and time span of each table. Figures that are not selected are not computed.

    A table that is in ``row_counts`` is not read, and has only its layer and that count.
    """
    known = row_counts or {}
    figures = {
        name: _compute_table_stats(name, rows, known.get(name))
        for name, rows in tables.items()
    }
    sizes = union_with_label(figures, "table_name")
    return sizes.withColumn(
        "total_records", F.sum("row_count").over(Window.partitionBy())
    )


def _compute_table_stats(
    name: str, rows: DataFrame, row_count: int | None
) -> DataFrame:
    layer = f"'{get_table_layer(name)}' AS layer"
    if row_count is not None:
        return rows.sparkSession.sql(f"SELECT {layer}, {row_count}L AS row_count")
    spot = "spot_id" if "spot_id" in rows.columns else "bigint(NULL)"
    times = [
        column for column in ("datetime_utc", "date_utc") if column in rows.columns
    ]
    time = times[0] if times else "cast(NULL AS timestamp_ltz)"
    return rows.selectExpr(
        layer,
        "count(*) AS row_count",
        f"count(DISTINCT {spot}) AS spot_count",
        f"bigint({len(rows.columns)}) AS column_count",
        f"min({time}) AS first_time",
        f"max({time}) AS last_time",
    )


def series_coverage(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per hourly series and spot: its time span, hours present and missing, and highest value."""
    readings = {
        series: rows.select(
            "spot_id",
            reading_time(series).alias("at"),
            F.col(MAIN_MEASURES[series]).alias("value"),
        )
        for series, rows in bronze.items()
    }
    series = ["table_name", "spot_id"]
    stretches = partial_distinct_counts(
        _union_bronze_tables(readings),
        series,
        time_bucket("at", HOUR),
        F.count("*").alias("row_count"),
        F.min("at").alias("first_time"),
        F.max("at").alias("last_time"),
        F.max("value").alias("max_value"),
    )
    spanned = (
        time_bucket(F.max("last_time"), HOUR)
        - time_bucket(F.min("first_time"), HOUR)
        + 1
    )
    return stretches.groupBy(*series).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum(DISTINCT).alias("hours_present"),
        (spanned - F.sum(DISTINCT)).alias("hours_missing"),
        F.max("max_value").alias("max_value"),
    )


def series_gaps(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Every pair of neighbouring readings more than an hour (for sunlight, a day) apart."""
    times = {
        series: rows.select("spot_id", reading_time(series).alias("at"))
        for series, rows in bronze.items()
    }
    step = f"IF(table_name = 'bronze_sunlight', {DAY}, {HOUR})"
    gaps = find_gaps(_union_bronze_tables(times), ["table_name", "spot_id"], "at", step)
    return gaps.withColumn("missing_steps", F.expr(f"gap_seconds DIV {step} - 1"))


def series_outliers(
    readings: DataFrame, measures: Sequence[str] = OUTLIER_MEASURES, reach: float = 1.5
) -> DataFrame:
    """The values more than ``reach`` interquartile ranges outside their own spot's quartiles."""
    # The join would add this filter to one side only. With it on both, they share their shuffles.
    located = readings.filter("spot_id IS NOT NULL")
    values = located.select(*SPOT_HOUR_KEY, F.array(*measures).alias("values"))
    sides = {
        "value < fences[place].lower": "low",
        "value > fences[place].upper": "high",
    }
    return (
        values.join(_compute_iqr_bounds(values, len(measures), reach), "spot_id")
        .select("*", _explode_values())
        .select(
            *SPOT_HOUR_KEY,
            F.get(F.lit(list(measures)), "place").alias("measure"),
            F.expr("value AS measure_value"),
            F.expr("fences[place].lower AS lower_fence"),
            F.expr("fences[place].upper AS upper_fence"),
            case_when(sides).alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def _explode_values() -> Column:
    return F.posexplode_outer("values").alias("place", "value")


def _compute_iqr_bounds(values: DataFrame, measures: int, reach: float) -> DataFrame:
    """One row per spot with all its fences, so that readings are joined before they multiply."""
    quartiles = exact_quantiles(
        values.select("spot_id", _explode_values()),
        keys=["spot_id", "place"],
        value="value",
        quantiles={"first": 0.25, "third": 0.75},
    )
    margin = reach * (F.col("third") - F.col("first"))
    fence = F.struct(
        round_for_comparison(F.col("first") - margin).alias("lower"),
        round_for_comparison(F.col("third") + margin).alias("upper"),
    )
    in_order = [
        F.max(F.when(F.col("place") == place, fence)) for place in range(measures)
    ]
    return quartiles.groupBy("spot_id").agg(F.array(in_order).alias("fences"))


def approx_monthly_coverage(
    bronze: Mapping[str, DataFrame], precision: int = 14
) -> DataFrame:
    """Estimated spots and spot-hours of each series per UTC month, and over all months ('ALL').

    The monthly HyperLogLog sketches, of 2 ** ``precision`` registers (about 1% error at 14), are
    merged for the total, so the rows are read once and only sketches are shuffled.
    """
    readings = {
        series: rows.select("spot_id", reading_time(series).alias("at"))
        for series, rows in bronze.items()
    }
    spot_hour = F.xxhash64("spot_id", time_bucket("at", HOUR))
    months = (
        _union_bronze_tables(readings)
        .groupBy("table_name", F.trunc(to_local_date("at"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("spot_id", precision).alias("spots"),
            F.hll_sketch_agg(spot_hour, precision).alias("spot_hours"),
        )
    )
    both_labels = F.expr("explode(array(date_format(month, 'yyyy-MM'), 'ALL'))")
    return (
        months.withColumn("year_month", both_labels)
        .groupBy("table_name", "year_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("spots")).alias("approx_spots"),
            F.hll_sketch_estimate(F.hll_union_agg("spot_hours")).alias(
                "approx_spot_hours"
            ),
        )
    )
