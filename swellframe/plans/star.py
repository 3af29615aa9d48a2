"""The gold layer: a star schema with an hourly fact table and date, swell and weather dimensions.

The swell and weather dimensions have one row per combination of five labels, so at most 1,536
and 960 rows regardless of input size. This makes it safe to assign their surrogate keys in one
task and to broadcast them. The date dimension has one row per day.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions import labels, scores, times
from swellframe.functions.rounding import half_up
from swellframe.operators.areas import AreaPartitioning
from swellframe.operators.frames import AREA_COLUMN
from swellframe.operators.ranking import number_in_blocks, range_bucket
from swellframe.plans.hourly import (
    FLAGS,
    SCORES,
    SPOT_HOUR_KEY,
    join_hourly,
    join_first_readings,
    first_reading_per_hour,
    hourly_conditions,
    scored_hours,
)
from swellframe.plans.silver import deduplicate_readings

SWELL_LABELS = (
    "height_category",
    "direction_category",
    "period_category",
    "swell_quality",
    "surf_potential",
)
WEATHER_LABELS = (
    "wind_category",
    "wind_direction_category",
    "temperature_category",
    "pressure_category",
    "precipitation_category",
)

# The hourly measures from which the labels above are derived.
SWELL_MEASURES = (
    "primary_swell_height_m",
    "primary_swell_period_s",
    "primary_swell_direction_deg",
)
WEATHER_MEASURES = (
    "wind_speed_kph",
    "wind_direction_deg",
    "temperature_2m_celsius",
    "pressure_msl_hpa",
    "precipitation_1h_mm",
)

SPOTS_PER_SORT = 100_000

# The series joined before ``fact_id`` is assigned. Tides and sunlight each add only one column
# to that shuffle, and joining them early saves two sorts per task in the final join.
_NUMBERED_SERIES = ("surf", "tides", "sunlight")

DIMENSION_SERIES = ("surf", "swells", "wind", "weather")
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_swell": "swell_key",
    "dim_weather": "weather_key",
}
FACT_COLUMNS = (
    "fact_id",
    *SPOT_HOUR_KEY,
    *DIMENSION_KEYS.values(),
    "wave_height_avg_m",
    "wave_height_max_m",
    "wave_height_min_m",
    "wave_height_range_m",
    "rating_score",
    "primary_swell_height_m",
    "primary_swell_period_s",
    "total_swell_power",
    "tide_height_m",
    "wind_speed_kph",
    "wind_gust_kph",
    "temperature_2m_celsius",
    "pressure_msl_hpa",
    "precipitation_1h_mm",
    "daylight_duration_hours",
    *SCORES,
    *FLAGS,
)


@dataclass(frozen=True)
class Star:
    """The hourly fact table and its three dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_swell: DataFrame
    dim_weather: DataFrame


def month_attributes(month: str) -> dict[str, Column]:
    """Return the date dimension columns that depend only on the month."""
    return {
        "month_name": times.month_name(month),
        "season": labels.season(month),
        "surf_season": labels.surf_season(month),
        "half_year": labels.half_year(month),
        "surf_period_description": labels.season_outlook(month),
    }


def dim_date(
    surf: DataFrame, weekend_days: tuple[int, ...] = times.SATURDAY_AND_SUNDAY
) -> DataFrame:
    """Return one row per UTC date with a surf reading, keyed in date order. Gaps are not filled."""
    dates = surf.select(
        times.to_local_date("datetime_utc").alias("full_date")
    ).distinct()
    date_parts = dates.selectExpr(
        "full_date",
        *(
            f"bigint({part}(full_date)) AS {part}"
            for part in ("year", "month", "day", "quarter")
        ),
    )
    return date_parts.withColumns(month_attributes("month")).select(
        _surrogate_key("full_date").alias("date_key"),
        *date_parts.columns,
        F.weekofyear("full_date").cast("long").alias("week_of_year"),
        times.day_of_week("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        "month_name",
        times.is_weekend("full_date", weekend_days).alias("is_weekend"),
        "season",
        "surf_season",
        "half_year",
        "surf_period_description",
        F.format_string("%d-%02d", "year", "month").alias("year_month"),
        F.format_string("%d-Q%d", "year", "quarter").alias("year_quarter"),
    )


def with_swell_labels(
    rows: DataFrame, height: str, period: str, bearing: str
) -> DataFrame:
    """Add the five swell dimension labels, derived from the named columns."""
    return rows.withColumns(
        {
            "height_category": labels.swell_size(height),
            "direction_category": labels.swell_sector(bearing),
            "period_category": labels.swell_period(period),
            "swell_quality": labels.swell_quality(height, period),
        }
    ).withColumn(
        "surf_potential", labels.surf_potential(height, period, "direction_category")
    )


def dim_swell(swells: DataFrame) -> DataFrame:
    """Return one row per dominant swell class, keyed in descending order of mean score.

    The mean is over distinct swells rather than hours, so it is not weighted by how long each
    swell lasted.
    """
    distinct_swells = (
        deduplicate_readings(swells)
        .selectExpr(
            "swell_1_height_m AS height",
            "swell_1_period_s AS period",
            "swell_1_direction_deg AS bearing",
        )
        .dropna(subset=["height", "period"])
        .distinct()
    )
    score = scores.swell_score("height", "period", "direction_category")
    class_scores = (
        with_swell_labels(distinct_swells, "height", "period", "bearing")
        .groupBy(*SWELL_LABELS)
        .agg(half_up(F.avg(score), 1).alias("avg_swell_score"))
    )
    return class_scores.select(
        _surrogate_key(F.desc("avg_swell_score"), *SWELL_LABELS).alias("swell_key"),
        "*",
        F.concat_ws(" - ", *SWELL_LABELS[:3]).alias("swell_description"),
        labels.swell_rating("avg_swell_score").alias("simple_rating"),
    )


def with_weather_labels(hours: DataFrame) -> DataFrame:
    """Add the five weather dimension labels."""
    return hours.withColumns(
        {
            "wind_category": labels.wind_strength("wind_speed_kph"),
            "wind_direction_category": labels.wind_sector("wind_direction_deg"),
            "temperature_category": labels.temperature_label("temperature_2m_celsius"),
            "pressure_category": labels.pressure_label("pressure_msl_hpa"),
            "precipitation_category": labels.rainfall("precipitation_1h_mm"),
        }
    )


def weather_hour_classes(
    wind: DataFrame, weather: DataFrame, areas: AreaPartitioning | None = None
) -> DataFrame:
    """Label and score the weather for each spot and hour with non-null wind speed and temperature."""
    wind_columns = ["wind_speed_kph", "wind_direction_deg"]
    weather_columns = [
        "temperature_2m_celsius",
        "precipitation_1h_mm",
        "pressure_msl_hpa",
    ]
    if areas:
        joined = join_first_readings(
            {"wind": wind, "sky": weather},
            {"wind": wind_columns, "sky": weather_columns},
            areas,
        )
        hours = joined.select(
            *SPOT_HOUR_KEY, "wind.*", *(f"sky.{column}" for column in weather_columns)
        )
    else:
        hours = join_hourly(
            first_reading_per_hour(wind, wind_columns),
            first_reading_per_hour(weather, weather_columns),
            how="inner",
        )
    valid_hours = hours.filter(
        "wind_speed_kph IS NOT NULL AND temperature_2m_celsius IS NOT NULL"
    )
    score = scores.weather_score(
        wind="wind_speed_kph",
        bearing="wind_direction_deg",
        temperature="temperature_2m_celsius",
        pressure="pressure_msl_hpa",
        rain="precipitation_1h_mm",
    )
    return with_weather_labels(valid_hours).select(
        *SPOT_HOUR_KEY, *WEATHER_LABELS, score.alias("weather_score")
    )


def dim_weather(
    wind: DataFrame, weather: DataFrame, areas: AreaPartitioning | None = None
) -> DataFrame:
    """Return one row per weather class, keyed by the mean of its distinct scores, descending."""
    class_scores = (
        weather_hour_classes(wind, weather, areas)
        .groupBy(*WEATHER_LABELS)
        .agg(
            half_up(F.expr("avg(DISTINCT weather_score)"), 1).alias("avg_weather_score")
        )
    )
    description = F.format_string(
        "%s %s, %s, %s", *WEATHER_LABELS[:3], "precipitation_category"
    )
    is_ideal = F.expr("""wind_direction_category = 'Oeste'
           AND wind_category IN ('Vento Fraco', 'Vento Moderado')
           AND temperature_category IN ('Agradável', 'Quente')
           AND precipitation_category = 'Sem Chuva'""")
    return class_scores.select(
        _surrogate_key(F.desc("avg_weather_score"), *WEATHER_LABELS).alias(
            "weather_key"
        ),
        "*",
        labels.weather_rating("avg_weather_score").alias("weather_rating"),
        description.alias("weather_description"),
        is_ideal.alias("is_ideal_surf_weather"),
    )


def with_date_key(hours: DataFrame, dates: DataFrame) -> DataFrame:
    """Look up ``date_key`` by UTC date. Spark broadcasts the dimension if it is small enough."""
    with_date = hours.withColumn("full_date", times.to_local_date("datetime_utc"))
    return with_date.join(
        dates.select("full_date", "date_key"), "full_date", "left"
    ).drop("full_date")


def with_swell_key(
    hours: DataFrame, swells: DataFrame, join_keys: Sequence[str] = SWELL_LABELS
) -> DataFrame:
    """Look up each hour's ``swell_key``, which is null if the dimension has no matching class.

    Joining on fewer than all five labels duplicates an hour for every matching class.
    """
    labelled = with_swell_labels(hours, *SWELL_MEASURES)
    lookup = F.broadcast(swells.select(*join_keys, "swell_key"))
    return labelled.join(lookup, list(join_keys), "left").drop(*SWELL_LABELS)


def with_weather_key(
    hours: DataFrame, weather_dim: DataFrame, join_keys: Sequence[str] = WEATHER_LABELS
) -> DataFrame:
    """Look up each hour's ``weather_key``, which is null if the dimension has no matching class.

    Joining on fewer than all five labels duplicates an hour for every matching class.
    """
    lookup = F.broadcast(weather_dim.select(*join_keys, "weather_key"))
    return (
        with_weather_labels(hours)
        .join(lookup, list(join_keys), "left")
        .drop(*WEATHER_LABELS)
    )


def with_keys(
    hours: DataFrame,
    dates: DataFrame,
    swells: DataFrame,
    weather_dim: DataFrame,
    matched: int = 5,
) -> DataFrame:
    """Add all three dimension keys. With all five labels ``matched``, the row count is preserved."""
    keyed_hours = with_swell_key(
        with_date_key(hours, dates), swells, SWELL_LABELS[:matched]
    )
    return with_weather_key(keyed_hours, weather_dim, WEATHER_LABELS[:matched])


def fact_surf_conditions(
    series: Mapping[str, DataFrame],
    dates: DataFrame,
    swells: DataFrame,
    weather_dim: DataFrame,
    fan_out: bool = False,
    areas: AreaPartitioning | None = None,
) -> DataFrame:
    """Return scored hours with dimension keys and a gapless ``fact_id`` ordered by time, then spot.

    ``FACT_COLUMNS`` come first. The remaining hourly measures follow, so that every mart and
    model can be built from the stored fact table without rereading silver.

    ``fan_out`` joins swell and weather on their first three labels only, duplicating an hour
    for every matching class. This weights hours unevenly, so use it only for comparison with a
    fact table built the same way.
    """
    # The data grows by spot count rather than time range, so each hour is sorted in several buckets.
    spot_bucket = spot_range_bucket(series["surf"], areas)
    if fan_out:
        hours = scored_hours(series, areas)
        keyed_hours = with_keys(hours, dates, swells, weather_dim, matched=3)
        sort_keys = ["spot_id", "swell_key", "weather_key"]
        fact = number_in_blocks(
            keyed_hours, "fact_id", F.col("datetime_utc"), sort_keys, part=spot_bucket
        )
    else:
        hours = _build_hours_with_fact_id(series, spot_bucket, areas)
        fact = with_keys(hours, dates, swells, weather_dim)
    return fact.select(*FACT_COLUMNS, *hours.drop(AREA_COLUMN, *FACT_COLUMNS).columns)


def _build_hours_with_fact_id(
    series: Mapping[str, DataFrame], spots: Column, areas: AreaPartitioning | None
) -> DataFrame:
    """Build scored hours, adding ``fact_id`` last if partitioned by area, else while rows are narrow."""
    hour = F.col("datetime_utc")
    # The surf series alone determines each bucket's row count. Null times become the minimum timestamp;
    # otherwise only one use of the counts would filter them out, and the counts would be computed twice.
    surf = hourly_conditions(
        {"surf": series["surf"].select(*SPOT_HOUR_KEY)}, areas=areas
    )
    min_timestamp = F.timestamp_micros(F.lit(-(2**63)))
    count_source = surf.withColumn("datetime_utc", F.coalesce(hour, min_timestamp))

    def add_fact_id(rows: DataFrame) -> DataFrame:
        return number_in_blocks(
            rows, "fact_id", hour, ["spot_id"], counted=count_source, part=spots
        )

    if areas:
        return add_fact_id(scored_hours(series, areas))
    spine_series = {name: df for name, df in series.items() if name in _NUMBERED_SERIES}
    other_series = {name: df for name, df in series.items() if name not in spine_series}
    return scored_hours(
        other_series, spine=add_fact_id(hourly_conditions(spine_series))
    )


def spot_range_bucket(rows: DataFrame, areas: AreaPartitioning | None) -> Column:
    """Return the bucket for numbering spots within an hour: the area if set, else a spot ID range."""
    return (
        F.col(AREA_COLUMN) if areas else range_bucket(rows, "spot_id", SPOTS_PER_SORT)
    )


def build_dimensions(
    series: Mapping[str, DataFrame], areas: AreaPartitioning | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the date, swell and weather dimensions from silver tables or ``silver.build_readings``."""
    return (
        dim_date(series["surf"]),
        dim_swell(series["swells"]),
        dim_weather(series["wind"], series["weather"], areas),
    )


def join_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Broadcast join columns from the swell or weather dimension, dropping unmatched fact rows."""
    return fact.join(F.broadcast(dimension.select(key, *columns)), key)


def drop_orphan_facts(star: Star) -> DataFrame:
    """Keep only the fact rows whose three foreign keys all match a dimension row."""
    with_date = star.fact.join(star.dim_date.select("date_key"), "date_key")
    with_swell = join_dimension(with_date, star.dim_swell, "swell_key")
    return join_dimension(with_swell, star.dim_weather, "weather_key")


def _surrogate_key(*order: Column | str) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("long")
