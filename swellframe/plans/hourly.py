"""Join all seven series into one row per spot and UTC hour, and compute hourly scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.functions import scores
from swellframe.functions.cases import flag
from swellframe.functions.times import HOUR, UTC, to_local_date, truncate_to_hour
from swellframe.operators.areas import AreaPartitioning, join_on_spot_time
from swellframe.operators.frames import AREA_COLUMN
from swellframe.operators.ranking import first_per_key
from swellframe.plans.silver import get_precedence_keys

SPOT_HOUR_KEY = ("spot_id", "datetime_utc")

# Silver columns selected from each hourly series.
HOURLY_MEASURES = {
    "surf": (
        "wave_height_avg_m",
        "wave_height_max_m",
        "wave_height_min_m",
        "wave_height_range_m",
    ),
    "rating": ("rating_score", "rating_category", "rating_description_pt"),
    "swells": (
        "swell_1_height_m",
        "swell_1_period_s",
        "swell_1_direction_deg",
        "total_swell_power",
    ),
    "tides": ("tide_height_m",),
    "wind": ("wind_speed_kph", "wind_gust_kph", "wind_direction_deg"),
    "weather": (
        "temperature_2m_celsius",
        "wind_direction_10m_deg",
        "wind_speed_10m_ms",
        "mean_wave_direction_deg",
        "mean_wave_period_s",
        "precipitation_1h_mm",
        "pressure_msl_hpa",
        "significant_wave_height_m",
    ),
}
SCORES = ("surf_quality_index", "session_potential_score")
FLAGS = ("is_good_surf", "is_surfable_size", "is_good_wind", "is_no_rain")
SCORED_COLUMNS = (
    *SPOT_HOUR_KEY,
    "rating_score",
    "wave_height_avg_m",
    "wind_speed_kph",
    "temperature_2m_celsius",
    "precipitation_1h_mm",
    *SCORES,
    *FLAGS,
)
GOOD_WIND_KPH = 20

# Input series and measures required by each of the two scores.
QUALITY_SERIES = ("surf", "rating", "swells", "tides")
QUALITY_MEASURES = (
    "rating_score",
    "primary_swell_height_m",
    "primary_swell_period_s",
    "tide_height_m",
)
POTENTIAL_SERIES = ("surf", "wind", "weather", "sunlight")
POTENTIAL_MEASURES = (
    "wave_height_avg_m",
    "wind_speed_kph",
    "temperature_2m_celsius",
    "precipitation_1h_mm",
    "daylight_duration_hours",
)

_REQUIRED_MEASURES = {
    "surf_quality_index": QUALITY_MEASURES,
    "session_potential_score": POTENTIAL_MEASURES,
    "is_good_surf": ("rating_score",),
    "is_surfable_size": ("wave_height_avg_m",),
    "is_good_wind": ("wind_speed_kph",),
    "is_no_rain": ("precipitation_1h_mm",),
}
_MAX_UTC_OFFSET_HOURS = 14
_PRIMARY_SWELL_NAMES = {
    "swell_1_height_m": "primary_swell_height_m",
    "swell_1_period_s": "primary_swell_period_s",
    "swell_1_direction_deg": "primary_swell_direction_deg",
}


def first_reading_per_hour(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the measures of the earliest reading per spot and UTC hour, including nulls.

    Timestamp ties are broken by ``precedence``, if present. Each task deduplicates before the
    shuffle, so it sends only one reading per spot and hour.
    """
    with_hour_df = df.withColumn("hour", truncate_to_hour("datetime_utc"))
    earliest_df = first_per_key(
        with_hour_df, ["spot_id", "hour"], ["datetime_utc", *get_precedence_keys(df)]
    )
    return earliest_df.selectExpr("spot_id", "hour AS datetime_utc", *measures)


def join_hourly(
    spine: DataFrame, *other_dfs: DataFrame, how: str = "left"
) -> DataFrame:
    """Join series that have one row per spot and hour.

    ``first_reading_per_hour`` leaves them partitioned and sorted by the join key, so a sort-merge
    join needs no extra shuffle or sort. The hint also avoids broadcasting inputs that grow with
    the data.
    """
    for other_df in other_dfs:
        spine = spine.join(other_df.hint("merge"), list(SPOT_HOUR_KEY), how)
    return spine


def join_first_readings(
    series: Mapping[str, DataFrame],
    measures: Mapping[str, Sequence[str]],
    areas: AreaPartitioning,
) -> DataFrame:
    """Deduplicate each series by spot and hour and join them in a single shuffle by area.

    Combines ``first_reading_per_hour`` and ``join_hourly``, with the first series as the spine.
    Each series becomes a struct column of the same name, which is null for hours with no reading.
    """
    hour_start = truncate_to_hour("datetime_utc")
    offset_micros = (F.unix_micros("datetime_utc") - F.unix_micros(hour_start)).alias(
        "delay"
    )
    join_keys = "spot_id", hour_start.alias("datetime_utc")
    candidate_dfs = {
        name: series[name].select(
            *join_keys, offset_micros, *get_precedence_keys(series[name]), *columns
        )
        for name, columns in measures.items()
    }
    return join_on_spot_time(candidate_dfs, areas)


def daylight_by_hour(sunlight_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Expand daily daylight duration to every hour whose date in ``zone`` equals ``date_local``.

    Exploding these narrow rows is cheaper than shuffling the wide hourly rows by date.
    """
    precedence_keys = get_precedence_keys(sunlight_df)
    daily_df = (
        first_per_key(sunlight_df, ["spot_id", "date_local"], precedence_keys)
        if precedence_keys
        else sunlight_df
    )
    padding_hours = 0 if zone == UTC else _MAX_UTC_OFFSET_HOURS
    hour_start_sql = f"timestamp_seconds((unix_date(date_local) * 24L + hour) * {HOUR})"
    return (
        daily_df.selectExpr(
            "*", f"explode(sequence({-padding_hours}, {23 + padding_hours})) AS hour"
        )
        .withColumn("datetime_utc", F.expr(hour_start_sql))
        .filter(to_local_date("datetime_utc", zone) == F.col("date_local"))
        .select(*SPOT_HOUR_KEY, "daylight_duration_hours")
    )


def hourly_conditions(
    series: Mapping[str, DataFrame],
    zone: str = UTC,
    areas: AreaPartitioning | None = None,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Return one row per spot and hour with a surf reading, left-joined to the other series.

    ``series`` holds the silver tables or the output of ``silver.build_readings``. Each is shuffled
    once by spot and hour, and all joins reuse that partitioning. ``has_weather`` distinguishes a
    missing weather reading from one whose values are all null.

    Any series except surf may be omitted to skip its scan and shuffle. With ``areas``, the series
    share one compressed shuffle and the result stays partitioned by area. Without ``areas``,
    ``spine`` may replace the surf series. It must already have one row per spot and hour, and all
    its columns are preserved.
    """
    measures = {
        name: [column for column in columns if column in series[name].columns]
        for name, columns in HOURLY_MEASURES.items()
        if name in series
    }
    if areas:
        return _hourly_conditions_by_area(series, measures, zone, areas)
    earliest_dfs = {
        name: first_reading_per_hour(series[name], columns)
        for name, columns in measures.items()
    }
    weather_df = earliest_dfs.pop("weather", None)
    hourly_df = join_hourly(
        earliest_dfs.pop("surf") if spine is None else spine, *earliest_dfs.values()
    )
    if weather_df is not None:
        flagged_weather_df = weather_df.withColumn("has_weather", F.lit(True))
        hourly_df = join_hourly(hourly_df, flagged_weather_df).withColumn(
            "has_weather", flag("has_weather")
        )
    if "sunlight" in series:
        hourly_df = join_hourly(hourly_df, daylight_by_hour(series["sunlight"], zone))
    return hourly_df.withColumnsRenamed(_PRIMARY_SWELL_NAMES)


def _hourly_conditions_by_area(
    series: Mapping[str, DataFrame],
    measures: Mapping[str, Sequence[str]],
    zone: str,
    areas: AreaPartitioning,
) -> DataFrame:
    select_exprs = [
        f"{name}.{column}" for name in measures for column in measures[name]
    ]
    if "weather" in series:
        select_exprs.append("weather IS NOT NULL AS has_weather")
    if "sunlight" in series:
        series = {**series, "sunlight": daylight_by_hour(series["sunlight"], zone)}
        measures = {**measures, "sunlight": ["daylight_duration_hours"]}
        select_exprs.append("sunlight.daylight_duration_hours")
    hourly_df = join_first_readings(series, measures, areas).selectExpr(
        *SPOT_HOUR_KEY, *select_exprs, AREA_COLUMN
    )
    return hourly_df.withColumnsRenamed(_PRIMARY_SWELL_NAMES)


def score_columns() -> dict[str, Column]:
    """Return expressions for the two hourly scores and four flags. They never evaluate to null."""
    return {
        "surf_quality_index": scores.surf_quality_index(
            rating="rating_score",
            swell_height="primary_swell_height_m",
            swell_period="primary_swell_period_s",
            tide="tide_height_m",
        ),
        "session_potential_score": scores.session_potential(
            wave="wave_height_avg_m",
            wind="wind_speed_kph",
            temperature="temperature_2m_celsius",
            rain="precipitation_1h_mm",
            daylight="daylight_duration_hours",
        ),
        "is_good_surf": flag("rating_score >= 4"),
        "is_surfable_size": flag("wave_height_avg_m >= 1"),
        "is_good_wind": flag(f"wind_speed_kph <= {GOOD_WIND_KPH}"),
        "is_no_rain": flag("precipitation_1h_mm = 0"),
    }


def with_scores(hourly_df: DataFrame) -> DataFrame:
    """Add each score and flag whose required columns are present.

    The rest are skipped so that an omitted series is not scored as if its readings were missing.
    """
    available_columns = set(hourly_df.columns)
    return hourly_df.withColumns(
        {
            name: expr
            for name, expr in score_columns().items()
            if {*_REQUIRED_MEASURES[name]} <= available_columns
        }
    )


def scored_hours(
    series: Mapping[str, DataFrame],
    areas: AreaPartitioning | None = None,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Build scored hourly conditions, matching the fact table without its ID and dimension keys."""
    return with_scores(hourly_conditions(series, areas=areas, spine=spine))
