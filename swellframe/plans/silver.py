"""The silver layer: one typed, labelled row per spot and timestamp for each of the seven series.

Bronze contains exact duplicates and repeated fetches. For each spot and timestamp, the first
delivered row (the lowest ``record_id``) is kept in full, including its nulls.

Each series has two steps. ``*_readings`` renames and derives columns row by row, so it also
accepts a stream; it keeps a ``precedence`` column for ordering duplicates. ``stg_*``
deduplicates the readings and produces the stored table.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.config import LOCAL_ZONE
from swellframe.functions import labels
from swellframe.functions.times import (
    HOUR,
    to_local_date,
    epoch_to_timestamp,
    to_local_timestamp,
)
from swellframe.operators.frames import AREA_COLUMN, get_area_keys
from swellframe.operators.ranking import first_per_key
from swellframe.operators.series import with_lag

PRECEDENCE_COLUMN = "precedence"
RANKED_SWELLS = 6

# Maps the suffix of each ``swell_<rank>_`` column to its bronze source column.
_SWELL_MEASURES = {
    "height_m": "height_m",
    "period_s": "period_s",
    "direction_deg": "direction_deg",
    "power": "swell_power",
    "impact": "impact",
}
_SUN_EVENTS = ("dawn", "sunrise", "sunset", "dusk")
_DELIVERY_PRECEDENCE_EXPR = f"struct(record_id) AS {PRECEDENCE_COLUMN}"
_SPOT_TIME_EXPRS = (
    "spot_id",
    "timestamp_seconds(epoch_s) AS datetime_utc",
    "epoch_s AS timestamp_epoch",
)


def _deduplicate_by_delivery(
    bronze: DataFrame, time_column: str = "epoch_s"
) -> DataFrame:
    return first_per_key(
        bronze, [*get_area_keys(bronze), "spot_id", time_column], ["record_id"]
    )


def wind_readings(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Map wind to the silver schema and add local time. Values are not validated or changed."""
    return bronze.withColumn(
        "local", to_local_timestamp(F.timestamp_seconds("epoch_s"), zone)
    ).selectExpr(
        "spot_id",
        "timestamp_seconds(epoch_s) AS datetime_utc",
        "local AS datetime_local",
        "epoch_s AS timestamp_epoch",
        "speed AS wind_speed_kph",
        "gust AS wind_gust_kph",
        "direction_deg AS wind_direction_deg",
        "direction_type AS wind_direction_type",
        _DELIVERY_PRECEDENCE_EXPR,
    )


def stg_wind(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one wind reading per spot and timestamp."""
    return wind_readings(_deduplicate_by_delivery(bronze), zone).drop(PRECEDENCE_COLUMN)


def weather_readings(bronze: DataFrame) -> DataFrame:
    """Map the eight weather and sea-state measures to silver column names with unit suffixes."""
    return bronze.selectExpr(
        "spot_id",
        "validdate AS datetime_utc",
        "t_2m_c AS temperature_2m_celsius",
        "wind_dir_10m_d AS wind_direction_10m_deg",
        "wind_speed_10m_ms",
        "mean_wave_direction_d AS mean_wave_direction_deg",
        "mean_wave_period_s",
        "precip_1h_mm AS precipitation_1h_mm",
        "pressure_2m_hpa AS pressure_msl_hpa",
        "significant_wave_height_m",
        _DELIVERY_PRECEDENCE_EXPR,
    )


def stg_weather(bronze: DataFrame) -> DataFrame:
    """Return one weather reading per spot and timestamp."""
    return weather_readings(_deduplicate_by_delivery(bronze, "validdate")).drop(
        PRECEDENCE_COLUMN
    )


def rating_readings(bronze: DataFrame) -> DataFrame:
    """Convert the provider's rating to an integer (rounded half to even), a name and a 0-10 score."""
    return bronze.withColumn("name", labels.rating_name("rating_key")).selectExpr(
        *_SPOT_TIME_EXPRS,
        "rating_key AS rating_category",
        "try_cast(rint(rating_value) AS int) AS rating_score",
        "name AS rating_description_pt",
        "rating_value * 2 AS rating_score_normalized",
        _DELIVERY_PRECEDENCE_EXPR,
    )


def stg_rating(bronze: DataFrame) -> DataFrame:
    """Return one rating per spot and timestamp."""
    return rating_readings(_deduplicate_by_delivery(bronze)).drop(PRECEDENCE_COLUMN)


def surf_readings(bronze: DataFrame) -> DataFrame:
    """Derive wave height midpoint, range and size category. Swapped bounds give a negative range."""
    return bronze.withColumn("size", labels.wave_size("surf_max")).selectExpr(
        *_SPOT_TIME_EXPRS,
        "surf_min AS wave_height_min_m",
        "surf_max AS wave_height_max_m",
        "(surf_min + surf_max) / 2 AS wave_height_avg_m",
        "surf_max - surf_min AS wave_height_range_m",
        "raw_min AS wave_height_raw_min_m",
        "raw_max AS wave_height_raw_max_m",
        "surf_plus AS has_plus_conditions",
        "human_relation AS size_description",
        "size AS wave_size_category",
        _DELIVERY_PRECEDENCE_EXPR,
    )


def stg_surf(bronze: DataFrame) -> DataFrame:
    """Return one wave-height reading per spot and timestamp."""
    return surf_readings(_deduplicate_by_delivery(bronze)).drop(PRECEDENCE_COLUMN)


def swell_candidates(bronze: DataFrame) -> DataFrame:
    """Return each component as a candidate for swell 1; the lowest ``precedence`` value is dominant.

    This avoids aggregating each record's components when only the dominant swell is needed.
    """
    height_desc_keys = "coalesce(-height_m, double('inf')) AS shortness, slot"
    return bronze.selectExpr(
        *_SPOT_TIME_EXPRS,
        *(
            f"{source} AS swell_1_{suffix}"
            for suffix, source in _SWELL_MEASURES.items()
        ),
        f"struct(record_id, {height_desc_keys}) AS {PRECEDENCE_COLUMN}",
    )


def dominant_swells(bronze: DataFrame) -> DataFrame:
    """Return the ``stg_swells`` rows with only swell 1 and its labels, using half the shuffles."""
    return deduplicate_readings(swell_candidates(bronze)).withColumns(
        _primary_swell_labels()
    )


def swell_readings(bronze: DataFrame, ranks: int = RANKED_SWELLS) -> DataFrame:
    """Pivot each delivered record's top ``ranks`` components by height into one row. Batch only."""
    # Each record has few components, and collect_set removes duplicates before the shuffle.
    # Components are sorted by height descending, with ties broken by lowest slot and nulls last.
    component_expr = (
        "struct(height_m, -slot, period_s, direction_deg, swell_power, impact)"
    )
    records = bronze.groupBy(
        *get_area_keys(bronze), "record_id", "spot_id", "epoch_s"
    ).agg(F.expr(f"sort_array(collect_set({component_expr}), false) AS ranked"))
    total_power_expr = " + ".join(
        f"coalesce(get(ranked, {i}).swell_power, 0)" for i in range(ranks)
    )
    return records.selectExpr(
        *_SPOT_TIME_EXPRS,
        *(
            f"get(ranked, {i}).{source} AS swell_{i + 1}_{suffix}"
            for i in range(ranks)
            for suffix, source in _SWELL_MEASURES.items()
        ),
        f"{total_power_expr} AS total_swell_power",
        _DELIVERY_PRECEDENCE_EXPR,
        *get_area_keys(bronze),
    )


def stg_swells(bronze: DataFrame, ranks: int = RANKED_SWELLS) -> DataFrame:
    """Return one row per spot and timestamp with the top swells by height and their total power."""
    swells = deduplicate_readings(swell_readings(bronze, ranks)).drop(AREA_COLUMN)
    *leading_columns, power_column = swells.columns
    label_columns = [
        label.alias(name) for name, label in _primary_swell_labels().items()
    ]
    return swells.select(*leading_columns, *label_columns, power_column)


def _primary_swell_labels() -> dict[str, Column]:
    return {
        "primary_swell_category": labels.swell_size("swell_1_height_m"),
        "primary_swell_direction": labels.swell_sector("swell_1_direction_deg"),
    }


def tide_readings(bronze: DataFrame) -> DataFrame:
    """Return tide heights labelled by category and surf suitability."""
    return bronze.selectExpr(
        *_SPOT_TIME_EXPRS,
        "height_m AS tide_height_m",
        "tide_type",
        _DELIVERY_PRECEDENCE_EXPR,
        *get_area_keys(bronze),
    ).withColumns(
        {
            "tide_category": labels.tide_level("tide_height_m"),
            "surf_condition": labels.tide_suitability("tide_height_m"),
        }
    )


def tide_levels(bronze: DataFrame) -> DataFrame:
    """Return the ``stg_tides`` rows without the trend, which requires an extra shuffle."""
    return tide_readings(_deduplicate_by_delivery(bronze)).drop(PRECEDENCE_COLUMN)


def stg_tides(bronze: DataFrame) -> DataFrame:
    """Return one tide reading per spot and timestamp, with the change since the spot's previous one."""
    lagged_tides = with_lag(
        tide_levels(bronze),
        ["spot_id"],
        "datetime_utc",
        "tide_height_m",
        name="previous_m",
    )
    return with_tide_change(lagged_tides)


def with_tide_change(lagged_tides: DataFrame) -> DataFrame:
    """Derive the tide trend and height change from the lagged height in ``previous_m``."""
    change_expr = "(tide_height_m - previous_m)"
    return lagged_tides.withColumns(
        {
            "tide_trend": labels.tide_trend(change_expr),
            "tide_change_rate_mh": F.expr(change_expr),
        }
    ).drop("previous_m", AREA_COLUMN)


def sunlight_readings(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return sun events in UTC and local time, with day length, solar noon and season.

    Event times outside the timestamp range are treated as null, including in derived columns.
    """
    sanitized = bronze.withColumns(
        {event: F.unix_seconds(epoch_to_timestamp(event)) for event in _SUN_EVENTS}
    )
    readings = sanitized.withColumns(
        {
            "date_local": to_local_date(F.timestamp_seconds("midnight"), zone),
            **{
                f"{event}_local": to_local_timestamp(F.timestamp_seconds(event), zone)
                for event in _SUN_EVENTS
            },
        }
    ).selectExpr(
        "spot_id",
        "date_local",
        "timestamp_seconds(midnight) AS date_utc",
        *(f"timestamp_seconds({event}) AS {event}_utc" for event in _SUN_EVENTS),
        *(f"{event}_local" for event in _SUN_EVENTS),
        f"(sunset - sunrise) / {HOUR} AS daylight_duration_hours",
        f"(dusk - dawn) / {HOUR} AS civil_twilight_duration_hours",
        "timestamp_millis((sunrise + sunset) * 500) AS solar_noon_utc",
        _DELIVERY_PRECEDENCE_EXPR,
    )
    return readings.withColumns(
        {
            "daylight_category": labels.day_length("daylight_duration_hours"),
            "surf_light_condition": labels.surf_light("daylight_duration_hours"),
            "month": F.month("date_local").cast("long"),
            "season": labels.season("month(date_local)"),
        }
    )


def stg_sunlight(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row of sun event times per spot and local date."""
    readings = sunlight_readings(bronze, zone)
    return first_per_key(readings, ["spot_id", "date_local"], [PRECEDENCE_COLUMN]).drop(
        PRECEDENCE_COLUMN
    )


def clean_series(series: str, bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build the silver table for the named series."""
    transforms = {
        "rating": stg_rating,
        "surf": stg_surf,
        "swells": stg_swells,
        "wind": partial(stg_wind, zone=zone),
        "tides": stg_tides,
        "weather": stg_weather,
        "sunlight": partial(stg_sunlight, zone=zone),
    }
    return transforms[series](bronze)


def get_precedence_keys(df: DataFrame) -> list[str]:
    """Return the sort keys used to deduplicate readings, or an empty list for a silver table."""
    if PRECEDENCE_COLUMN not in df.columns:
        return []
    return [
        f"{PRECEDENCE_COLUMN}.{field}"
        for field in df.schema[PRECEDENCE_COLUMN].dataType.names
    ]


def deduplicate_readings(df: DataFrame) -> DataFrame:
    """Deduplicate readings by spot and timestamp. A silver table is returned unchanged."""
    if sort_keys := get_precedence_keys(df):
        keys = [*get_area_keys(df), "spot_id", "datetime_utc"]
        return first_per_key(df, keys, sort_keys).drop(PRECEDENCE_COLUMN)
    return df


def build_readings(
    bronze: Mapping[str, DataFrame], zone: str = LOCAL_ZONE, swell_power: bool = False
) -> dict[str, DataFrame]:
    """Return readings to use in place of the silver tables when building gold directly from bronze.

    Duplicates are kept because selecting each hour's first reading removes them in the same
    shuffle. Total swell power is opt-in because it requires shuffling the largest table.
    """
    transforms = {
        "rating": rating_readings,
        "surf": surf_readings,
        "swells": swell_readings if swell_power else swell_candidates,
        "wind": partial(wind_readings, zone=zone),
        "tides": tide_readings,
        "weather": weather_readings,
        "sunlight": partial(sunlight_readings, zone=zone),
    }
    return {series: transforms[series](df) for series, df in bronze.items()}
