"""Backfill stored hourly scores with weather files that arrive after the fact table is built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.functions.times import truncate_to_hour
from swellframe.jobs.layers import FACT_TABLE, build_gold
from swellframe.operators.frames import anti_join
from swellframe.plans import hourly, silver
from swellframe.plans.hourly import SCORED_COLUMNS, SPOT_HOUR_KEY
from swellframe.sources.scratch import materialize
from swellframe.sources.table import MissingTableError
from swellframe.sources.warehouse import Warehouse
from swellframe.sources.weather_csv import parse_lines

SCORED_HOURS_TABLE = "fact_scored_hours"

_WEATHER_MEASURE_COLUMNS = ("temperature_2m_celsius", "precipitation_1h_mm")
_WEATHER_DERIVED_COLUMNS = ("session_potential_score", "is_no_rain")


def store_scored_hours(
    warehouse: Warehouse, hours: DataFrame, tag: str | None = None
) -> None:
    """Write the scores from ``hourly.build_scored_hours`` and the inputs to recompute them."""
    columns = [
        *SCORED_COLUMNS,
        "daylight_duration_hours",
        "has_weather",
        "false AS refreshed",
    ]
    warehouse.table(SCORED_HOURS_TABLE).replace(hours.selectExpr(*columns), tag)


def sync_scores_with_fact(warehouse: Warehouse) -> None:
    """Rebuild the stored scores from the fact table unless they derive from its current version."""
    fact_table = warehouse.table(FACT_TABLE)
    hours = fact_table.read()
    source_tag = f"fact-{fact_table.version().number}"
    if not warehouse.table(SCORED_HOURS_TABLE).has_tag(source_tag):
        store_scored_hours(warehouse, hours, source_tag)


def upsert_late_weather(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert late-arriving weather into stored hours that have none, and return the full table.

    Only the affected partitions are rewritten, and they are committed atomically.
    """
    table = warehouse.table(SCORED_HOURS_TABLE)
    version = table.version()
    if version is None:
        raise MissingTableError(f"store the scored hours at {table.path} first")
    weather = materialize(
        hourly.first_reading_per_hour(_arrivals(lines), _WEATHER_MEASURE_COLUMNS),
        "late-weather",
    )
    table.upsert(weather, fill_weather, version.tag)
    return table.read()


def propagate_to_gold(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append late readings to silver for hours that have none, then rebuild the star schema.

    Marts built afterwards include the new readings. The entire gold layer is rewritten because a
    new weather category renumbers the surrogate keys. Bronze is not updated, so a later full run
    also needs the late files.
    """
    table = warehouse.table("stg_weather")
    late_df = materialize(silver.deduplicate_readings(_arrivals(lines)), "late-weather")
    late_df, existing_df = (
        df.withColumn("hour", truncate_to_hour("datetime_utc"))
        for df in (late_df, table.read(table.periods_of(late_df)))
    )
    table.append(anti_join(late_df, existing_df, ["spot_id", "hour"]).drop("hour"))
    build_gold(warehouse)


def _arrivals(lines: DataFrame) -> DataFrame:
    return silver.weather_readings(
        parse_lines(lines).withColumnRenamed("line_id", "record_id")
    )


def fill_weather(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Fill in missing hourly weather readings and recompute the scores.

    An existing reading always takes precedence, even if all its values are null.
    """
    late_df = weather.select(
        *SPOT_HOUR_KEY, F.struct(*_WEATHER_MEASURE_COLUMNS).alias("late")
    )
    should_fill = "(NOT has_weather AND late IS NOT NULL)"
    updates = {
        **{
            name: F.expr(f"IF({should_fill}, late.{name}, {name})")
            for name in _WEATHER_MEASURE_COLUMNS
        },
        **{
            name: F.expr(f"{name} OR {should_fill}")
            for name in ("has_weather", "refreshed")
        },
    }
    filled_df = hours.join(late_df, list(SPOT_HOUR_KEY), "left").withColumns(updates)
    scores = hourly.score_columns()
    rescored_df = filled_df.withColumns(
        {name: scores[name] for name in _WEATHER_DERIVED_COLUMNS}
    )
    return rescored_df.select(*hours.columns)
