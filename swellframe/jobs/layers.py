"""Build and write the silver, gold and mart layers.

Each build function overwrites its tables. Given a ``run_id``, it skips tables already written by
that run, so an interrupted run can resume.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.config import DEFAULT_SETTINGS, Settings, Thresholds
from swellframe.functions.times import to_local_date
from swellframe.jobs.storing import Builders, Failures, raise_on_failures, store_tables
from swellframe.operators.areas import (
    AreaPartitioning,
    SizedFrame,
    SizeStats,
    with_size_bound,
    plan_partitioning,
    repartition_by_area,
    compute_size_stats,
)
from swellframe.operators.frames import union_with_label
from swellframe.plans import condition_marts, marts, sessions, silver, star
from swellframe.plans.star import DIMENSION_KEYS, Star
from swellframe.session import use_row_limited_batches
from swellframe.sources.inputs import ALL_SERIES, HOURLY_SERIES, reading_time
from swellframe.sources.warehouse import Warehouse

# Size statistics for the hourly bronze series cleaned in a run; upper bounds for the silver tables.
Sizes = Mapping[str, SizeStats]

FACT_TABLE = "fact_surf_conditions"
RECOMMENDATIONS_TABLE = "mart_session_recommendations"
SILVER_TABLES = tuple(f"stg_{series}" for series in ALL_SERIES)
GOLD_TABLES = (*DIMENSION_KEYS, FACT_TABLE)

ANALYSIS_MARTS: dict[str, Callable[[Star], DataFrame]] = {
    "mart_best_surf_times": lambda gold: marts.mart_best_surf_times(gold.fact),
    "mart_rain_analysis": lambda gold: marts.mart_rain_analysis(gold.fact),
    "mart_swell_patterns": lambda gold: marts.mart_swell_patterns(
        gold.fact, gold.dim_swell
    ),
    "mart_seasonal_insights": lambda gold: marts.mart_seasonal_insights(gold.fact),
    "mart_session_recommendations": lambda gold: sessions.mart_session_recommendations(
        gold.fact
    ),
    "mart_weather_insights": lambda gold: marts.mart_weather_insights(
        gold.fact, gold.dim_weather
    ),
}
CONDITION_MARTS: dict[str, Callable[[DataFrame, Thresholds], DataFrame]] = {
    "mart_rain_surf_analysis": condition_marts.mart_rain_surf_analysis,
    "mart_surf_quality_trends": condition_marts.mart_surf_quality_trends,
    "mart_ideal_conditions": condition_marts.mart_ideal_conditions,
    "mart_wind_analysis": condition_marts.mart_wind_analysis,
    "mart_seasonal_patterns": condition_marts.mart_seasonal_patterns,
    "mart_surf_alerts": condition_marts.mart_surf_alerts,
}

# Mart columns that count the hours aggregated into a row. Marts without one have hourly grain.
_HOUR_COUNT_COLUMNS = (
    "total_observations",
    "total_sessions",
    "total_occurrences",
    "total_hours",
)

# Bronze columns unused by silver. Spark cannot prune columns once they are packed into a packet.
_BRONZE_ONLY_COLUMNS = (
    "fetch_id",
    "line_id",
    "record_pos",
    "load_number",
    "loaded_at",
    "start_date",
    "origin",
    "datetime_local",
    "utc_offset",
    "total_power",
)


def repartition_bronze(
    series: str, df: DataFrame, size_stats: SizeStats | None = None
) -> DataFrame:
    """Repartition a bronze series so that cleaning and writing it need no further shuffle.

    Sunlight is returned unchanged because it has only one row per day and uses local dates.
    """
    if series not in HOURLY_SERIES:
        return df
    readings = df.drop(*_BRONZE_ONLY_COLUMNS).withColumn(
        "datetime_utc", reading_time(series)
    )
    return repartition_by_area(
        readings,
        plan_partitioning(SizedFrame(readings, size_stats) if size_stats else readings),
    )


def build_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
    run_id: str | None = None,
) -> Sizes:
    """Clean the seven bronze series into silver tables and return the size statistics computed."""
    sizes = {}

    def clean_bronze_series(series: str) -> DataFrame:
        df = bronze[series]
        if series in HOURLY_SERIES:
            sizes[series] = compute_size_stats(
                df.withColumn("datetime_utc", reading_time(series))
            )
        repartitioned_df = repartition_bronze(series, df, sizes.get(series))
        return silver.clean_series(series, repartitioned_df, settings.time_zone)

    builders = {
        f"stg_{series}": partial(clean_bronze_series, series) for series in bronze
    }
    raise_on_failures(store_tables(warehouse, builders, run_id, bulk=builders))
    return sizes


def read_silver(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the silver tables, keyed by series."""
    return dict(zip(ALL_SERIES, warehouse.read(SILVER_TABLES).values(), strict=True))


def build_dimensions(
    warehouse: Warehouse,
    series: Mapping[str, DataFrame],
    run_id: str | None = None,
    sizes: Sizes | None = None,
) -> None:
    """Build and write the date, swell and weather dimensions from the silver series."""
    weather_inputs = series["wind"], series["weather"]
    builders = {
        "dim_date": partial(star.dim_date, series["surf"]),
        "dim_swell": partial(star.dim_swell, series["swells"]),
        "dim_weather": lambda: star.dim_weather(
            *weather_inputs, _get_areas(series, ["wind", "weather"], sizes)
        ),
    }
    with use_row_limited_batches(warehouse.spark):
        raise_on_failures(store_tables(warehouse, builders, run_id))


def build_fact(
    warehouse: Warehouse,
    series: Mapping[str, DataFrame],
    run_id: str | None = None,
    sizes: Sizes | None = None,
) -> None:
    """Write the hourly fact table from silver, with foreign keys to the stored dimensions."""

    def build_fact_df() -> DataFrame:
        dimensions = warehouse.read(DIMENSION_KEYS).values()
        areas = _get_areas(series, HOURLY_SERIES, sizes)
        return star.fact_surf_conditions(series, *dimensions, areas=areas)

    raise_on_failures(
        store_tables(warehouse, {FACT_TABLE: build_fact_df}, run_id, bulk=[FACT_TABLE])
    )


def build_gold(warehouse: Warehouse) -> None:
    """Build and write the star schema from silver. Raise an error naming any missing tables."""
    series = read_silver(warehouse)
    build_dimensions(warehouse, series)
    build_fact(warehouse, series)


def read_star(warehouse: Warehouse) -> Star:
    """Read the star schema from the warehouse."""
    return Star(*warehouse.read([FACT_TABLE, *DIMENSION_KEYS]).values())


def condition_mart_builders(fact: DataFrame, settings: Settings) -> Builders:
    """Return builders for the enabled threshold-based marts, which need no dimension tables."""
    return {
        name: partial(build_mart, fact, settings.thresholds)
        for name, build_mart in CONDITION_MARTS.items()
        if name in settings.marts.enabled()
    }


def build_marts(
    warehouse: Warehouse,
    gold: Star,
    settings: Settings = DEFAULT_SETTINGS,
    run_id: str | None = None,
) -> Failures:
    """Write the enabled marts and return any failures. A failed mart does not stop the others."""
    enabled = settings.marts.enabled()
    analysis_builders = {
        name: partial(build_mart, gold)
        for name, build_mart in ANALYSIS_MARTS.items()
        if name in enabled
    }
    builders = {**analysis_builders, **condition_mart_builders(gold.fact, settings)}
    return store_tables(
        warehouse, builders, run_id, bulk={RECOMMENDATIONS_TABLE} & {*builders}
    )


def gold_report(gold: Star) -> DataFrame:
    """Report each gold table's row count, date range and number of fact rows with matching keys."""
    dimensions = {name: getattr(gold, name) for name in DIMENSION_KEYS}
    joined_df = gold.fact
    for name, join_key in DIMENSION_KEYS.items():
        keys_df = dimensions[name].selectExpr(join_key, f"true AS {name}")
        # Broadcast to avoid skew: one category can cover most hours, and the fixed set of
        # category labels bounds the dimension's size.
        joined_df = joined_df.join(
            keys_df if name == "dim_date" else F.broadcast(keys_df), join_key, "left"
        )
    match_counts = joined_df.selectExpr(
        *(f"count({name}) AS {name}" for name in dimensions),
        f"count_if({' AND '.join(dimensions)}) AS {FACT_TABLE}",
    ).unpivot([], None, "table_name", "linked_facts")

    def summarize_table(df: DataFrame) -> DataFrame:
        date_expr = "full_date" if "full_date" in df.columns else "date(NULL)"
        return df.selectExpr(
            "count(*) AS row_count",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
        )

    tables = {
        **dimensions,
        FACT_TABLE: gold.fact.withColumn("full_date", to_local_date("datetime_utc")),
    }
    table_stats = union_with_label(
        {name: summarize_table(df) for name, df in tables.items()}, "table_name"
    )
    return table_stats.join(match_counts, "table_name")


def mart_report(
    warehouse: Warehouse, names: Iterable[str], failures: Failures
) -> DataFrame:
    """Report each mart's write status, row count and number of hours covered."""
    single_row_df = warehouse.spark.range(1)
    failed_df = single_row_df.selectExpr(
        "'failed' AS status",
        "bigint(NULL) AS row_count",
        "bigint(NULL) AS hours_covered",
    )

    def summarize_mart(name: str) -> DataFrame:
        df = warehouse.table(name).read()
        hours_expr = next(
            (column for column in _HOUR_COUNT_COLUMNS if column in df.columns), "1"
        )
        return df.selectExpr(
            "'stored' AS status",
            "count(*) AS row_count",
            f"coalesce(sum({hours_expr}), 0) AS hours_covered",
        )

    summaries = {
        name: failed_df if name in failures else summarize_mart(name) for name in names
    }
    return union_with_label(summaries or {"none": failed_df.limit(0)}, "table_name")


def _get_areas(
    series: Mapping[str, DataFrame], names: Iterable[str], sizes: Sizes | None
) -> AreaPartitioning | None:
    """Plan area partitioning for the named silver series. Known bronze sizes avoid a recount."""
    return plan_partitioning(
        *(with_size_bound(series[name], (sizes or {}).get(name)) for name in names)
    )
