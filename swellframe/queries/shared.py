"""Shared helpers for loading and materializing query inputs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swellframe.jobs.storing import raise_on_failures, run_concurrently
from swellframe.plans import hourly, silver, star
from swellframe.sources.inputs import ALL_SERIES, TimeRange, read_bronze
from swellframe.sources.scratch import materialize


def load_scored_hours(
    spark: SparkSession,
    data_dir: str,
    series: Sequence[str] = ALL_SERIES,
    during: TimeRange | None = None,
) -> DataFrame:
    """Build scored hours from a data directory, reading only the given series and time range."""
    return hourly.scored_hours(
        silver.build_readings(read_bronze(spark, data_dir, series, during))
    )


def materialize_hours(hours: DataFrame, *measures: str) -> DataFrame:
    """Materialize hourly data for reuse across marts, so bronze is aligned only once.

    The given measures are written to shared scratch storage. Scores are recomputed on read.
    """
    measures_df = hours.select(*hourly.SPOT_HOUR_KEY, *dict.fromkeys(measures))
    return hourly.with_scores(materialize(measures_df, "hours"))


def materialize_series(
    spark: SparkSession,
    data_dir: str,
    series: Sequence[str] = ALL_SERIES,
    shared: Sequence[str] = star.DIMENSION_SERIES,
    swell_power: bool = False,
) -> dict[str, DataFrame]:
    """Return ``silver.build_readings`` output with the ``shared`` series materialized.

    Each shared series is deduplicated, projected to its hourly measures and written to shared
    scratch storage, so building both a dimension and the hourly data scans bronze only once.
    """
    readings = silver.build_readings(
        read_bronze(spark, data_dir, series), swell_power=swell_power
    )

    def deduplicate_and_materialize(name: str) -> None:
        deduped_df = silver.deduplicate_readings(readings[name])
        measures = [
            col for col in hourly.HOURLY_MEASURES[name] if col in deduped_df.columns
        ]
        readings[name] = materialize(
            deduped_df.select(*hourly.SPOT_HOUR_KEY, *measures), name
        )

    raise_on_failures(
        run_concurrently(
            spark, {name: partial(deduplicate_and_materialize, name) for name in shared}
        )
    )
    return readings


def build_star_from_hours(
    series: Mapping[str, DataFrame], hours: DataFrame
) -> star.Star:
    """Build a star schema from scored hours, omitting ``fact_id`` to avoid its shuffle."""
    dimensions = star.build_dimensions(series)
    return star.Star(star.with_keys(hours, *dimensions), *dimensions)
