"""Queries that replay historical data through the streaming jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.sources.inputs import read_input
from swellframe.sources.scratch import create_scratch_folder
from swellframe.streaming.alerts import HazardAlerts, IdealAlerts
from swellframe.streaming.arrivals import replay_table
from swellframe.streaming.job import StreamJob
from swellframe.streaming.tides import TideIngest
from swellframe.streaming.trackers import BigSwellSpells, LatestConditions, WindWindows


def _replay_streams(
    kind: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    static_dfs = {
        table: read_input(spark, data_dir, table) for table in kind.fixed_inputs
    }
    streams = [
        replay_table(spark, data_dir, table, columns)
        for table, columns in kind.inputs.items()
    ]
    # Each replay batch spans years, so partitioning would only increase the file count.
    job = kind(
        spark,
        create_scratch_folder(spark, "stream"),
        settings,
        grain="whole",
        fixed=static_dfs,
    )
    return job.catch_up(*streams)


def stream_tide_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally build the deduplicated tide table from overlapping responses."""
    return _replay_streams(TideIngest, spark, data_dir, settings).drop("record_pos")


def stream_hazard_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit safety alerts for strong wind, heavy rain and high waves from the weather stream."""
    return _replay_streams(HazardAlerts, spark, data_dir, settings)


def stream_ideal_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit one alert per spot and hour when the surf and weather streams show ideal conditions."""
    return _replay_streams(IdealAlerts, spark, data_dir, settings)


def stream_wind_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wind speed and peak gust per spot over six-hour sliding windows."""
    return _replay_streams(WindWindows, spark, data_dir).drop(
        "speed_sum", "speed_count"
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather and sea state for each spot."""
    return _replay_streams(LatestConditions, spark, data_dir)


def stream_big_swell_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize big-swell readings so each swell event produces a single alert."""
    return _replay_streams(BigSwellSpells, spark, data_dir, settings)
