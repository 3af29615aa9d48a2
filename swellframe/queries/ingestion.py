"""Ingestion queries over newly landed provider responses and weather files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swellframe.config import DEFAULT_SETTINGS, Settings
from swellframe.functions.times import (
    to_local_date,
    epoch_to_timestamp,
    to_local_timestamp,
)
from swellframe.jobs import backfill, bronze
from swellframe.plans import audit
from swellframe.session import small_sorts
from swellframe.sources import feeds
from swellframe.sources.archive import Archive, with_archive_place
from swellframe.sources.inputs import read_bronze, read_input
from swellframe.sources.payloads import clip_to_end_date, parse_responses, read_records
from swellframe.sources.scratch import create_scratch_folder
from swellframe.sources.warehouse import Warehouse
from swellframe.sources.weather_csv import rejected_lines

_RECORD_KEY = ("fetch_id", "record_pos")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "feed_payloads")


def _records(
    spark: SparkSession, data_dir: str, settings: Settings, *wanted: feeds.Feed
) -> DataFrame:
    records = read_records(_read_payloads(spark, data_dir), *wanted)
    return clip_to_end_date(records, settings.end_date, settings.time_zone)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success or failure status and record count of each landed response."""
    return audit.fetch_outcomes(
        parse_responses(_read_payloads(spark, data_dir), keep_records=False)
    )


def flatten_hourly_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten the rating, surf, wind and tide payloads into one typed table in a single pass."""
    hourly_feeds = (feeds.RATING, feeds.SURF, feeds.WIND, feeds.TIDES)
    measures = [column for feed in hourly_feeds for column in feed.measures]
    return _records(spark, data_dir, settings, *hourly_feeds).select(
        *_RECORD_KEY, "spot_id", "feed", "datetime_utc", *measures
    )


def flatten_swell_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per swell component, with its parent record's time, offset and power."""
    return _records(spark, data_dir, settings, feeds.SWELLS).select(
        *_RECORD_KEY,
        "slot",
        "spot_id",
        "epoch_s",
        "datetime_utc",
        *feeds.SWELLS.measures,
    )


def flatten_sunlight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten the daily sunlight records and convert their five epoch fields to timestamps."""
    return _records(spark, data_dir, settings, feeds.SUNLIGHT).select(
        *_RECORD_KEY,
        "spot_id",
        to_local_date("datetime_utc", settings.time_zone).alias("date_local"),
        *(epoch_to_timestamp(column).alias(column) for column in feeds.SUNLIGHT.epochs),
    )


def bronze_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load all six feeds into bronze and report stored and dropped rows per feed and spot."""
    return bronze.load_feeds(
        Warehouse.temporary(spark), _read_payloads(spark, data_dir), settings
    )


def bronze_single_window(
    spark: SparkSession,
    data_dir: str,
    feed: str = "wind",
    start_date: date = date(2021, 8, 31),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load one window of one feed into bronze, and return its stored rows."""
    feed_spec = feeds.get_feed(feed)
    warehouse = Warehouse.temporary(spark)
    payloads = _read_payloads(spark, data_dir)
    return bronze.load_window(
        warehouse, payloads, feed_spec, start_date, settings
    ).select(
        *_RECORD_KEY,
        "spot_id",
        "datetime_utc",
        to_local_timestamp("datetime_utc", settings.time_zone).alias("datetime_local"),
        *feed_spec.measures,
    )


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each window's latest JSON response, and return the checksummed manifest."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive.add(_read_payloads(spark, data_dir))
    return archive.manifest.read().drop("fetched_at", "saved_at")


def fetch_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and log the responses, then join each logged fetch to its window's archived body."""
    warehouse = Warehouse.temporary(spark)
    payloads = _read_payloads(spark, data_dir)
    archive = bronze.archive_of(warehouse)
    archive.add(payloads)
    responses = parse_responses(payloads, keep_records=False)
    bronze.log_outcomes(warehouse, with_archive_place(responses))
    return audit.fetch_audit_trail(warehouse.table(bronze.LOG).read(), archive.bodies())


def ingestion_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the ingestion log with previously unlogged fetches appended."""
    warehouse = Warehouse.temporary(spark)
    log = warehouse.table(bronze.LOG)
    log.replace(read_input(spark, data_dir, "ingestion_log"))
    bronze.log_outcomes(
        warehouse, parse_responses(_read_payloads(spark, data_dir), keep_records=False)
    )
    return log.read().selectExpr(
        "fetch_id",
        *audit.WINDOW,
        "status",
        "row_count",
        "duration_ms",
        "run_id IS NOT NULL AS is_new",
    )


def windows_to_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return planned windows that failed or were never attempted, for the spots in the log."""
    log = read_input(spark, data_dir, "ingestion_log")
    planned_windows = audit.plan_windows(log, settings.start_date, settings.end_date)
    return audit.windows_to_reload(planned_windows, log)


def repair_failed_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair a copy of the bronze tables from new responses, and report on each failed window."""
    warehouse = Warehouse.temporary(spark)
    backfill.adopt(warehouse, read_bronze(spark, data_dir, feeds.FEED_NAMES))
    failed_windows = windows_to_reload(spark, data_dir, settings).filter(
        "reason = 'failed'"
    )
    log = read_input(spark, data_dir, "ingestion_log")
    return backfill.repair_windows(
        warehouse, failed_windows, _read_payloads(spark, data_dir), log
    )


def _run_backfill(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    existing = read_input(spark, data_dir, f"bronze_{feed.name}")
    with small_sorts(existing):
        backfill.adopt(
            warehouse, {feed.name: backfill.distinct_readings(existing, feed)}
        )
    return backfill.backfill(warehouse, _read_payloads(spark, data_dir), feed)


def backfill_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in a deduplicated copy of bronze wind from landed responses."""
    return _run_backfill(spark, data_dir, feeds.WIND).select(
        "spot_id", "epoch_s", "datetime_utc", *feeds.WIND.measures, "fetch_id", "origin"
    )


def backfill_swells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing components in a deduplicated copy of bronze swells from landed responses."""
    key_columns = backfill.reading_identity(feeds.SWELLS)
    return _run_backfill(spark, data_dir, feeds.SWELLS).select(*key_columns, "origin")


def weather_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the weather files into the bronze CSV and read the stored rows back."""
    warehouse = Warehouse.temporary(spark)
    bronze.import_weather(warehouse, read_input(spark, data_dir, "weather_lines"))
    return warehouse.table(bronze.WEATHER).read()


def weather_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid weather lines and return them with their rejection reasons."""
    quarantine = Warehouse.temporary(spark).table(bronze.WEATHER_REJECTS)
    quarantine.replace(rejected_lines(read_input(spark, data_dir, "weather_lines")))
    return quarantine.read()
