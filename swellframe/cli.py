"""Surf and marine-weather analytics on Spark.

The exit status is 0 on success, 1 if a job failed and 2 for bad arguments or settings.
"""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from swellframe.config import ConfigError, MartSwitches, Settings, load_settings
from swellframe.jobs import backfill, bronze, etl, fetch, late_weather, layers, refresh
from swellframe.jobs.storing import BuildError, raise_on_failures
from swellframe.plans import audit
from swellframe.queries.catalog import QUERIES
from swellframe.session import build_session
from swellframe.sources.feeds import FEED_NAMES, FEEDS, Feed, get_feed
from swellframe.sources.inputs import input_path, read_bronze, read_input
from swellframe.sources.provider import Provider
from swellframe.sources.table import Grain, MissingTableError
from swellframe.sources.warehouse import Warehouse
from swellframe.sources.weather_csv import read_weather_files
from swellframe.streaming import alerts, tides, trackers
from swellframe.streaming.arrivals import read_file_stream

logger = logging.getLogger(__name__)

TOKEN_ENV_VAR = "SWELLFRAME_ACCESS_TOKEN"

STREAM_JOBS = {
    "tides": tides.TideIngest,
    "hazards": alerts.HazardAlerts,
    "ideal": alerts.IdealAlerts,
    "wind": trackers.WindWindows,
    "latest": trackers.LatestConditions,
    "spells": trackers.BigSwellSpells,
}

Command = Callable[[SparkSession, Settings, Namespace], None]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Parameters accepted by some of the predefined queries.
QUERY_OPTIONS = {
    "now": {
        "type": _parse_timestamp,
        "help": "where the look ahead starts; UTC unless it has an offset",
    },
    "today": {"type": date.fromisoformat, "help": "first day of the outlook"},
    "excellent_only": {
        "action": "store_true",
        "help": "keep only excellent hours in the outlook",
    },
    "weekend_only": {
        "action": "store_true",
        "help": "keep only weekends in the outlook",
    },
    "fraction": {"type": float, "help": "share of the records to sample"},
    "seed": {"type": int, "help": "seed of the sample"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Settings are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = load_settings(args.config)
        if args.command is _cmd_query:
            _resolve_query_options(settings, args)
    except ConfigError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swellframe").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), settings, args)
    except (
        BuildError,
        MissingTableError,
        bronze.BadTimeError,
        PySparkException,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _cmd_run(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run the full pipeline, from landed data to tested marts."""
    skipped_stages = [
        *(["bronze"] if args.skip_bronze else []),
        *(etl.TRANSFORMATIONS if args.skip_transform else []),
        *(["tests"] if args.skip_tests else []),
    ]
    warehouse = _get_warehouse(spark, args)
    etl.run_etl(
        warehouse,
        _get_landing_source(args),
        settings,
        args.resume,
        skipped_stages,
        args.stop_after,
    )
    summary = warehouse.table(etl.SUMMARY)
    if args.stop_after == "summary" and summary.exists():
        _show(summary.read())


def _cmd_refresh(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Apply an incremental load to the warehouse layers; rerun to finish an interrupted load."""
    refresh.apply_load(
        _get_warehouse(spark, args),
        *etl.read_landed(spark, _get_landing_source(args)),
        settings,
    )


def _cmd_export(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Export the landed responses and weather lines as files that 'run --files' can load."""
    etl.export_files(spark, args.data, args.output)


def _cmd_fetch(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Fetch the planned windows that have no logged success, and land the responses."""
    start = args.start_date or settings.start_date
    end = args.start_date or settings.end_date
    windows = audit.plan_windows(
        read_input(spark, args.data, "spots"), start, end, _select_feeds(args)
    )
    log_table = _get_warehouse(spark, args).table(bronze.LOG)
    if log_table.exists():
        windows = audit.windows_to_reload(windows, log_table.read())
    provider = Provider(
        args.url, os.environ.get(TOKEN_ENV_VAR), args.connections, args.pause
    )
    fetch.fetch_windows(windows, provider, args.data)


def _cmd_bronze(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Load the landed responses into bronze; with a start date, load only that window."""
    warehouse = _get_warehouse(spark, args)
    payloads = _read_payloads(spark, args)
    if settings.archive_responses:
        bronze.archive_of(warehouse).add(payloads)
    if args.start_date is None:
        summary = warehouse.table(bronze.LOAD_SUMMARY)
        summary.replace(
            bronze.load_feeds(warehouse, payloads, settings, _select_feeds(args))
        )
        _show(summary.read(), whole_in=bronze.LOAD_SUMMARY)
        return
    for feed in _select_feeds(args):
        window_df = bronze.load_window(
            warehouse, payloads, feed, args.start_date, settings
        )
        logger.info(
            "%s has %d rows from %s", feed.name, window_df.count(), args.start_date
        )


def _cmd_adopt(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Overwrite the bronze tables and ingestion log with copies from the data directory."""
    warehouse = _get_warehouse(spark, args)
    backfill.adopt(warehouse, read_bronze(spark, args.data))
    warehouse.table(bronze.LOG).replace(read_input(spark, args.data, "ingestion_log"))


def _cmd_weather(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Import weather files into bronze, and quarantine invalid lines."""
    bronze.import_weather(
        _get_warehouse(spark, args), _lines(spark, args), settings, args.strict
    )


def _cmd_late_weather(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Backfill missing weather in existing hourly records from late-arriving files."""
    warehouse = _get_warehouse(spark, args)
    lines = _lines(spark, args)
    late_weather.sync_scores_with_fact(warehouse)
    scored_hours = late_weather.upsert_late_weather(warehouse, lines)
    _show(scored_hours.filter("refreshed"), whole_in=late_weather.SCORED_HOURS_TABLE)
    if not args.scores_only:
        late_weather.propagate_to_gold(warehouse, lines)


def _cmd_backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Insert landed readings that are missing from bronze, leaving existing rows unchanged."""
    payloads = _read_payloads(spark, args)
    for feed in _select_feeds(args):
        backfill.backfill(_get_warehouse(spark, args), payloads, feed, args.start_date)


def _cmd_repair(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Repair the windows logged as failed, using newly landed responses."""
    warehouse = _get_warehouse(spark, args)
    payloads = _read_payloads(spark, args)
    ingestion_log = warehouse.table(bronze.LOG).read()
    report = backfill.repair_windows(
        warehouse, audit.failed_windows(ingestion_log), payloads, ingestion_log
    )
    _show(report, whole_in=backfill.REPAIR_REPORT)


def _cmd_marts(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Build the enabled marts, or one by name, from the stored star schema."""
    if args.name:
        settings = replace(settings, marts=MartSwitches.only(args.name))
    warehouse = _get_warehouse(spark, args)
    failures = layers.build_marts(warehouse, layers.read_star(warehouse), settings)
    _show(layers.mart_report(warehouse, settings.marts.enabled(), failures))
    raise_on_failures(failures)


def _cmd_stream(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run a streaming job over files arriving in the data directory's tables."""
    job_cls = STREAM_JOBS[args.job]
    static_inputs = {
        table: read_input(spark, args.data, table) for table in job_cls.fixed_inputs
    }
    job = job_cls(
        spark,
        f"{args.warehouse}/streams/{args.job}",
        settings,
        args.grain,
        static_inputs,
    )
    streams = [
        read_file_stream(
            spark, input_path(args.data, table), table, args.files_per_batch
        )
        for table in job_cls.inputs
    ]
    job.start(*streams, interval=args.every).awaitTermination()


def _cmd_compact(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Compact a table's small files and list its unreferenced directories."""
    table = _get_warehouse(spark, args).table(args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _cmd_sql(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    _get_warehouse(spark, args).register_views(args.since, args.until)
    _write_or_show(spark.sql(args.statement), args)


def _cmd_query(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _write_or_show(
        QUERIES[args.name](spark, args.data, **_resolve_query_options(settings, args)),
        args,
    )


def _resolve_query_options(settings: Settings, args: Namespace) -> dict[str, object]:
    """Return the supplied query options, raising ``ConfigError`` if any are unsupported."""
    options = {
        name: getattr(args, name) for name in QUERY_OPTIONS if hasattr(args, name)
    }
    if args.config:
        options["settings"] = settings
    if unsupported := options.keys() - inspect.signature(QUERIES[args.name]).parameters:
        raise ConfigError(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    return options


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.grain)


def _select_feeds(args: Namespace) -> Sequence[Feed]:
    return [get_feed(args.feed)] if args.feed else FEEDS


def _get_landing_source(args: Namespace) -> str | etl.LandedFiles:
    weather_dir = args.weather_files or f"{args.files}/weather"
    return args.data or etl.LandedFiles(args.files, weather_dir, args.spot_id)


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return etl.read_responses(spark, args.files, args.spot_id)
    return read_input(spark, args.data, "feed_payloads")


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_weather_files(spark, args.files, args.spot_id)
    return read_input(spark, args.data, "weather_lines")


def _show(df: DataFrame, whole_in: str | None = None) -> None:
    df.show(50, truncate=False)
    if whole_in:
        logger.info("all rows are stored in the table %s", whole_in)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swellframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    data_opts = make_parent_parser()
    data_opts.add_argument("--data", required=True, help="folder with the input tables")
    warehouse_opts = make_parent_parser()
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder with the stored tables"
    )
    warehouse_opts.add_argument("--config", help="TOML file with settings")
    warehouse_opts.add_argument(
        "--grain",
        choices=get_args(Grain),
        default="month",
        help="time in one partition of a table that is written anew (default: month)",
    )
    window_opts = make_parent_parser()
    window_opts.add_argument("--feed", choices=FEED_NAMES, help="only this feed")
    window_opts.add_argument(
        "--start-date", type=date.fromisoformat, help="only this window"
    )
    landing_opts = make_parent_parser()
    source_group = landing_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the input tables")
    source_group.add_argument(
        "--files", help="folder with the landed files, below spot_id=<id> or not"
    )
    landing_opts.add_argument(
        "--spot-id", type=int, default=0, help="for files below no spot_id=<id>"
    )
    weather_opts = make_parent_parser()
    weather_opts.add_argument(
        "--weather-files", help="with --files: their folder (default: FILES/weather)"
    )
    output_opts = make_parent_parser()
    output_opts.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    run_parser = add_command(
        "run", _cmd_run, landing_opts, weather_opts, warehouse_opts
    )
    run_parser.add_argument(
        "--skip-bronze", action="store_true", help="start from the stored bronze"
    )
    run_parser.add_argument(
        "--skip-transform", action="store_true", help="build no silver, gold or marts"
    )
    run_parser.add_argument(
        "--skip-tests", action="store_true", help="run no data tests"
    )
    run_parser.add_argument(
        "--stop-after", choices=etl.STAGES, default="summary", help="the last stage"
    )
    run_parser.add_argument(
        "--resume", metavar="RUN_ID", help="finish the run with this id"
    )

    add_command("refresh", _cmd_refresh, landing_opts, weather_opts, warehouse_opts)
    export_parser = add_command("export", _cmd_export, data_opts)
    export_parser.add_argument(
        "--output", required=True, help="new folder for the files"
    )
    export_parser.set_defaults(config=None)

    fetch_parser = add_command(
        "fetch", _cmd_fetch, data_opts, warehouse_opts, window_opts
    )
    fetch_parser.add_argument(
        "--url", required=True, help=f"base address; token in ${TOKEN_ENV_VAR}"
    )
    fetch_parser.add_argument(
        "--connections", type=int, default=2, help="requests open at once"
    )
    fetch_parser.add_argument(
        "--pause", type=float, default=2.0, help="seconds after each request"
    )

    add_command("bronze", _cmd_bronze, landing_opts, warehouse_opts, window_opts)
    add_command("adopt", _cmd_adopt, data_opts, warehouse_opts)
    weather_parser = add_command("weather", _cmd_weather, landing_opts, warehouse_opts)
    weather_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )
    late_weather_parser = add_command(
        "late-weather", _cmd_late_weather, landing_opts, warehouse_opts
    )
    late_weather_parser.add_argument(
        "--scores-only", action="store_true", help="leave silver and gold alone"
    )
    add_command("backfill", _cmd_backfill, landing_opts, warehouse_opts, window_opts)
    add_command("repair", _cmd_repair, landing_opts, warehouse_opts)

    marts_parser = add_command("marts", _cmd_marts, warehouse_opts)
    marts_parser.add_argument(
        "--name", choices=[*layers.CONDITION_MARTS, *layers.ANALYSIS_MARTS]
    )

    stream_parser = add_command("stream", _cmd_stream, data_opts, warehouse_opts)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1_000)

    add_command("compact", _cmd_compact, warehouse_opts).add_argument("table")
    sql_parser = add_command("sql", _cmd_sql, warehouse_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--since", type=date.fromisoformat, help="read no hour of an earlier UTC date"
    )
    sql_parser.add_argument(
        "--until", type=date.fromisoformat, help="read no hour of a later UTC date"
    )
    query_parser = add_command("query", _cmd_query, data_opts, output_opts)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--config", help="TOML file with settings, for a query that has thresholds"
    )
    for name, option_kwargs in QUERY_OPTIONS.items():
        query_parser.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option_kwargs
        )
    return parser
