"""Command-line interface with one subcommand per job, for use by a scheduler or an operator.

Reports are written to standard output as JSON lines. The exit status is 0 on success, 1 if any
source, request or check failed, and 2 if the arguments are invalid.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart import schemas
from aeromart.operators import runs, watermarks
from aeromart.operators.date_ranges import with_date_range
from aeromart.operators.deliveries import rejected_rows
from aeromart.operators.status import RECENT_RUN_LIMIT
from aeromart.plans import backfill, flat, marts, status, trials, wide
from aeromart.plans.bootstrap import bootstrap
from aeromart.plans.corrections import apply_correction
from aeromart.plans.deliveries import upsert_deliveries
from aeromart.plans.fetch import FetchedBatch, Fetcher
from aeromart.plans.incremental import IncrementalJob
from aeromart.plans.load import load_range
from aeromart.plans.maintenance import maintain, tidy_run, unused_folders
from aeromart.plans.namespaces import Namespaces, attach, publish_namespaces
from aeromart.plans.progress import CHECKS_FAILED, HELD, LOAD_FAILED
from aeromart.plans.quarantine import quarantine_readings
from aeromart.plans.repartition import repartition
from aeromart.runtime import build_session, log, utc_now
from aeromart.sinks.findings import FINDINGS_DIR
from aeromart.sinks.table import GRACE_PERIOD, Table
from aeromart.sinks.warehouse import DEFAULT_BUCKETS, Warehouse
from aeromart.sources import landing
from aeromart.sources.csv_files import read_csv, register_csv
from aeromart.sources.feed import CachedFeedProvider, Feed, FeedOptions
from aeromart.sources.fetch import FAILED
from aeromart.sources.seeds import Seeds
from aeromart.sources.service import RetryPolicy, HttpService, ServiceError
from aeromart.streaming.live_tables import build_live_tables
from aeromart.streaming.payload_load import PayloadStream
from aeromart.streaming.runner import stream_parquet
from aeromart.streaming.warehouse_run import WarehouseStream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool]

_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_KWARGS = {"action": "store_true"}
_OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "mart": {"help": "folder of the marts, if not WAREHOUSE/mart"},
    "period": {
        "choices": ["month", "day"],
        "help": "of a new warehouse; a day unless given",
    },
    "buckets": {
        "type": int,
        "help": f"source buckets of a new warehouse; {DEFAULT_BUCKETS} unless given",
    },
    "landing": {"required": True, "help": "folder of landed responses and catalogs"},
    "settings": {
        "required": True,
        "help": "JSON lines of source_type, station_id, blocked_dates",
    },
    "seeds": {"required": True, "help": "folder of stations.csv and wind_sectors.csv"},
    "input": {"required": True, "help": "folder of files to read"},
    "input-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "from-date": {**_DATE_KWARGS, "default": watermarks.BOOTSTRAP_DATE},
    "to-date": {**_DATE_KWARGS, "help": "today unless given"},
    "today": {**_DATE_KWARGS, "help": "the UTC date unless given"},
    "findings": {"help": "folder for reports of what was skipped or refused"},
    "source-key": {
        "action": "extend",
        "type": lambda keys: keys.split(","),
        "dest": "keys",
    },
    "max-days": {"type": int, "default": watermarks.MAX_DAYS_PER_RUN},
    "chunk-days": {"type": int, "default": backfill.CHUNK_DAYS},
    "wave-chunks": {
        "type": int,
        "default": backfill.CHUNKS_PER_WAVE,
        "help": "loaded at a time",
    },
    "restart": {
        **_FLAG_KWARGS,
        "help": "start over, even if this very backfill was stopped midway",
    },
    "url": {
        "help": "fetch from this service, instead of reading what has already landed"
    },
    "locale": {"default": HttpService.locale},
    "timeout": {
        "type": float,
        "default": HttpService.timeout_seconds,
        "help": "seconds",
    },
    "attempts": {"type": int, "default": RetryPolicy.attempts},
    "shortest-split-days": {"type": int, "default": RetryPolicy.shortest_split_days},
    "air-window-days": {"type": int, "default": FeedOptions.air_window_days},
    "pollen-window-days": {"type": int, "default": FeedOptions.pollen_window_days},
    "site-code-field": {"default": FeedOptions.site_code_field},
    "connections": {"type": int, "default": 8, "help": "requests in flight at a time"},
    "dry-run": {**_FLAG_KWARGS, "help": "validate and profile, but write no table"},
    "refresh-dimensions": {**_FLAG_KWARGS, "help": "also refresh the flat dimensions"},
    "catch-up": {
        **_FLAG_KWARGS,
        "help": "repeat until every source is current or stuck",
    },
    "strict": {
        **_FLAG_KWARGS,
        "help": "hold all watermarks if any load or check fails",
    },
    "keep-watermarks": {**_FLAG_KWARGS, "help": "do not move any watermark"},
    "mode": {"choices": [wide.REPLACE, wide.UPDATE], "required": True},
    "indicator-limit": {"type": int, "default": status.INDICATOR_LIMIT},
    "audit-limit": {"type": int, "default": RECENT_RUN_LIMIT},
    "save-to": {"help": "folder to write the report to, instead of printing it"},
    "read-only": {
        **_FLAG_KWARGS,
        "help": "do not store the totals that spare the next report its scan",
    },
    "trial": {"required": True, "help": "a new folder for the trial warehouse"},
    "pause": {
        "type": float,
        "help": "keep going, and wait this many seconds between passes",
    },
    "dismiss-refused": {
        **_FLAG_KWARGS,
        "help": "first give up on the responses that were refused",
    },
    "grace": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": GRACE_PERIOD,
        "help": "hours for which superseded files are left to their readers",
    },
    "table": {"choices": list(build_live_tables()), "required": True},
    "interval": {
        "help": "keep polling, as in '5 minutes', instead of ending when caught up"
    },
    "statement": {"required": True, "help": "SQL over the tables and views, by name"},
    "dates": {
        **_DATE_KWARGS,
        "nargs": 2,
        "help": "confine the star schema to a first and a last day",
    },
    "csv": {"nargs": 2, "action": "append", "default": [], "metavar": ("VIEW", "PATH")},
    "attach": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("WAREHOUSE", "RAW", "MART"),
        "help": "also reach a warehouse by qualified name, in these two namespaces",
    },
}
_WAREHOUSE_OPTIONS = "warehouse mart period buckets"
_FEED_OPTIONS = """
    landing settings findings url locale timeout attempts connections shortest-split-days
    air-window-days pollen-window-days site-code-field
"""
_INPUT_OPTIONS = "input input-format"
_STREAM_OPTIONS = "landing settings findings site-code-field grace"
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, " ".join(options).split())
        return handler

    return register


@_command("bootstrap", _WAREHOUSE_OPTIONS)
def _bootstrap(spark: SparkSession, args: Arguments) -> bool:
    """Create missing tables and migrate data from older layouts."""
    bootstrap(_warehouse(spark, args))
    return True


@_command("fetch", _FEED_OPTIONS, "from-date to-date source-key")
def _fetch(spark: SparkSession, args: Arguments) -> bool:
    """Fetch the catalogs and a date range into the landing zone, without loading them."""
    if not args.url:
        raise ValueError("there is nothing to fetch from without --url")
    _, batch = _fetch_range(spark, args)
    return _print_and_check_report(batch.request_log(), "outcome", FAILED)


@_command(
    "load",
    _WAREHOUSE_OPTIONS,
    _FEED_OPTIONS,
    "from-date to-date source-key dry-run refresh-dimensions",
)
def _load(spark: SparkSession, args: Arguments) -> bool:
    """Validate, upsert and audit a date range of responses."""
    feed = _feed(spark, args)
    result = load_range(
        _warehouse(spark, args),
        feed,
        args.from_date,
        args.to_date or _today(args),
        source_keys=args.keys,
        dry_run=args.dry_run,
        refresh_dimensions=args.refresh_dimensions,
    )
    _print_json_lines(result.profile() if args.dry_run else result.summary())
    runs_passed = _print_and_check_report(
        result.run_summaries.filter("message IS NOT NULL"), "status", runs.FAILED
    )
    return (
        runs_passed and feed.registry(args.keys).filter("error IS NOT NULL").isEmpty()
    )


@_command(
    "incremental",
    _WAREHOUSE_OPTIONS,
    _FEED_OPTIONS,
    "seeds from-date today max-days strict catch-up pause grace",
)
def _incremental(spark: SparkSession, args: Arguments) -> bool:
    """Load each source incrementally, refresh and validate the marts, and record progress."""
    warehouse = _warehouse(spark, args)
    while args.pause is not None:
        try:
            with tidy_run(warehouse, args.grace):
                _run_incremental_batch(warehouse, args)
        except ServiceError as error:
            log.error("this run is skipped: %s", error)
        time.sleep(args.pause)
    return _run_incremental_batch(warehouse, args)


def _run_incremental_batch(warehouse: Warehouse, args: Arguments) -> bool:
    spark = warehouse.spark
    fetcher = _build_fetcher(args) if args.url else None
    job = IncrementalJob(
        warehouse,
        (
            fetcher.open_feed(_read_settings(spark, args))
            if fetcher
            else _landed(spark, args)
        ),
        Seeds.read(spark, args.seeds),
        _today(args),
        bootstrap_date=args.from_date,
        max_days=args.max_days,
        strict=args.strict,
        fetcher=fetcher,
    )
    result_df = job.catch_up(args.grace) if args.catch_up else job.run()
    return _print_and_check_report(
        result_df, "status", LOAD_FAILED, CHECKS_FAILED, HELD
    )


@_command(
    "backfill",
    _WAREHOUSE_OPTIONS,
    _FEED_OPTIONS,
    "seeds from-date to-date today source-key",
    "chunk-days wave-chunks restart strict keep-watermarks",
)
def _backfill(spark: SparkSession, args: Arguments) -> bool:
    """Run or resume a backfill, build the marts, and advance watermarks."""
    fetcher = _build_fetcher(args) if args.url else None
    result_df = backfill.run_backfill(
        _warehouse(spark, args),
        (
            fetcher.open_feed(_read_settings(spark, args))
            if fetcher
            else _landed(spark, args)
        ),
        Seeds.read(spark, args.seeds),
        args.from_date,
        args.to_date or _today(args),
        today=_today(args),
        chunk_days=args.chunk_days,
        wave_chunks=args.wave_chunks,
        source_keys=args.keys,
        advance_watermarks=not args.keep_watermarks,
        strict=args.strict,
        restart=args.restart,
        fetcher=fetcher,
    )
    extra_failure_statuses = [] if args.keep_watermarks else [HELD]
    return _print_and_check_report(
        result_df, "status", LOAD_FAILED, CHECKS_FAILED, *extra_failure_statuses
    )


@_command(
    "load-wide", _WAREHOUSE_OPTIONS, _FEED_OPTIONS, "mode from-date to-date source-key"
)
def _load_wide(spark: SparkSession, args: Arguments) -> bool:
    """Load air-quality responses directly into the wide hourly table."""
    feed = _feed(spark, args)
    payloads_df = feed.due_payloads(_ranges(feed, args))
    rejected_df = wide.load_wide(
        _warehouse(spark, args), payloads_df, feed.stations, args.mode
    )
    _print_json_lines(rejected_df)
    return rejected_df.isEmpty()


@_command("upsert", _WAREHOUSE_OPTIONS, _INPUT_OPTIONS)
def _upsert(spark: SparkSession, args: Arguments) -> bool:
    """Upsert long-format input rows, rejecting invalid ones."""
    return upsert_deliveries(_warehouse(spark, args), _read_input(spark, args)) == 0


@_command("correct", _WAREHOUSE_OPTIONS, _INPUT_OPTIONS)
def _correct(spark: SparkSession, args: Arguments) -> bool:
    """Upsert input rows, refresh the marts, and report what changed and what was written."""
    input_df = _read_input(spark, args)
    _print_json_lines(apply_correction(_warehouse(spark, args), input_df))
    return rejected_rows(input_df).isEmpty()


@_command(
    "try-delivery", _WAREHOUSE_OPTIONS, _INPUT_OPTIONS, "trial seeds dates save-to"
)
def _dry_run_upsert(spark: SparkSession, args: Arguments) -> bool:
    """Upsert input rows into a copy of the warehouse and report the differences."""
    live = _warehouse(spark, args)
    namespaces = [Namespaces.named(n) for n in ("live", "trial")]
    if not all(table.exists() for table in live.star.values()):
        raise ValueError(
            "the warehouse has no marts to compare with; run build-marts first"
        )
    partitioning = live.measurements.partitioning
    trial = Warehouse.at(spark, args.trial, partitioning.period, partitioning.buckets)
    publish_namespaces(live, namespaces[0])
    inputs = _read_input(spark, args), Seeds.read(spark, args.seeds)
    report = trials.build_trial(live, trial, namespaces[1], *inputs)
    monthly_diff_df = trials.compare(spark, *namespaces, args.dates)
    _save_or_print(
        monthly_diff_df.filter("added_rows + removed_rows + changed_rows > 0"), args
    )
    return report.passed


@_command("build-marts", _WAREHOUSE_OPTIONS, "seeds")
def _build_marts(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the star schema and run all of its data quality checks."""
    warehouse = _warehouse(spark, args)
    report = marts.build_marts(warehouse, Seeds.read(spark, args.seeds))
    _print_json_lines(warehouse.check_results.read())
    return report.passed


@_command("quarantine", _WAREHOUSE_OPTIONS, "seeds")
def _quarantine(spark: SparkSession, args: Arguments) -> bool:
    """Quarantine readings that fail data quality checks, then rerun the checks."""
    warehouse = _warehouse(spark, args)
    marts.refresh_marts(warehouse, Seeds.read(spark, args.seeds))
    report = marts.check_marts(warehouse)
    if quarantine_readings(warehouse):
        marts.refresh_marts(warehouse)
        report = marts.check_marts(warehouse)
    _print_json_lines(warehouse.quarantine.read().groupBy("reason").count())
    return report.passed


@_command("status", _WAREHOUSE_OPTIONS, "indicator-limit audit-limit read-only save-to")
def _status(spark: SparkSession, args: Arguments) -> bool:
    """Report totals, coverage, completeness, watermarks and recent runs as JSON."""
    report = status.get_warehouse_status(
        _warehouse(spark, args),
        indicator_limit=args.indicator_limit,
        audit_limit=args.audit_limit,
        read_only=args.read_only,
    )
    if args.save_to and not report.warning:
        report.save(args.save_to)
    else:
        report.print_json(sys.stdout)
    return True


@_command("sql", _WAREHOUSE_OPTIONS, "statement dates csv attach save-to")
def _sql(spark: SparkSession, args: Arguments) -> bool:
    """Run a SQL statement against the warehouse and any ad hoc CSV files."""
    warehouse = _warehouse(spark, args)
    marts.publish(
        {name: table.read() for name, table in warehouse.existing_tables().items()}
    )
    marts.publish(
        {"measurements": warehouse.measurements.read(date_as="observed_date")}
    )
    if all(table.exists() for table in warehouse.star.values()):
        marts.publish(marts.star_models(warehouse, args.dates))
    if warehouse.flat_wind_sectors.exists():
        flat.publish_flat_views(warehouse)
    for name, live_table in build_live_tables(
        _get_partition_period(spark, args)
    ).items():
        table = live_table.table(spark, _get_live_table_path(args, name))
        table.read().createOrReplaceTempView(f"live_{name}")
    for view, path in args.csv:
        register_csv(spark, path, view)
    for root, raw_namespace, mart_namespace in args.attach:
        attach(spark, root, raw_namespace, mart_namespace)
    _save_or_print(spark.sql(args.statement), args)
    return True


@_command("stream-load", _WAREHOUSE_OPTIONS, _STREAM_OPTIONS, "interval")
def _stream_load(spark: SparkSession, args: Arguments) -> bool:
    """Load and audit responses as they land, using the current settings and catalogs."""
    job = _build_payload_stream(spark, args)
    payloads_df = landing.stream_payloads(spark, args.landing)
    job.start(
        payloads_df, _get_live_table_path(args, "payloads"), interval=args.interval
    ).awaitTermination()
    return True


@_command(
    "stream-warehouse",
    _WAREHOUSE_OPTIONS,
    _STREAM_OPTIONS,
    "seeds from-date today strict dismiss-refused pause",
)
def _stream_warehouse(spark: SparkSession, args: Arguments) -> bool:
    """Load and audit landed responses, refresh and validate the marts, and record progress."""
    loader = _build_payload_stream(spark, args)
    if args.dismiss_refused:
        loader.dismiss_refused()
    while True:
        with tidy_run(loader.warehouse, args.grace):
            seeds = Seeds.read(spark, args.seeds)
            job = WarehouseStream(loader, seeds, args.strict, args.from_date)
            payloads_df = landing.stream_payloads(spark, args.landing)
            result_df = job.run(
                payloads_df, _get_live_table_path(args, "payloads"), _today(args)
            )
            passed = _print_and_check_report(
                result_df, "status", LOAD_FAILED, CHECKS_FAILED, HELD
            )
        if args.pause is None:
            return passed
        time.sleep(args.pause)


@_command("stream-table", _WAREHOUSE_OPTIONS, "table input interval grace")
def _stream_table(spark: SparkSession, args: Arguments) -> bool:
    """Stream new Parquet files from a directory into a live table."""
    live_table = build_live_tables(_get_partition_period(spark, args), args.grace)[
        args.table
    ]
    input_df = stream_parquet(spark, args.input, live_table.input_schema)
    live_table.start(
        input_df, _get_live_table_path(args, args.table), interval=args.interval
    ).awaitTermination()
    return True


@_command("maintain", _WAREHOUSE_OPTIONS)
def _maintain(spark: SparkSession, args: Arguments) -> bool:
    """Compact small files in every table and count the superseded files still in storage."""
    for result in maintain(_get_tables(spark, args)):
        print(json.dumps(asdict(result)))
    return True


@_command("repartition", _WAREHOUSE_OPTIONS)
def _repartition(spark: SparkSession, args: Arguments) -> bool:
    """Repartition a warehouse by --period and --buckets, or resume an interrupted run."""
    for result in repartition(_warehouse(spark, args), _get_live_tables(spark, args)):
        print(json.dumps(asdict(result)))
    return True


@_command("unused-folders", _WAREHOUSE_OPTIONS, "grace")
def _list_unused_folders(spark: SparkSession, args: Arguments) -> bool:
    """List superseded data directories whose grace period has expired, for manual deletion."""
    for table in _get_tables(spark, args).values():
        folders = unused_folders(table, args.grace).orderBy("path").toLocalIterator()
        sys.stdout.writelines(f"{folder.path}\n" for folder in folders)
    return True


def _get_tables(spark: SparkSession, args: Arguments) -> dict[str, Table]:
    tables = [
        *_warehouse(spark, args).existing_tables().values(),
        *_get_live_tables(spark, args),
    ]
    return {table.path: table for table in tables}


def _get_live_tables(spark: SparkSession, args: Arguments) -> list[Table]:
    return [
        table
        for name, live_table in build_live_tables(
            _get_partition_period(spark, args)
        ).items()
        for table in live_table.all_tables(spark, _get_live_table_path(args, name))
        if table.exists()
    ]


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    mart_path = args.mart or f"{args.warehouse}/mart"
    return Warehouse(
        spark,
        f"{args.warehouse}/raw",
        mart_path,
        period=args.period,
        buckets=args.buckets,
    )


def _get_partition_period(spark: SparkSession, args: Arguments) -> str:
    return _warehouse(spark, args).measurements.partitioning.period


def _build_payload_stream(spark: SparkSession, args: Arguments) -> PayloadStream:
    def read_settings_and_catalogs() -> tuple[DataFrame, ...]:
        catalogs = [
            landing.read_catalog(spark, args.landing, n)
            for n in landing.CATALOG_SCHEMAS
        ]
        return _read_settings(spark, args), *catalogs

    feed_provider = CachedFeedProvider(
        read_settings_and_catalogs, FeedOptions(site_code_field=args.site_code_field)
    )
    return PayloadStream(_warehouse(spark, args), feed_provider, args.grace)


def _read_input(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.input_format == "csv":
        return read_csv(spark, args.input, schemas.INCOMING_ROWS)
    return spark.read.schema(schemas.INCOMING_ROWS).parquet(args.input)


def _get_live_table_path(args: Arguments, name: str) -> str:
    return f"{args.warehouse}/live/{name}"


def _read_settings(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.json(
        args.settings, schema=schemas.SOURCE_SETTINGS, mode="FAILFAST"
    )


def _feed(spark: SparkSession, args: Arguments) -> Feed:
    """Fetch the selected sources and dates if --url is set; otherwise read all landed responses."""
    if not args.url:
        return _landed(spark, args)
    feed, batch = _fetch_range(spark, args)
    return replace(feed, payloads=batch.payloads())


def _landed(spark: SparkSession, args: Arguments) -> Feed:
    return Feed.from_landing(
        _read_settings(spark, args), args.landing, _build_feed_options(args)
    )


def _build_feed_options(args: Arguments) -> FeedOptions:
    return FeedOptions(
        args.air_window_days, args.pollen_window_days, args.site_code_field
    )


def _fetch_range(spark: SparkSession, args: Arguments) -> tuple[Feed, FetchedBatch]:
    fetcher = _build_fetcher(args)
    feed = fetcher.open_feed(_read_settings(spark, args))
    return feed, fetcher.fetch_ranges(_ranges(feed, args))


def _build_fetcher(args: Arguments) -> Fetcher:
    service = HttpService(args.url, args.locale, args.timeout)
    retry_policy = RetryPolicy(
        args.attempts, shortest_split_days=args.shortest_split_days
    )
    return Fetcher(
        service, args.landing, retry_policy, args.connections, _build_feed_options(args)
    )


def _ranges(feed: Feed, args: Arguments) -> DataFrame:
    return with_date_range(
        feed.registry(args.keys), args.from_date, args.to_date or _today(args)
    )


def _today(args: Arguments) -> date:
    return getattr(args, "today", None) or utc_now().date()


def _print_json_lines(df: DataFrame) -> None:
    sys.stdout.writelines(f"{line}\n" for line in status.to_json_lines(df))


def _save_or_print(df: DataFrame, args: Arguments) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        _print_json_lines(df)


def _print_and_check_report(
    report_df: DataFrame, status_column: str, *failure_statuses: str
) -> bool:
    """Print a report and return True if no row has one of the ``failure_statuses``."""
    _print_json_lines(report_df)
    return report_df.filter(F.col(status_column).isin(*failure_statuses)).isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aeromart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aeromart").setLevel(logging.INFO)
    spark = spark or build_session()
    if getattr(args, "findings", None):
        spark.conf.set(FINDINGS_DIR, args.findings)
    try:
        return 0 if args.run(spark, args) else 1
    except (ValueError, ServiceError) as error:
        print(f"aeromart: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
