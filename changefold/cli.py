"""Command-line interface. Commands exit with status 1 if data quality checks fail or an alarm is active."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, desc

from changefold.functions.measures import to_utc_ntz
from changefold.jobs.catalog import get_all_jobs
from changefold.operators.apply import current_state
from changefold.schema import LANDING_SCHEMA, LOAD_NEXT, MODELS, RESET
from changefold.session import build_session
from changefold.sinks.warehouse import Warehouse
from changefold.sources.incoming import IncomingFolder
from changefold.streaming import alerts, audit, freshness, history, tables, totals
from changefold.streaming.backfill import read_feed
from changefold.workflows.bad_files import publish_until_check_failure
from changefold.workflows.build import WriteMode, build
from changefold.workflows.landing import land_next
from changefold.workflows.load import CheckScope, load
from changefold.workflows.marts import (
    export_models,
    list_readable_names,
    register_views,
)
from changefold.workflows.records import read_ledger
from changefold.workflows.report import publish_version_report

# A command returns True to signal failure.
Command = Callable[[SparkSession, Namespace], bool | None]

_CONSUMERS_BY_NAME = {
    consumer.name: consumer
    for consumer in (
        tables.DEDUPE_CONSUMER,
        tables.ORDER_STATE_CONSUMER,
        tables.PUBLISH_CONSUMER,
        totals.OPEN_TOTALS_CONSUMER,
        totals.HOURLY_CHANGES_CONSUMER,
        history.HISTORY_CONSUMER,
        audit.AUDIT_CONSUMER,
        alerts.POST_DELETE_CONSUMER,
        alerts.SETTLEMENT_CONSUMER,
    )
}
_FOLDER_ARG_HELP = {
    "warehouse": "the folder of the warehouse",
    "incoming": "the folder in which CSV change files arrive",
    "landing": "a Parquet table of landed rows",
    "feed": "the folder in which Parquet files of landed rows arrive",
    "data": "the folder of the input tables, or of a warehouse",
    "log": "a Parquet table of changes",
    "to": "the folder to publish to",
}


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Ingest pending files, update and validate the published tables, then optionally export and report."""
    warehouse = Warehouse(spark, args.warehouse)
    incoming = IncomingFolder(spark, args.incoming)
    export_warehouse = Warehouse(spark, args.export) if args.export else None
    result = load(
        warehouse,
        incoming,
        args.files,
        checks=args.checks,
        export_to=export_warehouse,
        blocking=not args.warn_only,
    )
    if args.report:
        publish_version_report(
            warehouse.live(), incoming, Warehouse(spark, args.report)
        )
    print(result)
    return not result.checks.passed


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append the next pending file to the raw landing table for a later build, or reset the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.action == RESET:
        build(warehouse, mode=WriteMode.RESET)
    else:
        print(
            land_next(warehouse, IncomingFolder(spark, args.incoming))
            or "nothing to land"
        )


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build, validate and publish all tables from a landing table, or truncate them."""
    landing_df = _read_landing(spark, args.landing) if args.landing else None
    result = build(
        Warehouse(spark, args.warehouse),
        landing_df,
        args.mode,
        not args.unchecked,
        not args.warn_only,
    )
    print(result.checks)
    return not result.checks.passed


def _publish_green(spark: SparkSession, args: Namespace) -> bool:
    """Publish a landing table's source files, stopping at the first one that fails validation."""
    result = publish_until_check_failure(
        Warehouse(spark, args.warehouse), _read_landing(spark, args.landing)
    )
    print(result)
    return result.red_file is not None


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load change files as they arrive."""
    incoming = IncomingFolder(spark, args.incoming)
    consumer = (
        tables.make_landing_consumer(incoming)
        if args.land_only
        else tables.make_load_consumer(incoming, args.checks)
    )
    consumer.run(incoming.arrivals(), Warehouse(spark, args.warehouse), args.every)


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run one stream consumer on landed rows as they arrive."""
    stream_df = read_feed(spark, args.feed)
    warehouse = Warehouse(spark, args.warehouse)
    _CONSUMERS_BY_NAME[args.consumer].run(stream_df, warehouse, args.every)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the published models as JSON and show the control totals."""
    export_models(
        Warehouse(spark, args.warehouse).live(), Warehouse(spark, args.to), args.models
    ).show(truncate=False)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the status report as JSON and show its summary."""
    live_version = Warehouse(spark, args.warehouse).live()
    incoming = IncomingFolder(spark, args.incoming)
    publish_version_report(live_version, incoming, Warehouse(spark, args.to)).read(
        "summary"
    ).show(truncate=False, vertical=True)


def _health(spark: SparkSession, args: Namespace) -> bool:
    """Show the feed's backlog, lag and alarms for the last 24 hours."""
    arrivals_df = IncomingFolder(spark, args.incoming).files().arrival_times()
    events_df = freshness.build_file_events(
        arrivals_df, read_ledger(Warehouse(spark, args.warehouse).live())
    )
    health_df = freshness.compute_feed_health(
        freshness.hourly_activity(events_df),
        to_utc_ntz(current_timestamp()),
        args.stall_hours,
    )
    latest_first_df = health_df.orderBy(desc("hour_start"))
    latest_first_df.show(24, truncate=False)
    return any(row.alarms for row in latest_first_df.take(1))


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the live tables with their row counts and directories."""
    live_version = Warehouse(spark, args.warehouse).live()
    print(f"version {live_version.number}")
    for name in live_version.names():
        print(
            f"{name}: {live_version.row_count(name)} rows",
            *live_version.folders(name),
            sep="\n    ",
        )


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact each given table's appended data into a single directory."""
    draft = Warehouse(spark, args.warehouse).draft()
    for name in args.tables:
        draft.consolidate(name)
    draft.commit()


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List directories that no recent version references, without deleting them."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the tables and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    version = (
        warehouse.live() if args.version is None else warehouse.version(args.version)
    )
    register_views(
        version,
        [
            name
            for name in list_readable_names(version)
            if name in args.statement.lower()
        ],
    )
    _write_or_show(spark.sql(args.statement), args)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and apply any change log to get the current state of each key."""
    _write_or_show(
        current_state(
            spark.read.parquet(args.log),
            args.key,
            args.seq,
            args.op,
            args.time,
            args.first_by,
        ),
        args,
    )


def _job(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in job on a directory of input tables."""
    job, failed_runs = get_all_jobs()[args.job], []
    optional_kwargs = {
        "warehouse_dir": getattr(args, "warehouse", None),
        "on_red": failed_runs.append,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(job(spark, args.data, **job_kwargs), args)
    for description in failed_runs:
        print(description)
    return bool(failed_runs)


def _read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=80)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_folder_args(
    parser: argparse.ArgumentParser, *names: str
) -> argparse.ArgumentParser:
    for name in names:
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_FOLDER_ARG_HELP[name]
        )
    return parser


def _add_output_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write all result rows to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="without --output, print this many",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *folder_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return _add_folder_args(subparser, *folder_args)

    checks_kwargs = {
        "type": CheckScope,
        "choices": list(CheckScope),
        "default": CheckScope.TOUCHED,
        "help": "rows to check",
    }
    warn_only_kwargs = {
        "action": "store_true",
        "help": "store and report failed checks, but publish all the same",
    }
    interval_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running at this pace, such as '1 minute', instead of stopping",
    }

    subparser = add_command("load", _load, "incoming", "warehouse")
    subparser.add_argument(
        "--files", type=int, metavar="COUNT", help="load only the next so many files"
    )
    subparser.add_argument("--checks", **checks_kwargs)
    subparser.add_argument("--warn-only", **warn_only_kwargs)
    subparser.add_argument(
        "--export", metavar="PATH", help="export the published tables to this folder"
    )
    subparser.add_argument(
        "--report", metavar="PATH", help="publish the status report to this folder"
    )

    subparser = add_command("land", _land, "incoming", "warehouse")
    subparser.add_argument("--action", choices=(LOAD_NEXT, RESET), default=LOAD_NEXT)

    subparser = add_command("build", _build, "warehouse")
    subparser.add_argument(
        "--landing",
        metavar="PATH",
        help=f"{_FOLDER_ARG_HELP['landing']}, if not the warehouse's own",
    )
    subparser.add_argument(
        "--mode", type=WriteMode, choices=list(WriteMode), default=WriteMode.INCREMENTAL
    )
    subparser.add_argument("--warn-only", **warn_only_kwargs)
    subparser.add_argument(
        "--unchecked", action="store_true", help="publish without running the checks"
    )

    add_command("publish-green", _publish_green, "landing", "warehouse")

    subparser = add_command("watch", _watch, "incoming", "warehouse")
    subparser.add_argument(
        "--land-only", action="store_true", help="only append to the raw landing table"
    )
    subparser.add_argument("--checks", **checks_kwargs)
    subparser.add_argument("--every", **interval_kwargs)

    subparser = add_command("consume", _consume, "feed", "warehouse")
    subparser.add_argument("consumer", choices=_CONSUMERS_BY_NAME)
    subparser.add_argument("--every", **interval_kwargs)

    add_command("export", _export, "warehouse", "to").add_argument(
        "--models", nargs="+", default=MODELS, metavar="NAME"
    )
    add_command("report", _report, "incoming", "warehouse", "to")
    add_command("health", _health, "incoming", "warehouse").add_argument(
        "--stall-hours", type=int, default=6
    )
    add_command("tables", _tables, "warehouse")
    add_command("consolidate", _consolidate, "warehouse").add_argument(
        "tables", nargs="+", metavar="TABLE"
    )
    add_command("unused", _unused, "warehouse").add_argument(
        "--keep", type=int, default=10, metavar="VERSIONS"
    )

    subparser = _add_output_args(add_command("sql", _sql, "warehouse"))
    subparser.add_argument("statement")
    subparser.add_argument(
        "--version", type=int, help="read this version instead of the live one"
    )

    subparser = _add_output_args(add_command("apply", _apply, "log"))
    subparser.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    subparser.add_argument(
        "--seq",
        required=True,
        metavar="COLUMN",
        help="identifies a change and gives its order",
    )
    subparser.add_argument(
        "--op", default="op", metavar="COLUMN", help="holds D for a delete"
    )
    subparser.add_argument(
        "--time", default="changed_at", metavar="COLUMN", help="supplies deleted_at"
    )
    subparser.add_argument(
        "--first-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="picks among copies of a change",
    )

    job_subparsers = add_command("job", _job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in get_all_jobs().items():
        subparser = job_subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        _add_output_args(_add_folder_args(subparser, "data"))
        if "warehouse_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--warehouse",
                metavar="PATH",
                help="where it writes; by default scratch space",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return int(bool(args.run(build_session(), args)))
