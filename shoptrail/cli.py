"""CLI for running warehouse jobs from a scheduler or shell. See `python -m shoptrail --help`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import UTC
from shoptrail.plans import backfill, daily, late_events, reconciliation
from shoptrail.session import build_session
from shoptrail.sources import inputs, tables
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import intake

CHECKS_FAILED = 3

_DAILY_TABLES = {
    table.name: table for table in (*tables.DERIVED_TABLES, tables.VERDICTS)
}

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def _read_raw_events(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.events is None:
        return warehouse.read(tables.UPLOADED_EVENTS)
    return warehouse.spark.read.schema(inputs.EVENT_SCHEMA).parquet(args.events)


def _report_checks(
    warehouse: Warehouse, first: date, last: date, strict: bool
) -> int | None:
    failed_checks = (
        warehouse.read(tables.VERDICTS, first, last).filter(~F.col("passed")).collect()
    )
    for row in sorted(failed_checks):
        print(f"{row.dt}: {row.check_name} failed for {row.subject}: {row.observed}")
    return CHECKS_FAILED if failed_checks and strict else None


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest new CSV files from the upload folder into the date-partitioned raw events table."""
    intake.sync_uploads(warehouse, args.folder)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build all tables from the raw history."""
    backfill.backfill(warehouse, _read_raw_events(warehouse, args), args.last)


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Load one day, refresh its metrics and reports, and check its quality."""
    raw_events = _read_raw_events(warehouse, args)
    if args.keep_days is None:
        daily.daily_refresh(warehouse, raw_events, args.day)
    else:
        for partition_path in daily.refresh_and_expire(
            warehouse, raw_events, args.day, args.keep_days
        ):
            print("Expired:", partition_path)
    return _report_checks(warehouse, args.day, args.day, args.strict)


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Run the daily job over a date range, resuming where a previous attempt stopped."""
    daily.catch_up(warehouse, _read_raw_events(warehouse, args), args.first, args.last)
    return _report_checks(warehouse, args.first, args.last, args.strict)


def _restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fill in retention for provisional summary rows whose cohorts have matured."""
    print("Restated:", *daily.restate_matured_cohorts(warehouse, args.last_loaded))


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge late events from the feed and restate the days that they affect."""
    feed = warehouse.spark.read.schema(inputs.FEED_SCHEMA).parquet(args.feed)
    print("Changed:", *late_events.ingest_late_events(warehouse, feed, all_tables=True))


def _audit(warehouse: Warehouse, args: argparse.Namespace) -> int | None:
    """Reconcile all metrics and reports against the detail data and print dates with mismatches."""
    failed_checks = (
        reconciliation.reconcile(warehouse).filter(~F.col("passed")).collect()
    )
    for row in sorted(failed_checks):
        mismatches = f"{row.missing_cnt} missing, {row.extra_cnt} extra, {row.differing_cnt} differing"
        print(f"{row.dt}: {row.table_name}: {mismatches}")
    return CHECKS_FAILED if failed_checks and args.strict else None


def _list_expired_partitions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the paths of a table's daily partitions that are past the retention period."""
    for day in warehouse.expired_days(
        _DAILY_TABLES[args.table], args.as_of, args.keep_days
    ):
        print(warehouse.folder(args.table, f"dt={day}"))


def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the first rows of a table."""
    df = warehouse.read(_DAILY_TABLES[args.table], args.first, args.last)
    df.orderBy("dt").show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Days are given as yyyy-MM-dd."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of the tables"
    )
    parser.add_argument(
        "--database", help="catalog database; by default named after the location"
    )
    parser.add_argument(
        "--tz", default=UTC, help="zone in which days begin (default: UTC)"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run locally on this many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parse_date = date.fromisoformat

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest).add_argument("folder")
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--last", type=parse_date, help="leave later events unloaded"
    )
    daily_parser = add_command("daily", _daily)
    daily_parser.add_argument("day", type=parse_date)
    daily_parser.add_argument(
        "--keep-days", type=int, help="retire older days and print their folders"
    )
    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument("first", type=parse_date)
    catch_up_parser.add_argument("last", type=parse_date)
    for subparser in (backfill_parser, daily_parser, catch_up_parser):
        subparser.add_argument(
            "--events", help="raw events in Parquet (default: the uploads)"
        )
    for subparser in (daily_parser, catch_up_parser, add_command("audit", _audit)):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help=f"exit with {CHECKS_FAILED} if a check fails",
        )
    add_command("restate", _restate).add_argument("last_loaded", type=parse_date)
    add_command("merge", _merge).add_argument(
        "feed", help="Parquet files of feed records"
    )

    expired_parser = add_command("expired", _list_expired_partitions)
    expired_parser.add_argument("table", choices=_DAILY_TABLES)
    expired_parser.add_argument("as_of", type=parse_date)
    expired_parser.add_argument("--keep-days", type=int, default=30)

    show_parser = add_command("show", _show)
    show_parser.add_argument("table", choices=_DAILY_TABLES)
    show_parser.add_argument("--first", type=parse_date)
    show_parser.add_argument("--last", type=parse_date)
    show_parser.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(local_cores=args.local_cores)
    return args.run(Warehouse(spark, args.warehouse, args.database, args.tz), args) or 0
