"""Ingest CSV files, load cleaned events into the detail table, and write exports and samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import between_days, on_days
from shoptrail.operators import sampling
from shoptrail.operators.activity import collect_days
from shoptrail.operators.cleaning import LAST_REPORT_DAY, clean_events, rejected_rows
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources import csv_files, tables
from shoptrail.sources.inputs import EVENT_COLUMNS
from shoptrail.sources.warehouse import Warehouse


def ingest_csv(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite the raw table from a directory of CSV uploads and quarantine malformed lines."""
    lines = csv_files.parse_lines(
        csv_files.read_uploads(warehouse.spark.read, input_dir)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.RAW, lines.filter("well_formed")),
        lambda: warehouse.overwrite(
            tables.MALFORMED_LINES, lines.filter(~F.col("well_formed"))
        ),
    )


def load_detail(warehouse: Warehouse, raw: DataFrame, last: date | None = None) -> None:
    """Clean all raw events through the date `last` and overwrite the matching detail partitions.

    Records merged from the feed are not in the raw events, so they are explicitly preserved.
    """
    detail = _detail_rows(warehouse, raw, None, last)
    if not (feed_records := _feed_records(warehouse, None, last)).isEmpty():
        detail = detail.unionByName(feed_records.filter(on_days(collect_days(detail))))
    warehouse.overwrite(tables.DETAIL, detail)


def load_detail_day(warehouse: Warehouse, raw: DataFrame, day: date) -> None:
    """Overwrite one detail partition as `load_detail` does, clearing it if there are no events."""
    detail = _detail_rows(warehouse, raw, day, day)
    if (feed_records := _feed_records(warehouse, day, day)).isEmpty():
        warehouse.overwrite_partition(tables.DETAIL, day, detail)
    else:
        warehouse.overwrite(tables.DETAIL, detail.unionByName(feed_records))


def _feed_records(
    warehouse: Warehouse, first: date | None, last: date | None
) -> DataFrame:
    return warehouse.read(tables.DETAIL, first, last).filter(
        F.col("record_id").isNotNull()
    )


def _detail_rows(
    warehouse: Warehouse, raw: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    if "dt" in raw.columns:
        # Enable partition pruning when the raw table is partitioned by date.
        raw = raw.filter(between_days(first, last))
    events = clean_events(raw, first, last, warehouse.tz)
    return events.withColumn("record_id", F.lit(None)).select(*tables.DETAIL.columns)


def stored_events(warehouse: Warehouse) -> DataFrame:
    """Read the detail table through the last reporting day."""
    return warehouse.read(tables.DETAIL, last=LAST_REPORT_DAY)


def quarantine_rejects(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the quarantine table with the raw rows rejected by cleaning and their reasons."""
    warehouse.overwrite(tables.REJECTED_EVENTS, rejected_rows(raw).hint("rebalance"))


def export_csv(
    warehouse: Warehouse, raw: DataFrame, table: tables.Table = tables.RAW_EXPORT
) -> str:
    """Overwrite a CSV table with the raw events and return its output directory."""
    warehouse.overwrite(table, raw.select(*EVENT_COLUMNS).toDF(*csv_files.CSV_COLUMNS))
    return warehouse.folder(table.name)


def export_event_sample(
    warehouse: Warehouse, raw: DataFrame, size: int, seed: int
) -> DataFrame:
    """Export a uniform sample of exactly `size` raw events as CSV and return the sampled rows."""
    sample = sampling.sample_exact(raw, size, seed)
    export_csv(warehouse, sample, tables.EVENT_SAMPLE)
    return sample


def store_user_sample(
    warehouse: Warehouse, raw: DataFrame, fraction: float, seed: int
) -> None:
    """Overwrite the user sample table with all raw events for a sampled `fraction` of users."""
    warehouse.overwrite(tables.USER_SAMPLE, sampling.sample_users(raw, fraction, seed))
