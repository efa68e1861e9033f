"""Backfill the entire warehouse from the raw event history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.activity import observed_days, user_day_activity
from shoptrail.operators.reports import summarise_activity
from shoptrail.plans import loading, refresh
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse


def backfill(warehouse: Warehouse, raw: DataFrame, last: date | None = None) -> None:
    """Build all ten tables, layer by layer, from the raw events through the date `last`.

    Only partitions present in the output are overwritten. The detail table is scanned twice: once
    to aggregate by user and day for five metrics, and once to aggregate by item for the ranking.
    """
    warehouse.create(*tables.DERIVED_TABLES)
    loading.load_detail(warehouse, raw, last)
    events = loading.stored_events(warehouse)

    def build_user_tables() -> None:
        activity = checkpoint(user_day_activity(events))
        run_concurrently(
            warehouse.spark,
            partial(build_summary, warehouse, activity),
            partial(build_segments, warehouse, activity),
        )

    run_concurrently(
        warehouse.spark, build_user_tables, partial(build_rankings, warehouse, events)
    )


def backfill_from_csv(warehouse: Warehouse, input_dir: str) -> None:
    """Run the full pipeline, from a directory of uploaded CSV files to the report tables."""
    loading.ingest_csv(warehouse, input_dir)
    backfill(warehouse, warehouse.read(tables.RAW))


def build_metrics(
    warehouse: Warehouse, activity: DataFrame, *metric_tables: tables.Table
) -> None:
    """Write the given summary metric tables from a single pass over `activity`."""
    metrics = checkpoint(summarise_activity(activity))
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.overwrite, table, metrics) for table in metric_tables),
    )


def build_summary(warehouse: Warehouse, activity: DataFrame) -> None:
    """Write the traffic, funnel, retention and repurchase tables, then their combined summary."""
    build_metrics(warehouse, activity, *tables.SUMMARY_PARTS)
    refresh.store_summary(warehouse)


def build_segments(warehouse: Warehouse, activity: DataFrame) -> None:
    """Write the daily buyer RFM snapshots, then their segment counts."""
    purchases = activity.filter(F.col("buy_cnt") > 0).select("dt", "user_id", "buy_cnt")
    refresh.store_rfm(warehouse, purchases, observed_days(activity))
    refresh.store_segment_counts(warehouse)


def build_rankings(warehouse: Warehouse, events: DataFrame) -> None:
    """Write the daily item rankings, then the top-selling items."""
    refresh.store_item_rank(warehouse, events)
    refresh.store_top_items(warehouse)
