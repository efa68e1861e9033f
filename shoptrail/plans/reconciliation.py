"""Reconcile the stored metrics and reports against the detail table they are derived from."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import BUY, is_buy
from shoptrail.functions.dates import add_days, between_days, create_dates_df
from shoptrail.operators import items, reports, rfm
from shoptrail.operators.activity import collect_days, aggregate_user_activity
from shoptrail.operators.joins import repeat_rows
from shoptrail.operators.repurchase import WINDOW_DAYS
from shoptrail.plans import expiry, loading, monitoring, snapshots
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse

AUDITED_TABLES = tuple(
    table for table in tables.DERIVED_TABLES if table != tables.DETAIL
)
RATE_TOLERANCE = 1e-12

_KEY_WITHIN_DAY = {
    tables.RFM: ("user_id",),
    tables.SEGMENT_COUNTS: ("segment_label",),
    tables.ITEM_RANK: ("item_id",),
    tables.TOP_ITEMS: ("item_id",),
}


def row_key(table: tables.Table) -> tuple[str, ...]:
    """Return the key columns used to match stored rows to expected rows."""
    return "dt", *_KEY_WITHIN_DAY.get(table, ())


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compare stored rows, per table and day, with what a backfill from the detail would write.

    The result counts stored, expected, missing and extra rows, plus matched rows whose values
    differ. A day whose retention window is still open therefore fails until it is restated.
    Failures overwrite the reconciliation alerts; nothing else is written. Days that depend on
    expired detail cannot be verified and are skipped.
    """
    comparisons = (
        _compare_table(
            table,
            warehouse.read(table, first_day),
            expected.filter(between_days(first_day)),
        )
        for table, (expected, first_day) in _build_expected_tables(warehouse).items()
    )
    mismatch_count = F.col("missing_cnt") + F.col("extra_cnt") + F.col("differing_cnt")
    results = reduce(DataFrame.unionByName, comparisons).withColumns(
        {"fault_cnt": mismatch_count, "passed": mismatch_count == 0}
    )
    return monitoring.raise_alerts(warehouse, monitoring.RECONCILIATION, results).drop(
        "fault_cnt"
    )


def _build_expected_tables(
    warehouse: Warehouse,
) -> dict[tables.Table, tuple[DataFrame, date | None]]:
    """Return each table's expected rows and the first day from which they are valid."""
    activity, buys = _activity_and_buys(loading.stored_events(warehouse))
    summary = checkpoint(reports.summarise_activity(activity))
    # The ranking needs only the dates of non-purchase events, to emit its placeholder rows.
    ranking_input = buys.unionByName(summary.select("dt"), allowMissingColumns=True)
    ranking = checkpoint(items.item_rank_daily(ranking_input))
    last_expired = expiry.last_expired_day(warehouse)
    first_retained = last_expired and add_days(last_expired, 1)
    first_full_window = last_expired and add_days(last_expired, WINDOW_DAYS)
    expected_rfm, first_snapshot = _expected_rfm_snapshots(
        warehouse, activity, collect_days(summary), last_expired
    )
    return {
        **dict.fromkeys(
            (tables.TRAFFIC, tables.FUNNEL, tables.RETENTION), (summary, first_retained)
        ),
        **dict.fromkeys(
            (tables.REPURCHASE, tables.SUMMARY), (summary, first_full_window)
        ),
        tables.RFM: (expected_rfm, first_snapshot),
        tables.SEGMENT_COUNTS: (reports.segment_counts(expected_rfm), first_snapshot),
        tables.ITEM_RANK: (ranking, first_retained),
        tables.TOP_ITEMS: (items.top_items(ranking), first_retained),
    }


def _activity_and_buys(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the user-day activity and the purchase events from a single scan.

    Every event is counted at the user-day grain, and purchases also at the user-day-item grain.
    Both are partially aggregated map-side, so repeated events from bots are not shuffled.
    """
    grains = F.when(is_buy(), F.lit([False, True])).otherwise(F.lit([False]))
    item_key = F.when(F.col("per_item"), F.col("item_id")).alias("item_id")
    exploded = events.withColumn("per_item", F.explode(grains))
    counts = checkpoint(aggregate_user_activity(exploded, "dt", "per_item", item_key))
    buy_counts = counts.filter("per_item").select("dt", "user_id", "item_id", "buy_cnt")
    buys = repeat_rows(buy_counts, "buy_cnt", "copy").drop("buy_cnt", "copy")
    activity = counts.filter(~F.col("per_item")).drop("per_item", "item_id")
    return activity, buys.withColumn("behavior_type", F.lit(BUY))


def _expected_rfm_snapshots(
    warehouse: Warehouse,
    activity: DataFrame,
    days: list[date],
    last_expired: date | None,
) -> tuple[DataFrame, date | None]:
    """Return the expected RFM snapshots for the `days` with events, and the first verifiable day.

    Once detail has expired, the oldest snapshot after the expiry is used as an unverified baseline.
    """
    rule = warehouse.segment_rule
    if last_expired is None:
        purchases = activity.filter(F.col("buy_cnt") > 0).select(
            "dt", "user_id", "buy_cnt"
        )
        return (
            rfm.rfm_history(purchases, create_dates_df(warehouse.spark, days), rule),
            None,
        )
    retained_days = (day for day in warehouse.days(tables.RFM) if day > last_expired)
    baseline_day = min(retained_days, default=date.max)
    if not (later_days := [day for day in days if day > baseline_day]):
        return warehouse.no_rows(tables.RFM), date.max
    purchases = snapshots.load_snapshot_purchases(
        warehouse, later_days[0], later_days[-1]
    )
    return rfm.rfm_on_days(purchases, later_days, rule), later_days[0]


def _compare_table(
    table: tables.Table, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return a table's daily reconciliation counts. Stored duplicates of a key count as extra."""
    key_cols = row_key(table)
    value_cols = [name for name in table.columns if name not in key_cols]
    combined = stored.withColumn("stored", F.lit(True)).unionByName(
        expected.select(*table.columns, F.lit(False).alias("stored"))
    )
    # Each key appears once per side, so map-side aggregation would not reduce the shuffle.
    repartitioned = combined.repartition(*key_cols)
    by_key = repartitioned.groupBy(*key_cols).agg(
        F.count_if("stored").alias("held"),
        F.count_if(~F.col("stored")).alias("due"),
        reduce(operator.or_, map(_has_multiple_values, value_cols)).alias("varies"),
    )
    matched_count = F.least("held", "due")
    return by_key.groupBy(F.lit(table.name).alias("table_name"), "dt").agg(
        F.sum("held").alias("stored_cnt"),
        F.sum("due").alias("expected_cnt"),
        F.sum(F.col("due") - matched_count).alias("missing_cnt"),
        F.sum(F.col("held") - matched_count).alias("extra_cnt"),
        F.count_if((matched_count > 0) & F.col("varies")).alias("differing_cnt"),
    )


def _has_multiple_values(name: str) -> Column:
    """Return a null-safe aggregate that is true if a column's values differ within a group."""
    low, high = F.min(name), F.max(name)
    differs = (
        high - low > RATE_TOLERANCE
        if tables.COLUMNS[name][0] == "double"
        else low != high
    )
    return (F.count(name) > 0) & (differs | (F.count(name) < F.count("*")))
