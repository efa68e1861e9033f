"""Ingest late-arriving events for days that have already been loaded.

Feed rows keep their `record_id` in the detail table, so the table itself is the deduplication
state: a record is appended only if it is absent, regardless of redeliveries or interrupted runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import on_days
from shoptrail.operators.activity import collect_days, user_day_activity
from shoptrail.operators.cleaning import clean_events, reportable_events
from shoptrail.operators.feed import deduplicate_records
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.reports import (
    is_provisional,
    summarise_activity,
    mask_provisional_retention,
)
from shoptrail.plans import expiry, loading, refresh, snapshots
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse


def append_new_records(
    warehouse: Warehouse, table: tables.Table, incoming: DataFrame
) -> dict[date, int]:
    """Append records not already in `table` and return the count added for each incoming day.

    Duplicates of a record share the same date, so only the incoming days' partitions are scanned,
    and within them only the files whose ID range overlaps the incoming IDs.
    """
    per_day = incoming.groupBy("dt").agg(
        F.min("record_id"), F.max("record_id"), F.count("*")
    )
    if not (daily_stats := per_day.collect()):
        return {}
    days, min_ids, max_ids, counts = zip(*daily_stats)
    # A run may have stopped after writing a new partition but before registering it in the catalog.
    warehouse.register_days(table, days)
    scan_filter = on_days(days) & F.col("record_id").between(min(min_ids), max(max_ids))
    # The incoming row count is an upper bound on the size of both broadcast candidates.
    incoming_ids = broadcast_if_small(
        incoming.select("record_id").distinct(), sum(counts)
    )
    existing = (
        warehouse.read(table)
        .filter(scan_filter)
        .join(incoming_ids, "record_id", "left_semi")
    )
    existing_ids = broadcast_if_small(existing.select("record_id"), sum(counts))
    new_records = checkpoint(
        deduplicate_records(incoming).join(existing_ids, "record_id", "left_anti")
    )
    new_counts = dict(new_records.groupBy("dt").count().collect())
    if new_counts:
        warehouse.append(table, new_records)
    return {day: new_counts.get(day, 0) for day in sorted(days)}


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> dict[date, int]:
    """Append the feed's valid events to the detail table exactly once, however late they arrive.

    Returns the number of rows added for each day in the feed. Existing files are not rewritten.
    Existing buyer snapshots are unchanged, but the next snapshot includes the late purchases.
    """
    events = clean_events(feed, tz=warehouse.tz)
    snapshots.invalidate_stale_snapshots(warehouse, events)
    return append_new_records(warehouse, tables.DETAIL, events)


def restate_days(warehouse: Warehouse, updated_days: Sequence[date]) -> list[date]:
    """Restate the daily metrics and the summary after events were added to `updated_days`.

    An event affects its own day, retention up to a week earlier and repurchase up to 29 days later.
    Those rows are recomputed and overwritten if they changed; provisional rows stay provisional.
    Returns the days whose summary row is new or changed.
    """
    loaded_days = set(warehouse.days(tables.DETAIL))
    provisional_days = collect_days(
        warehouse.read(tables.SUMMARY).filter(is_provisional())
    )
    affected = {
        m.table: loaded_days & set(m.affected_days(updated_days))
        for m in refresh.DAILY_METRICS
    }
    affected[tables.RETENTION] -= set(provisional_days)

    events = loading.stored_events(warehouse).filter(
        on_days(loaded_days & _required_input_days(updated_days))
    )
    metrics = checkpoint(summarise_activity(user_day_activity(events)))
    run_concurrently(
        warehouse.spark,
        *(
            partial(_overwrite_changed_days, warehouse, t, metrics, days)
            for t, days in affected.items()
        ),
    )
    days = set().union(*affected.values())
    summary = mask_provisional_retention(
        refresh.summary_rows(warehouse, days), on_days(provisional_days)
    )
    return _overwrite_changed_days(warehouse, tables.SUMMARY, summary, days)


def restate_purchases(warehouse: Warehouse, late_events: DataFrame) -> None:
    """Restate rankings, snapshots and their reports after `late_events` have been merged.

    A purchase changes its own day's ranking and its buyer's row in every snapshot from that day on.
    Other events matter only if they introduce a new day.
    """
    has_buy_by_day = dict(late_events.groupBy("dt").agg(F.bool_or(is_buy())).collect())
    first_buy_day = min(
        (day for day, has_buy in has_buy_by_day.items() if has_buy), default=date.max
    )
    snapshot_days = set(warehouse.days(tables.RFM)).union(has_buy_by_day)
    stale_days = {
        day for day in snapshot_days if day >= first_buy_day or day in has_buy_by_day
    }
    events = loading.stored_events(warehouse)

    def restate_rankings() -> None:
        refresh.store_item_rank(warehouse, events.filter(on_days(has_buy_by_day)))
        refresh.store_top_items(warehouse, has_buy_by_day)

    def restate_segments() -> None:
        if stale_days:
            snapshots.restate(
                warehouse, late_events.filter(is_buy()), min(stale_days), stale_days
            )

    run_concurrently(warehouse.spark, restate_rankings, restate_segments)


def ingest_late_events(
    warehouse: Warehouse, feed: DataFrame, all_tables: bool = False
) -> list[date]:
    """Merge the feed, restate the daily metrics and return the days whose summary row changed.

    With `all_tables`, the much larger rankings and snapshots are restated too. Every day in the
    feed is checked, not only those with newly added rows, so a rerun recovers from a failure after
    the merge. Raises ValueError before any write if required detail partitions have expired.
    """
    late_events = reportable_events(feed, warehouse.tz)
    event_days = collect_days(late_events)
    expiry.require_detail(
        warehouse, min(_required_input_days(event_days), default=date.max)
    )
    if all_tables:
        append_new_records(
            warehouse, tables.DETAIL, clean_events(feed, tz=warehouse.tz)
        )
        restate_purchases(warehouse, late_events)
    else:
        merge_feed(warehouse, feed)
    return restate_days(warehouse, event_days)


def _required_input_days(updated_days: Sequence[date]) -> set[date]:
    """Return the event dates needed to recompute the metric rows affected by `updated_days`."""
    return {
        day
        for m in refresh.DAILY_METRICS
        for day in m.input_days(m.affected_days(updated_days))
    }


def _overwrite_changed_days(
    warehouse: Warehouse, table: tables.Table, rows: DataFrame, days: set[date]
) -> list[date]:
    """Overwrite and return the `days` whose row changed. `table` must have one row per day."""
    recomputed = rows.select(*table.columns).filter(on_days(days))
    changed_rows = checkpoint(
        recomputed.subtract(warehouse.read(table).filter(on_days(days)))
    )
    changed_days = collect_days(changed_rows)
    if changed_days:
        warehouse.overwrite(table, changed_rows)
    return changed_days
