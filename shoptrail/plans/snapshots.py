"""Incremental RFM snapshots, each built from the previous one.

A snapshot holds every buyer's last purchase date and lifetime purchase count, so the next one needs
only the purchases made since. A daily run therefore reads just one day of detail, and stays correct
after older detail has expired.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import add_days, between_days, on_days
from shoptrail.operators import rfm
from shoptrail.operators.activity import purchase_days
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.plans import expiry, loading, refresh
from shoptrail.plans.journal import Journal
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count
from shoptrail.sources.warehouse import Warehouse

# Journal of stale snapshots. Each step is the first and last day of a range of snapshots that are
# missing merged purchases.
_OUTDATED = "outdated_snapshots"


def load_snapshot_purchases(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Load the (dt, user_id, buy_cnt) rows needed to build the snapshots from `first` to `last`.

    Earlier purchases come from the latest valid snapshot before `first`, as one row per buyer.
    """
    baseline_day, snapshot = expiry.latest_snapshot(
        warehouse, _replay_start_day(warehouse, first)
    )
    start_day = baseline_day and add_days(baseline_day, 1)
    expiry.require_detail(warehouse, start_day or date.min)
    purchases = purchase_days(warehouse.read(tables.DETAIL, start_day, last))
    return purchases.unionByName(rfm.snapshot_to_purchases(snapshot))


def invalidate_stale_snapshots(warehouse: Warehouse, events: DataFrame) -> None:
    """Mark snapshots affected by purchases in `events` as stale, so they are not used as baselines."""
    if stored_days := warehouse.days(tables.RFM):
        (first_stale_day,) = (
            events.filter(is_buy() & between_days(last=stored_days[-1]))
            .agg(F.min("dt"))
            .first()
        )
        journal = Journal(warehouse, _OUTDATED)
        step = f"{first_stale_day} {stored_days[-1]}"
        if first_stale_day and step not in journal:
            journal.record(step)


def store_day(warehouse: Warehouse, day: date) -> None:
    """Store one day's snapshot, and restate any later snapshots if it has changed."""
    by_user = load_snapshot_purchases(warehouse, day, day).groupBy("user_id")
    totals = by_user.agg(
        F.max("dt").alias("last_buy_dt"), F.sum("buy_cnt").alias("f_value")
    )
    snapshot = checkpoint(rfm.rfm_from_totals(totals, day, warehouse.segment_rule))
    # Write this day's partition last, so that a retry after a failure still detects the change.
    if later_days := [
        stored_day for stored_day in warehouse.days(tables.RFM) if stored_day > day
    ]:
        combined = snapshot.unionByName(warehouse.read(tables.RFM, day, day))
        changed = combined.groupBy(*combined.columns).count().filter("count = 1")
        if not changed.isEmpty():
            restate(warehouse, changed, day, later_days)
    warehouse.overwrite_partition(tables.RFM, day, snapshot)


def restate(
    warehouse: Warehouse, buyers: DataFrame, since: date, days: Collection[date]
) -> None:
    """Restate the snapshots and segment counts for `days` after purchases changed from `since` on.

    Only the affected `buyers` are recomputed. All others keep their stored row or, on a day with no
    snapshot yet, their previous row rolled forward with updated recency.
    """
    stored_days = warehouse.days(tables.RFM)
    rule = warehouse.segment_rule
    purchases = load_snapshot_purchases(warehouse, since, max(days))
    source_days = {
        day: max((d for d in stored_days if d <= day), default=None) for day in days
    }
    if None in source_days.values():
        restated = rfm.rfm_on_days(purchases, days, rule)
    else:
        buys_without_snapshot = loading.stored_events(warehouse).filter(
            is_buy() & ~on_days(stored_days)
        )
        user_ids = (
            buyers.select("user_id")
            .union(buys_without_snapshot.select("user_id"))
            .distinct()
        )
        affected_users = broadcast_if_small(*checkpoint_with_count(user_ids))
        day_mapping = warehouse.spark.createDataFrame(
            source_days.items(), "as_of date, dt date"
        )
        unaffected = (
            warehouse.read(tables.RFM)
            .filter(on_days(set(source_days.values())))
            .join(affected_users, "user_id", "left_anti")
            .join(F.broadcast(day_mapping), "dt")
        )
        recomputed = rfm.rfm_on_days(
            purchases.join(affected_users, "user_id", "left_semi"), days, rule
        )
        restated = recomputed.unionByName(
            rfm.roll_snapshot_forward(unaffected, F.col("as_of"), rule)
        )
    warehouse.overwrite(tables.RFM, restated)
    refresh.store_segment_counts(warehouse, days)

    first_buy_day = purchases.agg(F.min("dt")).first()[0] or date.max
    for day in (day for day in days if day < first_buy_day and day in stored_days):
        for table in (tables.RFM, tables.SEGMENT_COUNTS):
            warehouse.clear_partition(table, {"dt": day})


def _replay_start_day(warehouse: Warehouse, day: date) -> date:
    """Return `day` moved back past any stale snapshots, as far as the retained detail allows."""
    stored_days = warehouse.days(tables.RFM)
    last_expired = expiry.last_expired_day(warehouse)
    stale_from = F.substring("step", 1, 10)
    stale_to = F.substring("step", -10, 10)
    start_day = day
    while baseline_day := max((d for d in stored_days if d < start_day), default=None):
        stale_ranges = Journal(warehouse, _OUTDATED).finished(
            F.lit(str(baseline_day)).between(stale_from, stale_to)
        )
        if not stale_ranges:
            break
        start_day = date.fromisoformat(min(stale_ranges).split()[0])
    if last_expired is None:
        return start_day
    oldest_usable = min((d for d in stored_days if d >= last_expired), default=day)
    return min(day, max(start_day, add_days(oldest_usable, 1)))
