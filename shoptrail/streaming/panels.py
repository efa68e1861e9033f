"""Live dashboard panels.

Every metric is additive across users. Each batch is aggregated per user, and previous counts are
looked up only for those users. The delta between their new and previous contributions is added to
the stored totals, and the affected date partitions are republished. Addition is order-independent,
so results do not depend on batch boundaries.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_to_date,
    on_days,
    shift_days,
    slot_start,
)
from shoptrail.functions.ratios import ratio
from shoptrail.operators import activity, items, repurchase, retention
from shoptrail.operators.cleaning import reportable_events
from shoptrail.operators.funnel import funnel_measures
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.ranking import with_rank
from shoptrail.operators.traffic import traffic_measures
from shoptrail.plans import refresh
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.tallies import ProcessedRecordStore, IncrementalAggregate
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.intake import filter_on_time_events
from shoptrail.streaming.job import StreamJob

_RECORD_COLUMNS = ("dt", "record_id", "user_id", "behavior_type")


@dataclass(frozen=True)
class _Panel:
    """A panel that aggregates per-user counts into `totals` and publishes them to `table`.

    `contribute` does the aggregation. `reach` lists the day offsets that a day's totals depend on.
    """

    users: IncrementalAggregate
    totals: IncrementalAggregate
    table: tables.Table
    contribute: Callable[..., DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda totals: totals
    reach: Sequence[int] = (0,)

    def take(self, batch_id: int, counts: DataFrame) -> None:
        warehouse = self.users.warehouse
        counts = checkpoint(counts.select(*self.users.columns))
        if rows_per_day := dict(counts.groupBy("dt").count().collect()):
            affected_days = shift_days(rows_per_day, (-offset for offset in self.reach))
            stored_counts = self.users.before(
                batch_id, shift_days(affected_days, self.reach)
            )
            batch_users = broadcast_if_small(
                counts.select("user_id"), sum(rows_per_day.values())
            )
            prev_counts = checkpoint(
                stored_counts.join(batch_users, "user_id", "left_semi")
            )
            has_change = reduce(
                operator.or_, (F.col(name) != 0 for name in self.totals.counts)
            )
            deltas = self._changes(prev_counts, counts).filter(
                has_change & on_days(affected_days)
            )
            run_concurrently(
                warehouse.spark,
                partial(self.users.add, batch_id, counts),
                partial(self._publish, batch_id, deltas),
            )

    def _changes(self, prev_counts: DataFrame, counts: DataFrame) -> DataFrame:
        prev_totals, new_totals = (
            self.contribute(self.users.summed(df)).select(*self.totals.columns)
            for df in (prev_counts, prev_counts.unionByName(counts))
        )
        retractions = prev_totals.withColumns(
            {name: -F.col(name) for name in self.totals.counts}
        )
        return self.totals.summed(new_totals.unionByName(retractions))

    def _publish(self, batch_id: int, deltas: DataFrame) -> None:
        if days := self.totals.add(batch_id, checkpoint(deltas)):
            totals = self.totals.summed(self.totals.before(batch_id + 1, days))
            self.users.warehouse.overwrite(self.table, self.present(totals))


class _OnePassPanel(_Panel):
    """A panel whose `contribute` computes deltas directly, excluding `known` rows' contributions."""

    def _changes(self, prev_counts: DataFrame, counts: DataFrame) -> DataFrame:
        union_df = prev_counts.withColumn("known", F.lit(True)).unionByName(
            counts.withColumn("known", F.lit(False))
        )
        return self.contribute(union_df, known=F.col("known"))


def live_traffic(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Update daily traffic and funnel metrics from the feed, including arbitrarily late events."""
    bounces = F.count_if(F.col("pv_cnt") == 1).alias("bounce_uv")
    rates = {
        "visit_depth": ratio("pv", "uv"),
        "bounce_rate": ratio("bounce_uv", "pv_uv"),
    }
    panel = _Panel(
        IncrementalAggregate(
            warehouse, tables.TRAFFIC_USERS, activity.ACTION_COUNT_COLUMNS
        ),
        IncrementalAggregate(
            warehouse, tables.TRAFFIC_TOTALS, tables.TRAFFIC_TOTALS.data_columns
        ),
        tables.LIVE_TRAFFIC,
        lambda users: users.groupBy("dt").agg(
            *traffic_measures(), *funnel_measures(), bounces
        ),
        lambda totals: totals.withColumns(rates),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = ProcessedRecordStore(warehouse, tables.TRAFFIC_RECORDS).admit(
            batch_id, batch_df
        )
        panel.take(batch_id, activity.user_day_activity(events))

    stream_df = reportable_events(feed, warehouse.tz).select(*_RECORD_COLUMNS)
    return StreamJob(warehouse, "live_traffic", stream_df, write_batch)


def live_hours(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Update hourly page views, purchases and exact unique visitor counts from on-time events."""
    purchases = F.sum("buy_cnt").alias("buy_cnt")
    panel = _Panel(
        IncrementalAggregate(
            warehouse, tables.HOURLY_USERS, activity.ACTION_COUNT_COLUMNS
        ),
        IncrementalAggregate(warehouse, tables.HOURLY_TOTALS, ("pv", "buy_cnt", "uv")),
        tables.LIVE_HOURS,
        lambda users: users.groupBy("dt", "event_hour").agg(
            *traffic_measures(), purchases
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = ProcessedRecordStore(warehouse, tables.HOURLY_RECORDS).admit(
            batch_id, batch_df
        )
        panel.take(
            batch_id, activity.aggregate_user_activity(events, "dt", "event_hour")
        )

    stream_df = filter_on_time_events(feed, warehouse.tz).select(
        *_RECORD_COLUMNS, "event_hour"
    )
    return StreamJob(warehouse, "live_hours", stream_df, write_batch)


def live_retention(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Update cohort retention as users return, even if their events arrive out of order."""
    rates = {
        f"retention_{n}d": ratio(f"back_{n}", "active_uv") for n in retention.OFFSETS
    }
    panel = _OnePassPanel(
        IncrementalAggregate(warehouse, tables.RETENTION_USERS),
        IncrementalAggregate(
            warehouse, tables.RETENTION_TOTALS, tables.RETENTION_TOTALS.data_columns
        ),
        tables.LIVE_RETENTION,
        retention.retention_counts,
        lambda totals: totals.withColumns(rates),
        refresh.RETENTION.reach,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.take(batch_id, batch_df.distinct())

    visits = reportable_events(raw, warehouse.tz).select("dt", "user_id")
    return StreamJob(warehouse, "live_retention", visits, write_batch)


def live_repurchase(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Maintain the repurchase rate for every 30-day window that contains a purchase."""

    def count_buyers_by_window(purchases: DataFrame) -> DataFrame:
        window_ends = F.sequence("dt", F.date_add("dt", repurchase.WINDOW_DAYS - 1))
        windows = activity.observed_days(purchases).select(
            F.explode(window_ends).alias("dt")
        )
        return repurchase.repurchase_all_buyers(purchases, windows)

    rate = ratio("repurchase_user_uv", "buy_user_uv")
    panel = _Panel(
        IncrementalAggregate(warehouse, tables.REPURCHASE_USERS, ("buy_cnt",)),
        IncrementalAggregate(
            warehouse, tables.REPURCHASE_TOTALS, tables.REPURCHASE_TOTALS.data_columns
        ),
        tables.LIVE_REPURCHASE,
        count_buyers_by_window,
        lambda totals: totals.withColumn("repurchase_rate", rate),
        refresh.REPURCHASE.reach,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.take(batch_id, activity.purchase_days(batch_df))

    purchases = (
        reportable_events(raw, warehouse.tz)
        .filter(is_buy())
        .select("dt", "user_id", "behavior_type")
    )
    return StreamJob(warehouse, "live_repurchase", purchases, write_batch)


def live_chart(
    warehouse: Warehouse,
    raw: DataFrame,
    step: int = 6 * SECONDS_PER_HOUR,
    steps: int = 4,
) -> StreamJob:
    """Maintain the top 50 items per window of `step * steps` seconds, sliding by `step` seconds.

    Purchases are stored once per time slot rather than once per window. Rankings for all of a
    day's windows are overwritten together, so items that leave the top 50 leave no stale rows.
    """
    window_starts = F.array(
        *(F.col("slot_start") - offset * step for offset in range(steps))
    )
    lookahead_days = -(-step * (steps - 1) // SECONDS_PER_DAY)

    def aggregate_sales_by_window(purchases: DataFrame) -> DataFrame:
        windowed_df = purchases.withColumn("window_start", F.explode(window_starts))
        sales = items.item_sales_by_group(windowed_df, "window_start")
        return sales.withColumn("dt", seconds_to_date(F.col("window_start")))

    panel = _Panel(
        IncrementalAggregate(warehouse, tables.CHART_USERS, ("buy_cnt",)),
        IncrementalAggregate(
            warehouse, tables.CHART_TOTALS, ("buy_cnt", "buy_user_cnt")
        ),
        tables.LIVE_CHART,
        aggregate_sales_by_window,
        lambda sales: with_rank(
            sales, "buy_cnt", "item_rank", ["window_start"], items.DEFAULT_TOP_N
        ),
        range(lookahead_days + 1),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = slot_start(F.col("event_ts"), step).alias("slot_start")
        counts = items.buys_per_user(batch_df, slot, "item_id")
        panel.take(
            batch_id, counts.withColumn("dt", seconds_to_date(F.col("slot_start")))
        )

    return StreamJob(
        warehouse, "live_chart", reportable_events(raw).filter(is_buy()), write_batch
    )
