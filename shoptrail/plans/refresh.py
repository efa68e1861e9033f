"""Refresh functions for each stored metric and report, which larger jobs call in sequence.

`store_x` processes a full history and overwrites the partitions that it produces. `store_x_day`
overwrites only the given day's partition, clearing it if the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import on_days, shift_days
from shoptrail.operators import (
    funnel,
    items,
    reports,
    repurchase,
    retention,
    rfm,
    traffic,
)
from shoptrail.operators.activity import user_day_activity
from shoptrail.sources import tables
from shoptrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyMetric:
    """A metric table with one row per day, computed from user-day activity.

    `reach` lists the day offsets of the events that each row depends on. If `reach_buys_only` is
    set, only purchases are needed from days other than the row's own.
    """

    table: tables.Table
    compute: Callable[[DataFrame], DataFrame]
    reach: Sequence[int] = (0,)
    reach_buys_only: bool = False

    def input_days(self, days: Collection[date]) -> list[date]:
        """Return the days whose events are needed to compute the metric for `days`."""
        return shift_days(days, self.reach)

    def affected_days(self, days: Collection[date]) -> list[date]:
        """Return the days whose rows can change when new events arrive for `days`."""
        return shift_days(days, (-offset for offset in self.reach))

    def rows_for(self, events: DataFrame, days: Collection[date]) -> DataFrame:
        """Compute the metric for `days`, reading only the events that they depend on."""
        input_events = events.filter(on_days(self.input_days(days)))
        if self.reach_buys_only:
            input_events = input_events.filter(on_days(days) | is_buy())
        return self.compute(user_day_activity(input_events)).filter(on_days(days))


TRAFFIC = DailyMetric(tables.TRAFFIC, traffic.traffic_metrics)
FUNNEL = DailyMetric(tables.FUNNEL, funnel.funnel_metrics)
RETENTION = DailyMetric(
    tables.RETENTION, retention.retention_metrics, (0, *retention.OFFSETS)
)
REPURCHASE = DailyMetric(
    tables.REPURCHASE,
    repurchase.repurchase_metrics,
    range(1 - repurchase.WINDOW_DAYS, 1),
    reach_buys_only=True,
)
DAILY_METRICS = (TRAFFIC, FUNNEL, RETENTION, REPURCHASE)


def store_metric(
    warehouse: Warehouse, metric: DailyMetric, activity: DataFrame
) -> None:
    """Store a daily metric for every day in `activity`."""
    warehouse.overwrite(metric.table, metric.compute(activity))


def store_metric_day(
    warehouse: Warehouse, metric: DailyMetric, events: DataFrame, day: date
) -> None:
    """Store a daily metric for one day."""
    warehouse.overwrite_partition(metric.table, day, metric.rows_for(events, [day]))


def summary_rows(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Build complete summary rows from the stored metrics, for `days` or for all days."""
    return reports.daily_summary(
        *(_read(warehouse, t, days) for t in tables.SUMMARY_PARTS)
    )


def provisional_rows(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Build summary rows without retention from the stored metrics, for `days` or for all days."""
    metric_tables = (tables.TRAFFIC, tables.FUNNEL, tables.REPURCHASE)
    return reports.provisional_summary(
        *(_read(warehouse, table, days) for table in metric_tables)
    )


def _read(
    warehouse: Warehouse, table: tables.Table, days: Collection[date] | None
) -> DataFrame:
    df = warehouse.read(table)
    return df if days is None else df.filter(on_days(days))


def store_summary(warehouse: Warehouse, days: Collection[date] | None = None) -> None:
    """Store complete summary rows, for `days` or for all days."""
    warehouse.overwrite(tables.SUMMARY, summary_rows(warehouse, days))


def store_summary_day(warehouse: Warehouse, day: date, provisional: bool) -> None:
    """Store one day's summary row, leaving the retention columns null if `provisional`."""
    build_summary = provisional_rows if provisional else summary_rows
    warehouse.overwrite_partition(tables.SUMMARY, day, build_summary(warehouse, [day]))


def store_rfm(warehouse: Warehouse, purchases: DataFrame, days: DataFrame) -> None:
    """Store the RFM snapshot of all buyers for each of `days`."""
    history = rfm.rfm_history(purchases, days, warehouse.segment_rule, days_per_task=8)
    warehouse.overwrite(tables.RFM, history, gathered=True)


def store_rfm_day(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Store the RFM snapshot of all buyers as of `day`, from the full history in `events`."""
    snapshot = rfm.rfm_snapshot(events, day, warehouse.segment_rule)
    warehouse.overwrite_partition(tables.RFM, day, snapshot)


def store_segment_counts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Store the segment counts of the stored RFM snapshots, for `days` or for all days."""
    counts = reports.segment_counts(_read(warehouse, tables.RFM, days))
    warehouse.overwrite(tables.SEGMENT_COUNTS, counts)


def store_segment_counts_day(warehouse: Warehouse, day: date) -> None:
    """Store the segment counts of one day's stored RFM snapshot."""
    counts = reports.segment_counts(warehouse.read(tables.RFM, day, day))
    warehouse.overwrite_partition(tables.SEGMENT_COUNTS, day, counts)


def store_item_rank(warehouse: Warehouse, events: DataFrame) -> None:
    """Store every day's item ranking, with a placeholder row for a day without purchases."""
    warehouse.overwrite(tables.ITEM_RANK, items.item_rank_daily(events))


def store_item_rank_day(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Store one day's item ranking; a day without purchases has no rows."""
    ranking = items.item_rank_daily(
        events.filter(on_days([day])), keep_empty_days=False
    )
    warehouse.overwrite_partition(tables.ITEM_RANK, day, ranking)


def store_top_items(warehouse: Warehouse, days: Collection[date] | None = None) -> None:
    """Store the best sellers from the stored rankings, for `days` or for all days."""
    warehouse.overwrite(
        tables.TOP_ITEMS, items.top_items(_read(warehouse, tables.ITEM_RANK, days))
    )


def store_top_items_day(warehouse: Warehouse, day: date) -> None:
    """Store the best sellers from one day's stored ranking."""
    top_items = items.top_items(warehouse.read(tables.ITEM_RANK, day, day))
    warehouse.overwrite_partition(tables.TOP_ITEMS, day, top_items)


def segment_buyers(
    warehouse: Warehouse, events: DataFrame, day: date | None = None
) -> None:
    """Store the RFM snapshot and segment counts for `day`, by default the latest event day."""
    day = day or events.agg(F.max("dt")).first()[0]
    if day is not None:
        store_rfm_day(warehouse, events, day)
        store_segment_counts_day(warehouse, day)


def rank_items(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Run the best-seller job, storing one day's item ranking and its top 50."""
    store_item_rank_day(warehouse, events, day)
    store_top_items_day(warehouse, day)
