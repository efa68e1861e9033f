"""Daily refresh, catch-up for missed days, and delayed restatement of cohort retention.

A cohort's retention is only known a week later. Its summary row is first written with null
retention and is restated once the last day of its lookahead window has been loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days, day_range
from shoptrail.operators.activity import collect_days
from shoptrail.operators.reports import is_provisional
from shoptrail.operators.retention import OFFSETS
from shoptrail.plans import expiry, loading, monitoring, refresh, snapshots
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.journal import Journal
from shoptrail.sources import tables
from shoptrail.sources.warehouse import Warehouse

MATURITY_DAYS = max(OFFSETS)


def daily_refresh(warehouse: Warehouse, raw: DataFrame, day: date) -> None:
    """Load one day, refresh its metrics and reports, restate the matured cohort and check quality.

    Each write overwrites a single named partition. Other days are unchanged, except that purchases
    added by rerunning an earlier day are propagated to later buyer snapshots.
    """
    for stage in _build_stages(warehouse, raw, day).values():
        stage()


def refresh_and_expire(
    warehouse: Warehouse, raw: DataFrame, day: date, keep_days: int = expiry.KEEP_DAYS
) -> list[str]:
    """Run the daily refresh, then expire partitions outside the last `keep_days` days.

    Returns the paths of expired partitions that were not deleted (see `expire_all`).
    """
    expiry.validate_keep_days(keep_days)
    daily_refresh(warehouse, raw, day)
    return expiry.expire_all(warehouse, day, keep_days)


def catch_up(
    warehouse: Warehouse,
    raw: DataFrame,
    first: date,
    last: date,
    max_stages: int | None = None,
) -> bool:
    """Run the daily refresh from `first` to `last` in order, skipping stages already completed.

    An interrupted stage is rerun. `max_stages` stops the job early to fit a maintenance window.
    Returns whether the whole date range is complete.
    """
    journal = Journal(warehouse, "daily_refresh")
    stages = {
        f"{day} {name}": stage
        for day in day_range(first, last)
        for name, stage in _build_stages(warehouse, raw, day).items()
    }
    completed = journal.finished(F.col("step").isin(list(stages)))
    pending = [(step, stage) for step, stage in stages.items() if step not in completed]
    for step, stage in pending[:max_stages]:
        stage()
        journal.record(step)
    return max_stages is None or max_stages >= len(pending)


def restate_matured_cohorts(warehouse: Warehouse, last_loaded: date) -> list[date]:
    """Backfill retention for provisional summary rows that have matured and return their dates."""
    matured_rows = warehouse.read(
        tables.SUMMARY, last=add_days(last_loaded, -MATURITY_DAYS)
    )
    cohorts = collect_days(matured_rows.filter(is_provisional()))
    if cohorts:
        retention = refresh.RETENTION.rows_for(
            loading.stored_events(warehouse), cohorts
        )
        warehouse.overwrite(tables.RETENTION, retention)
        refresh.store_summary(warehouse, cohorts)
    return cohorts


def _build_stages(
    warehouse: Warehouse, raw: DataFrame, day: date
) -> dict[str, Callable[[], None]]:
    """Build the ordered stages of a daily run. Stages share data only through persisted tables."""
    return {
        "detail": partial(_load_day, warehouse, raw, day),
        "metrics": partial(_refresh_metrics, warehouse, day),
        "reports": partial(_refresh_reports, warehouse, day),
        "checks": partial(monitoring.check_day, warehouse, day),
    }


def _load_day(warehouse: Warehouse, raw: DataFrame, day: date) -> None:
    expiry.require_detail(warehouse, min(refresh.REPURCHASE.input_days([day])))
    loading.load_detail_day(warehouse, raw, day)


def _has_matured(warehouse: Warehouse, day: date) -> bool:
    """Return whether retention for `day` is already stored or can be computed, as on a rerun."""
    maturity_day = add_days(day, MATURITY_DAYS)
    return maturity_day in warehouse.days(tables.DETAIL) or day in warehouse.days(
        tables.RETENTION
    )


def _refresh_metrics(warehouse: Warehouse, day: date) -> None:
    events = loading.stored_events(warehouse)

    def refresh_retention() -> None:
        matured = [day] if _has_matured(warehouse, day) else []
        for cohort in (add_days(day, -MATURITY_DAYS), *matured):
            refresh.store_metric_day(warehouse, refresh.RETENTION, events, cohort)

    run_concurrently(
        warehouse.spark,
        partial(refresh.store_metric_day, warehouse, refresh.TRAFFIC, events, day),
        partial(refresh.store_metric_day, warehouse, refresh.FUNNEL, events, day),
        partial(refresh.store_metric_day, warehouse, refresh.REPURCHASE, events, day),
        refresh_retention,
        partial(snapshots.store_day, warehouse, day),
        partial(refresh.store_item_rank_day, warehouse, events, day),
    )


def _refresh_reports(warehouse: Warehouse, day: date) -> None:
    def refresh_summary() -> None:
        refresh.store_summary_day(
            warehouse, day, provisional=not _has_matured(warehouse, day)
        )
        refresh.store_summary_day(
            warehouse, add_days(day, -MATURITY_DAYS), provisional=False
        )

    run_concurrently(
        warehouse.spark,
        refresh_summary,
        partial(refresh.store_segment_counts_day, warehouse, day),
        partial(refresh.store_top_items_day, warehouse, day),
    )
