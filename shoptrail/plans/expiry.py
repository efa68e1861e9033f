"""Partition retention for the ten daily tables, and helpers for jobs affected by expired data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days
from shoptrail.operators import rfm
from shoptrail.operators.repurchase import WINDOW_DAYS
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse

KEEP_DAYS = 30


def validate_keep_days(keep_days: int) -> None:
    """Raise ValueError if the retention period is too short for the next daily run."""
    if keep_days < WINDOW_DAYS:
        raise ValueError(
            f"The repurchase rate needs {WINDOW_DAYS} days of detail, not {keep_days}"
        )


def expire_all(
    warehouse: Warehouse, as_of: date, keep_days: int = KEEP_DAYS
) -> list[str]:
    """Expire partitions older than the `keep_days` days ending on `as_of` in all ten tables.

    Partitions of tables created in this run are dropped immediately. Nothing is deleted from
    pre-existing tables: their expired partition paths are returned for the owner to drop, and no
    later job depends on them.
    """
    validate_keep_days(keep_days)
    last_expired = add_days(as_of, -keep_days)
    _save_carryover_snapshot(warehouse, as_of, last_expired)
    if warehouse.expired_days(tables.DETAIL, as_of, keep_days):
        warehouse.overwrite(
            tables.EXPIRIES, warehouse.one_row(dt=last_expired, as_of=as_of)
        )

    paths_to_drop = []
    for table in tables.DERIVED_TABLES:
        if warehouse.made_here(table):
            warehouse.expire(table, as_of, keep_days)
        days = warehouse.expired_days(table, as_of, keep_days)
        paths_to_drop += [warehouse.folder(table.name, f"dt={day}") for day in days]
    return paths_to_drop


def last_expired_day(warehouse: Warehouse) -> date | None:
    """Return the latest day that is marked as expired, or has metrics but no detail partition."""
    missing_days = set(warehouse.days(tables.TRAFFIC)) - set(
        warehouse.days(tables.DETAIL)
    )
    return max([*missing_days, *warehouse.days(tables.EXPIRIES)], default=None)


def require_detail(warehouse: Warehouse, first: date) -> None:
    """Raise ValueError if any detail partition on or after `first` has expired."""
    last_expired = last_expired_day(warehouse)
    if last_expired is not None and last_expired >= first:
        raise ValueError(
            f"Cannot recompute: the detail up to {last_expired} has expired"
        )


def latest_snapshot(
    warehouse: Warehouse, before: date
) -> tuple[date | None, DataFrame]:
    """Return the date and rows of the latest regular or carryover buyer snapshot before a date."""
    snapshot_tables = (tables.RFM, tables.RFM_CARRIED)
    table_by_day = {
        day: table
        for table in snapshot_tables
        for day in warehouse.days(table)
        if day < before
    }
    if not table_by_day:
        return None, warehouse.no_rows(tables.RFM)
    day = max(table_by_day)
    return day, warehouse.read(table_by_day[day], day, day)


def _save_carryover_snapshot(
    warehouse: Warehouse, as_of: date, last_expired: date
) -> None:
    """Save a buyer snapshot as of `last_expired` if no snapshot before `as_of` will be retained."""
    has_retained_snapshot = any(
        last_expired < day < as_of for day in warehouse.days(tables.RFM)
    )
    if not has_retained_snapshot and last_expired not in warehouse.days(
        tables.RFM_CARRIED
    ):
        _, snapshot = latest_snapshot(warehouse, before=add_days(last_expired, 1))
        carryover = checkpoint(
            rfm.roll_snapshot_forward(
                snapshot, F.lit(last_expired), warehouse.segment_rule
            )
        )
        warehouse.overwrite_partition(tables.RFM_CARRIED, last_expired, carryover)
