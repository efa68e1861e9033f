"""Lifetime purchase totals per buyer, maintained by upserts so old detail partitions can expire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.operators.activity import collect_days
from shoptrail.operators.cleaning import reportable_events
from shoptrail.operators.feed import received_day, is_received_on
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.rfm import buyer_totals
from shoptrail.plans.journal import Journal
from shoptrail.plans.tallies import ProcessedRecordStore
from shoptrail.sources.scratch import checkpoint_with_count
from shoptrail.sources.tables import BUYER_RECORDS, BUYER_STATE
from shoptrail.sources.warehouse import Warehouse

# Number of versions between full snapshots of all buyers. Bounds how many versions a read scans.
FULL_VERSION_EVERY = 16


class BuyerState:
    """Versioned buyer state table, initialized by the first batch (normally the full history).

    Each batch writes the rows of changed buyers as the next version, then commits that version to
    the journal. Readers take each buyer's latest row from committed versions only, so an
    interrupted upsert leaves the previous state intact.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._journal = Journal(warehouse, BUYER_STATE.name)
        self._ledger = ProcessedRecordStore(warehouse, BUYER_RECORDS)
        latest_version = max(
            (int(p["version"]) for p in warehouse.partitions(BUYER_STATE)), default=0
        )
        committed_steps = self._journal.finished(
            F.col("step").startswith(f"{latest_version} ")
        )
        self._next_version = latest_version + bool(committed_steps)

    def read(self) -> DataFrame:
        """Return the current state, with each row's `change_type` relative to the first batch."""
        change_type = (
            F.when(F.col("created_in") > 0, "inserted")
            .when(F.col("changed_in") > 0, "updated")
            .otherwise("unchanged")
        )
        return _latest_per_buyer(self._recorded_rows()).select(
            "user_id",
            "first_buy_dt",
            "last_buy_dt",
            "f_value",
            change_type.alias("change_type"),
        )

    def upsert(self, batch_name: str, events: DataFrame) -> bool:
        """Upsert events that have no record IDs, unless `batch_name` has already been applied."""
        if self._journal.finished(
            F.regexp_replace("step", "^[0-9]+ ", "") == batch_name
        ):
            return False
        self._apply(batch_name, events, self._warehouse.no_rows(BUYER_RECORDS))
        return True

    def upsert_records(self, incoming: DataFrame) -> bool:
        """Upsert the feed's unprocessed purchases and return whether there were any."""
        new_records = self._ledger.unseen(self._next_version, incoming.filter(is_buy()))
        if new_records.isEmpty():
            return False
        self._apply("feed records", new_records, new_records)
        return True

    def upsert_feed(self, feed: DataFrame) -> int:
        """Upsert any subset of the feed, one batch per UTC arrival date.

        Returns the number of days that contained new purchases.
        """
        purchases = reportable_events(feed, self._warehouse.tz).filter(is_buy())
        days = collect_days(purchases.select(received_day().alias("dt")))
        return sum(
            self.upsert_records(purchases.filter(is_received_on(day))) for day in days
        )

    def _apply(self, name: str, events: DataFrame, records: DataFrame) -> None:
        version = self._next_version
        version_cols = dict.fromkeys(
            ("created_in", "changed_in", "version"), F.lit(version)
        )
        changes = buyer_totals(events).withColumns(version_cols)
        if version == 0:
            self._warehouse.overwrite_partition(BUYER_STATE, version, changes)
        else:
            self._write_version(version, changes)
        self._ledger.add(version, records)
        self._journal.record(f"{version} {name}")
        self._next_version += 1

    def _recorded_rows(self) -> DataFrame:
        latest = self._next_version - 1
        since_full_snapshot = F.col("version").between(
            latest - latest % FULL_VERSION_EVERY, latest
        )
        return self._warehouse.read(BUYER_STATE).filter(since_full_snapshot)

    def _write_version(self, version: int, changes: DataFrame) -> None:
        changes, change_cnt = checkpoint_with_count(changes)
        if change_cnt == 0:
            # An empty dynamic overwrite would not clear rows left here by an interrupted batch.
            self._warehouse.overwrite_partition(BUYER_STATE, version, changes)
        existing = self._recorded_rows()
        if version % FULL_VERSION_EVERY:
            changed_ids = broadcast_if_small(changes.select("user_id"), change_cnt)
            existing = existing.join(changed_ids, "user_id", "left_semi")
        merged = _aggregate_buyer_state(
            _latest_per_buyer(existing).unionByName(changes.drop("version")),
            F.sum("f_value"),
        )
        self._warehouse.overwrite(
            BUYER_STATE, merged.withColumn("version", F.lit(version))
        )


def _latest_per_buyer(versioned_rows: DataFrame) -> DataFrame:
    """Return each buyer's latest row. No sort is needed because every column is monotonic."""
    return _aggregate_buyer_state(versioned_rows, F.max("f_value"))


def _aggregate_buyer_state(rows: DataFrame, frequency_agg: Column) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first_buy_dt").alias("first_buy_dt"),
        F.max("last_buy_dt").alias("last_buy_dt"),
        frequency_agg.alias("f_value"),
        F.min("created_in").alias("created_in"),
        F.max("changed_in").alias("changed_in"),
    )
