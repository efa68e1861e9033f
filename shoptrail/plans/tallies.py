"""Date-partitioned incremental tables with idempotent, exactly-once writes keyed by batch ID."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import on_days
from shoptrail.operators.activity import collect_days
from shoptrail.operators.feed import deduplicate_records
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse

# Compaction threshold: the maximum number of partitions read for a single day.
MAX_PARTS = 8


class _Part(NamedTuple):
    dt: date
    batch_id: int
    complete: str


@dataclass(frozen=True)
class IncrementalAggregate:
    """Sums of the `counts` columns grouped by day and all other columns, or distinct rows if none.

    Each batch writes its own partition for every day that it affects and reads only earlier
    batches, so a retry sees the same state and overwrites its own output. Once a day has
    `MAX_PARTS` partitions, the next batch compacts them into one partition marked `complete`.
    """

    warehouse: Warehouse
    table: Table
    counts: Sequence[str] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The input and output columns: `dt` and the table's data columns."""
        return "dt", *self.table.data_columns

    def before(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read the partial aggregates that earlier batches wrote for `days`; see `summed`."""
        active_parts = self._current(self._parts(), batch_id)
        partition_keys = [
            f"{day} {part.batch_id}" for day in days for part in active_parts[day]
        ]
        partition_filter = on_days(days) & F.concat_ws(" ", "dt", "batch_id").isin(
            partition_keys
        )
        return (
            self.warehouse.read(self.table)
            .filter(partition_filter)
            .select(*self.columns)
        )

    def summed(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, or deduplicate if there are no count columns."""
        if not self.counts:
            return df.distinct()
        key_cols = [name for name in self.columns if name not in self.counts]
        return df.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )

    def add(self, batch_id: int, df: DataFrame) -> list[date]:
        """Store a batch and return its days. `df` is evaluated twice, so it should be cheap to read."""
        parts, days = self._parts(), collect_days(df)
        active_parts = self._current(parts, batch_id)
        orphaned_parts = [
            part for part in parts if part.batch_id == batch_id and part.dt not in days
        ]
        for part in orphaned_parts:
            self.warehouse.clear_partition(self.table, part._asdict())

        affected_days = {*days, *(part.dt for part in orphaned_parts)}
        days_to_compact = [
            day for day in affected_days if len(active_parts[day]) >= MAX_PARTS
        ]
        df = df.select(*self.columns)
        if days_to_compact:
            df = self.summed(self.before(batch_id, days_to_compact).unionByName(df))
        if affected_days:
            partition_cols = {
                "batch_id": F.lit(batch_id),
                "complete": on_days(days_to_compact),
            }
            self.warehouse.overwrite(self.table, df.withColumns(partition_cols))

        if self.warehouse.made_here(self.table):
            superseded = (
                p
                for p in parts
                if p.batch_id < batch_id and p not in active_parts[p.dt]
            )
            self.warehouse.drop_partitions(
                self.table, (part._asdict() for part in superseded)
            )
        return days

    def _parts(self) -> list[_Part]:
        return sorted(
            _Part(
                date.fromisoformat(spec["dt"]), int(spec["batch_id"]), spec["complete"]
            )
            for spec in self.warehouse.partitions(self.table)
        )

    @staticmethod
    def _current(parts: list[_Part], batch_id: int) -> dict[date, list[_Part]]:
        """Return each day's partitions before `batch_id`, starting at its latest compacted one."""
        active_parts = defaultdict(list)
        for part in parts:
            if part.batch_id < batch_id:
                active_parts[part.dt] = (
                    [part]
                    if part.complete == "true"
                    else [*active_parts[part.dt], part]
                )
        return active_parts


class ProcessedRecordStore(IncrementalAggregate):
    """IDs of the feed records that a job has processed. Duplicates of a record share its `dt`."""

    def unseen(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and return the records that no earlier batch has processed."""
        records = checkpoint(deduplicate_records(batch_df))
        daily_stats = records.groupBy("dt").agg(
            F.min("record_id"), F.max("record_id"), F.count("*")
        )
        if not (stats_rows := daily_stats.collect()):
            return records
        days, min_ids, max_ids, counts = zip(*stats_rows)
        incoming_ids = broadcast_if_small(records.select("record_id"), sum(counts))
        processed = (
            self.before(batch_id, days)
            .filter(F.col("record_id").between(min(min_ids), max(max_ids)))
            .join(incoming_ids, "record_id", "left_semi")
        )
        processed_ids = broadcast_if_small(processed.select("record_id"), sum(counts))
        return checkpoint(
            records.join(processed_ids, "record_id", "left_anti")[records.columns]
        )

    def admit(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Mark the `unseen` records as processed and return them."""
        new_records = self.unseen(batch_id, batch_df)
        self.add(batch_id, new_records)
        return new_records
