"""Run streaming queries that write to a warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.scratch import is_local
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse

_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Applied only to config keys that are not already set on the session.
STREAM_DEFAULTS = {
    # Keep state on executor disks instead of the JVM heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_SETTING: "true",
    # Prevent each state store from preallocating megabytes of disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state store's row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew from bot traffic.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, `rows`, and the function that writes its batches to the warehouse."""

    warehouse: Warehouse
    name: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "5 minutes"), or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", checkpoint_folder(self.warehouse, self.name))
            .trigger(**trigger)
        )
        with _stream_defaults(self.rows.sparkSession, keeps_running=bool(every)):
            return writer.start()

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location for the named stream."""
    return warehouse.folder("streams", name)


def write_batch_rows(
    warehouse: Warehouse, table: Table, batch_id: int, df: DataFrame
) -> None:
    """Overwrite the partitions for `batch_id` with `df`, so replaying a batch is idempotent."""
    warehouse.overwrite(table, df.withColumn("batch_id", F.lit(batch_id)))


@contextmanager
def _stream_defaults(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Temporarily apply the streaming defaults while a query starts and clones the session."""
    defaults = dict(STREAM_DEFAULTS)
    if not keeps_running:
        # Only long-running queries compact changelogs into snapshots. Snapshot every batch of a
        # short run, or the next run would replay every write and eviction since the last snapshot.
        defaults[_CHANGELOG_CHECKPOINTING_SETTING] = "false"
    if is_local(spark):
        # Each shuffle partition has a state store, and streaming cannot coalesce empty partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
