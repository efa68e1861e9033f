"""Streaming sessionization of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.sessions import SESSION_GAP, is_bounce, session_measures
from shoptrail.plans.journal import Journal
from shoptrail.sources.tables import SESSIONS
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.intake import (
    filter_on_time_events,
    deduplicate_within_watermark,
)
from shoptrail.streaming.job import StreamJob, checkpoint_folder, write_batch_rows

_JOB_NAME = "build_sessions"
_HAS_STATE = "first batch"


def build_sessions(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Write each session once, when the watermark shows that no on-time event can extend it."""
    # Timestamps are whole seconds; the extra 0.5s keeps events exactly SESSION_GAP apart together.
    window = F.session_window("event_time", f"{SESSION_GAP}.5 seconds")
    required_columns = ("record_id", "user_id", "behavior_type", "event_ts")
    sessions = (
        deduplicate_within_watermark(
            filter_on_time_events(feed, warehouse.tz).select(*required_columns)
        )
        .groupBy("user_id", window)
        .agg(*(expr.alias(name) for name, expr in session_measures().items()))
        .withColumn("bounced", is_bounce())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch_rows(warehouse, SESSIONS, batch_id, batch_df)
        if batch_id == 0:
            Journal(warehouse, _JOB_NAME).record(_HAS_STATE)

    return StreamJob(warehouse, _JOB_NAME, sessions, write_batch)


def all_sessions(warehouse: Warehouse) -> DataFrame:
    """Return both closed and open sessions as of the stream's last completed batch."""
    columns = SESSIONS.data_columns
    closed_sessions = warehouse.read(SESSIONS)
    if _HAS_STATE not in Journal(warehouse, _JOB_NAME):
        return closed_sessions.select(*columns)
    checkpoint_dir = checkpoint_folder(warehouse, _JOB_NAME)
    metadata_df = warehouse.spark.read.format("state-metadata").load(checkpoint_dir)
    store = metadata_df.filter(
        F.col("operatorName").startswith("sessionWindow")
    ).first()
    state_df = warehouse.spark.read.format("statestore").load(
        checkpoint_dir, operatorId=store.operatorId, batchId=store.maxBatchId
    )
    # State rows contain the grouping columns followed by the aggregates, in declaration order.
    measures = ", ".join(f"{name} bigint" for name in session_measures())
    schema = f"struct<user_id bigint, window struct<start timestamp, end timestamp>, {measures}>"
    open_sessions = state_df.select(
        F.col("value").cast(schema).alias("session")
    ).select("session.*")
    return (
        closed_sessions.filter(F.col("batch_id") <= store.maxBatchId)
        .select(*columns)
        .unionByName(open_sessions.withColumn("bounced", is_bounce()).select(*columns))
    )
