"""Match add-to-cart events in the live feed to their purchases.

A stream-stream join would pair every cart event with every purchase for the same user and item.
Instead, both are staged in a date-partitioned table. Once no more on-time purchases can arrive for
a cart event, the batch operator's as-of join finalizes its outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_cart
from shoptrail.functions.dates import EPOCH, SECONDS_PER_DAY, UTC, add_days
from shoptrail.operators.carts import cart_outcomes
from shoptrail.plans.tallies import ProcessedRecordStore
from shoptrail.sources.tables import (
    CART_EVENTS,
    CART_OUTCOMES,
    CART_PROGRESS,
    CART_RECORDS,
)
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.intake import WATERMARK_DELAY_SECONDS, filter_on_time_events
from shoptrail.streaming.job import StreamJob, write_batch_rows

CONVERSION_WINDOW_SECONDS = SECONDS_PER_DAY


def settle_carts(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Write one outcome per add-to-cart event: its first purchase within a day, if any."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = ProcessedRecordStore(warehouse, CART_RECORDS).admit(batch_id, batch_df)
        (max_event_ts,) = events.agg(F.max("event_ts")).first()
        if max_event_ts is None:
            return
        write_batch_rows(warehouse, CART_EVENTS, batch_id, events)
        watermark = max_event_ts - WATERMARK_DELAY_SECONDS - CONVERSION_WINDOW_SECONDS
        prev_watermark = _get_watermark(
            warehouse.read(CART_PROGRESS).filter(F.col("batch_id") < batch_id)
        )
        if watermark > prev_watermark:
            finalized_df = _get_cart_outcomes_since(warehouse, prev_watermark).filter(
                F.col("cart_ts") < watermark
            )
            write_batch_rows(warehouse, CART_OUTCOMES, batch_id, finalized_df)
            progress_df = warehouse.one_row(settled_before=watermark)
            write_batch_rows(warehouse, CART_PROGRESS, batch_id, progress_df)

    events = filter_on_time_events(feed.filter(is_cart() | is_buy()), UTC)
    stream_df = events.select("dt", *CART_EVENTS.data_columns)
    return StreamJob(warehouse, "settle_carts", stream_df, write_batch)


def all_cart_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return finalized cart outcomes plus provisional outcomes for pending carts."""
    watermark = _get_watermark(warehouse.read(CART_PROGRESS))
    finalized_df = (
        warehouse.read(CART_OUTCOMES)
        .filter(F.col("cart_ts") < watermark)
        .drop("batch_id")
    )
    return finalized_df.unionByName(_get_cart_outcomes_since(warehouse, watermark))


def _get_watermark(progress_df: DataFrame) -> int:
    return progress_df.agg(F.max("settled_before")).first()[0] or 0


def _get_cart_outcomes_since(warehouse: Warehouse, start_ts: int) -> DataFrame:
    events = warehouse.read(
        CART_EVENTS, first=add_days(EPOCH, start_ts // SECONDS_PER_DAY)
    )
    return cart_outcomes(
        events.filter(F.col("event_ts") >= start_ts), CONVERSION_WINDOW_SECONDS
    )
