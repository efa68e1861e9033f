"""Streaming updates to the buyer state from the live feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import between_days
from shoptrail.operators.cleaning import reportable_events
from shoptrail.plans.buyer_state import BuyerState
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.job import StreamJob


def follow_buyers(
    warehouse: Warehouse, feed: DataFrame, last: date | None = None
) -> StreamJob:
    """Upsert each batch's buyers into the buyer state, ignoring purchases dated after `last`.

    Seed the state from historical data first. Use `rfm.rfm_from_totals` to derive segments from it.
    """
    state = BuyerState(warehouse)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state.upsert_records(batch_df)

    purchases = reportable_events(feed, warehouse.tz).filter(
        is_buy() & between_days(last=last)
    )
    stream_df = purchases.select("dt", "record_id", "user_id", "behavior_type")
    return StreamJob(warehouse, "follow_buyers", stream_df, write_batch)
