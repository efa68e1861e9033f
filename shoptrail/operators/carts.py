"""Cart conversion and abandonment, based on an as-of match to the item's next purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_cart
from shoptrail.functions.dates import SECONDS_PER_DAY, slot_start
from shoptrail.functions.ratios import ratio


def match_carts(events: DataFrame, within_seconds: int) -> DataFrame:
    """Match cart additions, grouped by user, item and second, to the next purchase.

    Returns (dt, user_id, item_id, cart_ts, cart_cnt, buy_ts); `buy_ts` is null if the user did not
    buy the item between `cart_ts` and `cart_ts + within_seconds`. To avoid joining carts to
    purchases, events are bucketed into time slots as long as the conversion window. Purchases are
    replicated to the previous slot, and each slot is scanned once in reverse time order. A slot
    contains at most one row per second.
    """
    slot_seconds = within_seconds + 1
    per_second = (
        events.filter(is_cart() | is_buy())
        .groupBy("dt", "user_id", "item_id", "event_ts")
        .agg(
            F.count_if(is_cart()).alias("cart_cnt"), F.bool_or(is_buy()).alias("bought")
        )
    )
    event_slot = slot_start(F.col("event_ts"), slot_seconds)
    buy_slots = F.when(F.col("bought"), F.array(event_slot, event_slot - slot_seconds))
    desc_window = Window.partitionBy("user_id", "item_id", "slot").orderBy(
        F.desc("event_ts")
    )
    next_buy_ts = F.min(F.when(F.col("bought"), F.col("event_ts"))).over(desc_window)
    is_converted = F.col("next_buy") - F.col("event_ts") <= within_seconds
    return (
        per_second.withColumn(
            "slot", F.explode(buy_slots.otherwise(F.array(event_slot)))
        )
        .withColumn("next_buy", next_buy_ts)
        .filter((F.col("cart_cnt") > 0) & (F.col("slot") == event_slot))
        .select(
            "dt",
            "user_id",
            "item_id",
            F.col("event_ts").alias("cart_ts"),
            "cart_cnt",
            F.when(is_converted, F.col("next_buy")).alias("buy_ts"),
        )
    )


def cart_abandonment(
    events: DataFrame, within_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Compute daily metrics for cart additions not purchased within `within_seconds`."""
    is_abandoned = F.col("buy_ts").isNull()
    per_user = (
        match_carts(events, within_seconds)
        .groupBy("dt", F.when(is_abandoned, F.col("user_id")).alias("abandoner"))
        .agg(
            F.sum("cart_cnt").alias("cart_cnt"),
            F.sum(F.when(is_abandoned, F.col("cart_cnt")).otherwise(0)).alias(
                "abandoned_cnt"
            ),
        )
    )
    per_day = per_user.groupBy("dt").agg(
        F.sum("cart_cnt").alias("cart_cnt"),
        F.sum("abandoned_cnt").alias("abandoned_cnt"),
        F.count("abandoner").alias("abandon_user_cnt"),
    )
    return per_day.withColumn("abandon_rate", ratio("abandoned_cnt", "cart_cnt"))


def cart_outcomes(records: DataFrame, within_seconds: int) -> DataFrame:
    """Return each cart record in the feed with its purchase timestamp, or null if unmatched."""
    carts = records.filter(is_cart()).select(
        "record_id", "user_id", "item_id", F.col("event_ts").alias("cart_ts")
    )
    matches = match_carts(records, within_seconds)
    return carts.join(matches, ["user_id", "item_id", "cart_ts"]).select(
        *carts.columns, "buy_ts"
    )
