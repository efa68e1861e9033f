"""Conversion funnels from view to intent (favourite or cart) to purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_intent, is_view
from shoptrail.functions.dates import (
    SECONDS_PER_DAY,
    UTC,
    seconds_to_date,
    to_local_seconds,
    slot_start,
)
from shoptrail.functions.ratios import ratio
from shoptrail.operators.activity import aggregate_user_activity

_JOURNEY_KEYS = ["user_id", "item_id"]


def funnel_measures() -> list[Column]:
    """Return aggregates over activity rows for the three nested stages and their conversion rates.

    Event order and item are ignored. Buyers who skipped a stage are excluded from the final stage.
    """
    reached_view = F.col("pv_cnt") > 0
    reached_intent = reached_view & (F.col("fav_cart_cnt") > 0)
    reached_buy = reached_intent & (F.col("buy_cnt") > 0)
    view_uv, intent_uv, buy_uv = map(
        F.count_if, (reached_view, reached_intent, reached_buy)
    )
    return [
        view_uv.alias("pv_uv"),
        intent_uv.alias("fav_cart_uv"),
        buy_uv.alias("buy_uv"),
        ratio(intent_uv, view_uv).alias("pv_2_fav_cart_rate"),
        ratio(buy_uv, intent_uv).alias("fav_cart_2_buy_rate"),
        ratio(buy_uv, view_uv).alias("overall_rate"),
    ]


def funnel_metrics(activity: DataFrame, keys: Sequence[str] = ("dt",)) -> DataFrame:
    """Compute funnel metrics grouped by `keys`, given one activity row per user and group."""
    return activity.groupBy(*keys).agg(*funnel_measures())


def funnel_by_category(events: DataFrame) -> DataFrame:
    """Compute the daily funnel per category, treating null as a separate category."""
    keys = ("dt", "category_id")
    return funnel_metrics(aggregate_user_activity(events, *keys), keys)


def ordered_funnel(
    events: DataFrame, within_seconds: int = 7 * SECONDS_PER_DAY, tz: str = UTC
) -> DataFrame:
    """Compute the ordered funnel over (user, item) journeys, grouped by date of first view.

    A journey reaches intent with the first favourite or cart at or after that view, and purchase
    with the first buy at or after that intent. Both must occur within `within_seconds` of the view.
    """
    journeys = (
        events.filter(is_view())
        .groupBy(*_JOURNEY_KEYS)
        .agg(F.min("event_ts").alias("view_ts"))
    )
    view_ts = F.col("view_ts")
    deadline = F.col("view_ts") + within_seconds
    slot_seconds = within_seconds + 1
    # Only the first intent at or after the view can match, so the join does not fan out.
    is_first_intent = (
        (F.col("user_id") == F.col("intent_user"))
        & (F.col("item_id") == F.col("intent_item"))
        & (slot_start(view_ts, slot_seconds) == F.col("slot"))
        & (F.col("previous_intent_ts") < view_ts)
        & F.col("intent_ts").between(view_ts, deadline)
    )
    seconds_to_buy = F.when(F.col("buy_ts") <= deadline, F.col("buy_ts") - view_ts)
    return (
        journeys.join(
            _match_intent_events(events, slot_seconds), is_first_intent, "left"
        )
        .groupBy(seconds_to_date(to_local_seconds(view_ts, tz)).alias("dt"))
        .agg(
            F.count("*").alias("viewed_cnt"),
            F.count("intent_ts").alias("intent_cnt"),
            F.count(seconds_to_buy).alias("bought_cnt"),
            F.avg(seconds_to_buy).alias("avg_seconds_to_buy"),
        )
    )


def _match_intent_events(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Return each distinct intent timestamp with the journey's previous intent and next purchase.

    Events are bucketed into time slots of `slot_seconds` and replicated to the previous slot. A
    view's slot therefore covers its whole conversion window, with at most one row per second, no
    matter how long or how often a bot repeats an event.
    """
    per_second = (
        events.filter(~is_view())
        .groupBy(*_JOURNEY_KEYS, "event_ts")
        .agg(
            F.bool_or(is_intent()).alias("intent"), F.bool_or(is_buy()).alias("bought")
        )
    )
    event_slot = slot_start(F.col("event_ts"), slot_seconds)
    desc_window = Window.partitionBy(*_JOURNEY_KEYS, "slot").orderBy(F.desc("event_ts"))
    next_buy_ts = F.min(F.when(F.col("bought"), F.col("event_ts"))).over(desc_window)
    return (
        per_second.withColumn(
            "slot", F.explode(F.array(event_slot, event_slot - slot_seconds))
        )
        .withColumn("buy_ts", next_buy_ts)
        .filter("intent")
        .select(
            F.col("user_id").alias("intent_user"),
            F.col("item_id").alias("intent_item"),
            "slot",
            F.lead("event_ts", 1, 0).over(desc_window).alias("previous_intent_ts"),
            F.col("event_ts").alias("intent_ts"),
            "buy_ts",
        )
    )
