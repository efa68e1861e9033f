"""Traffic metrics: unique visitors, page views, visit depth and detection of likely bots."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import (
    UTC,
    seconds_to_date,
    seconds_to_hour,
    to_local_seconds,
)
from shoptrail.functions.ratios import ratio
from shoptrail.operators.activity import aggregate_user_activity
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.scratch import checkpoint

DEPTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def traffic_measures() -> list[Column]:
    """Return the `pv`, `uv`, `visit_depth` and `bounce_rate` aggregates over activity rows.

    `uv` counts users with any event, so visit depth can be below 1. A bounce is a user with exactly
    one view, regardless of other events, and the rate's denominator is users with any view.
    """
    views = F.col("pv_cnt")
    return [
        F.sum(views).alias("pv"),
        F.count("*").alias("uv"),
        ratio(F.sum(views), F.count("*")).alias("visit_depth"),
        ratio(F.count_if(views == 1), F.count_if(views > 0)).alias("bounce_rate"),
    ]


def traffic_metrics(activity: DataFrame) -> DataFrame:
    """Compute page views, unique visitors, visit depth and bounce rate for each day with events."""
    return activity.groupBy("dt").agg(*traffic_measures())


def strict_bounce_rate(activity: DataFrame) -> DataFrame:
    """Compute the daily share of viewers whose only event was a single page view."""
    is_bounce = (
        (F.col("pv_cnt") == 1) & (F.col("fav_cart_cnt") == 0) & (F.col("buy_cnt") == 0)
    )
    counts = activity.groupBy("dt").agg(
        F.count_if(F.col("pv_cnt") > 0).alias("pv_uv"),
        F.count_if(is_bounce).alias("strict_bounce_uv"),
    )
    return counts.withColumn("strict_bounce_rate", ratio("strict_bounce_uv", "pv_uv"))


def hourly_traffic(events: DataFrame, tz: str = UTC) -> DataFrame:
    """Count events and unique visitors by local date and hour in time zone `tz`."""
    seconds = to_local_seconds(F.col("event_ts"), tz)
    activity = aggregate_user_activity(
        events,
        seconds_to_date(seconds).alias("local_date"),
        seconds_to_hour(seconds).alias("local_hour"),
    )
    return activity.groupBy("local_date", "local_hour").agg(
        F.sum("pv_cnt").alias("pv"),
        F.sum("fav_cart_cnt").alias("fav_cart_cnt"),
        F.sum("buy_cnt").alias("buy_cnt"),
        F.count("*").alias("uv"),
    )


def visit_depth_quantiles(
    activity: DataFrame, quantiles: Mapping[str, float] = DEPTH_QUANTILES
) -> DataFrame:
    """Compute daily quantiles of views per visitor, which are more robust to bots than the mean.

    The quantiles are exact and come from a histogram of visit depths. The histogram stays small:
    n views produce at most sqrt(2n) + 1 distinct depths.
    """
    day_window = Window.partitionBy("dt")
    histogram = (
        activity.groupBy("dt", "pv_cnt")
        .agg(F.count("*").alias("users"))
        .withColumn("reached", F.sum("users").over(day_window.orderBy("pv_cnt")))
        .withColumn("share", F.col("reached") / F.sum("users").over(day_window))
    )
    return histogram.groupBy("dt").agg(
        F.sum("users").alias("uv"),
        *(
            F.min(F.when(F.col("share") >= quantile, F.col("pv_cnt"))).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def heavy_user_days(
    events: DataFrame, quantile: Fraction = Fraction(999, 1000)
) -> DataFrame:
    """Return the user-days whose event count exceeds the exact `quantile` over all user-days.

    Each row includes the distinct item count, purchase count and share of that day's events.
    """
    user_days = checkpoint(
        events.groupBy("dt", "user_id").agg(F.count("*").alias("event_cnt"))
    )
    threshold = F.lit(_exact_quantile(user_days, "event_cnt", quantile)).cast("long")
    outlier_keys = user_days.filter(F.col("event_cnt") > threshold).select(
        "dt", "user_id"
    )
    per_item = (
        events.join(broadcast_if_small(outlier_keys), ["dt", "user_id"], "left_semi")
        .groupBy("dt", "user_id", "item_id")
        .agg(F.count("*").alias("event_cnt"), F.count_if(is_buy()).alias("buy_cnt"))
    )
    profiles = per_item.groupBy("dt", "user_id").agg(
        F.sum("event_cnt").alias("event_cnt"),
        F.count("*").alias("item_cnt"),
        F.sum("buy_cnt").alias("buy_cnt"),
    )
    day_totals = user_days.groupBy("dt").agg(F.sum("event_cnt").alias("day_total"))
    return profiles.join(F.broadcast(day_totals), "dt").select(
        *profiles.columns,
        threshold.alias("threshold_cnt"),
        (F.col("event_cnt") / F.col("day_total")).alias("day_share"),
    )


def _exact_quantile(df: DataFrame, count_col: str, quantile: Fraction) -> int | None:
    """Return the `count_col` value at ascending rank ceil(quantile * n), using a histogram."""
    cumulative_count = F.sum("count").over(Window.orderBy(count_col))
    total = F.sum("count").over(Window.partitionBy())
    histogram = df.groupBy(count_col).count()
    meets_quantile = (
        cumulative_count * quantile.denominator >= total * quantile.numerator
    )
    return (
        histogram.withColumn("ok", meets_quantile)
        .filter("ok")
        .agg(F.min(count_col))
        .first()[0]
    )
