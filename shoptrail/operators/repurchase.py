"""Repurchase metrics. Every purchase event counts, even simultaneous ones for the same item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.ratios import ratio
from shoptrail.operators.activity import user_date_window
from shoptrail.operators.spans import count_spans

WINDOW_DAYS = 30
MIN_BUYS = 2


def repurchase_measures(
    purchase_count: Column, min_buys: int = MIN_BUYS
) -> list[Column]:
    """Return aggregates for buyers, repeat buyers and repurchase rate over one row per user."""
    buyers = F.count_if(purchase_count > 0)
    repeat_buyers = F.count_if(purchase_count >= min_buys)
    return [
        buyers.alias("buy_user_uv"),
        repeat_buyers.alias("repurchase_user_uv"),
        ratio(repeat_buyers, buyers).alias("repurchase_rate"),
    ]


def with_window_buys(activity: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Add `window_buys`, the user's purchase count in the rolling window ending on each user-day."""
    window = user_date_window().rangeBetween(1 - window_days, 0)
    return activity.withColumn("window_buys", F.sum("buy_cnt").over(window))


def repurchase_metrics(
    activity: DataFrame, window_days: int = WINDOW_DAYS, min_buys: int = MIN_BUYS
) -> DataFrame:
    """Compute each day's trailing-window repurchase rate among the users active on that day."""
    by_day = with_window_buys(activity, window_days).groupBy("dt")
    return by_day.agg(*repurchase_measures(F.col("window_buys"), min_buys))


def repurchase_all_buyers(
    purchases: DataFrame,
    days: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_buys: int = MIN_BUYS,
) -> DataFrame:
    """Compute the repurchase rate among all buyers in the window ending on each of `days`.

    `purchases` are rows from `activity.purchase_days`. From a purchase day until the next, a user
    has at least k purchases in the window for as long as their k-th latest purchase is inside it.
    """
    user_window = user_date_window()
    next_purchase_dt = F.lead("dt").over(user_window)

    def build_interval(required_buys: int) -> tuple[Column, Column]:
        running_total, candidate_dates = F.lit(0), []
        for offset in range(required_buys):
            running_total += F.lag("buy_cnt", offset).over(user_window)
            candidate_dates.append(
                F.when(
                    running_total >= required_buys,
                    F.lag("dt", offset).over(user_window),
                )
            )
        kth_latest_dt = F.coalesce(*candidate_dates)
        start = F.when(kth_latest_dt.isNotNull(), F.col("dt"))
        return start, F.least(next_purchase_dt, F.date_add(kth_latest_dt, window_days))

    intervals = {
        "buy_user_uv": build_interval(1),
        "repurchase_user_uv": build_interval(min_buys),
    }
    counts = count_spans(purchases, intervals, days)
    return counts.withColumn(
        "repurchase_rate", ratio("repurchase_user_uv", "buy_user_uv")
    )


def repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Return the distribution of days between a buyer's successive purchase days."""
    gap = F.datediff("dt", F.lag("dt").over(user_date_window())).cast("long")
    histogram = (
        purchases.withColumn("gap_days", gap)
        .filter(F.col("gap_days").isNotNull())
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("gap_cnt"), F.count_distinct("user_id").alias("user_cnt")
        )
    )
    cumulative_count = F.sum("gap_cnt").over(Window.orderBy("gap_days"))
    total_count = F.sum("gap_cnt").over(Window.partitionBy())
    return histogram.withColumn("cumulative_share", cumulative_count / total_count)
