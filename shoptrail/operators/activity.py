"""Action counts per user and day, the basis of all user metrics.

Counts are partially aggregated before the shuffle, so a bot adds only one row per day and task.
The result has at most one row per user and day, so windows partitioned by user are safe from skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_intent, is_view
from shoptrail.sources.scratch import checkpoint

ACTION_COUNT_COLUMNS = ("pv_cnt", "fav_cart_cnt", "buy_cnt")


def aggregate_user_activity(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `pv_cnt`, `fav_cart_cnt` and `buy_cnt`, grouped by `keys` and user."""
    return events.groupBy(*keys, "user_id").agg(
        F.count_if(is_view()).alias("pv_cnt"),
        F.count_if(is_intent()).alias("fav_cart_cnt"),
        F.count_if(is_buy()).alias("buy_cnt"),
    )


def user_day_activity(events: DataFrame) -> DataFrame:
    """Return one row per day and active user, with a count for each action type."""
    return aggregate_user_activity(events, "dt")


def purchase_days(events: DataFrame) -> DataFrame:
    """Return (dt, user_id, buy_cnt) for each day on which a user made a purchase."""
    return (
        events.filter(is_buy())
        .groupBy("dt", "user_id")
        .agg(F.count("*").alias("buy_cnt"))
    )


def purchase_history(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute `purchase_days` and the `observed_days` of all events in a single scan."""
    buyer_id = F.when(is_buy(), F.col("user_id")).alias("user_id")
    counts = checkpoint(
        events.groupBy("dt", buyer_id).agg(F.count("*").alias("buy_cnt"))
    )
    return counts.filter(F.col("user_id").isNotNull()), observed_days(counts)


def user_date_window() -> WindowSpec:
    """Return a per-user window ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("user_id").orderBy(F.unix_date("dt"))


def observed_days(df: DataFrame) -> DataFrame:
    """Return the distinct values of `dt`."""
    return df.select("dt").distinct()


def collect_days(df: DataFrame) -> list[date]:
    """Collect the sorted distinct values of `dt`. At most one row per day reaches the driver."""
    return sorted(row.dt for row in observed_days(df).collect())
