"""Deduplication and late-arrival handling for the sync feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import (
    SECONDS_PER_DAY,
    seconds_to_date,
    date_to_epoch_seconds,
)
from shoptrail.functions.ratios import ratio

# An event is on time if it is received at most this long before or after its event time.
MAX_EARLY_SECONDS = 300
MAX_LATE_SECONDS = 7_200


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a record, which are identical in all columns."""
    return feed.distinct()


def received_day() -> Column:
    """Return the UTC date on which the record was received."""
    return seconds_to_date(F.unix_seconds("received_at"))


def is_received_on(day: date) -> Column:
    """Check whether the record was received on a UTC date, using a range for predicate pushdown."""
    start, end = (
        F.timestamp_seconds(F.lit(date_to_epoch_seconds(day) + offset))
        for offset in (0, SECONDS_PER_DAY)
    )
    return (F.col("received_at") >= start) & (F.col("received_at") < end)


def is_on_time() -> Column:
    """Check whether event time is close enough to arrival time to be trusted in a live view."""
    received_ts = F.unix_seconds("received_at")
    return F.col("event_ts").between(
        received_ts - MAX_LATE_SECONDS, received_ts + MAX_EARLY_SECONDS
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Summarize, per event date, the records that arrived on a later day and missed the daily load.

    `records` must be cleaned, deduplicated feed events.
    """
    is_late = F.col("days_late") >= 1
    per_user = (
        records.withColumn("days_late", F.datediff(received_day(), "dt").cast("long"))
        .groupBy("dt", F.when(is_late, F.col("user_id")).alias("late_user"))
        .agg(
            F.count("*").alias("event_cnt"),
            F.count_if(is_late).alias("late_cnt"),
            F.count_if(is_late & is_buy()).alias("late_buy_cnt"),
            F.max("days_late").alias("days_late"),
        )
    )
    return per_user.groupBy("dt").agg(
        F.sum("event_cnt").alias("event_cnt"),
        F.sum("late_cnt").alias("late_cnt"),
        F.sum("late_buy_cnt").alias("late_buy_cnt"),
        F.count("late_user").alias("late_user_cnt"),
        ratio(F.sum("late_cnt"), F.sum("event_cnt")).alias("late_rate"),
        F.max("days_late").alias("max_days_late"),
    )
