"""Validate raw events, derive their date and hour, and audit rejected rows."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import BEHAVIORS
from shoptrail.functions.dates import (
    MAX_EPOCH_SECONDS,
    SECONDS_PER_DAY,
    UTC,
    between_days,
    seconds_to_date,
    date_to_epoch_seconds,
    seconds_to_hour,
    to_local_seconds,
)

KEPT = "kept"

# Last date covered by metrics. Later dates come from clock errors and stay in the detail data only.
# This also caps every daily table, and each user's daily history, at 24,571 rows.
LAST_REPORT_DAY = date(2037, 4, 9)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid event must satisfy, keyed by rejection reason."""
    return {
        "null_user": F.col("user_id").isNotNull(),
        "bad_item": F.col("item_id") > 0,
        "bad_behavior": F.col("behavior_type").isin(*BEHAVIORS),
        "bad_time": F.col("event_ts").between(1, MAX_EPOCH_SECONDS),
    }


def cleaning_outcome() -> Column:
    """Return the name of the first validation rule a raw row fails, or `kept` if all pass."""
    violations = (
        F.when(~rule.eqNullSafe(True), name)
        for name, rule in _validation_rules().items()
    )
    return F.coalesce(*violations, F.lit(KEPT))


def clean_events(
    raw: DataFrame, first: date | None = None, last: date | None = None, tz: str = UTC
) -> DataFrame:
    """Filter to valid events dated `first` through `last`; add `event_date`, `event_hour`, `dt`.

    A valid event has a non-null user id, a positive item id, a known behaviour and a timestamp from
    1970 to 9999. The category is not validated, and rows are not deduplicated.
    """
    local_seconds = to_local_seconds(F.col("event_ts"), tz)
    events = (
        raw.filter(
            reduce(operator.and_, _validation_rules().values())
            & _coarse_date_filter(first, last, tz)
        )
        .withColumns(
            {
                "event_date": seconds_to_date(local_seconds),
                "event_hour": seconds_to_hour(local_seconds),
            }
        )
        .withColumn("dt", F.col("event_date"))
    )
    return events if tz == UTC else events.filter(between_days(first, last or date.max))


def _coarse_date_filter(first: date | None, last: date | None, tz: str) -> Column:
    """Build a date range filter on the stored `event_ts` column to allow predicate pushdown.

    The range is exact in UTC and padded by one day at each end in other time zones.
    """
    margin = 0 if tz == UTC else SECONDS_PER_DAY
    in_range = F.lit(True)
    if first is not None:
        in_range &= F.col("event_ts") >= date_to_epoch_seconds(first) - margin
    if last is not None:
        in_range &= (
            F.col("event_ts") < date_to_epoch_seconds(last) + SECONDS_PER_DAY + margin
        )
    return in_range


def reportable_events(raw: DataFrame, tz: str = UTC) -> DataFrame:
    """Return the valid events included in metrics, through `LAST_REPORT_DAY`."""
    return clean_events(raw, last=LAST_REPORT_DAY, tz=tz)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the rejection reason in `outcome`."""
    return raw.withColumn("outcome", cleaning_outcome()).filter(
        F.col("outcome") != KEPT
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return the row count, duplicate count and share of all rows for each cleaning outcome."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    outcomes = distinct_rows.groupBy(cleaning_outcome().alias("outcome")).agg(
        F.sum("copies").alias("row_cnt"), F.sum(F.col("copies") - 1).alias("repeat_cnt")
    )
    total_row_cnt = F.sum("row_cnt").over(Window.partitionBy())
    return outcomes.withColumn("row_share", F.col("row_cnt") / total_row_cnt)
