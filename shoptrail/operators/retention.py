"""Retention metrics: daily cohorts, weekly new-user cohorts and rolling active users.

A daily cohort is all users active that day, new or returning. A user is retained after N days if
they are active exactly N calendar days later, regardless of activity in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import slot_start
from shoptrail.functions.ratios import ratio
from shoptrail.functions.segments import DEFAULT_RULE, NON_BUYER, SegmentRule
from shoptrail.operators.activity import user_date_window
from shoptrail.operators.spans import count_spans

OFFSETS = (1, 3, 7)

_BLOCK_DAYS = 64


def with_retention_flags(
    activity: DataFrame, offsets: Sequence[int] = OFFSETS
) -> DataFrame:
    """Add `back_N` flags to each user-day: 1 if the user is active N days later, otherwise 0."""
    user_window = user_date_window()
    return activity.withColumns(
        {
            f"back_{n}": F.count("*").over(user_window.rangeBetween(n, n))
            for n in offsets
        }
    )


def retention_measures(offsets: Sequence[int] = OFFSETS) -> list[Column]:
    """Return the `active_uv` and `retention_Nd` aggregates for user-days with retention flags."""
    rates = (
        ratio(F.sum(f"back_{n}"), F.count("*")).alias(f"retention_{n}d")
        for n in offsets
    )
    return [F.count("*").alias("active_uv"), *rates]


def _bitmap_retention_flags(
    visits: DataFrame, offsets: Sequence[int], known: Column | None = None
) -> DataFrame:
    """Return `dt` and the `back_N` flags of `with_retention_flags` from rows with a user and date.

    Active days are packed into 64-bit bitmaps, which makes the shuffle and sort much smaller than
    with a row per day. A flag is 0 if the visits matching `known` would already set it on their own.
    """
    epoch_day = F.unix_date("dt")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    )
    bitmaps = {"days": day_bit}
    if known is not None:
        bitmaps["known"] = F.when(known, day_bit).otherwise(0)
    blocks = visits.groupBy(
        "user_id", slot_start(epoch_day, _BLOCK_DAYS).alias("block")
    ).agg(
        *(
            F.bit_or(bits).alias(f"{bitmap_name}_0")
            for bitmap_name, bits in bitmaps.items()
        )
    )
    block_window = Window.partitionBy("user_id").orderBy("block")
    for block_offset in {
        n // _BLOCK_DAYS + carry for n in offsets for carry in (0, 1)
    } - {0}:
        lookahead_window = block_window.rangeBetween(
            block_offset * _BLOCK_DAYS, block_offset * _BLOCK_DAYS
        )
        for bitmap_name in bitmaps:
            lookahead_bitmap = F.coalesce(
                F.max(f"{bitmap_name}_0").over(lookahead_window), F.lit(0)
            )
            blocks = blocks.withColumn(
                f"{bitmap_name}_{block_offset}", lookahead_bitmap
            )

    def get_activity_bit(bitmap_name: str, day_offset: int) -> Column:
        block_offset, bit_offset = divmod(day_offset, _BLOCK_DAYS)
        bit_index = F.col("place") + bit_offset
        return F.when(
            bit_index < _BLOCK_DAYS,
            F.getbit(f"{bitmap_name}_{block_offset}", bit_index),
        ).otherwise(
            F.getbit(f"{bitmap_name}_{block_offset + 1}", bit_index - _BLOCK_DAYS)
        )

    def get_retention_flag(day_offset: int) -> Column:
        retained = get_activity_bit("days", day_offset)
        if known is None:
            return retained
        return retained - get_activity_bit("known", 0) * get_activity_bit(
            "known", day_offset
        )

    return (
        blocks.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
        )
        .filter(F.getbit("days_0", "place") == 1)
        .select(
            F.date_from_unix_date(F.col("block") + F.col("place")).alias("dt"),
            *(get_retention_flag(n).alias(f"back_{n}") for n in offsets),
        )
    )


def retention_metrics(visits: DataFrame, offsets: Sequence[int] = OFFSETS) -> DataFrame:
    """Compute each day's cohort size and `retention_Nd` from events or activity.

    Retention is 0 if there are no events on day N.
    """
    return (
        _bitmap_retention_flags(visits, offsets)
        .groupBy("dt")
        .agg(*retention_measures(offsets))
    )


def retention_counts(
    visits: DataFrame, offsets: Sequence[int] = OFFSETS, known: Column | None = None
) -> DataFrame:
    """Return each day's cohort size and, as `back_N`, the number of its users active N days later.

    If the `known` predicate is given, only the increment over the visits matching it is counted.
    """
    retained_counts = (F.sum(f"back_{n}").alias(f"back_{n}") for n in offsets)
    by_day = _bitmap_retention_flags(visits, sorted({0, *offsets}), known).groupBy("dt")
    return by_day.agg(F.sum("back_0").alias("active_uv"), *retained_counts)


def retention_curve(visits: DataFrame, offsets: Sequence[int] = OFFSETS) -> DataFrame:
    """Return retention rates and user counts in long format, one row per cohort day and offset."""
    points = (
        F.struct(
            F.lit(n).alias("day_offset"),
            F.count("*").alias("active_uv"),
            F.sum(f"back_{n}").alias("retained_uv"),
        )
        for n in offsets
    )
    return (
        _bitmap_retention_flags(visits, offsets)
        .groupBy("dt")
        .agg(F.array(*points).alias("points"))
        .select("dt", F.inline("points"))
        .withColumn("retention_rate", ratio("retained_uv", "active_uv"))
    )


def retention_by_segment(
    activity: DataFrame,
    offsets: Sequence[int] = OFFSETS,
    rule: SegmentRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute retention by each user's value segment as of the cohort day."""
    cumulative_window = user_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_buy_dt = F.max(F.when(F.col("buy_cnt") > 0, F.col("dt"))).over(
        cumulative_window
    )
    labelled = activity.withColumns(
        {
            "r_value": F.datediff("dt", last_buy_dt),
            "f_value": F.sum("buy_cnt").over(cumulative_window),
        }
    ).withColumn(
        "segment_label", rule.label(F.col("r_value"), F.col("f_value"), NON_BUYER)
    )
    cohorts = with_retention_flags(labelled, offsets).groupBy("dt", "segment_label")
    return cohorts.agg(*retention_measures(offsets))


def rolling_active_users(
    activity: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users, `uv_Nd`, in the N days ending on each day with events.

    Each active day counts its user until it leaves the window or the user is next active.
    `stickiness` is the shortest window's count divided by the longest window's.
    """
    visits = activity.withColumn("next_dt", F.lead("dt").over(user_date_window()))
    intervals = {
        f"uv_{n}d": (F.col("dt"), F.least("next_dt", F.date_add("dt", n)))
        for n in windows
    }
    stickiness = ratio(f"uv_{min(windows)}d", f"uv_{max(windows)}d")
    return count_spans(visits, intervals).withColumn("stickiness", stickiness)


def new_user_cohorts(events: DataFrame) -> DataFrame:
    """Count active users and buyers by first-seen week and week offset.

    Weeks start on Monday and are identified by that date.
    """
    user_weeks = events.groupBy("user_id", F.trunc("dt", "week").alias("week")).agg(
        F.bool_or(is_buy()).alias("bought")
    )
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_uv"), F.count_if("bought").alias("buyer_uv"))
    )
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_uv = F.max("active_uv").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_offset",
        cohort_uv.alias("cohort_uv"),
        "active_uv",
        "buyer_uv",
    ).withColumn("retention_rate", ratio("active_uv", "cohort_uv"))
