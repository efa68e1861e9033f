"""RFM segmentation of buyers. The event log has no prices, so frequency is a proxy for monetary value.

The full-history operators take `purchases`, rows from `activity.purchase_days`, and `days`,
the distinct report days, which must include every purchase day.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import between_days, slot_start
from shoptrail.functions.segments import DEFAULT_RULE, NON_BUYER, SegmentRule
from shoptrail.operators.activity import user_date_window
from shoptrail.operators.spans import count_spans


def buyer_totals(events: DataFrame) -> DataFrame:
    """Return each buyer's first and last purchase dates and purchase count."""
    return (
        events.filter(is_buy())
        .groupBy("user_id")
        .agg(
            F.min("dt").alias("first_buy_dt"),
            F.max("dt").alias("last_buy_dt"),
            F.count("*").alias("f_value"),
        )
    )


def _with_segment_label(df: DataFrame, rule: SegmentRule) -> DataFrame:
    recency = F.datediff("dt", "last_buy_dt").cast("long")
    label = rule.label(F.col("r_value"), F.col("f_value"))
    rf_values = df.select("dt", "user_id", recency.alias("r_value"), "f_value")
    return rf_values.withColumn("segment_label", label)


def rfm_from_totals(
    totals: DataFrame, as_of: date, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Compute R, F and segment on `as_of` from buyer totals that include no later purchases."""
    return _with_segment_label(totals.withColumn("dt", F.lit(as_of)), rule)


def rfm_snapshot(
    events: DataFrame, as_of: date, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Compute R, F and segment for every user who bought on or before `as_of`."""
    return rfm_from_totals(
        buyer_totals(events.filter(between_days(last=as_of))), as_of, rule
    )


def _last_purchase_date() -> Column:
    return F.date_sub("dt", F.col("r_value").cast("int"))


def roll_snapshot_forward(
    snapshot: DataFrame, as_of: Column, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Recompute a snapshot as of a later date, assuming no purchases in between."""
    return _with_segment_label(
        snapshot.withColumns({"last_buy_dt": _last_purchase_date(), "dt": as_of}), rule
    )


def snapshot_to_purchases(snapshot: DataFrame) -> DataFrame:
    """Build purchase days with the same R and F by assigning all purchases to the last purchase date."""
    return snapshot.select(
        _last_purchase_date().alias("dt"), "user_id", F.col("f_value").alias("buy_cnt")
    )


def rf_scores(
    rfm: DataFrame, r_cuts: Sequence[int] = (7, 30), f_cuts: Sequence[int] = (2, 5)
) -> DataFrame:
    """Score R and F from 1, adding a point per threshold met (R at or below, F at or above)."""
    r_points = ((F.col("r_value") <= threshold).cast("int") for threshold in r_cuts)
    f_points = ((F.col("f_value") >= threshold).cast("int") for threshold in f_cuts)
    return rfm.withColumns(
        {"r_score": sum(r_points, F.lit(1)), "f_score": sum(f_points, F.lit(1))}
    )


def with_purchase_intervals(purchases: DataFrame) -> DataFrame:
    """Add the buyer's previous and next purchase dates, and F before and after each purchase day.

    Between purchase days F is constant and R increases by one per day, so these intervals describe
    every buyer on every day.
    """
    user_window = user_date_window()
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return purchases.withColumns(
        {
            "previous_dt": F.lag("dt").over(user_window),
            "next_dt": F.lead("dt").over(user_window),
            "f_value": F.sum("buy_cnt").over(cumulative_window),
        }
    ).withColumn("previous_f", F.col("f_value") - F.col("buy_cnt"))


def rfm_history(
    purchases: DataFrame,
    days: DataFrame,
    rule: SegmentRule = DEFAULT_RULE,
    days_per_task: int | None = None,
) -> DataFrame:
    """Compute R, F and segment for every buyer on each of `days`, starting at their first purchase.

    Intervals are exploded over numbered report days rather than calendar days, so an outlier dated
    1970 adds few rows and none are generated only to be dropped. With `days_per_task`, they are first
    partitioned into blocks of that many days, so the result can be written by day without a shuffle.
    """
    calendar = days.select(
        "dt",
        F.row_number().over(Window.orderBy("dt")).alias("day_no"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("day_cnt"),
    )
    intervals = with_purchase_intervals(
        purchases.join(F.broadcast(calendar), "dt")
    ).withColumn(
        "last_day_no",
        F.coalesce(F.lead("day_no").over(user_date_window()) - 1, F.col("day_cnt")),
    )
    if days_per_task is not None:
        first_block = slot_start(F.col("day_no"), days_per_task)
        blocks = F.sequence(first_block, F.col("last_day_no"), F.lit(days_per_task))
        intervals = (
            intervals.withColumn("block", F.explode(blocks))
            .withColumn("day_no", F.greatest("day_no", "block"))
            .withColumn(
                "last_day_no",
                F.least("last_day_no", F.col("block") + days_per_task - 1),
            )
            .hint("rebalance", "block")
        )
    buyer_days = intervals.select(
        "user_id",
        "f_value",
        F.col("dt").alias("last_buy_dt"),
        F.explode(F.sequence("day_no", "last_day_no")).alias("day_no"),
    )
    return _with_segment_label(buyer_days.join(F.broadcast(calendar), "day_no"), rule)


def rfm_on_days(
    purchases: DataFrame, days: Collection[date], rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Compute `rfm_history` for a short list of days, which need not include the purchase days."""

    def is_in_interval(day: Column) -> Column:
        return (day >= F.col("dt")) & (
            F.col("next_dt").isNull() | (day < F.col("next_dt"))
        )

    report_date = F.explode(F.filter(F.lit(sorted(days)), is_in_interval))
    buyer_days = with_purchase_intervals(purchases).select(
        "user_id",
        "f_value",
        F.col("dt").alias("last_buy_dt"),
        report_date.alias("as_of"),
    )
    return _with_segment_label(buyer_days.withColumnRenamed("as_of", "dt"), rule)


def segment_sizes(
    purchases: DataFrame, days: DataFrame, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Count buyers per day and non-empty segment without building a row per buyer and day."""
    lapse_dt = F.date_add("dt", rule.recency_days + 1)
    is_frequent = F.col("f_value") >= rule.min_frequency
    recent_until = F.least("next_dt", lapse_dt)
    intervals = {
        "both": (F.when(is_frequent, F.col("dt")), recent_until),
        "only_recent": (F.when(~is_frequent, F.col("dt")), recent_until),
        "only_frequent": (F.when(is_frequent, lapse_dt), F.col("next_dt")),
        "neither": (F.when(~is_frequent, lapse_dt), F.col("next_dt")),
    }
    segments = (
        F.struct(F.lit(label).alias("segment_label"), F.col(name).alias("user_cnt"))
        for name, label in zip(intervals, rule.labels)
    )
    counts = count_spans(with_purchase_intervals(purchases), intervals, days)
    return counts.select("dt", F.inline(F.array(*segments))).filter(
        F.col("user_cnt") > 0
    )


def segment_migration(
    purchases: DataFrame, days: DataFrame, rule: SegmentRule = DEFAULT_RULE
) -> DataFrame:
    """Count buyers by previous and current segment on each of `days`, including unchanged buyers.

    A buyer changes segment only on a purchase day or on the first report day on which a purchase is
    no longer recent. Those transitions are counted directly; a segment's unchanged buyers are its
    cumulative entries before the day minus its cumulative exits up to and including it.
    """
    transitions = _segment_transitions(purchases, days, rule)
    segments = days.select("dt", F.explode(F.lit(list(rule.labels))).alias("segment"))
    entries = transitions.selectExpr(
        "dt", "to_segment AS segment", "user_cnt AS entered", "0 AS gone"
    )
    exits = transitions.selectExpr(
        "dt", "from_segment AS segment", "0 AS entered", "user_cnt AS gone"
    )
    flows = (
        segments.withColumns({"entered": F.lit(0), "gone": F.lit(0)})
        .unionByName(entries)
        .unionByName(exits)
        .groupBy("dt", "segment")
        .agg(F.sum("entered").alias("entered"), F.sum("gone").alias("gone"))
    )
    segment_size = F.sum(F.col("entered") - F.col("gone")).over(
        Window.partitionBy("segment").orderBy("dt")
    )
    unchanged = flows.select(
        "dt",
        F.col("segment").alias("from_segment"),
        F.col("segment").alias("to_segment"),
        (segment_size - F.col("entered")).alias("user_cnt"),
    )
    return transitions.unionByName(unchanged.filter(F.col("user_cnt") > 0))


def _segment_transitions(
    purchases: DataFrame, days: DataFrame, rule: SegmentRule
) -> DataFrame:
    """Count the buyers who change segment each day, as (dt, from_segment, to_segment, user_cnt)."""
    date_desc_window = Window.orderBy(F.unix_date("dt").desc())
    lapse_window = date_desc_window.rangeBetween(
        Window.unboundedPreceding, -rule.recency_days - 1
    )
    calendar = days.select(
        "dt",
        F.lead("dt").over(date_desc_window).alias("day_before"),
        F.min("dt").over(lapse_window).alias("lapse_dt"),
    )
    intervals = with_purchase_intervals(purchases).join(F.broadcast(calendar), "dt")

    previous_segment = rule.label(
        F.datediff("day_before", "previous_dt"), F.col("previous_f"), NON_BUYER
    )
    recent_segment = rule.label(F.lit(0), F.col("f_value"))
    lapsed_segment = rule.label(F.lit(rule.recency_days + 1), F.col("f_value"))
    will_lapse = F.col("next_dt").isNull() | (F.col("lapse_dt") < F.col("next_dt"))

    def build_transition(day: Column, source: Column, target: Column) -> Column:
        return F.struct(
            day.alias("dt"), source.alias("from_segment"), target.alias("to_segment")
        )

    purchase_transition = build_transition(
        F.col("dt"), previous_segment, recent_segment
    )
    lapse_transition = build_transition(
        F.when(will_lapse, F.col("lapse_dt")), recent_segment, lapsed_segment
    )
    return (
        intervals.select(F.inline(F.array(purchase_transition, lapse_transition)))
        .filter(
            F.col("dt").isNotNull() & (F.col("from_segment") != F.col("to_segment"))
        )
        .groupBy("dt", "from_segment", "to_segment")
        .agg(F.count("*").alias("user_cnt"))
    )
