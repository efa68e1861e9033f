"""Report tables and dashboard panels built from the metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.ratios import percent
from shoptrail.operators.activity import aggregate_user_activity
from shoptrail.operators.funnel import funnel_measures
from shoptrail.operators.repurchase import repurchase_measures, with_window_buys
from shoptrail.operators.retention import retention_measures, with_retention_flags
from shoptrail.operators.traffic import traffic_measures
from shoptrail.sources.tables import COLUMNS, RETENTION, SUMMARY

TREND_METRICS = ("pv", "uv", "repurchase_rate")
# Funnel stages in order, mapped to their user count columns.
FUNNEL_STAGES = {"pv": "pv_uv", "fav_cart": "fav_cart_uv", "buy": "buy_uv"}


def summarise_activity(activity: DataFrame) -> DataFrame:
    """Build the wide daily summary from user-day activity, with all four metrics in one pass."""
    by_day = with_window_buys(with_retention_flags(activity)).groupBy("dt")
    daily_metrics = by_day.agg(
        *traffic_measures(),
        *funnel_measures(),
        *retention_measures(),
        *repurchase_measures(F.col("window_buys")),
    )
    return daily_metrics.select(*SUMMARY.columns)


def _join_daily_metrics(base: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join tables with one row per day onto `base`, filling nulls with zero."""
    for metric_df in metric_dfs:
        base = base.join(F.broadcast(metric_df), "dt", "left")
    return base.fillna(0)


def daily_summary(
    traffic: DataFrame, funnel: DataFrame, retention: DataFrame, repurchase: DataFrame
) -> DataFrame:
    """Join the four metric tables into the wide summary, with one row per day that has traffic."""
    return _join_daily_metrics(traffic, funnel, retention, repurchase).select(
        *SUMMARY.columns
    )


def provisional_summary(
    traffic: DataFrame, funnel: DataFrame, repurchase: DataFrame
) -> DataFrame:
    """Build summary rows with null retention columns for days whose retention is not yet known."""
    null_retention = {
        name: F.lit(None).cast(COLUMNS[name][0]) for name in RETENTION.data_columns
    }
    return (
        _join_daily_metrics(traffic, funnel, repurchase)
        .withColumns(null_retention)
        .select(*SUMMARY.columns)
    )


def mask_provisional_retention(summary: DataFrame, provisional: Column) -> DataFrame:
    """Set the retention columns to null in rows that match the `provisional` condition."""
    masked_cols = {
        name: F.when(~provisional, F.col(name)) for name in RETENTION.data_columns
    }
    return summary.withColumns(masked_cols)


def is_provisional() -> Column:
    """Return a predicate for summary rows whose retention is not yet populated."""
    return F.col("active_uv").isNull()


def monthly_summary(events: DataFrame) -> DataFrame:
    """Compute traffic, funnel and repurchase per calendar month, counting each user once a month."""
    activity = aggregate_user_activity(events, F.trunc("dt", "month").alias("month"))
    monthly_metrics = activity.groupBy("month").agg(
        *traffic_measures(), *funnel_measures(), *repurchase_measures(F.col("buy_cnt"))
    )
    return monthly_metrics.select(
        F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")).alias(
            "event_month"
        ),
        "pv",
        "uv",
        *FUNNEL_STAGES.values(),
        "overall_rate",
        "buy_user_uv",
        "repurchase_user_uv",
        "repurchase_rate",
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Count buyers per day and non-empty segment from stored RFM snapshots."""
    return rfm.groupBy("dt", "segment_label").agg(F.count("*").alias("user_cnt"))


def segment_share(counts: DataFrame) -> DataFrame:
    """Add each segment's share of that day's buyers."""
    total_buyers = F.sum("user_cnt").over(Window.partitionBy("dt"))
    return counts.withColumn("user_share", F.col("user_cnt") / total_buyers)


def metric_trends(
    summary: DataFrame, metrics: Sequence[str] = TREND_METRICS
) -> DataFrame:
    """Unpivot daily metrics to long format, with one series per trend panel."""
    as_doubles = summary.select("dt", *(F.col(name).cast("double") for name in metrics))
    return as_doubles.unpivot("dt", list(metrics), "metric", "metric_value")


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Return one row per day and stage, with the conversion percentage from the previous stage."""
    stages, previous_count = [], None
    for stage_no, (stage, column) in enumerate(FUNNEL_STAGES.items(), start=1):
        user_count = F.col(column)
        conversion = (
            F.lit(None)
            if previous_count is None
            else percent(user_count, previous_count)
        )
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                user_count.alias("user_cnt"),
                conversion.alias("conversion_pct"),
            )
        )
        previous_count = user_count
    return funnel.select("dt", F.inline(F.array(*stages)))
