"""Dashboard queries: wide summary tables, metric time series and subtotal reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import reports, subtotals
from shoptrail.plans import refresh
from shoptrail.queries.common import (
    MATURED_DAY,
    RUN_DAY,
    WITH_LOG,
    cleaned_ctes_sql,
    format_date_columns,
    log_activity,
    log_events,
    rate_sql,
)
from shoptrail.queries.funnels import DAILY_FUNNEL
from shoptrail.queries.loyalty import (
    DAILY_REPURCHASE,
    DAILY_RETENTION,
    REPURCHASE_RATES,
)
from shoptrail.queries.traffic import DAILY_TRAFFIC
from shoptrail.sources import inputs

# Hierarchy columns (top-down) mapped to their grouping flags. LEVEL_LABELS is ordered bottom-up.
STORE_HIERARCHY = {
    "region_name": "g_region",
    "branch_name": "g_branch",
    "store_name": "g_store",
    "product_name": "g_product",
}
LEVEL_LABELS = (
    "product_detail",
    "store_subtotal",
    "branch_subtotal",
    "region_subtotal",
    "grand_total",
)


def summary_sql(source: str) -> str:
    """Build the wide daily summary query over `source`, a SQL table expression of raw events."""
    return f"""{cleaned_ctes_sql(source)}
SELECT * FROM ({DAILY_TRAFFIC})
JOIN ({DAILY_FUNNEL}) USING (dt)
JOIN ({DAILY_RETENTION}) USING (dt)
JOIN ({DAILY_REPURCHASE}) USING (dt)"""


def masked_retention_sql(condition: str) -> str:
    """Build a summary select list that nulls the retention columns unless `condition` is true."""
    columns = ("active_uv", "retention_1d", "retention_3d", "retention_7d")
    return (
        "* REPLACE ("
        + ", ".join(f"if({condition}, {c}, NULL) AS {c}" for c in columns)
        + ")"
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per day with traffic, funnel, retention and repurchase metrics."""
    return format_date_columns(
        reports.summarise_activity(log_activity(spark, data_dir))
    )


DAILY_SUMMARY_SQL = summary_sql("behavior_log")


def daily_summary_provisional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provisional summary row for the run date, before retention is available."""
    events = log_events(spark, data_dir)
    metrics = (refresh.TRAFFIC, refresh.FUNNEL, refresh.REPURCHASE)
    metric_dfs = (metric.rows_for(events, [RUN_DAY]) for metric in metrics)
    return format_date_columns(reports.provisional_summary(*metric_dfs))


DAILY_SUMMARY_PROVISIONAL_SQL = f"""
SELECT {masked_retention_sql("false")} FROM ({DAILY_SUMMARY_SQL}) WHERE dt = '{RUN_DAY}'"""


def daily_summary_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete summary row for the most recently matured cohort date."""
    events = log_events(spark, data_dir)
    metric_dfs = (
        metric.rows_for(events, [MATURED_DAY]) for metric in refresh.DAILY_METRICS
    )
    return format_date_columns(reports.daily_summary(*metric_dfs))


DAILY_SUMMARY_RESTATED_SQL = (
    f"SELECT * FROM ({DAILY_SUMMARY_SQL}) WHERE dt = '{MATURED_DAY}'"
)


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views, visitors and repurchase rate in long format for the trend panels."""
    summary = reports.summarise_activity(log_activity(spark, data_dir))
    return format_date_columns(reports.metric_trends(summary))


METRIC_TRENDS_SQL = f"""
SELECT dt, unnest(['pv', 'uv', 'repurchase_rate']) AS metric,
       unnest([pv, uv, repurchase_rate]) AS metric_value
FROM ({DAILY_SUMMARY_SQL})"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traffic, funnel and repurchase metrics.

    Aggregates from events because daily distinct user counts are not additive.
    """
    return reports.monthly_summary(log_events(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""{WITH_LOG}
SELECT event_month, CAST(sum(views) AS BIGINT) AS pv, count(*) AS uv,
       count(*) FILTER (views > 0) AS pv_uv,
       count(*) FILTER (views > 0 AND interested) AS fav_cart_uv,
       count(*) FILTER (views > 0 AND interested AND n > 0) AS buy_uv,
       {rate_sql("buy_uv", "pv_uv")} AS overall_rate,
       {REPURCHASE_RATES}
FROM (
    SELECT strftime(d, '%Y-%m') AS event_month, user_id,
           count(*) FILTER (behavior_type = 'pv') AS views,
           bool_or(behavior_type IN ('fav', 'cart')) AS interested,
           count(*) FILTER (behavior_type = 'buy') AS n
    FROM events GROUP BY ALL
)
GROUP BY event_month"""


def rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by region, branch, store and product, with subtotals and a grand total."""
    turnover = inputs.read_turnover(spark, data_dir)
    return subtotals.rollup_report(turnover, STORE_HIERARCHY, LEVEL_LABELS, "amount")


_TOTAL_AMOUNT_FRAGMENT = (
    "CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount FROM store_turnover"
)
ROLLUP_REPORT_SQL = f"""
SELECT region_name, branch_name, store_name, product_name,
       0 AS g_region, 0 AS g_branch, 0 AS g_store, 0 AS g_product,
       'product_detail' AS level_label, {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1, 2, 3, 4
UNION ALL
SELECT region_name, branch_name, store_name, NULL, 0, 0, 0, 1,
       'store_subtotal', {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1, 2, 3
UNION ALL
SELECT region_name, branch_name, NULL, NULL, 0, 0, 1, 1, 'branch_subtotal', {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1, 2
UNION ALL
SELECT region_name, NULL, NULL, NULL, 0, 1, 1, 1, 'region_subtotal', {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1
UNION ALL
SELECT NULL, NULL, NULL, NULL, 1, 1, 1, 1, 'grand_total', {_TOTAL_AMOUNT_FRAGMENT} HAVING count(*) > 0"""


def grouping_sets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region and product, by each separately, and overall."""
    region_col = "region_name"
    product_col = "product_name"
    return subtotals.grouping_sets_report(
        inputs.read_turnover(spark, data_dir),
        {name: STORE_HIERARCHY[name] for name in (region_col, product_col)},
        [[region_col, product_col], [region_col], [product_col], []],
        "amount",
    )


GROUPING_SETS_REPORT_SQL = f"""
SELECT region_name, product_name, 0 AS g_region, 0 AS g_product, count(*) AS row_cnt,
       {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1, 2
UNION ALL SELECT region_name, NULL, 0, 1, count(*), {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 1
UNION ALL SELECT NULL, product_name, 1, 0, count(*), {_TOTAL_AMOUNT_FRAGMENT} GROUP BY 2
UNION ALL SELECT NULL, NULL, 1, 1, count(*), {_TOTAL_AMOUNT_FRAGMENT} HAVING count(*) > 0"""


def cube_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users over a cube of date, category and behaviour type."""
    return format_date_columns(subtotals.event_cube(log_events(spark, data_dir)))


CUBE_REPORT_SQL = f"""{WITH_LOG}
SELECT dt, category_id, behavior_type, CAST(grouping(dt) AS INTEGER) AS g_dt,
       CAST(grouping(category_id) AS INTEGER) AS g_category,
       CAST(grouping(behavior_type) AS INTEGER) AS g_behavior,
       count(*) AS event_cnt, count(DISTINCT user_id) AS user_cnt
FROM events GROUP BY CUBE (dt, category_id, behavior_type) HAVING count(*) > 0"""
