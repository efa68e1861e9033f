"""Data profiling, cleaning and late-arrival audits, and the three data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import cleaning, exploration, feed, items, quality, traffic
from shoptrail.plans import loading, monitoring
from shoptrail.queries.best_sellers import DAILY_TOP_ITEMS
from shoptrail.queries.common import (
    FIRST_DAY,
    LAST_DAY,
    WITH_FEED,
    WITH_LOG,
    format_date_columns,
    log_activity,
    rate_sql,
)
from shoptrail.queries.traffic import DAILY_TRAFFIC
from shoptrail.sources import inputs
from shoptrail.sources.warehouse import Warehouse


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's row count and each column's data type and non-null count."""
    return exploration.profile_table(inputs.read_log(spark, data_dir))


PROFILE_TABLE_SQL = """
SELECT unnest(['user_id', 'item_id', 'category_id', 'behavior_type', 'event_ts']) AS column_name,
       unnest(['bigint', 'bigint', 'bigint', 'string', 'bigint']) AS dtype,
       count(*) AS row_cnt,
       unnest([count(user_id), count(item_id), count(category_id), count(behavior_type),
               count(event_ts)]) AS non_null_cnt
FROM behavior_log"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and count all raw rows by cleaning outcome."""
    raw = inputs.read_log(spark, data_dir)
    loading.quarantine_rejects(Warehouse.scratch(spark), raw)
    return cleaning.cleaning_audit(raw)


CLEANING_AUDIT_SQL = """
SELECT CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN coalesce(item_id, 0) <= 0 THEN 'bad_item'
            WHEN coalesce(behavior_type, '') NOT IN ('pv', 'fav', 'cart', 'buy') THEN 'bad_behavior'
            WHEN coalesce(event_ts, 0) NOT BETWEEN 1 AND 253402300799 THEN 'bad_time'
            ELSE 'kept' END AS outcome,
       count(*) AS row_cnt,
       count(*) - count(DISTINCT (user_id, item_id, category_id, behavior_type, event_ts))
           AS repeat_cnt,
       count(*) / (SELECT count(*) FROM behavior_log) AS row_share
FROM behavior_log GROUP BY outcome"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per day that arrived after that day's load, to identify days to rerun."""
    records = feed.deduplicate_records(
        cleaning.reportable_events(inputs.read_feed(spark, data_dir))
    )
    return format_date_columns(feed.late_arrivals(records))


LATE_ARRIVAL_AUDIT_SQL = f"""{WITH_FEED}
SELECT dt, count(*) AS event_cnt, count(*) FILTER (days_late >= 1) AS late_cnt,
       count(*) FILTER (days_late >= 1 AND behavior_type = 'buy') AS late_buy_cnt,
       count(DISTINCT user_id) FILTER (days_late >= 1) AS late_user_cnt,
       late_cnt / event_cnt AS late_rate, max(days_late) AS max_days_late
FROM (SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) - d AS days_late FROM events)
GROUP BY dt"""


def check_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that page views and visitors change by at most 50% day over day; alert on failure."""
    results = quality.check_volatility(
        traffic.traffic_metrics(log_activity(spark, data_dir))
    )
    warehouse = Warehouse.scratch(spark)
    return format_date_columns(
        monitoring.raise_alerts(warehouse, monitoring.VOLATILITY, results)
    )


CHECK_VOLATILITY_SQL = f"""{WITH_LOG},
series AS (
    SELECT dt, unnest(['pv', 'uv']) AS metric, unnest([pv, uv]) AS amount FROM ({DAILY_TRAFFIC})
)
SELECT now.dt, now.metric, now.amount AS metric_value, was.amount AS previous_value,
       abs(now.amount - was.amount) / nullif(was.amount, 0) AS change_rate,
       coalesce(2 * abs(now.amount - was.amount) <= was.amount, true) AS passed
FROM series now
LEFT JOIN series was ON was.metric = now.metric AND CAST(was.dt AS DATE) + 1 = CAST(now.dt AS DATE)
"""


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that key columns have no nulls before and after cleaning; alert on failure."""
    raw = inputs.read_log(spark, data_dir)
    detail = cleaning.clean_events(raw).select(*monitoring.KEY_COLUMNS)
    results = quality.check_null_rate({"raw": raw, "detail": detail})
    return monitoring.raise_alerts(
        Warehouse.scratch(spark), monitoring.NULL_RATE, results
    )


CHECK_NULL_RATE_SQL = f"""{WITH_LOG},
profiles AS (
    SELECT 'raw' AS table_name, column_name, row_cnt, non_null_cnt FROM ({PROFILE_TABLE_SQL})
    UNION ALL
    SELECT 'detail', unnest(['user_id', 'item_id', 'category_id', 'behavior_type']), count(*),
           unnest([count(user_id), count(item_id), count(category_id), count(behavior_type)])
    FROM detail
)
SELECT table_name, column_name, row_cnt, row_cnt - non_null_cnt AS null_cnt,
       {rate_sql("null_cnt", "row_cnt")} AS null_rate, null_cnt = 0 AS passed
FROM profiles"""


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that detail and top_items have rows for every expected date; alert on failure."""
    detail = cleaning.clean_events(
        inputs.read_log(spark, data_dir), FIRST_DAY, LAST_DAY
    )
    top_items = items.top_items(items.item_rank_daily(detail, keep_empty_days=False))
    results = quality.check_not_empty(
        {"detail": detail, "top_items": top_items}, FIRST_DAY, LAST_DAY
    )
    warehouse = Warehouse.scratch(spark)
    return format_date_columns(
        monitoring.raise_alerts(warehouse, monitoring.NOT_EMPTY, results)
    )


CHECK_NOT_EMPTY_SQL = f"""{WITH_LOG},
expected AS (
    SELECT strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) days(moment)
)
SELECT *, row_cnt > 0 AS passed FROM (
    SELECT 'detail' AS table_name, dt, count(item_id) AS row_cnt
    FROM expected LEFT JOIN detail USING (dt) GROUP BY dt
    UNION ALL
    SELECT 'top_items', dt, count(item_id)
    FROM expected LEFT JOIN ({DAILY_TOP_ITEMS}) USING (dt) GROUP BY dt
)"""
