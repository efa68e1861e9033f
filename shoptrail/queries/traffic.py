"""Traffic queries: visitors, page views, bounce rates, sessions and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import retention, sessions, sketches, traffic
from shoptrail.plans import refresh
from shoptrail.queries.common import (
    RUN_DAY,
    WITH_LOG,
    format_date_columns,
    log_activity,
    log_events,
    rate_sql,
    store_and_read_metric,
    store_and_read_metric_day,
)
from shoptrail.sources import tables
from shoptrail.sources.warehouse import Warehouse

SHOP_TIMEZONE = "+08:00"


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by behaviour type for each active user and day."""
    return format_date_columns(log_activity(spark, data_dir))


USER_DAYS = """
SELECT dt, user_id,
       count(*) FILTER (behavior_type = 'pv') AS pv_cnt,
       count(*) FILTER (behavior_type IN ('fav', 'cart')) AS fav_cart_cnt,
       count(*) FILTER (behavior_type = 'buy') AS buy_cnt
FROM events GROUP BY dt, user_id"""
USER_DAY_ACTIVITY_SQL = WITH_LOG + USER_DAYS


def traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic table: daily page views, unique visitors, visit depth and bounce rate."""
    return store_and_read_metric(spark, data_dir, refresh.TRAFFIC)


DAILY_TRAFFIC = f"""
SELECT dt, CAST(sum(pv_cnt) AS BIGINT) AS pv, count(*) AS uv,
       {rate_sql("sum(pv_cnt)", "count(*)")} AS visit_depth,
       {rate_sql("count(*) FILTER (pv_cnt = 1)", "count(*) FILTER (pv_cnt > 0)")} AS bounce_rate
FROM ({USER_DAYS}) GROUP BY dt"""
TRAFFIC_METRICS_SQL = WITH_LOG + DAILY_TRAFFIC


def traffic_metrics_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic row that the daily job writes for its run date."""
    return store_and_read_metric_day(spark, data_dir, refresh.TRAFFIC, RUN_DAY)


TRAFFIC_METRICS_DAY_SQL = (
    f"SELECT * FROM ({TRAFFIC_METRICS_SQL}) WHERE dt = '{RUN_DAY}'"
)


def strict_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of viewers with exactly one page view and no other events."""
    return format_date_columns(
        traffic.strict_bounce_rate(log_activity(spark, data_dir))
    )


STRICT_BOUNCE_RATE_SQL = f"""{WITH_LOG}
SELECT dt, count(*) FILTER (pv_cnt > 0) AS pv_uv,
       count(*) FILTER (pv_cnt = 1 AND fav_cart_cnt + buy_cnt = 0) AS strict_bounce_uv,
       {rate_sql("strict_bounce_uv", "pv_uv")} AS strict_bounce_rate
FROM ({USER_DAYS}) GROUP BY dt"""


def session_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session count, bounce rate and mean duration, using a 30-minute inactivity gap."""
    sessions_df = sessions.sessionize(log_events(spark, data_dir))
    return format_date_columns(sessions.session_bounce_rate(sessions_df))


SESSIONS = """
SELECT user_id, min(dt) AS dt, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS event_cnt,
       count(*) FILTER (behavior_type = 'pv') AS pv_cnt,
       count(*) FILTER (behavior_type = 'buy') AS buy_cnt,
       event_cnt = 1 AND pv_cnt = 1 AS bounced
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM (
        SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
        FROM events
    )
)
GROUP BY user_id, visit"""
SESSION_BOUNCE_RATE_SQL = f"""{WITH_LOG}
SELECT dt, count(*) AS session_cnt, count(*) FILTER (pv_cnt > 0) AS view_session_cnt,
       count(*) FILTER (bounced) AS bounce_cnt,
       {rate_sql("bounce_cnt", "view_session_cnt")} AS bounce_rate,
       avg(end_ts - start_ts) AS avg_seconds
FROM ({SESSIONS}) GROUP BY dt"""


def hourly_traffic_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and unique visitors per hour in the shop's time zone, to identify peak hours."""
    return format_date_columns(
        traffic.hourly_traffic(log_events(spark, data_dir), SHOP_TIMEZONE)
    )


HOURLY_TRAFFIC_LOCAL_SQL = f"""{WITH_LOG}
SELECT strftime(clock, '%Y-%m-%d') AS local_date, CAST(hour(clock) AS INTEGER) AS local_hour,
       count(*) FILTER (behavior_type = 'pv') AS pv,
       count(*) FILTER (behavior_type IN ('fav', 'cart')) AS fav_cart_cnt,
       count(*) FILTER (behavior_type = 'buy') AS buy_cnt,
       count(DISTINCT user_id) AS uv
FROM (SELECT *, make_timestamp(event_ts * 1000000) + INTERVAL 8 HOUR AS clock FROM events)
GROUP BY ALL"""


def heavy_user_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected bot activity: user-days with an event count above the 99.9th percentile."""
    return format_date_columns(traffic.heavy_user_days(log_events(spark, data_dir)))


HEAVY_USER_SCREEN_SQL = f"""{WITH_LOG},
user_days AS (
    SELECT dt, user_id, count(*) AS event_cnt, count(DISTINCT item_id) AS item_cnt,
           count(*) FILTER (behavior_type = 'buy') AS buy_cnt,
           row_number() OVER (ORDER BY count(*)) AS place, count(*) OVER () AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
    FROM events GROUP BY dt, user_id
),
threshold AS (SELECT event_cnt FROM user_days WHERE place = (999 * n + 999) // 1000)
SELECT dt, user_id, event_cnt, item_cnt, buy_cnt, (FROM threshold) AS threshold_cnt, day_share
FROM user_days WHERE event_cnt > (FROM threshold)"""


def visit_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median, 90th and 99th percentiles of page views per visitor."""
    return format_date_columns(
        traffic.visit_depth_quantiles(log_activity(spark, data_dir))
    )


VISIT_DEPTH_QUANTILES_SQL = f"""{WITH_LOG}
SELECT dt, uv, depths[(50 * uv + 99) // 100] AS p50, depths[(90 * uv + 99) // 100] AS p90,
       depths[(99 * uv + 99) // 100] AS p99
FROM (
    SELECT dt, count(*) AS uv, list(pv_cnt ORDER BY pv_cnt) AS depths
    FROM ({USER_DAYS}) GROUP BY dt
)"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU, WAU, MAU and stickiness (DAU/MAU) for each day."""
    return format_date_columns(
        retention.rolling_active_users(log_activity(spark, data_dir))
    )


ROLLING_ACTIVE_USERS_SQL = f"""{WITH_LOG}
SELECT day.dt,
       count(DISTINCT user_id) FILTER (seen.d = day.d) AS uv_1d,
       count(DISTINCT user_id) FILTER (seen.d > day.d - 7) AS uv_7d,
       count(DISTINCT user_id) AS uv_30d,
       uv_1d / uv_30d AS stickiness
FROM (SELECT DISTINCT d, dt FROM events) day
JOIN (SELECT DISTINCT d, user_id FROM events) seen ON seen.d BETWEEN day.d - 29 AND day.d
GROUP BY day.dt"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate DAU, WAU and MAU from one stored HyperLogLog sketch per day."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        tables.COUNT_SKETCHES, sketches.build_hll_sketches(log_events(spark, data_dir))
    )
    return format_date_columns(
        sketches.estimate_active_users(warehouse.read(tables.COUNT_SKETCHES))
    )
