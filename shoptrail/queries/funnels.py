"""Conversion funnel and cart abandonment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import carts, funnel, reports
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


def funnel_sql(group_keys: str) -> str:
    """Build the funnel query over `events`, grouped by the comma-separated `group_keys`."""
    return f"""
SELECT {group_keys}, count(*) FILTER (viewed) AS pv_uv,
       count(*) FILTER (viewed AND interested) AS fav_cart_uv,
       count(*) FILTER (viewed AND interested AND bought) AS buy_uv,
       {rate_sql("fav_cart_uv", "pv_uv")} AS pv_2_fav_cart_rate,
       {rate_sql("buy_uv", "fav_cart_uv")} AS fav_cart_2_buy_rate,
       {rate_sql("buy_uv", "pv_uv")} AS overall_rate
FROM (
    SELECT {group_keys}, user_id, bool_or(behavior_type = 'pv') AS viewed,
           bool_or(behavior_type IN ('fav', 'cart')) AS interested,
           bool_or(behavior_type = 'buy') AS bought
    FROM events GROUP BY ALL
)
GROUP BY {group_keys}"""


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel table: daily users who viewed, also favourited or carted, and also bought."""
    return store_and_read_metric(spark, data_dir, refresh.FUNNEL)


DAILY_FUNNEL = funnel_sql("dt")
FUNNEL_METRICS_SQL = WITH_LOG + DAILY_FUNNEL


def funnel_metrics_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel row that the daily job writes for the run date."""
    return store_and_read_metric_day(spark, data_dir, refresh.FUNNEL, RUN_DAY)


FUNNEL_METRICS_DAY_SQL = f"SELECT * FROM ({FUNNEL_METRICS_SQL}) WHERE dt = '{RUN_DAY}'"


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day and stage, with its conversion percentage, for the funnel panel."""
    return format_date_columns(
        reports.funnel_stages(funnel.funnel_metrics(log_activity(spark, data_dir)))
    )


FUNNEL_STAGES_SQL = f"""{WITH_LOG},
funnel AS ({DAILY_FUNNEL}),
stages(dt, stage_no, stage, user_cnt, previous) AS (
    SELECT dt, 1, 'pv', pv_uv, NULL FROM funnel
    UNION ALL SELECT dt, 2, 'fav_cart', fav_cart_uv, pv_uv FROM funnel
    UNION ALL SELECT dt, 3, 'buy', buy_uv, fav_cart_uv FROM funnel
)
SELECT dt, stage_no, stage, user_cnt,
       CAST(CASE WHEN previous = 0 THEN 0
                 ELSE (20000 * user_cnt + previous) // (2 * previous) * 0.01
            END AS DECIMAL(5, 2)) AS conversion_pct
FROM stages"""


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel for each category."""
    return format_date_columns(funnel.funnel_by_category(log_events(spark, data_dir)))


FUNNEL_BY_CATEGORY_SQL = WITH_LOG + funnel_sql("dt, category_id")


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-ordered user-item funnel and time to purchase within a 7-day window."""
    return format_date_columns(funnel.ordered_funnel(log_events(spark, data_dir)))


ORDERED_FUNNEL_SQL = f"""{WITH_LOG},
viewed AS (
    SELECT user_id, item_id, min(dt) AS dt, min(event_ts) AS t1
    FROM events WHERE behavior_type = 'pv' GROUP BY ALL
),
interested AS (
    SELECT *, (
        SELECT min(event_ts) FROM events e
        WHERE e.user_id = j.user_id AND e.item_id = j.item_id
          AND behavior_type IN ('fav', 'cart') AND event_ts BETWEEN t1 AND t1 + 604800
    ) AS t2
    FROM viewed j
),
bought AS (
    SELECT *, (
        SELECT min(event_ts) FROM buys e
        WHERE e.user_id = j.user_id AND e.item_id = j.item_id
          AND event_ts BETWEEN t2 AND t1 + 604800
    ) AS t3
    FROM interested j
)
SELECT dt, count(*) AS viewed_cnt, count(t2) AS intent_cnt, count(t3) AS bought_cnt,
       avg(t3 - t1) AS avg_seconds_to_buy
FROM bought GROUP BY dt"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of add-to-cart events with no matching purchase within 7 days."""
    return format_date_columns(carts.cart_abandonment(log_events(spark, data_dir)))


CART_ABANDONMENT_SQL = f"""{WITH_LOG}
SELECT dt, count(*) AS cart_cnt, count(*) FILTER (abandoned) AS abandoned_cnt,
       count(DISTINCT user_id) FILTER (abandoned) AS abandon_user_cnt,
       abandoned_cnt / cart_cnt AS abandon_rate
FROM (
    SELECT dt, user_id, NOT EXISTS (
        SELECT 1 FROM buys b
        WHERE b.user_id = c.user_id AND b.item_id = c.item_id
          AND b.event_ts BETWEEN c.event_ts AND c.event_ts + 604800
    ) AS abandoned
    FROM events c WHERE behavior_type = 'cart'
)
GROUP BY dt"""
