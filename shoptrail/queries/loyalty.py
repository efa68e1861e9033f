"""User retention and repurchase queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import repurchase, retention, sketches
from shoptrail.operators.activity import purchase_days, purchase_history
from shoptrail.plans import refresh
from shoptrail.queries.common import (
    MATURED_DAY,
    RUN_DAY,
    WITH_LOG,
    format_date_columns,
    log_activity,
    log_events,
    rate_sql,
    store_and_read_metric,
    store_and_read_metric_day,
)
from shoptrail.queries.segments import DAILY_RFM
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse

VISITS = "(SELECT DISTINCT d, dt, user_id FROM events)"
RETURN_VISITS = f"""
SELECT v.dt, v.user_id, r1.user_id AS back_1, r3.user_id AS back_3, r7.user_id AS back_7
FROM {VISITS} v
LEFT JOIN {VISITS} r1 ON r1.user_id = v.user_id AND r1.d = v.d + 1
LEFT JOIN {VISITS} r3 ON r3.user_id = v.user_id AND r3.d = v.d + 3
LEFT JOIN {VISITS} r7 ON r7.user_id = v.user_id AND r7.d = v.d + 7"""
RETENTION_RATES = """count(*) AS active_uv, count(back_1) / count(*) AS retention_1d,
       count(back_3) / count(*) AS retention_3d, count(back_7) / count(*) AS retention_7d"""


def retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention table: day-1, day-3 and day-7 retention of each day's active users."""
    return store_and_read_metric(spark, data_dir, refresh.RETENTION)


DAILY_RETENTION = f"\nSELECT dt, {RETENTION_RATES} FROM ({RETURN_VISITS}) GROUP BY dt"
RETENTION_METRICS_SQL = WITH_LOG + DAILY_RETENTION


def retention_metrics_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention row that the daily job writes for the most recently matured cohort."""
    return store_and_read_metric_day(spark, data_dir, refresh.RETENTION, MATURED_DAY)


RETENTION_METRICS_DAY_SQL = (
    f"SELECT * FROM ({RETENTION_METRICS_SQL}) WHERE dt = '{MATURED_DAY}'"
)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort date and day offset for the retention panel."""
    return format_date_columns(retention.retention_curve(log_events(spark, data_dir)))


def retention_curve_sql(offsets: str) -> str:
    """Build a long-format query of exact retention over the log for a SQL list of day offsets."""
    return f"""{WITH_LOG}
SELECT v.dt, day_offset, count(*) AS active_uv, count(r.user_id) AS retained_uv,
       retained_uv / active_uv AS retention_rate
FROM (SELECT *, CAST(unnest({offsets}) AS INTEGER) AS day_offset FROM {VISITS}) v
LEFT JOIN {VISITS} r ON r.user_id = v.user_id AND r.d = v.d + day_offset
GROUP BY v.dt, day_offset"""


RETENTION_CURVE_SQL = retention_curve_sql("[1, 3, 7]")


def retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 30-day cohort retention curves from stored daily samples and membership filters."""
    warehouse = Warehouse.scratch(spark)
    visits = checkpoint(log_events(spark, data_dir).select("dt", "user_id").distinct())
    warehouse.overwrite(tables.USER_PROBES, sketches.user_probes(visits))
    warehouse.overwrite(tables.USER_FILTERS, sketches.user_filters(visits))
    sketch_dfs = map(warehouse.read, (tables.USER_PROBES, tables.USER_FILTERS))
    return format_date_columns(sketches.estimate_retention_curves(*sketch_dfs))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by each user's RFM segment as of the cohort date."""
    return format_date_columns(
        retention.retention_by_segment(log_activity(spark, data_dir))
    )


RETENTION_BY_SEGMENT_SQL = f"""{WITH_LOG}
SELECT dt, coalesce(segment_label, 'non_buyer') AS segment_label, {RETENTION_RATES}
FROM ({RETURN_VISITS}) LEFT JOIN ({DAILY_RFM}) USING (dt, user_id)
GROUP BY 1, 2"""


def new_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly retention and purchase matrix, with cohorts defined by first-seen week."""
    return format_date_columns(retention.new_user_cohorts(log_events(spark, data_dir)))


NEW_USER_COHORTS_SQL = f"""{WITH_LOG},
members AS (
    SELECT user_id, CAST(date_trunc('week', min(d)) AS DATE) AS monday FROM events GROUP BY user_id
),
cohorts AS (SELECT monday, count(*) AS cohort_uv FROM members GROUP BY monday)
SELECT CAST(monday AS VARCHAR) AS cohort_week, CAST((d - monday) // 7 AS INTEGER) AS week_offset,
       cohort_uv, count(DISTINCT user_id) AS active_uv,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buyer_uv,
       active_uv / cohort_uv AS retention_rate
FROM events JOIN members USING (user_id) JOIN cohorts USING (monday)
GROUP BY 1, 2, 3"""


def repurchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repurchase table: the 30-day repurchase rate among each day's active users."""
    return store_and_read_metric(spark, data_dir, refresh.REPURCHASE)


REPURCHASE_RATES = f"""count(*) FILTER (n >= 1) AS buy_user_uv,
       count(*) FILTER (n >= 2) AS repurchase_user_uv,
       {rate_sql("repurchase_user_uv", "buy_user_uv")} AS repurchase_rate"""
DAILY_REPURCHASE = f"""
SELECT dt, {REPURCHASE_RATES}
FROM (
    SELECT v.dt, v.user_id, count(b.d) AS n
    FROM {VISITS} v LEFT JOIN buys b ON b.user_id = v.user_id AND b.d BETWEEN v.d - 29 AND v.d
    GROUP BY ALL
)
GROUP BY dt"""
REPURCHASE_METRICS_SQL = WITH_LOG + DAILY_REPURCHASE


def repurchase_metrics_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase row that the daily job writes for the run date."""
    return store_and_read_metric_day(spark, data_dir, refresh.REPURCHASE, RUN_DAY)


REPURCHASE_METRICS_DAY_SQL = (
    f"SELECT * FROM ({REPURCHASE_METRICS_SQL}) WHERE dt = '{RUN_DAY}'"
)


def repurchase_all_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day repurchase rate for all buyers in the window, active that day or not."""
    purchases, days = purchase_history(log_events(spark, data_dir))
    return format_date_columns(repurchase.repurchase_all_buyers(purchases, days))


def window_buyers_sql(days_sql: str) -> str:
    """Build a query counting buyers and repeat buyers in the log over a rolling 30-day window.

    Each date `d` returned by `days_sql` is the last day of one window.
    """
    return f"""{WITH_LOG}
SELECT CAST(d AS VARCHAR) AS dt, {REPURCHASE_RATES}
FROM (
    SELECT day.d, b.user_id, count(b.d) AS n
    FROM ({days_sql}) day LEFT JOIN buys b ON b.d BETWEEN day.d - 29 AND day.d
    GROUP BY ALL
)
GROUP BY d"""


REPURCHASE_ALL_BUYERS_SQL = window_buyers_sql("SELECT DISTINCT d FROM events")


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a buyer's consecutive purchase dates.

    Used to assess whether a 30-day repurchase window is appropriate.
    """
    return repurchase.repurchase_intervals(purchase_days(log_events(spark, data_dir)))


REPURCHASE_INTERVALS_SQL = f"""{WITH_LOG},
days AS (SELECT DISTINCT user_id, d FROM buys),
gaps AS (
    SELECT a.user_id, min(b.d) - a.d AS gap_days
    FROM days a JOIN days b ON b.user_id = a.user_id AND b.d > a.d
    GROUP BY a.user_id, a.d
)
SELECT gap_days, count(*) AS gap_cnt, count(DISTINCT user_id) AS user_cnt,
       sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
FROM gaps GROUP BY gap_days"""
