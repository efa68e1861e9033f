"""Date constants, setup helpers and SQL fragments shared by the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.activity import user_day_activity
from shoptrail.operators.cleaning import clean_events, reportable_events
from shoptrail.plans import loading, refresh
from shoptrail.sources import inputs
from shoptrail.sources.warehouse import Warehouse

# The date range covered by the log, and the run date of the daily jobs.
FIRST_DAY = date(2023, 12, 25)
LAST_DAY = date(2024, 3, 10)
RUN_DAY = date(2024, 3, 8)
MATURED_DAY = date(2024, 3, 1)


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log events that count towards metrics."""
    return reportable_events(inputs.read_log(spark, data_dir))


def log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reportable log events per user and day."""
    return user_day_activity(log_events(spark, data_dir))


def warehouse_with_detail(
    spark: SparkSession, data_dir: str, last: date | None = None
) -> Warehouse:
    """Create a scratch warehouse loaded with the cleaned log up to the day `last`."""
    warehouse = Warehouse.scratch(spark)
    loading.load_detail(warehouse, inputs.read_log(spark, data_dir), last)
    return warehouse


def store_and_read_metric(
    spark: SparkSession, data_dir: str, metric: refresh.DailyMetric
) -> DataFrame:
    """Store a daily metric for the full log and read its table back."""
    warehouse = Warehouse.scratch(spark)
    refresh.store_metric(warehouse, metric, log_activity(spark, data_dir))
    return format_date_columns(warehouse.read(metric.table))


def store_and_read_metric_day(
    spark: SparkSession, data_dir: str, metric: refresh.DailyMetric, day: date
) -> DataFrame:
    """Store a daily metric for one day and read its table back."""
    warehouse = Warehouse.scratch(spark)
    input_days = metric.input_days([day])
    events = clean_events(
        inputs.read_log(spark, data_dir), input_days[0], input_days[-1]
    )
    refresh.store_metric_day(warehouse, metric, events, day)
    return format_date_columns(warehouse.read(metric.table))


def format_date_columns(df: DataFrame) -> DataFrame:
    """Cast every date column to a yyyy-MM-dd string, the format that dashboards expect."""
    date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns({name: F.col(name).cast("string") for name in date_cols})


def cleaned_ctes_sql(source: str) -> str:
    """Return a WITH clause that defines the `detail`, `events` and `buys` CTEs over `source`.

    Each CTE exposes the event date both as the date column `d` and as the string column `dt`.
    """
    return f"""
WITH RECURSIVE detail AS (
    SELECT *, CAST(d AS VARCHAR) AS dt
    FROM (
        SELECT *,
               DATE '1970-01-01' + TRY_CAST(event_ts // 86400 AS INTEGER) AS d,
               CAST(event_ts % 86400 // 3600 AS INTEGER) AS event_hour
        FROM {source}
        WHERE user_id IS NOT NULL AND item_id > 0
          AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
          AND event_ts BETWEEN 1 AND 253402300799
    )
),
events AS (SELECT * FROM detail WHERE d <= DATE '2037-04-09'),
buys AS (SELECT * FROM events WHERE behavior_type = 'buy')"""


def log_until_sql(last: date) -> str:
    """Return a SQL subquery that selects the log up to and including the day `last`."""
    return f"(SELECT * FROM behavior_log WHERE event_ts < epoch(DATE '{last}' + 1))"


def rate_sql(numerator: str, denominator: str) -> str:
    """Return a SQL division expression that evaluates to 0 when the denominator is zero."""
    return f"coalesce(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0), 0)"


FEED_RECORDS = "(SELECT DISTINCT * FROM behavior_feed)"
LOG_AND_FEED = f"""(
    SELECT * FROM behavior_log
    UNION ALL
    SELECT user_id, item_id, category_id, behavior_type, event_ts FROM {FEED_RECORDS}
)"""
WITH_LOG = cleaned_ctes_sql("behavior_log")
WITH_FEED = cleaned_ctes_sql(FEED_RECORDS)
