"""Queries for loading the detail table and maintaining partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days, create_dates_df, on_days
from shoptrail.operators import cleaning
from shoptrail.operators.activity import user_day_activity
from shoptrail.plans import loading, refresh
from shoptrail.queries.common import (
    FIRST_DAY,
    LAST_DAY,
    MATURED_DAY,
    RUN_DAY,
    WITH_LOG,
    format_date_columns,
    log_activity,
    warehouse_with_detail,
)
from shoptrail.queries.traffic import TRAFFIC_METRICS_SQL
from shoptrail.sources import inputs, tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse

PARTITION_RETENTION_DAYS = 30
DETAIL_COLUMNS = (
    "user_id, item_id, category_id, behavior_type, dt AS event_date, event_hour, dt"
)


def count_detail_rows_by_day(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Return the detail table's current row count per day, in a column named `count_column`."""
    counts = warehouse.row_counts(tables.DETAIL)
    return checkpoint(counts.select("dt", F.col("row_cnt").alias(count_column)))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full raw log and return the resulting detail table."""
    warehouse = warehouse_with_detail(spark, data_dir)
    return format_date_columns(warehouse.read(tables.DETAIL).drop("record_id"))


CLEAN_EVENTS_SQL = f"{WITH_LOG} SELECT {DETAIL_COLUMNS} FROM detail"


def clean_events_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two days incrementally into an empty detail table, rerun the second and return the table."""
    warehouse = Warehouse.scratch(spark)
    for day in (add_days(RUN_DAY, -1), RUN_DAY, RUN_DAY):
        loading.load_detail_day(warehouse, inputs.read_log(spark, data_dir), day)
    return format_date_columns(warehouse.read(tables.DETAIL).drop("record_id"))


CLEAN_EVENTS_DAY_SQL = (
    f"{CLEAN_EVENTS_SQL} WHERE d IN (DATE '{RUN_DAY}' - 1, DATE '{RUN_DAY}')"
)


def scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detail table for the trading period, pruning partitions outside that range."""
    warehouse = warehouse_with_detail(spark, data_dir)
    return format_date_columns(
        warehouse.read(tables.DETAIL, FIRST_DAY, LAST_DAY).drop("record_id")
    )


SCAN_PARTITIONS_SQL = (
    f"{CLEAN_EVENTS_SQL} WHERE dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'"
)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and list the detail table's date partitions from the catalog."""
    days = warehouse_with_detail(spark, data_dir).days(tables.DETAIL)
    return format_date_columns(create_dates_df(spark, days))


LIST_PARTITIONS_SQL = f"{WITH_LOG} SELECT DISTINCT dt FROM detail"


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic table after two dynamic partition overwrites that overlap by a week."""
    warehouse = Warehouse.scratch(spark)
    for start_date, end_date in (
        (None, RUN_DAY),
        (MATURED_DAY, cleaning.LAST_REPORT_DAY),
    ):
        events = cleaning.clean_events(
            inputs.read_log(spark, data_dir), start_date, end_date
        )
        refresh.store_metric(warehouse, refresh.TRAFFIC, user_day_activity(events))
    return format_date_columns(warehouse.read(tables.TRAFFIC))


OVERWRITE_PARTITIONS_SQL = TRAFFIC_METRICS_SQL


def overwrite_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic table after a full load and an idempotent rerun of one day."""
    warehouse = Warehouse.scratch(spark)
    refresh.store_metric(warehouse, refresh.TRAFFIC, log_activity(spark, data_dir))
    events = cleaning.clean_events(inputs.read_log(spark, data_dir), RUN_DAY, RUN_DAY)
    refresh.store_metric_day(warehouse, refresh.TRAFFIC, events, RUN_DAY)
    return format_date_columns(warehouse.read(tables.TRAFFIC))


OVERWRITE_DAY_SQL = TRAFFIC_METRICS_SQL


def expire_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily detail row counts before and after applying the 30-day retention policy."""
    warehouse = warehouse_with_detail(spark, data_dir)
    counts_before = count_detail_rows_by_day(warehouse, "rows_before")
    warehouse.expire(tables.DETAIL, RUN_DAY, PARTITION_RETENTION_DAYS)
    counts = counts_before.join(
        count_detail_rows_by_day(warehouse, "rows_after"), "dt", "left"
    ).fillna(0)
    return format_date_columns(
        counts.withColumn("expired", ~on_days(warehouse.days(tables.DETAIL)))
    )


EXPIRE_PARTITIONS_SQL = f"""{WITH_LOG}
SELECT dt, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after, expired
FROM (SELECT dt, d <= DATE '{RUN_DAY}' - {PARTITION_RETENTION_DAYS} AS expired FROM detail)
GROUP BY dt, expired"""
