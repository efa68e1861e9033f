"""RFM queries that segment buyers by recency and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.segments import DEFAULT_RULE
from shoptrail.operators import exploration, reports, rfm
from shoptrail.operators.activity import purchase_history
from shoptrail.plans import refresh
from shoptrail.queries.common import RUN_DAY, WITH_LOG, format_date_columns, log_events
from shoptrail.sources import tables
from shoptrail.sources.warehouse import Warehouse

PREVIEW_SIZE = 1_000

SEGMENT_CASE_EXPR = """CASE WHEN r_value <= 30 THEN if(f_value >= 5, 'high_value', 'developing')
            WHEN r_value > 30 THEN if(f_value >= 5, 'retain', 'ordinary') END"""


def rfm_sql(days_sql: str) -> str:
    """Build a query for recency, frequency and segment over `buys` as of each `d` in `days_sql`."""
    return f"""
SELECT *, {SEGMENT_CASE_EXPR} AS segment_label
FROM (
    SELECT CAST(day.d AS VARCHAR) AS dt, user_id, day.d - max(b.d) AS r_value, count(*) AS f_value
    FROM ({days_sql}) day JOIN buys b ON b.d <= day.d
    GROUP BY day.d, user_id
)"""


def segment_counts_sql(snapshots_sql: str) -> str:
    """Build a query counting buyers per day and segment in `snapshots_sql`."""
    return f"\nSELECT dt, segment_label, count(*) AS user_cnt FROM ({snapshots_sql}) GROUP BY ALL"


def _load_purchase_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return purchase_history(log_events(spark, data_dir))


def _run_segmentation_and_read(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh.segment_buyers(warehouse, log_events(spark, data_dir), RUN_DAY)
    return format_date_columns(warehouse.read(table))


def rfm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rfm table: each buyer's recency, frequency and segment on every day with events."""
    warehouse = Warehouse.scratch(spark)
    refresh.store_rfm(warehouse, *_load_purchase_history(spark, data_dir))
    return format_date_columns(warehouse.read(tables.RFM))


DAILY_RFM = rfm_sql("SELECT DISTINCT d FROM events")
RFM_HISTORY_SQL = WITH_LOG + DAILY_RFM


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of all buyers that the segmentation job writes for the run date."""
    return _run_segmentation_and_read(spark, data_dir, tables.RFM)


RFM_SNAPSHOT_SQL = WITH_LOG + rfm_sql(f"SELECT DATE '{RUN_DAY}' AS d")


def segment_counts_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment counts that the segmentation job writes for the run date."""
    return _run_segmentation_and_read(spark, data_dir, tables.SEGMENT_COUNTS)


SEGMENT_COUNTS_DAY_SQL = segment_counts_sql(RFM_SNAPSHOT_SQL)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment_counts table directly from purchases, without materialising snapshots."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        tables.SEGMENT_COUNTS,
        rfm.segment_sizes(*_load_purchase_history(spark, data_dir)),
    )
    return format_date_columns(warehouse.read(tables.SEGMENT_COUNTS))


SEGMENT_COUNTS_SQL = segment_counts_sql(RFM_HISTORY_SQL)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's daily share of all buyers for the segment panel."""
    return format_date_columns(
        reports.segment_share(
            rfm.segment_sizes(*_load_purchase_history(spark, data_dir))
        )
    )


SEGMENT_SHARE_SQL = f"""
SELECT *, user_cnt / sum(user_cnt) OVER (PARTITION BY dt) AS user_share
FROM ({SEGMENT_COUNTS_SQL})"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per segment transition, including no change, between successive event dates."""
    return format_date_columns(
        rfm.segment_migration(*_load_purchase_history(spark, data_dir))
    )


SEGMENT_MIGRATION_SQL = f"""{WITH_LOG},
snapshots AS ({DAILY_RFM}),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS day_before FROM events GROUP BY dt)
SELECT now.dt, coalesce(was.segment_label, 'non_buyer') AS from_segment,
       now.segment_label AS to_segment, count(*) AS user_cnt
FROM snapshots now JOIN days ON days.dt = now.dt
LEFT JOIN snapshots was ON was.user_id = now.user_id AND was.dt = days.day_before
GROUP BY ALL"""


def rf_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 3 on both recency and frequency, giving nine classes."""
    snapshot = rfm.rfm_snapshot(log_events(spark, data_dir), RUN_DAY)
    return rfm.rf_scores(snapshot, r_cuts=(7, 30), f_cuts=(2, 5)).drop(
        "dt", "segment_label"
    )


RF_SCORE_GRID_SQL = f"""
SELECT user_id, r_value, f_value,
       CASE WHEN r_value <= 7 THEN 3 WHEN r_value <= 30 THEN 2 ELSE 1 END AS r_score,
       CASE WHEN f_value >= 5 THEN 3 WHEN f_value >= 2 THEN 2 ELSE 1 END AS f_score
FROM ({RFM_SNAPSHOT_SQL})"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the run date's RFM snapshot for spot checks, highest-value segment first."""
    snapshot = rfm.rfm_snapshot(log_events(spark, data_dir), RUN_DAY).drop("dt")
    sort_keys = [DEFAULT_RULE.business_order(F.col("segment_label")), "user_id"]
    return exploration.preview_rows(snapshot, PREVIEW_SIZE, sort_keys)


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY r_value > 30, f_value < 5, user_id) AS row_no, * EXCLUDE (dt)
FROM ({RFM_SNAPSHOT_SQL})
QUALIFY row_no <= {PREVIEW_SIZE}"""
