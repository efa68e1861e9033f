"""End-to-end batch jobs: backfill, daily refresh, catch-up and late-event ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import MAX_EPOCH_SECONDS, add_days, on_days
from shoptrail.operators.activity import user_day_activity
from shoptrail.operators.feed import received_day
from shoptrail.plans import (
    backfill,
    daily,
    expiry,
    late_events,
    loading,
    reconciliation,
    refresh,
)
from shoptrail.plans.buyer_state import BuyerState
from shoptrail.queries.best_sellers import DAILY_TOP_ITEMS, DAILY_RANKING_ALL_DAYS
from shoptrail.queries.common import (
    FEED_RECORDS,
    LOG_AND_FEED,
    MATURED_DAY,
    RUN_DAY,
    cleaned_ctes_sql,
    format_date_columns,
    log_events,
    log_until_sql,
    warehouse_with_detail,
)
from shoptrail.queries.dashboards import (
    DAILY_SUMMARY_SQL,
    masked_retention_sql,
    summary_sql,
)
from shoptrail.queries.files import CSV_INGEST_SQL, PARSED_LINES, stage_upload_files
from shoptrail.queries.segments import DAILY_RFM, rfm_sql, segment_counts_sql
from shoptrail.queries.storage import count_detail_rows_by_day
from shoptrail.sources import csv_files, inputs, tables
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import intake
from shoptrail.streaming.replay import split_into_batches

# Catch-up scenario: the last successfully loaded date and the number of missed daily runs.
LAST_GOOD_DAY = date(2024, 2, 10)
MISSED_DAYS = 3

_BACKFILL_END_DAY = add_days(RUN_DAY, -2)
_LOG_AND_RECORDS = f"(FROM behavior_log UNION ALL BY NAME FROM {FEED_RECORDS})"


def _build_backfilled_warehouse(
    spark: SparkSession, data_dir: str, last: date | None = None
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    backfill.backfill(warehouse, inputs.read_log(spark, data_dir), last)
    return warehouse


def _stored_activity(warehouse: Warehouse) -> DataFrame:
    return user_day_activity(loading.stored_events(warehouse))


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all ten tables from the full raw log and return the summary table."""
    return format_date_columns(
        _build_backfilled_warehouse(spark, data_dir).read(tables.SUMMARY)
    )


WAREHOUSE_BACKFILL_SQL = DAILY_SUMMARY_SQL


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a backfilled warehouse's data dictionary: each column with its table's row count."""
    warehouse = _build_backfilled_warehouse(spark, data_dir)
    daily_counts = warehouse.row_counts(*tables.DERIVED_TABLES)
    table_counts = daily_counts.groupBy("table_name").agg(
        F.sum("row_cnt").alias("row_cnt")
    )
    return (
        warehouse.describe(*tables.DERIVED_TABLES)
        .join(table_counts, "table_name", "left")
        .fillna(0)
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV uploads to reports and return row counts per table and day."""
    warehouse = Warehouse.scratch(spark)
    backfill.backfill_from_csv(warehouse, stage_upload_files(spark, data_dir))
    return format_date_columns(warehouse.row_counts(*tables.DERIVED_TABLES))


CSV_TO_REPORTS_SQL = f"""{cleaned_ctes_sql(f"({CSV_INGEST_SQL})")}
SELECT table_name, dt, count(*) AS row_cnt
FROM (
    SELECT 'detail' AS table_name, dt FROM detail
    UNION ALL
    SELECT unnest(['traffic', 'funnel', 'retention', 'repurchase', 'summary']), dt
    FROM (SELECT DISTINCT dt FROM events)
    UNION ALL SELECT 'rfm', dt FROM ({DAILY_RFM})
    UNION ALL SELECT 'segment_counts', dt FROM ({segment_counts_sql(DAILY_RFM)})
    UNION ALL SELECT 'item_rank', dt FROM ({DAILY_RANKING_ALL_DAYS})
    UNION ALL SELECT 'top_items', dt FROM ({DAILY_TOP_ITEMS})
)
GROUP BY ALL"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through the previous day, run one daily refresh and return the summary table."""
    warehouse = _build_backfilled_warehouse(spark, data_dir, last=add_days(RUN_DAY, -1))
    daily.daily_refresh(warehouse, inputs.read_log(spark, data_dir), RUN_DAY)
    return format_date_columns(warehouse.read(tables.SUMMARY))


_SUMMARY_ON_RUN_DAY = f"""
SELECT {masked_retention_sql(f"dt <= '{MATURED_DAY}'")} FROM ({summary_sql(log_until_sql(RUN_DAY))})"""
DAILY_REFRESH_SQL = f"""
SELECT * FROM ({summary_sql(log_until_sql(add_days(RUN_DAY, -1)))}) WHERE dt <> '{MATURED_DAY}'
UNION ALL
{_SUMMARY_ON_RUN_DAY} WHERE dt IN ('{MATURED_DAY}', '{RUN_DAY}')"""


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored segment counts after a three-day catch-up interrupted on day two and resumed."""
    warehouse = _build_backfilled_warehouse(spark, data_dir, last=LAST_GOOD_DAY)
    raw = inputs.read_log(spark, data_dir)
    first_day = add_days(LAST_GOOD_DAY, 1)
    last_day = add_days(LAST_GOOD_DAY, MISSED_DAYS)
    daily.catch_up(warehouse, raw, first_day, last_day, max_stages=6)
    daily.catch_up(warehouse, raw, first_day, last_day)
    return format_date_columns(warehouse.read(tables.SEGMENT_COUNTS))


_DAYS_AFTER_CATCH_UP = f"""
    SELECT d FROM events WHERE d <= DATE '{LAST_GOOD_DAY}'
    UNION
    SELECT DATE '{LAST_GOOD_DAY}' + CAST(unnest(generate_series(1, {MISSED_DAYS})) AS INTEGER)"""
DAILY_CATCH_UP_SQL = cleaned_ctes_sql("behavior_log") + segment_counts_sql(
    rfm_sql(_DAYS_AFTER_CATCH_UP)
)


def warehouse_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored RFM snapshots after two daily runs with 30-day partition retention.

    Recency and frequency still reflect all purchases, including those in expired detail partitions.
    """
    warehouse = _build_backfilled_warehouse(spark, data_dir, last=_BACKFILL_END_DAY)
    expiry.expire_all(warehouse, _BACKFILL_END_DAY)
    for day in (add_days(RUN_DAY, -1), RUN_DAY):
        daily.refresh_and_expire(warehouse, inputs.read_log(spark, data_dir), day)
    return format_date_columns(warehouse.read(tables.RFM))


_RETAINED_DAYS = f"""
    SELECT d FROM events
    WHERE d > DATE '{RUN_DAY}' - {expiry.KEEP_DAYS} AND d <= DATE '{_BACKFILL_END_DAY}'
    UNION
    SELECT DATE '{RUN_DAY}' - unnest([0, 1])"""
WAREHOUSE_LIFECYCLE_SQL = cleaned_ctes_sql("behavior_log") + rfm_sql(_RETAINED_DAYS)


def daily_upload_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily raw, file and detail counts and traffic after a backfill and one daily run.

    Files arrive in the upload directory in batches, with a sync after each batch.
    """
    warehouse = Warehouse.scratch(spark)
    upload_dir = new_scratch_path(spark, "uploads")
    lines = inputs.read_uploaded_lines(spark, data_dir)
    for batch in split_into_batches(lines, F.xxhash64("file_name")):
        csv_files.write_uploads(batch, upload_dir)
        intake.sync_uploads(warehouse, upload_dir)
    raw = warehouse.read(tables.UPLOADED_EVENTS)
    backfill.backfill(warehouse, raw, last=add_days(RUN_DAY, -1))
    daily.daily_refresh(warehouse, raw, RUN_DAY)

    report = (
        raw.groupBy("dt")
        .agg(
            F.count("*").alias("raw_cnt"),
            F.count_distinct("file_name").alias("file_cnt"),
        )
        .join(count_detail_rows_by_day(warehouse, "detail_cnt"), "dt", "left")
        .join(warehouse.read(tables.SUMMARY).select("dt", "pv", "uv"), "dt", "left")
    )
    return format_date_columns(report).fillna({"dt": "undated", "detail_cnt": 0})


DAILY_UPLOAD_SYNC_SQL = f"""{cleaned_ctes_sql(f"({CSV_INGEST_SQL})")}
SELECT dt, raw_cnt, file_cnt, coalesce(detail_cnt, 0) AS detail_cnt, pv, uv
FROM (
    SELECT CASE WHEN event_ts BETWEEN 1 AND {MAX_EPOCH_SECONDS}
                THEN CAST(DATE '1970-01-01' + CAST(event_ts // 86400 AS INTEGER) AS VARCHAR)
                ELSE 'undated' END AS dt,
           count(*) AS raw_cnt, count(DISTINCT file_name) AS file_cnt
    FROM {PARSED_LINES} WHERE good GROUP BY ALL
) LEFT JOIN (
    SELECT dt, count(*) AS detail_cnt, count(*) FILTER (behavior_type = 'pv') AS pv,
           count(DISTINCT user_id) AS uv
    FROM events WHERE dt <= '{RUN_DAY}' GROUP BY dt
) USING (dt)"""


def retention_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a provisional summary, restate retention for all matured cohorts and return it."""
    warehouse = warehouse_with_detail(spark, data_dir, last=RUN_DAY)
    metric_tables = (tables.TRAFFIC, tables.FUNNEL, tables.REPURCHASE)
    backfill.build_metrics(warehouse, _stored_activity(warehouse), *metric_tables)
    warehouse.overwrite(tables.SUMMARY, refresh.provisional_rows(warehouse))
    daily.restate_matured_cohorts(warehouse, last_loaded=RUN_DAY)
    summary = warehouse.read(tables.SUMMARY)
    return format_date_columns(
        summary.select("dt", "pv", "uv", *tables.RETENTION.data_columns)
    )


RETENTION_RESTATEMENT_SQL = f"""
SELECT dt, pv, uv, active_uv, retention_1d, retention_3d, retention_7d
FROM ({_SUMMARY_ON_RUN_DAY})"""


def late_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily detail row counts before and after merging the same feed twice."""
    warehouse = warehouse_with_detail(spark, data_dir)
    counts_before = count_detail_rows_by_day(warehouse, "rows_before")
    for _ in range(2):
        late_events.merge_feed(warehouse, inputs.read_feed(spark, data_dir))
    counts_after = (
        warehouse.read(tables.DETAIL)
        .groupBy("dt")
        .agg(F.count("record_id").alias("rows_added"), F.count("*").alias("rows_after"))
    )
    return format_date_columns(
        counts_before.join(counts_after, "dt", "right").fillna(0)
    )


LATE_EVENTS_MERGE_SQL = f"""{cleaned_ctes_sql(_LOG_AND_RECORDS)}
SELECT dt, count(*) FILTER (record_id IS NULL) AS rows_before, count(record_id) AS rows_added,
       count(*) AS rows_after
FROM detail GROUP BY dt"""


def late_events_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest late events from the feed and return the summary table with changed days flagged."""
    warehouse = warehouse_with_detail(spark, data_dir)
    backfill.build_summary(warehouse, _stored_activity(warehouse))
    changed_days = late_events.ingest_late_events(
        warehouse, inputs.read_feed(spark, data_dir)
    )
    return format_date_columns(
        warehouse.read(tables.SUMMARY).withColumn("changed", on_days(changed_days))
    )


LATE_EVENTS_RESTATEMENT_SQL = f"""
SELECT now.*, now IS DISTINCT FROM was AS changed
FROM ({summary_sql(LOG_AND_FEED)}) now LEFT JOIN ({DAILY_SUMMARY_SQL}) was ON was.dt = now.dt"""


def late_purchases_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to all ten tables and return segment counts with daily top-item purchases."""
    warehouse = _build_backfilled_warehouse(spark, data_dir)
    late_events.ingest_late_events(
        warehouse, inputs.read_feed(spark, data_dir), all_tables=True
    )
    top_items_by_day = warehouse.read(tables.TOP_ITEMS).groupBy("dt")
    top_item_sales = top_items_by_day.agg(F.sum("buy_cnt").alias("top_item_buys"))
    report = warehouse.read(tables.SEGMENT_COUNTS).join(top_item_sales, "dt", "left")
    return format_date_columns(report.fillna(0))


LATE_PURCHASES_RESTATEMENT_SQL = f"""{cleaned_ctes_sql(LOG_AND_FEED)}
SELECT sizes.*, CAST(coalesce(sold, 0) AS BIGINT) AS top_item_buys
FROM ({segment_counts_sql(DAILY_RFM)}) sizes
LEFT JOIN (SELECT dt, sum(buy_cnt) AS sold FROM ({DAILY_TOP_ITEMS}) GROUP BY dt) USING (dt)"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the detail table only, then reconcile each table by day."""
    warehouse = _build_backfilled_warehouse(spark, data_dir)
    late_events.merge_feed(warehouse, inputs.read_feed(spark, data_dir))
    return format_date_columns(reconciliation.reconcile(warehouse))


def _reconciliation_sql(table: tables.Table) -> str:
    """Build a query comparing `table` as computed from the log alone and from log plus feed."""
    sql_by_table = {
        tables.RFM: DAILY_RFM,
        tables.SEGMENT_COUNTS: segment_counts_sql(DAILY_RFM),
        tables.ITEM_RANK: DAILY_RANKING_ALL_DAYS,
        tables.TOP_ITEMS: DAILY_TOP_ITEMS,
    }
    stored_sql, expected_sql = (
        (
            cleaned_ctes_sql(source) + sql_by_table[table]
            if table in sql_by_table
            else summary_sql(source)
        )
        for source in ("behavior_log", LOG_AND_FEED)
    )
    join_keys = reconciliation.row_key(table)
    join_condition = " AND ".join(
        f"was.{key} IS NOT DISTINCT FROM now.{key}" for key in join_keys
    )
    mismatch_condition = " OR ".join(
        f"was.{name} IS DISTINCT FROM now.{name}" for name in table.data_columns
    )
    return f"""(
    SELECT '{table.name}' AS table_name, coalesce(was.dt, now.dt) AS dt,
           count(was.dt) AS stored_cnt, count(now.dt) AS expected_cnt,
           count(*) - count(was.dt) AS missing_cnt, count(*) - count(now.dt) AS extra_cnt,
           count(*) FILTER (was.dt = now.dt AND ({mismatch_condition})) AS differing_cnt
    FROM ({stored_sql}) was FULL JOIN ({expected_sql}) now ON {join_condition}
    GROUP BY 1, 2)"""


WAREHOUSE_RECONCILIATION_SQL = f"""
SELECT *, missing_cnt + extra_cnt + differing_cnt = 0 AS passed
FROM ({" UNION ALL ".join(map(_reconciliation_sql, reconciliation.AUDITED_TABLES))})"""


def rfm_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log and each feed day, replay the last feed day and return the buyer state."""
    state = BuyerState(Warehouse.scratch(spark))
    state.upsert("history", log_events(spark, data_dir))
    feed = inputs.read_feed(spark, data_dir)
    state.upsert_feed(feed)
    (last_day,) = feed.agg(F.max(received_day())).first()
    state.upsert_feed(feed.filter(received_day() == F.lit(last_day)))
    return format_date_columns(state.read())


RFM_STATE_UPSERT_SQL = f"""{cleaned_ctes_sql(_LOG_AND_RECORDS)}
SELECT user_id, min(dt) AS first_buy_dt, max(dt) AS last_buy_dt, count(*) AS f_value,
       CASE count(record_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS change_type
FROM buys GROUP BY user_id"""
