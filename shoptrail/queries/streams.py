"""Streaming queries. Each replays its full input in three batches, restarting before each batch."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import rfm
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans.buyer_state import BuyerState
from shoptrail.queries.best_sellers import SALES_AGGREGATES
from shoptrail.queries.common import (
    FEED_RECORDS,
    LOG_AND_FEED,
    WITH_FEED,
    WITH_LOG,
    cleaned_ctes_sql,
    format_date_columns,
)
from shoptrail.queries.files import PARSED_LINES
from shoptrail.queries.funnels import DAILY_FUNNEL
from shoptrail.queries.loyalty import RETENTION_METRICS_SQL, window_buyers_sql
from shoptrail.queries.segments import rfm_sql
from shoptrail.queries.storage import DETAIL_COLUMNS
from shoptrail.queries.traffic import DAILY_TRAFFIC, SESSIONS
from shoptrail.sources import inputs, tables
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import buyers, carts, intake, panels, visits
from shoptrail.streaming.replay import (
    JobBuilder,
    arrival_order,
    replay,
    replay_uploads,
    split_into_batches,
    stored_order,
)

LAST_FEED_DAY = date(2024, 3, 17)

WITH_ON_TIME_FEED = cleaned_ctes_sql(f"""(
    SELECT * FROM {FEED_RECORDS}
    WHERE epoch(date_trunc('second', make_timestamp(epoch_us(received_at)))) - event_ts
        BETWEEN -300 AND 7200
)""")


def _replay_into_warehouse(
    df: DataFrame, order_by: Column, *jobs: JobBuilder
) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession)
    replay(warehouse, split_into_batches(df, order_by), *jobs)
    return warehouse


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload directory as a stream and count loaded and quarantined lines per file."""
    warehouse = Warehouse.scratch(spark)
    file_name_hash = F.xxhash64("file_name")
    batches = split_into_batches(
        inputs.read_uploaded_lines(spark, data_dir), file_name_hash
    )
    replay_uploads(warehouse, batches, intake.ingest_uploads)
    return intake.upload_report(warehouse)


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (good) AS loaded_cnt,
       count(*) FILTER (NOT good) AS quarantined_cnt
FROM {PARSED_LINES} GROUP BY file_name"""


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the live feed and return the resulting detail table."""
    warehouse = _replay_into_warehouse(
        inputs.read_feed(spark, data_dir), stored_order(), intake.clean_feed
    )
    return format_date_columns(warehouse.read(tables.DETAIL))


STREAM_CLEAN_EVENTS_SQL = f"{WITH_FEED} SELECT record_id, {DETAIL_COLUMNS} FROM detail"


def stream_traffic_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and funnel metrics, updated incrementally from the live feed."""
    warehouse = _replay_into_warehouse(
        inputs.read_feed(spark, data_dir), stored_order(), panels.live_traffic
    )
    return format_date_columns(warehouse.read(tables.LIVE_TRAFFIC))


STREAM_TRAFFIC_FUNNEL_SQL = f"""{WITH_FEED}
SELECT traffic.*, pv_uv, fav_cart_uv, buy_uv
FROM ({DAILY_TRAFFIC}) traffic JOIN ({DAILY_FUNNEL}) USING (dt)"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic from on-time events, routing late and future-dated ones to a side table."""
    jobs = (panels.live_hours, intake.set_aside_untimely)
    warehouse = _replay_into_warehouse(
        inputs.read_feed(spark, data_dir), arrival_order(), *jobs
    )
    return format_date_columns(warehouse.read(tables.LIVE_HOURS))


STREAM_HOURLY_TRAFFIC_SQL = f"""{WITH_ON_TIME_FEED}
SELECT dt, event_hour, count(*) FILTER (behavior_type = 'pv') AS pv,
       count(*) FILTER (behavior_type = 'buy') AS buy_cnt, count(DISTINCT user_id) AS uv
FROM events GROUP BY ALL"""


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates per cohort, updated incrementally as users return."""
    warehouse = _replay_into_warehouse(
        inputs.read_log(spark, data_dir), stored_order(), panels.live_retention
    )
    return format_date_columns(warehouse.read(tables.LIVE_RETENTION))


STREAM_RETENTION_SQL = RETENTION_METRICS_SQL


def stream_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase rate per 30-day sliding window, updated as purchases arrive."""
    warehouse = _replay_into_warehouse(
        inputs.read_log(spark, data_dir), stored_order(), panels.live_repurchase
    )
    return format_date_columns(warehouse.read(tables.LIVE_REPURCHASE))


STREAM_REPURCHASE_SQL = window_buyers_sql(
    "SELECT DISTINCT d + CAST(unnest(range(30)) AS INTEGER) AS d FROM buys"
)


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 items by purchases per 24-hour window, sliding every six hours."""
    warehouse = _replay_into_warehouse(
        inputs.read_log(spark, data_dir), stored_order(), panels.live_chart
    )
    return warehouse.read(tables.LIVE_CHART).drop("dt")


STREAM_TOP_ITEMS_SQL = f"""{WITH_LOG}
SELECT window_start, item_id, {SALES_AGGREGATES},
       rank() OVER (PARTITION BY window_start ORDER BY count(*) DESC) AS item_rank
FROM (SELECT *, (event_ts // 21600 - unnest(range(4))) * 21600 AS window_start FROM buys)
GROUP BY window_start, item_id
QUALIFY item_rank <= 50"""


def stream_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and segment per buyer, seeded from the log and updated from the feed."""
    warehouse = Warehouse.scratch(spark)
    history = clean_events(inputs.read_log(spark, data_dir), last=LAST_FEED_DAY)
    BuyerState(warehouse).upsert("history", history)
    batches = split_into_batches(inputs.read_feed(spark, data_dir), stored_order())
    replay(warehouse, batches, partial(buyers.follow_buyers, last=LAST_FEED_DAY))
    return rfm.rfm_from_totals(BuyerState(warehouse).read(), LAST_FEED_DAY).drop("dt")


STREAM_RFM_STATE_SQL = f"""{cleaned_ctes_sql(LOG_AND_FEED)}
SELECT * EXCLUDE (dt) FROM ({rfm_sql(f"SELECT DATE '{LAST_FEED_DAY}' AS d")})"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the live feed and return closed and open sessions, with bounces flagged."""
    feed = inputs.read_feed(spark, data_dir)
    return visits.all_sessions(
        _replay_into_warehouse(feed, arrival_order(), visits.build_sessions)
    )


STREAM_SESSIONS_SQL = f"{WITH_ON_TIME_FEED} SELECT * EXCLUDE (dt) FROM ({SESSIONS})"


def stream_cart_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart addition in the live feed to its first purchase within 24 hours, or null."""
    feed = inputs.read_feed(spark, data_dir)
    return carts.all_cart_outcomes(
        _replay_into_warehouse(feed, arrival_order(), carts.settle_carts)
    )


STREAM_CART_TO_BUY_SQL = f"""{WITH_ON_TIME_FEED}
SELECT c.record_id, c.user_id, c.item_id, c.event_ts AS cart_ts, min(b.event_ts) AS buy_ts
FROM events c
LEFT JOIN buys b ON b.user_id = c.user_id AND b.item_id = c.item_id
    AND b.event_ts BETWEEN c.event_ts AND c.event_ts + 86400
WHERE c.behavior_type = 'cart'
GROUP BY ALL"""
