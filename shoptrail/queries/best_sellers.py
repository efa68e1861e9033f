"""Best-seller rankings and item-level performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import items, sketches
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans import refresh
from shoptrail.queries.common import (
    RUN_DAY,
    WITH_LOG,
    format_date_columns,
    log_events,
    rate_sql,
)
from shoptrail.queries.segments import SEGMENT_CASE_EXPR
from shoptrail.sources import inputs, tables
from shoptrail.sources.warehouse import Warehouse

SALES_AGGREGATES = "count(*) AS buy_cnt, count(DISTINCT user_id) AS buy_user_cnt"
DAILY_RANKING = f"""
SELECT dt, item_id, {SALES_AGGREGATES}, rank() OVER (PARTITION BY dt ORDER BY count(*) DESC) AS item_rank
FROM buys GROUP BY dt, item_id"""
DAILY_RANKING_ALL_DAYS = f"""
SELECT * FROM (SELECT DISTINCT dt FROM events) LEFT JOIN ({DAILY_RANKING}) USING (dt)"""
DAILY_TOP_ITEMS = f"\nSELECT * FROM ({DAILY_RANKING}) WHERE item_rank <= 50"


def _daily_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_rank_daily(log_events(spark, data_dir), keep_empty_days=False)


def _run_ranking_and_read(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    events = clean_events(inputs.read_log(spark, data_dir), RUN_DAY, RUN_DAY)
    refresh.rank_items(warehouse, events, RUN_DAY)
    return format_date_columns(warehouse.read(table))


def item_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item_rank table: each day's purchased items, or a placeholder row if there are none."""
    warehouse = Warehouse.scratch(spark)
    refresh.store_item_rank(warehouse, log_events(spark, data_dir))
    return format_date_columns(warehouse.read(tables.ITEM_RANK))


ITEM_RANK_DAILY_SQL = WITH_LOG + DAILY_RANKING_ALL_DAYS


def item_rank_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same ranking as `item_rank_daily` from per-item and per-day subtotals."""
    subtotals = items.item_day_subtotals(log_events(spark, data_dir))
    return format_date_columns(items.item_rank_from_subtotals(subtotals))


ITEM_RANK_GROUPING_SETS_SQL = ITEM_RANK_DAILY_SQL


def item_rank_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items daily with approximate buyer counts, which bounds memory on high-volume days."""
    return format_date_columns(items.item_rank_approx(log_events(spark, data_dir)))


def item_rank_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the best-seller job for `RUN_DAY` and return the stored ranking."""
    return _run_ranking_and_read(spark, data_dir, tables.ITEM_RANK)


ITEM_RANK_DAY_SQL = f"{WITH_LOG} SELECT * FROM ({DAILY_RANKING}) WHERE dt = '{RUN_DAY}'"


def top_items_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the best-seller job for `RUN_DAY` and return the stored top 50."""
    return _run_ranking_and_read(spark, data_dir, tables.TOP_ITEMS)


TOP_ITEMS_DAY_SQL = f"{ITEM_RANK_DAY_SQL} AND item_rank <= 50"


def top_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top_items table: each day's 50 best sellers, including ties."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        tables.TOP_ITEMS, items.top_items(_daily_item_ranking(spark, data_dir))
    )
    return format_date_columns(warehouse.read(tables.TOP_ITEMS))


TOP_ITEMS_DAILY_SQL = WITH_LOG + DAILY_TOP_ITEMS


def top_item_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 50 items with their rank change and consecutive days in the top 50."""
    return format_date_columns(
        items.top_item_movers(_daily_item_ranking(spark, data_dir))
    )


TOP_ITEM_MOVERS_SQL = f"""{WITH_LOG},
ranking AS (SELECT *, CAST(dt AS DATE) AS d FROM ({DAILY_RANKING})),
chart AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY item_id ORDER BY d) AS INTEGER) AS run
    FROM ranking WHERE item_rank <= 50
)
SELECT c.dt, c.item_id, c.item_rank, p.item_rank AS previous_rank,
       p.item_rank - c.item_rank AS rank_gain,
       row_number() OVER (PARTITION BY c.item_id, run ORDER BY c.d) AS streak_days
FROM chart c LEFT JOIN ranking p ON p.item_id = c.item_id AND p.d = c.d - 1"""


def top_items_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 items over the full history, by purchases and by distinct buyers."""
    return items.top_items_period(log_events(spark, data_dir))


TOP_ITEMS_PERIOD_SQL = f"""{WITH_LOG},
sales AS (SELECT item_id, {SALES_AGGREGATES} FROM buys GROUP BY item_id)
SELECT * FROM (
    SELECT 'buy_cnt' AS rank_by, *, rank() OVER (ORDER BY buy_cnt DESC) AS item_rank FROM sales
    UNION ALL
    SELECT 'buy_user_cnt', *, rank() OVER (ORDER BY buy_user_cnt DESC) FROM sales
)
WHERE item_rank <= 50"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day and overall, by purchases and by distinct buyers."""
    return items.top_categories(log_events(spark, data_dir))


TOP_CATEGORIES_SQL = f"""{WITH_LOG},
sales AS (
    SELECT dt AS period_name, category_id, {SALES_AGGREGATES} FROM buys GROUP BY ALL
    UNION ALL
    SELECT 'all', category_id, {SALES_AGGREGATES} FROM buys GROUP BY category_id
)
SELECT period_name, rank_by, category_id, buy_cnt, buy_user_cnt,
       rank() OVER (
           PARTITION BY period_name, rank_by
           ORDER BY if(rank_by = 'buy_cnt', buy_cnt, buy_user_cnt) DESC
       ) AS category_rank
FROM (SELECT *, unnest(['buy_cnt', 'buy_user_cnt']) AS rank_by FROM sales)
QUALIFY category_rank <= 10"""


def top_items_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 items per segment, using each buyer's segment before that day's purchases."""
    return items.top_items_by_segment(log_events(spark, data_dir))


TOP_ITEMS_BY_SEGMENT_SQL = f"""{WITH_LOG},
standing AS (
    SELECT p.user_id, p.d, p.d - max(b.d) AS r_value, count(b.d) AS f_value
    FROM (SELECT DISTINCT user_id, d FROM buys) p
    LEFT JOIN buys b ON b.user_id = p.user_id AND b.d < p.d
    GROUP BY p.user_id, p.d
),
labelled AS (
    SELECT *, coalesce({SEGMENT_CASE_EXPR}, 'first_time') AS segment_label
    FROM buys JOIN standing USING (user_id, d)
)
SELECT segment_label, item_id, {SALES_AGGREGATES},
       rank() OVER (PARTITION BY segment_label ORDER BY count(*) DESC) AS item_rank
FROM labelled GROUP BY segment_label, item_id
QUALIFY item_rank <= 50"""


def item_day_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct buyers per item and day, with a rollup row for each day."""
    return format_date_columns(items.item_day_subtotals(log_events(spark, data_dir)))


_PURCHASES = """count(*) FILTER (behavior_type = 'buy') AS buy_cnt,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS buy_user_cnt"""
ITEM_DAY_SUBTOTALS_SQL = f"""{WITH_LOG}
SELECT dt, item_id, 0 AS is_date_rollup, {_PURCHASES} FROM events GROUP BY dt, item_id
UNION ALL
SELECT dt, NULL, 1, {_PURCHASES} FROM events GROUP BY dt"""


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest category, viewers, buyers, repeat buyers and conversion rate."""
    return items.item_conversion(log_events(spark, data_dir))


ITEM_CONVERSION_SQL = f"""{WITH_LOG},
latest AS (
    SELECT DISTINCT ON (item_id) item_id, category_id FROM events WHERE category_id IS NOT NULL
    ORDER BY item_id, event_ts DESC, category_id
),
audience AS (
    SELECT item_id, user_id, bool_or(behavior_type = 'pv') AS viewed,
           count(*) FILTER (behavior_type = 'buy') AS n
    FROM events GROUP BY ALL
)
SELECT item_id, category_id, count(*) FILTER (viewed) AS viewer_cnt,
       count(*) FILTER (n >= 1) AS buyer_cnt, count(*) FILTER (n >= 2) AS repeat_buyer_cnt,
       {rate_sql("count(*) FILTER (viewed AND n >= 1)", "viewer_cnt")} AS conversion_rate
FROM audience LEFT JOIN latest USING (item_id)
GROUP BY item_id, category_id"""


def heavy_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the items with at least 0.1% of all views, using fixed memory."""
    return sketches.find_heavy_hitters(log_events(spark, data_dir))


HEAVY_ITEMS_APPROX_SQL = f"""{WITH_LOG}
SELECT item_id, count(*) AS pv_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_pv
FROM events WHERE behavior_type = 'pv' GROUP BY item_id
QUALIFY pv_estimate * 1000 >= total_pv"""
