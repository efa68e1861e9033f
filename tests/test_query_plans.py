"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from shoptrail.operators import graphs, joins
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans import loading, refresh
from shoptrail.queries import (
    best_sellers,
    cross_selling,
    dashboards,
    funnels,
    loyalty,
    traffic,
)
from shoptrail.sources import inputs
from tests.support import day, seconds


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_explain_output(df, "simple").split("== Initial Plan ==")[0]


def test_date_range_and_validity_filters_are_pushed_down(spark, data_dir):
    events = clean_events(inputs.read_log(spark, data_dir), day("03-08"), day("03-08"))
    (pushed_filters,) = re.findall(r"PushedFilters: .*", get_explain_output(events))
    assert f"GreaterThanOrEqual(event_ts,{seconds('2024-03-08')})" in pushed_filters
    assert f"LessThan(event_ts,{seconds('2024-03-09')})" in pushed_filters
    assert "In(behavior_type" in pushed_filters


@pytest.mark.parametrize(
    ("metric", "partition_cnt"),
    [(refresh.TRAFFIC, 1), (refresh.RETENTION, 4), (refresh.REPURCHASE, 30)],
)
def test_daily_metric_prunes_partitions_and_columns(
    spark, warehouse, metric, partition_cnt
):
    plan = get_explain_output(
        metric.rows_for(loading.stored_events(warehouse), [day("03-01")])
    )
    assert len(metric.input_days([day("03-01")])) == partition_cnt
    assert re.search(r"PartitionFilters: .*dt#\d+ (= 2024-03-01|IN)", plan)
    assert not re.search(r"ReadSchema: .*(item_id|category_id)", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dashboards.daily_summary, 3),
        (dashboards.metric_trends, 3),
        (dashboards.monthly_summary, 2),
        (loyalty.retention_curve, 3),
        (loyalty.retention_by_segment, 3),
        (traffic.rolling_active_users, 4),
        (traffic.session_bounce_rate, 3),
        (funnels.cart_abandonment, 4),
        (best_sellers.item_day_subtotals, 2),
    ],
)
def test_plan_has_single_scan_no_joins_and_expected_shuffles(
    spark, data_dir, query, shuffles
):
    plan = get_final_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Join|Cartesian|Python", plan)
    # Partial (map-side) aggregation runs before the first shuffle.
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(
    "query", [best_sellers.top_item_movers, best_sellers.top_items_period]
)
def test_rankings_reuse_counts_without_rescanning(spark, data_dir, query):
    assert get_final_plan(query(spark, data_dir)).count("FileScan") == 1


def test_cube_does_not_rescan_log_per_grouping_set(spark, data_dir):
    files = dashboards.cube_report(spark, data_dir).inputFiles()
    assert not any("behavior_log" in name for name in files)


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    plan = get_final_plan(cross_selling.also_bought_recommendations(spark, data_dir))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_only_small_dataframes_get_broadcast_hint(spark):
    small_df = spark.range(10)
    large_df = spark.range(joins.MAX_BROADCAST_ROWS + 1)
    assert "broadcast" in get_explain_output(
        joins.broadcast_if_small(small_df), "extended"
    )
    assert "broadcast" not in get_explain_output(
        joins.broadcast_if_small(large_df), "extended"
    )


def test_skew_join_splits_hot_key_when_aggregate_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    skewed_df = session.range(90_000, numPartitions=6).selectExpr(
        "id AS item_id", "if(pmod(id, 3) = 0, 0, id) AS bundle"
    )
    assert "skew=true" in get_final_plan(graphs.assign_group_ids(skewed_df, "bundle"))
