"""Tests that user feature generation scales by adding tasks while keeping task size bounded."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.dates import day_range
from shoptrail.models import outlook
from shoptrail.operators.activity import user_day_activity
from tests.support import assert_same_rows, day, event, make_clean_events


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(6)
    days = day_range(day("01-20"), day("03-03"))
    rows = [
        event(user, 1, rng.choice(("pv", "cart", "buy")), str(active_day))
        for user in range(400)
        for active_day in rng.sample(days, 5)
    ]
    return make_clean_events(spark, rows)


def largest_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_user_features_have_bounded_partition_size(events, monkeypatch):
    days = [day("02-18"), day("02-04")]
    expected = outlook.build_user_features(events, days, horizon_days=14).collect()
    monkeypatch.setattr(outlook, "ROWS_PER_TASK", 150, raising=False)
    features_df = outlook.build_user_features(events, days, horizon_days=14)
    assert largest_share(features_df) < 0.1
    assert_same_rows(features_df, expected)


def test_purchase_propensity_trains_and_scores_with_bounded_partition_size(
    warehouse, events, monkeypatch
):
    expected = outlook.purchase_propensity(warehouse, events, day("02-25")).collect()
    monkeypatch.setattr(outlook, "ROWS_PER_TASK", 300, raising=False)
    scored_df = outlook.purchase_propensity(warehouse, events, day("02-25"))
    assert largest_share(scored_df) < 0.1
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize("job", [outlook.purchase_propensity, outlook.churn_risk])
def test_user_day_aggregation_has_bounded_partition_size(
    warehouse, events, monkeypatch, job
):
    def aggregate_with_size_check(df):
        partition_row_index = F.monotonically_increasing_id() % 2**33
        size_check = F.assert_true(
            partition_row_index < 300, "One task holds too many user-days."
        )
        return user_day_activity(df).filter(size_check.isNull())

    expected = job(warehouse, events, day("02-25")).collect()
    monkeypatch.setattr(outlook, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(outlook, "user_day_activity", aggregate_with_size_check)
    assert_same_rows(job(warehouse, events, day("02-25")), expected)


def test_build_user_features_does_not_modify_spark_session(spark, events):
    def get_session_state():
        return spark.conf.getAll, spark.sql("SHOW VIEWS IN global_temp").collect()

    state_before = get_session_state()
    features_df = outlook.build_user_features(events, [day("02-18")], horizon_days=14)
    assert features_df.sparkSession is spark
    assert get_session_state() == state_before
