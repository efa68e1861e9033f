"""Tests for sampling and sketch-based estimates, validated against exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import activity, retention, sampling, sketches
from shoptrail.queries import best_sellers, files, loyalty, traffic
from tests.odd_rows import INVALID_EVENTS, SCENARIO_EVENTS
from tests.support import (
    assert_same_rows,
    connect,
    day,
    event,
    make_df,
    rows_of,
    write_inputs,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def log(data_dir) -> list[tuple]:
    return connect(data_dir).sql("FROM behavior_log").fetchall()


def test_event_sample_has_exact_size_and_preserves_distribution(spark, data_dir, log):
    sample = rows_of(files.sample_exact(spark, data_dir))
    assert len(sample) == 50_000
    assert Counter(sample) <= Counter(log)
    for key_fn in (
        lambda row: row[0],
        lambda row: row[3],
        lambda row: (row[4] or 0) // 86_400,
    ):
        sample_counts = Counter(map(key_fn, sample))
        for key, count in Counter(map(key_fn, log)).items():
            assert abs(sample_counts[key] / len(sample) - count / len(log)) < 0.015


def test_sampling_treats_duplicates_independently_and_ignores_row_order(spark):
    rows = (
        [(None,) * 5] * 3_000
        + [event(n, 1, "pv", 1) for n in range(6_000)]
        + INVALID_EVENTS
    )
    sample = rows_of(sampling.sample_exact(make_df(spark, rows), 900, seed=1))
    assert len(sample) == 900
    assert 240 < sample.count((None,) * 5) < 360
    reordered_df = make_df(spark, reversed(rows)).repartition(7)
    assert rows_of(sampling.sample_exact(reordered_df, 900, seed=1)) == sample
    assert rows_of(sampling.sample_exact(reordered_df, 900, seed=2)) != sample


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (19, 19), (20, 20), (21, 20)])
def test_sample_size_boundaries(spark, size, expected):
    assert (
        sampling.sample_exact(make_df(spark, SCENARIO_EVENTS), size, seed=1).count()
        == expected
    )


def test_user_sample_selects_by_id_and_keeps_all_user_events(spark, data_dir, log):
    sample = rows_of(files.sample_users(spark, data_dir))
    sampled_users = {row[0] for row in sample}
    users = {row[0] for row in log} - {None}
    assert abs(len(sampled_users) - 0.05 * len(users)) <= math.sqrt(len(users)) + 1
    assert_same_rows(sample, [row for row in log if row[0] in sampled_users - {None}])
    ids_df = make_df(spark, [(user,) for user in users], "user_id long")
    assert {
        row[0] for row in rows_of(sampling.sample_users(ids_df, 0.05, 111))
    } == sampled_users


def test_approximate_buyer_counts_preserve_exact_ranks(spark, data_dir):
    exact = rows_of(connect(data_dir).sql(best_sellers.ITEM_RANK_DAILY_SQL).fetchall())
    estimated = rows_of(best_sellers.item_rank_approx(spark, data_dir))
    assert [row[:3] + row[4:] for row in estimated] == [
        row[:3] + row[4:] for row in exact
    ]
    for (*_, buys, estimate, _), (*_, expected, _) in zip(estimated, exact):
        assert buys is None or (
            1 <= estimate <= buys
            and abs(estimate - expected) <= max(2, 0.15 * expected)
        )


def test_active_users_from_stored_sketches(spark, data_dir):
    exact = rows_of(connect(data_dir).sql(traffic.ROLLING_ACTIVE_USERS_SQL).fetchall())
    estimated = rows_of(traffic.active_users_approx(spark, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:4], rel=0.05, abs=2)


def test_approximate_retention_is_exact_within_sketch_capacity(spark, data_dir):
    exact = (
        connect(data_dir).sql(loyalty.retention_curve_sql("range(1, 31)")).fetchall()
    )
    expected = [(dt, offset, rate) for dt, offset, _, _, rate in exact]
    assert_same_rows(loyalty.retention_approx(spark, data_dir), expected)


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    offset = F.pmod("id", F.lit(4)).cast("int")
    visits = spark.range(1_000_000).select(
        F.date_add(F.lit(day("01-01")), offset * offset).alias("dt"),
        F.pmod(F.xxhash64("id"), (offset + 1) * 150_000).alias("user_id"),
    )
    exact_counts = rows_of(retention.rolling_active_users(visits.distinct()))
    estimated_counts = rows_of(
        sketches.estimate_active_users(sketches.build_hll_sketches(visits))
    )
    for estimated_row, exact_row in zip(estimated_counts, exact_counts, strict=True):
        assert estimated_row[1:] == pytest.approx(exact_row[1:4], rel=0.03)

    # A filter this small has a false positive rate of about 20%.
    num_words = 50_000
    probes = sketches.user_probes(visits, num_words)
    filters = sketches.user_filters(visits, num_words)
    for sketch_df, max_rows in ((probes, 8_192), (filters, num_words)):
        assert (
            sketch_df.groupBy("dt").count().agg(F.max("count")).first()[0] <= max_rows
        )
    exact_rates = {
        row[:2]: row[4]
        for row in rows_of(retention.retention_curve(visits, range(1, 10)))
    }
    curves = sketches.estimate_retention_curves(probes, filters, 9, num_words)
    estimated_rates = {row[:2]: row[2] for row in rows_of(curves)}
    assert estimated_rates == pytest.approx(exact_rates, abs=0.02)
    assert len(estimated_rates) == 9 * len(activity.collect_days(visits))


def test_small_cohort_retention_is_accurate_on_high_traffic_day(spark):
    peak_visits = spark.range(3_000_000).select(F.lit(day("01-31")).alias("dt"), "id")
    half_retained_ids = F.col("id") * 500 * (1 - F.col("id") % 2 * 2)
    cohorts = spark.range(30 * 200).select(
        F.date_add(F.lit(day("01-01")), (F.col("id") / 200).cast("int")),
        half_retained_ids,
    )
    visits = peak_visits.union(cohorts).toDF("dt", "user_id")
    curves = sketches.estimate_retention_curves(
        sketches.user_probes(visits), sketches.user_filters(visits)
    )
    peak_retention = curves.filter(
        F.date_add("dt", F.col("day_offset")) == F.lit(day("01-31"))
    )
    rates = [row.retention_rate for row in peak_retention.collect()]
    assert rates == pytest.approx([0.5] * 30, abs=0.011)


@pytest.mark.parametrize(
    "query",
    [
        files.sample_exact,
        files.sample_users,
        best_sellers.item_rank_approx,
        traffic.active_users_approx,
        loyalty.retention_approx,
    ],
)
def test_empty_log_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).collect() == []
