"""Tests for metric definitions, using an event log small enough to verify by hand."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days
from shoptrail.functions.ratios import percent
from shoptrail.functions.segments import SegmentRule
from shoptrail.operators import (
    activity,
    associations,
    carts,
    cleaning,
    exploration,
    funnel,
    items,
    quality,
    reports,
    repurchase,
    retention,
    rfm,
    subtotals,
    traffic,
)
from tests.odd_rows import INVALID_EVENTS, SCENARIO_EVENTS
from tests.support import (
    assert_same_rows,
    day,
    event,
    make_clean_events,
    make_df,
    rows_of,
    seconds,
)

SECONDS_PER_WEEK = 604_800


@pytest.fixture(scope="module")
def events(spark):
    return make_clean_events(spark, SCENARIO_EVENTS + INVALID_EVENTS)


@pytest.fixture(scope="module")
def user_days(events):
    return activity.user_day_activity(events)


def collect_by_day(df, *columns):
    """Collect `columns` in date order. Scenario dates are 01-01, 02, 04, 08, 30, 31 and 02-01."""
    return [tuple(row) for row in df.orderBy("dt").select(*columns).collect()]


def test_cleaning_drops_invalid_rows_but_keeps_duplicates_and_null_categories(events):
    assert_same_rows(events.drop("event_date", "event_hour", "dt"), SCENARIO_EVENTS)


def test_event_dates_respect_timezone_across_dst_transition(spark):
    timestamps = (
        "2024-03-10 04:59:59",
        "2024-03-10 05:00",
        "2024-03-11 03:59:59",
        "2024-03-11 04:00",
    )
    raw = make_df(spark, [event(1, 1, "pv", ts) for ts in timestamps] + INVALID_EVENTS)
    dst_day_df = cleaning.clean_events(
        raw, day("03-10"), day("03-10"), tz="America/New_York"
    )
    assert rows_of(dst_day_df.select("dt", "event_hour")) == [
        (day("03-10"), 0),
        (day("03-10"), 23),
    ]


def test_negative_utc_offset_maps_epoch_start_to_1969(spark):
    cleaned = cleaning.clean_events(make_df(spark, [event(1, 1, "pv", 1)]), tz="-05:00")
    assert rows_of(cleaned.select("dt", "event_hour")) == [(day("1969-12-31"), 19)]


def test_traffic_counts_any_event_as_visit_and_single_view_as_bounce(user_days):
    metrics = collect_by_day(
        traffic.traffic_metrics(user_days), "pv", "uv", "visit_depth", "bounce_rate"
    )
    assert metrics[:4] == [(4, 4, 1, 2 / 3), (1, 1, 1, 1), (0, 1, 0, 0), (1, 2, 0.5, 1)]


def test_strict_bounce_excludes_view_followed_by_purchase(user_days):
    assert collect_by_day(
        traffic.strict_bounce_rate(user_days), "pv_uv", "strict_bounce_uv"
    )[0] == (3, 1)


def test_funnel_ignores_event_order_but_requires_prior_stages(user_days):
    stages = collect_by_day(
        funnel.funnel_metrics(user_days), "pv_uv", "fav_cart_uv", "buy_uv"
    )
    assert stages[:3] == [(3, 1, 1), (1, 0, 0), (0, 0, 0)]


def test_retention_counts_only_exact_day_offsets(user_days):
    rates = retention.retention_metrics(user_days)
    zeros = (0, 0, 0)
    expected = [(0.25, 0.25, 0.5), zeros, zeros, zeros, (1, 0, 0), zeros, zeros]
    assert (
        collect_by_day(rates, "retention_1d", "retention_3d", "retention_7d")
        == expected
    )


def test_repurchase_counts_for_active_buyers_and_all_buyers(events, user_days):
    columns = ("buy_user_uv", "repurchase_user_uv")
    active_buyer_counts = collect_by_day(
        repurchase.repurchase_metrics(user_days), *columns
    )
    history = activity.purchase_history(events)
    all_buyer_counts = collect_by_day(
        repurchase.repurchase_all_buyers(*history), *columns
    )
    assert active_buyer_counts == [
        (3, 1),
        (1, 1),
        (1, 0),
        (2, 2),
        (1, 1),
        (0, 0),
        (0, 0),
    ]
    assert all_buyer_counts == [(3, 1), (3, 1), (3, 1), (3, 2), (3, 2), (1, 0), (1, 0)]


def test_segment_changes_when_recency_exceeds_thirty_days(events):
    history = rfm.rfm_history(*activity.purchase_history(events))
    assert history.count() == 21
    assert_same_rows(
        history.filter("dt >= '2024-01-31'").drop("dt"),
        [
            (1, 30, 5, "high_value"),
            (1, 31, 5, "retain"),
            (2, 30, 1, "developing"),
            (2, 31, 1, "ordinary"),
            (3, 23, 2, "developing"),
            (3, 24, 2, "developing"),
        ],
    )


def test_ties_share_rank_and_days_without_sales_get_placeholder(events):
    ranking = items.item_rank_daily(events)
    ranked_rows = [(10, 3, 1, 1), (20, 3, 2, 1), (30, 1, 1, 3), (10, 1, 1, 1)]
    assert_same_rows(ranking.drop("dt"), ranked_rows + [(None,) * 4] * 5)
    assert items.top_items(ranking, n=1).count() == 3


def test_association_rules(events):
    assert_same_rows(
        associations.item_associations(events),
        [
            (10, 20, 1, 1 / 3, 0.5, 0.75),
            (20, 10, 1, 1 / 3, 0.5, 0.75),
            (10, 30, 1, 1 / 3, 0.5, 1.5),
            (30, 10, 1, 1 / 3, 1.0, 1.5),
        ],
    )


def test_summary_fills_missing_metrics_with_zero(user_days):
    summary = reports.daily_summary(
        traffic.traffic_metrics(user_days),
        funnel.funnel_metrics(user_days).limit(0),
        retention.retention_metrics(user_days).limit(0),
        repurchase.repurchase_metrics(user_days),
    )
    assert collect_by_day(summary, "pv", "pv_uv", "retention_7d", "buy_user_uv")[0] == (
        4,
        0,
        0.0,
        3,
    )


def test_volatility_check_boundary_values(spark):
    views = {
        "01-01": 100,
        "01-02": 150,
        "01-03": 74,
        "01-05": 0,
        "01-06": 0,
        "01-07": 1,
    }
    views_df = make_df(
        spark, [(day(d), pv) for d, pv in views.items()], "dt date, pv long"
    )
    results = collect_by_day(quality.check_volatility(views_df, ["pv"]), "passed")
    assert [passed for (passed,) in results] == [True, True, False, True, True, False]


def test_percent_rounds_half_up(spark):
    fractions = [(1, 32), (201, 20_000), (1, 3), (0, 0), (10**18, 10**18)]
    fractions_df = make_df(spark, fractions, "a long, b long")
    actual = [
        row[0] for row in fractions_df.select(percent(F.col("a"), F.col("b"))).collect()
    ]
    assert actual == [Decimal(text) for text in ("3.13", "1.01", "33.33", "0", "100")]


def test_cart_conversion_window_includes_both_bounds(spark):
    start = seconds("2024-01-10 12:00")
    delays = {1: -1, 2: 0, 3: SECONDS_PER_WEEK, 4: SECONDS_PER_WEEK + 1}
    log = [event(user, 1, "cart", start) for user in delays]
    log += [event(user, 1, "buy", start + delay) for user, delay in delays.items()]
    matches = carts.match_carts(make_clean_events(spark, log), SECONDS_PER_WEEK).select(
        "user_id", "buy_ts"
    )
    assert rows_of(matches) == [
        (1, None),
        (2, start),
        (3, start + SECONDS_PER_WEEK),
        (4, None),
    ]


def test_ordered_funnel_requires_steps_in_order_within_window(spark):
    start = seconds("2024-01-10 12:00")
    journeys = {
        1: [("pv", 0), ("fav", 0), ("buy", 0)],
        2: [("cart", -5), ("pv", 0), ("buy", 5)],
        3: [("pv", 0), ("buy", 5), ("cart", 9), ("buy", SECONDS_PER_WEEK)],
        4: [("pv", 0), ("cart", 9), ("pv", 20), ("buy", SECONDS_PER_WEEK + 1)],
    }
    log = [
        event(u, 1, behavior, start + t)
        for u, steps in journeys.items()
        for behavior, t in steps
    ]
    assert rows_of(funnel.ordered_funnel(make_clean_events(spark, log))) == [
        (day("01-10"), 4, 3, 2, SECONDS_PER_WEEK / 2)
    ]


def test_ordered_funnel_is_independent_of_time_bucket_alignment(spark):
    start = seconds("2024-01-10 12:00")
    window_seconds = 9
    steps = [
        ("cart", -1),
        ("pv", 0),
        ("buy", 2),
        ("fav", 4),
        ("cart", 6),
        ("buy", 9),
        ("buy", 10),
    ]
    log = [
        event(user, 1, behavior, start + user + t)
        for user in range(1, 21)
        for behavior, t in steps
    ]
    assert rows_of(
        funnel.ordered_funnel(make_clean_events(spark, log), window_seconds)
    ) == [(day("01-10"), 20, 20, 20, 9.0)]


def test_cube_distinguishes_subtotals_from_null_values(spark):
    sales = make_df(
        spark, [("x", None, 1), ("x", "y", 2)], "a string, b string, n long"
    )
    cube = subtotals.cube_report(sales, {"a": "g_a", "b": "g_b"}, "n")
    assert cube.count() == 6
    assert rows_of(cube.filter("a IS NULL AND b IS NULL").select("g_b", "total_n")) == [
        (0, 1),
        (1, 3),
    ]


def test_unordered_preview_filters_and_numbers_rows(events):
    preview = exploration.preview_rows(events, 3, where=F.col("user_id") == 1)
    assert rows_of(preview.select("row_no", "user_id")) == [(1, 1), (2, 1), (3, 1)]


@pytest.fixture(scope="module")
def long_log():
    """Generate (user, day, behavior) rows over 200 days to test custom windows and thresholds."""
    rng = random.Random(5)
    days = rng.sample([add_days(day("01-01"), n) for n in range(200)], 120)
    return [
        (rng.randrange(12), rng.choice(days), rng.choice(("pv", "buy")))
        for _ in range(900)
    ]


@pytest.fixture(scope="module")
def long_events(spark, long_log):
    return make_clean_events(
        spark, [event(user, 1, behavior, str(d)) for user, d, behavior in long_log]
    )


def test_retention_with_large_day_offsets(long_log, long_events):
    offsets = (2, 63, 64, 65, 130)
    visits = {(user, d) for user, d, _ in long_log}
    cohort_sizes = Counter(d for _, d in visits)
    retained = Counter(
        (d, n) for u, d in visits for n in offsets if (u, add_days(d, n)) in visits
    )
    expected = [
        (d, n, size, retained[d, n])
        for d, size in cohort_sizes.items()
        for n in offsets
    ]
    curve = retention.retention_curve(long_events, offsets)
    assert_same_rows(curve.drop("retention_rate"), expected)


def test_repurchase_with_custom_window_and_threshold(long_log, long_events):
    expected = []
    for end in {d for _, d, _ in long_log}:
        purchase_counts = Counter(
            u
            for u, d, behavior in long_log
            if behavior == "buy" and 0 <= (end - d).days < 9
        )
        expected.append(
            (end, len(purchase_counts), sum(n >= 3 for n in purchase_counts.values()))
        )
    rates = repurchase.repurchase_all_buyers(
        *activity.purchase_history(long_events), 9, 3
    )
    assert_same_rows(rates.drop("repurchase_rate"), expected)


def test_segment_sizes_and_transitions_match_snapshots(long_events):
    rule = SegmentRule(
        recency_days=3, min_frequency=20, labels=("甲", "b.1", "c c", "d")
    )
    history = activity.purchase_history(long_events)
    snapshots = rfm.rfm_history(*history, rule)
    assert_same_rows(
        rfm.segment_sizes(*history, rule), reports.segment_counts(snapshots)
    )

    transitions, last_segment = Counter(), {}
    for row in snapshots.orderBy("dt").collect():
        transitions[
            row.dt, last_segment.get(row.user_id, "non_buyer"), row.segment_label
        ] += 1
        last_segment[row.user_id] = row.segment_label
    expected = [(*transition, count) for transition, count in transitions.items()]
    assert_same_rows(rfm.segment_migration(*history, rule), expected)
