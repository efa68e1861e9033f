"""Tests for built-in reports against hand-computed results on a small event log."""

from __future__ import annotations

import pytest

from shoptrail.queries import best_sellers, dashboards, jobs, loyalty, quality, traffic
from tests.odd_rows import INVALID_EVENTS, SCENARIO_EVENTS
from tests.support import assert_same_rows, event, record, write_inputs

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("story"), behavior_log=SCENARIO_EVENTS + INVALID_EVENTS
    )


def test_create_tables_returns_data_dictionary(spark, story):
    columns = jobs.create_tables(spark, story).collect()
    assert {row.table_name: row.row_cnt for row in columns} == {
        **dict.fromkeys(("traffic", "funnel", "retention", "repurchase", "summary"), 7),
        **{
            "detail": 20,
            "rfm": 21,
            "item_rank": 9,
            "segment_counts": 15,
            "top_items": 4,
        },
    }
    assert all(
        row.comment and row.is_partition == (row.column_name == "dt") for row in columns
    )
    types = {
        row.column_name: row.dtype
        for row in columns
        if row.table_name == "segment_counts"
    }
    assert types == {"dt": "date", "segment_label": "string", "user_cnt": "bigint"}


def test_top_item_movers_compares_with_previous_calendar_day(spark, tmp_path):
    sales = {"01": (1, 1, 2), "02": (1, 2, 2, 3), "04": (2,)}
    rows = [
        event(1, item, "buy", f"2024-01-{day}") for day in sales for item in sales[day]
    ]
    assert_same_rows(
        best_sellers.top_item_movers(spark, write_inputs(tmp_path, behavior_log=rows)),
        [
            ("2024-01-01", 1, 1, None, None, 1),
            ("2024-01-01", 2, 2, None, None, 1),
            ("2024-01-02", 1, 2, 1, -1, 2),
            ("2024-01-02", 2, 1, 2, 1, 2),
            ("2024-01-02", 3, 2, None, None, 1),
            ("2024-01-04", 2, 1, None, None, 1),
        ],
    )


def test_purchase_is_attributed_to_segment_as_of_previous_day(spark, story):
    assert_same_rows(
        best_sellers.top_items_by_segment(spark, story),
        [
            ("first_time", 10, 3, 1, 1),
            ("first_time", 20, 3, 2, 1),
            ("first_time", 30, 1, 1, 3),
            ("developing", 10, 1, 1, 1),
        ],
    )


def test_top_categories(spark, story):
    ranked = [("all", 1, 7, 3, 1), ("all", 2, 1, 1, 2), ("2024-01-08", 1, 1, 1, 1)]
    ranked += [("2024-01-01", 1, 6, 2, 1), ("2024-01-01", 2, 1, 1, 2)]
    measures = ("buy_cnt", "buy_user_cnt")
    expected = [
        (period, measure, *rest) for period, *rest in ranked for measure in measures
    ]
    assert_same_rows(best_sellers.top_categories(spark, story), expected)


def test_item_conversion_requires_view_and_purchase_by_same_user(spark, story):
    expected = [(10, 1, 2, 2, 1, 0.5), (20, 1, 1, 2, 1, 1.0), (30, 2, 1, 1, 0, 0.0)]
    assert_same_rows(best_sellers.item_conversion(spark, story), expected)


def test_new_user_cohorts(spark, story):
    weeks = [(0, 4, 4, 3, 1.0), (1, 4, 2, 1, 0.5), (4, 4, 2, 0, 0.5)]
    expected = [("2024-01-01", *week) for week in weeks]
    assert_same_rows(loyalty.new_user_cohorts(spark, story), expected)


def test_monthly_summary_counts_distinct_users(spark, story):
    january = ("2024-01", 8, 4, 3, 2, 2, 2 / 3, 3, 2, 2 / 3)
    february = ("2024-02", 1, 1, 1, 0, 0, 0.0, 0, 0, 0.0)
    assert_same_rows(dashboards.monthly_summary(spark, story), [january, february])


def test_heavy_user_screen_flags_only_user_days_above_p999(spark, tmp_path):
    rows = [event(user, 1, "pv", "2024-01-01") for user in [*range(999), 0]]
    rows += [event(-1, item, "buy", "2024-01-01") for item in (1, 2)] * 125
    flagged_df = traffic.heavy_user_screen(
        spark, write_inputs(tmp_path, behavior_log=rows)
    )
    assert_same_rows(flagged_df, [("2024-01-01", -1, 250, 2, 250, 2, 0.2)])


def test_late_arrival_audit_uses_calendar_days_and_deduplicates_records(
    spark, tmp_path
):
    feed = [
        record(1, event(1, 1, "pv", "2024-03-11 00:00"), delay=SECONDS_PER_DAY - 1),
        record(2, event(1, 1, "pv", "2024-03-11 23:59:59"), delay=1),
        *[record(3, event(1, 1, "buy", "2024-03-11 12:00"), delay=3 * SECONDS_PER_DAY)]
        * 2,
        record(4, event(2, 1, "buy", "2024-03-13 12:00"), delay=-SECONDS_PER_DAY),
    ]
    assert_same_rows(
        quality.late_arrival_audit(spark, write_inputs(tmp_path, behavior_feed=feed)),
        [("2024-03-11", 3, 2, 1, 1, 2 / 3, 3), ("2024-03-13", 1, 0, 0, 0, 0.0, -1)],
    )
