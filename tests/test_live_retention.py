"""Tests for incremental cohort retention counts and how often they are computed per batch."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days
from shoptrail.operators import retention
from shoptrail.sources import tables
from shoptrail.streaming import panels
from shoptrail.streaming.replay import replay
from tests.odd_rows import INVALID_EVENTS
from tests.support import (
    assert_same_rows,
    day,
    event,
    make_clean_events,
    make_df,
    rows_of,
)


def test_incremental_counts_equal_full_counts_minus_known_counts(spark):
    rng, offsets = random.Random(1), (1, 7, 64, 70)
    visits = [
        (
            add_days(day("01-01"), rng.randrange(150)),
            rng.choice([1, 2, None]),
            rng.random() < 0.6,
        )
        for _ in range(400)
    ]

    def count_retained_users(rows) -> Counter:
        seen = {row[:2] for row in rows}
        return Counter(
            (dt, n)
            for dt, user in seen
            for n in (0, *offsets)
            if (add_days(dt, n), user) in seen
        )

    def pivot_counts(counts: Counter) -> list[tuple]:
        days = {visit[0] for visit in visits}
        return rows_of((dt, *(counts[dt, n] for n in (0, *offsets))) for dt in days)

    visits_df = make_df(spark, visits, "dt date, user_id long, old boolean")
    delta = count_retained_users(visits) - count_retained_users(
        visit for visit in visits if visit[2]
    )
    assert rows_of(
        retention.retention_counts(visits_df, offsets, known=F.col("old"))
    ) == pivot_counts(delta)
    assert rows_of(retention.retention_counts(visits_df, offsets)) == pivot_counts(
        count_retained_users(visits)
    )


def test_retention_is_computed_once_per_nonempty_batch_and_ignores_duplicates(
    spark, warehouse
):
    return_visits = [
        event(1, 5, "pv", "2024-01-08"),
        event(2, 5, "pv", "2024-01-02"),
        *INVALID_EVENTS,
    ]
    cohort = [event(user, 5, "pv", "2024-01-01") for user in (1, 1, 2, 3, None)]
    batches = [
        make_df(spark, rows)
        for rows in (return_visits, cohort, [], cohort + return_visits)
    ]
    with mock.patch.object(
        retention, "retention_counts", wraps=retention.retention_counts
    ) as spy:
        replay(warehouse, batches, panels.live_retention)
    assert spy.call_count == 3

    expected = retention.retention_metrics(
        make_clean_events(spark, return_visits + cohort)
    )
    assert_same_rows(warehouse.read(tables.LIVE_RETENTION), expected)
    # The last batch contains only duplicate visits, so the totals are unchanged.
    partitions = warehouse.partitions(tables.RETENTION_TOTALS)
    assert {partition["batch_id"] for partition in partitions} == {"0", "1"}
