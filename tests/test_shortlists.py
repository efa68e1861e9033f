"""Compare recommender candidates with a brute-force reference, using limits the data exceeds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoptrail.models import recommender
from shoptrail.operators import joins
from tests.support import assert_same_rows, day, event, make_clean_events, make_df
from tests.test_query_plans import get_final_plan

CATEGORY_BY_ITEM = {item: item % 4 or None for item in range(1, 41)}


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    rng = random.Random(8)
    behaviors = ("pv", "fav", "cart", "buy", "buy")
    rows = [
        (rng.randrange(30), rng.randrange(1, 41), rng.choice(behaviors))
        for _ in range(170)
    ]
    rows += [(99, item, "pv" if item > 1 else "buy") for item in CATEGORY_BY_ITEM]
    return [
        event(*row, f"2024-02-0{rng.randrange(1, 9)}", CATEGORY_BY_ITEM[row[1]])
        for row in rows
    ]


@pytest.mark.parametrize(("refill", "broadcast_rows"), [(False, 1_000), (True, 12)])
def test_candidates_are_unique_and_have_expected_features(
    spark, history, monkeypatch, refill, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    purchased = {
        (user, item) for user, item, _, behavior, _ in history if behavior == "buy"
    }
    buyer_counts = Counter(item for _, item in purchased)
    seen_items = defaultdict(set)
    for user, item, *_ in history:
        seen_items[user] |= {item} & set(buyer_counts)
    ranked_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    pairs = set()
    for user in {user for user, _ in purchased}:
        seen_categories = {CATEGORY_BY_ITEM[item] for item in seen_items[user]} - {None}
        for ranking in [
            ranked_items,
            *(
                [i for i in ranked_items if CATEGORY_BY_ITEM[i] == c]
                for c in seen_categories
            ),
        ]:
            top_items = [
                item for item in ranking if not refill or item not in seen_items[user]
            ][:3]
            pairs |= {(user, item) for item in (*top_items, *seen_items[user])}

    snapshot = recommender.FeatureSnapshot.as_of(
        make_clean_events(spark, history), day("02-25")
    )
    general_df, personalized_df = snapshot.shortlist(F.col("buyers"), 3, refill)
    expected_df = snapshot.describe(make_df(spark, pairs, "user_id long, item_id long"))
    assert expected_df.count() == len(pairs - purchased)
    actual_df = general_df.select(expected_df.columns).union(
        personalized_df.select(expected_df.columns)
    )
    assert_same_rows(actual_df, expected_df)
    if broadcast_rows > len(CATEGORY_BY_ITEM):
        assert "Exchange hashpartitioning" not in get_final_plan(actual_df)


@pytest.mark.parametrize("limit", [0, 4, 10])
def test_skew_aware_lookup_matches_inner_join_for_any_limit(spark, limit):
    lookup_df = make_df(
        spark, [(key, key // 3) for key in range(10)], "key long, demand long"
    )
    df = make_df(spark, [(n % 12 or None, n) for n in range(40)], "key long, n long")
    assert_same_rows(
        joins.skew_aware_lookup(df, lookup_df, "key", "demand", limit),
        df.join(lookup_df, "key"),
    )
