"""Test pair counting and graph algorithms against brute force, with limits low enough to exceed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import (
    associations,
    baskets,
    communities,
    graphs,
    joins,
    ranking,
)
from shoptrail.operators.cleaning import reportable_events
from tests.support import assert_same_rows, event, make_clean_events, make_df, rows_of


def make_purchase_events(spark, bought: dict[int, set[int]]):
    rows = [
        event(user, item, "buy", "2024-01-01")
        for user in bought
        for item in bought[user]
    ]
    return make_clean_events(spark, rows)


@pytest.fixture(scope="module")
def bought() -> dict[int, set[int]]:
    """Return baskets for regular users, two bots with equal basket sizes and one with more items."""
    rng = random.Random(7)
    user_baskets = {
        user: {1 + int(rng.random() ** 3 * 90) for _ in range(rng.randint(1, 9))}
        for user in range(150)
    }
    bot_baskets = {
        -n: set(rng.sample(range(1, 140), size))
        for n, size in ((1, 60), (2, 60), (3, 120))
    }
    return user_baskets | bot_baskets


@pytest.fixture(scope="module")
def basket_rows(spark, bought):
    return baskets.build_purchase_baskets(make_purchase_events(spark, bought))


@pytest.fixture(scope="module")
def pairs(bought) -> Counter:
    return Counter(
        pair for items in bought.values() for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_counts_each_pair_once_across_block_sizes(basket_rows, pairs, block_size):
    expected = [(*pair, count) for pair, count in pairs.items()]
    assert_same_rows(baskets.count_item_pairs(basket_rows, block_size), expected)


@pytest.mark.parametrize(
    ("min_users", "min_share"), [(1, 0.3), (2, 0.0), (2, 0.2), (4, 0.5)]
)
def test_pruning_preserves_all_strong_pairs(
    basket_rows, bought, pairs, min_users, min_share
):
    buyer_counts = Counter(item for items in bought.values() for item in items)
    expected = [
        (a, b, buyer_counts[a], buyer_counts[b], count)
        for (a, b), count in pairs.items()
        if count >= min_users
        and count / max(buyer_counts[a], buyer_counts[b]) >= min_share
    ]
    assert expected
    assert_same_rows(
        baskets.find_strong_pairs(basket_rows, min_users, min_share), expected
    )


@pytest.mark.parametrize("block_size", [4, 100, 1000])
def test_top_neighbours_are_exact_across_block_sizes(basket_rows, pairs, block_size):
    neighbours = defaultdict(list)
    for (a, b), count in pairs.items():
        neighbours[a].append((-count, b))
        neighbours[b].append((-count, a))
    expected = [
        (a, b, -neg_count)
        for a in neighbours
        for neg_count, b in sorted(neighbours[a])[:6]
    ]
    assert_same_rows(baskets.find_top_neighbours(basket_rows, 6, block_size), expected)


def test_bot_buying_every_item_does_not_cause_pair_explosion(spark):
    """Expanding the bot's 100,000-item basket would generate five billion pairs."""
    bot_df = spark.range(1, 100_001).select(
        F.lit(0), "id", F.lit(1), F.lit("buy"), F.lit(86_400)
    )
    user_rows = [
        event(user, item, "buy", 86_400) for user in (1, 2) for item in (500, 600)
    ]
    events_df = reportable_events(make_df(spark, user_rows).union(bot_df))

    assert rows_of(associations.similar_items(events_df)) == [(500, 600, 3, 1.0)]
    assert rows_of(graphs.copurchase_bundles(events_df)) == [
        (500, 500, 2),
        (600, 500, 2),
    ]
    expected = [(user, item, item, 2) for user in (1, 2) for item in range(1, 11)]
    assert_same_rows(associations.also_bought(events_df), expected)


def test_basket_rules_handle_bot_buying_every_frequent_item(spark):
    items_by_user = {10 * item + n: {item} for item in range(1, 1501) for n in range(2)}
    items_by_user |= {-1: set(range(1, 1501)), -2: {7, 8, 900}, -3: {7, 8, 900}}
    rules_df = associations.basket_rules(
        make_purchase_events(spark, items_by_user), min_baskets=3, one_in=10_000
    )
    pair_rules = [(str(a), b, 3, 0.6) for a, b in permutations((7, 8, 900), 2)]
    triple_rules = [("7,8", 900, 3, 1.0), ("7,900", 8, 3, 1.0), ("8,900", 7, 3, 1.0)]
    assert_same_rows(rules_df.drop("support", "lift"), pair_rules + triple_rules)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(1000, 1400), 400)
    star = [(50, leaf) for leaf in range(10, 40)]
    edges_df = make_df(
        spark, [*pairwise(chain), *star, (2, 1)], "item_a long, item_b long"
    )
    components_df = graphs.assign_group_ids(
        graphs.connected_components(edges_df), "component"
    )
    groups = (chain, [50, *range(10, 40)], [1, 2])
    assert_same_rows(
        components_df, [(item, min(g), len(g)) for g in groups for item in g]
    )


@pytest.mark.parametrize("shard_size", [4, 1000])
def test_pagerank_matches_power_iteration_with_and_without_sharding(spark, shard_size):
    num_nodes, rng = 25, np.random.default_rng(3)
    weights = rng.integers(1, 5, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.15
    )
    weights[0, 2:] = weights[2:, 0] = 1
    weights[20:] = weights[:, 1] = 0
    weights[1, 5:15] = 2
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edge_rows = [
        (int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())
    ]
    edges_df = make_df(spark, edge_rows, "source long, target long, weight long")
    result_df = graphs.pagerank(edges_df, iterations=4, shard_size=shard_size)
    assert_same_rows(result_df, enumerate(scores.tolist()))


def test_detects_planted_communities_despite_noise_and_bot(spark):
    rng = random.Random(11)
    groups = [range(start, start + 15) for start in (100, 200, 300, 400)]
    all_items = [item for group in groups for item in group]
    items_by_user = {user: set(rng.sample(groups[user % 4], 5)) for user in range(240)}
    for user in range(0, 240, 5):
        items_by_user[user].add(rng.choice(all_items))
    items_by_user |= {-1: set(all_items), -2: {999}}

    communities_df = communities.copurchase_communities(
        make_purchase_events(spark, items_by_user)
    )
    expected = [(item, group[0], len(group)) for group in groups for item in group]
    assert_same_rows(communities_df, [*expected, (999, 999, 1)])
    with pytest.raises(RuntimeError, match="still improve"):
        communities.copurchase_communities(
            make_purchase_events(spark, items_by_user), max_iterations=1
        )


def test_rank_and_global_row_number_match_local_sort(spark):
    rng = random.Random(2)
    values = [rng.randrange(30) for _ in range(500)]
    df = make_df(spark, enumerate(values), "id long, n long").repartition(5)

    expected_ranks = [
        (i, n, 1 + sum(other > n for other in values)) for i, n in enumerate(values)
    ]
    assert_same_rows(ranking.with_rank(df, "n", "rank"), expected_ranks)
    sorted_rows = sorted(enumerate(values), key=lambda row: (-row[1], row[0]))
    expected_row_numbers = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(
        ranking.with_global_row_number(df, [F.desc("n"), "id"], "place"),
        expected_row_numbers,
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    df = make_df(spark, [(1,), (65_536,), (150_000,)], "times long")
    grouped_copies = joins.repeat_rows(df, "times", "copy").groupBy("times")
    stats_df = grouped_copies.agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    assert_same_rows(stats_df, [(n,) * 4 for n in (1, 65_536, 150_000)])
