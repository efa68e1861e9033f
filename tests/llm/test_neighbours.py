"""Tests for nearest-neighbour search, checked against a brute-force scan."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoptrail.llm.neighbours.hashing import CrossPolytopeLSH, hadamard_transform
from shoptrail.llm.neighbours.search import (
    IndexSettings,
    find_nearest_neighbours,
    group_buckets_by_block,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


def test_probes_start_at_primary_bucket_and_can_reach_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(200, 6))
    lsh = CrossPolytopeLSH(np.zeros(6), tables=3, bits=6, seed=0)
    primary_buckets = lsh.buckets(vectors)
    all_buckets = lsh.buckets(vectors, 1_000)
    assert (all_buckets[..., :1] == primary_buckets).all()
    assert (all_buckets[..., :9] == lsh.buckets(vectors, 9)).all()
    assert sorted(all_buckets[0].ravel()) == list(range(3 * 64))
    assert (lsh.buckets(5 * vectors + 0.01) == primary_buckets).mean() > 0.95


def test_groups_probed_buckets_into_one_entry_per_block():
    assert group_buckets_by_block(
        np.array([[9, 1, 3, 0], [10, 8, 11, 21]]), bits=2
    ).to_pylist() == [
        [{"block": 0, "buckets": [0, 1, 3]}, {"block": 2, "buckets": [1]}],
        [{"block": 2, "buckets": [0, 2, 3]}, {"block": 5, "buckets": [1]}],
    ]


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_holds_beyond_tuning_sample(spark, clustered):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(6_000, 24))
    if clustered:
        embeddings += 10 + 4 * rng.normal(size=(30, 24))[rng.integers(30, size=6_000)]
        embeddings[4_000:] = embeddings[0] + rng.normal(scale=0.01, size=(2_000, 24))
    vectors = make_df(spark, enumerate(embeddings.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(sample_rows=50)
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 15 = 0"), 10, settings
    ).collect()

    distances = {
        n: np.linalg.norm(embeddings - embeddings[n], axis=1)
        for n in range(0, 6_000, 15)
    }
    true_pairs = {
        (n, other) for n, row in distances.items() for other in np.argsort(row)[1:11]
    }
    assert len(neighbours) == len(true_pairs)
    assert len(
        true_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.93 * len(true_pairs)
    assert all(
        math.isclose(row.score, distances[row.query_id][row.vec_id])
        for row in neighbours
    )


def test_ties_break_by_smallest_id_across_cells_of_oversized_bucket(spark):
    vectors = make_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(300)], VECTOR_SCHEMA
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, IndexSettings(cell_rows=20)
    )
    assert_same_rows(
        neighbours.drop("sample_recall"),
        [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)],
    )


def test_duplicate_queries_exclude_self_matches(spark):
    vectors = make_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(100)], VECTOR_SCHEMA
    )
    queries = make_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in (-5, 0, 1, 70)], VECTOR_SCHEMA
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, queries, 2).select("query_id", "vec_id"),
        [(-5, 0), (-5, 1), (0, 1), (0, 2), (1, 0), (1, 2), (70, 0), (70, 1)],
    )


def test_skips_invalid_rows_and_returns_all_neighbours_for_small_table(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [-2.0, 4.0]), (1, [-2.0, 4.0]), (2, [1.0, 1.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    vectors = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (1, 2)")
    )
    assert_same_rows(neighbours.drop("sample_recall"), [(0, 1, 2, 1.0), (0, 2, 1, 5.0)])


def test_returns_no_rows_without_vectors_or_candidates(spark):
    for rows in ([], [(0, [1.0])]):
        vectors = make_df(spark, rows, VECTOR_SCHEMA)
        assert find_nearest_neighbours(vectors, vectors).count() == 0
