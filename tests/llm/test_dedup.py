"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.dedup.classes import drop_near_duplicates, cluster_near_duplicates
from shoptrail.llm.dedup.forest import LSHForest
from shoptrail.llm.dedup.overlaps import find_cross_component_candidates
from shoptrail.llm.dedup.shingles import (
    exact_shingles,
    hashed_shingles,
    compute_minhashes,
)
from tests.llm.support import documents, random_text, replace_random_words
from tests.support import assert_same_rows, make_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_near_duplicate(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if component[a] != component[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
    return [
        (doc, len(shingle_sets[doc]), component[doc], component[doc] == doc)
        for doc, _ in rows
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    edit_chain = [random_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    seven_words = random_text(rng, 7)
    texts = [
        *(random_text(rng, 60) for _ in range(30)),
        *[original] * 40,
        *(replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(100)),
        *edit_chain,
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            f"{long_text[:100_000]} {random_text(rng, 15_000)}",
        ),
        *(seven_words, f"{seven_words} exactly", f"just under {seven_words}"),
        *(
            None,
            None,
            "",
            " \t\n",
            "Two Words",
            "two\twords ",
            "two words more",
            "É",
            "é",
        ),
    ]
    rng.shuffle(texts)
    return [(i * 7 - 500, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("forest", [LSHForest(), LSHForest(max_depth=5, leaf_size=2)])
def test_clusters_match_brute_force(spark, corpus, forest):
    rows = corpus + corpus[:3]
    clusters = cluster_near_duplicates(documents(spark, rows), forest=forest)
    assert_same_rows(clusters, brute_force_dedup(rows))


def test_dedup_keeps_one_row_per_cluster_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.joins.MAX_BROADCAST_ROWS", -1)
    text = random_text(Random(2), 80)
    near_duplicate = replace_random_words(Random(3), text, 1)
    rows = [
        (5, text),
        (5, text),
        (9, near_duplicate),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text), (6, None), (7, None), (None, text)],
    )


def test_for_similarity_bounds_miss_probability_at_any_threshold():
    assert LSHForest.for_similarity(0.75) == LSHForest()
    for similarity in np.linspace(0.05, 1, 20):
        assert LSHForest.for_similarity(similarity).miss_chance(similarity) <= 6e-6


def test_low_threshold_finds_all_duplicate_pairs(spark):
    rng = Random(7)
    passages = [random_text(rng, 44) for _ in range(60)]
    rows = [
        (doc_id, f"{passages[doc_id // 2]} {random_text(rng, 30)}")
        for doc_id in range(120)
    ]
    clusters = cluster_near_duplicates(documents(spark, rows), min_percent=40)
    assert_same_rows(clusters, [(n, 70, n - n % 2, n % 2 == 0) for n in range(120)])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_candidates_exclude_shared_boilerplate_and_same_component_pairs(spark):
    rng = Random(4)
    passage = random_text(rng, 100)
    original = random_text(rng, 150)
    rows = [(n, n, f"{passage} {random_text(rng, 20 + n % 9)}") for n in range(300)]
    rows += [(n, 300, replace_random_words(rng, original, 1)) for n in range(300, 600)]
    rows.append((600, 600, original))
    pairs = find_cross_component_candidates(
        make_df(spark, rows, "doc_id long, component long, text string"), 5, 75
    )
    assert {frozenset(pair) for pair in pairs.collect()} == {
        frozenset((n, 600)) for n in range(300, 600)
    }


def test_candidates_prune_near_misses_without_false_negatives(spark):
    rng = Random(6)
    original = random_text(rng, 200)
    texts = [replace_random_words(rng, original, 5) for _ in range(600)]
    rows = [(doc_id, doc_id, text) for doc_id, text in enumerate(texts)]
    pairs = find_cross_component_candidates(
        make_df(spark, rows, "doc_id long, component long, text string"), 5, 75
    )
    candidates = set(map(frozenset, pairs.collect()))
    shingle_sets = list(map(shingles, texts))
    true_pairs = {
        frozenset((a, b))
        for a, b in combinations(range(600), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    assert (
        true_pairs
        and true_pairs <= candidates
        and len(candidates) < 0.05 * 600 * 599 / 2
    )


def test_forest_splits_dense_prefixes_deeper_than_sparse_ones(spark):
    keys = ["aaaa", "aaab", "aabb", "abaa", "abab", "caaa", "cbbb", "dddd"]
    rows = [(doc_id, 9, key.encode("utf-16-be")) for doc_id, key in enumerate(keys)]
    forest = LSHForest(trees=1, root_depth=1, max_depth=4, leaf_size=3)
    entries = forest.plant(
        make_df(spark, rows, "doc_id long, size long, signature binary")
    )
    adjacent_pairs = forest.neighbours(entries).filter("NOT central AND doc_id < other")
    expected = [(0, 1, 3), (1, 2, 2), (3, 4, 3), (5, 6, 1)]
    assert_same_rows(adjacent_pairs.select("doc_id", "other", "depth"), expected)


@given(st.lists(st.text("abAÉ \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_hashed_and_exact_shingle_counts_match(texts):
    sizes = [len(shingles(text)) for text in texts]
    assert np.diff(hashed_shingles(pa.array(texts), 5).bounds).tolist() == sizes
    assert [len(exact_shingles(text, 5)) for text in texts] == sizes


def test_minhash_collision_rate_tracks_jaccard_similarity():
    rng = Random(5)
    texts = [random_text(rng, 400) for _ in range(50)]
    copies = [replace_random_words(rng, text, 11) for text in texts]
    text_hashes, copy_hashes = (
        compute_minhashes(hashed_shingles(pa.array(t), 5), 256) for t in (texts, copies)
    )
    pairs = zip(map(shingles, texts), map(shingles, copies))
    similarity = np.array([len(a & b) / len(a | b) for a, b in pairs])
    band_matches = (text_hashes == copy_hashes).reshape(-1, 4).all(axis=1)
    assert band_matches.mean() == pytest.approx((similarity**4).mean(), abs=0.03)
    assert LSHForest().miss_chance(0.75) < 1e-5
