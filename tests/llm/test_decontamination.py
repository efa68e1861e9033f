"""Tests for benchmark decontamination, checked against brute-force alignment of every passage and text."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import decontamination, queries
from shoptrail.llm.decontamination import (
    PassageIndex,
    PassageRule,
    find_benchmark_matches,
    drop_contaminated,
)
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def apply_random_edits(rng: Random, text: str, num_edits: int, letters: str) -> str:
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(text)), rng.choice(["10", "01", "11"])
        text = (
            text[:pos] + rng.choice(letters) * int(added) + text[pos + int(removed) :]
        )
    return text


def min_edit_distance(passage: str, text: str) -> int:
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (chars != passage_char)
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def brute_force_matches(
    texts: list[str], items: list[str], rule: PassageRule
) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(items):
        length = min(len(item), rule.length)
        starts = {*range(0, len(item) - length, rule.stride), len(item) - length}
        max_edits = min(int(length * rule.error_rate), length // rule.q - 1)
        for doc_id, text in enumerate(texts):
            distances = [
                min_edit_distance(item[start : start + length], text)
                for start in starts
            ]
            if match_distances := [
                distance for distance in distances if distance <= max_edits
            ]:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        min(match_distances),
                        len(match_distances) / len(starts),
                    )
                )
    return matches


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aé中𐐨"])
@pytest.mark.parametrize("rule", [PassageRule(), PassageRule(30, 7, 20, 0.15, 4)])
def test_index_search_matches_brute_force(letters, rule, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = Random(letters)

    def random_string(size: int) -> str:
        return "".join(rng.choices(letters, k=size))

    items = [*(random_string(size) for size in (24, 40, 64, 90)), letters[:2] * 35]
    texts = [
        random_string(rng.choice([0, 50]))
        + apply_random_edits(rng, item, edits, letters)
        + random_string(edits % 2 * 50)
        for item in items
        for edits in range(0, 14)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    matches = pa.Table.from_batches(
        PassageIndex(list(enumerate(items)), rule).search([batch])
    )
    rows = [
        tuple(row.values())
        for row in matches.drop_columns(["start", "end"]).to_pylist()
    ]
    assert_same_rows(rows, brute_force_matches(texts, items, rule))


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_finds_matches_in_edge_case_rows(spark, block_chars):
    rng = Random(1)
    first_item = random_text(rng, 30)
    second_item = random_text(rng, 30)
    long_text = random_text(rng, 80_000)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    rows = [
        (10, f"{long_text} {first_item}"),
        (11, "😀 " + second_item.upper().replace(" ", "!!\n")),
        (12, f"{random_text(rng, 9)} {first_item[40:130]}"),
        (13, apply_random_edits(rng, second_item, 12, "xyz")),
        *[(None, first_item)] * 2,
        (14, first_item[:40]),
        (15, first_item[40:80]),
        *[(16, None), (17, ""), (18, "too short"), (19, long_text)],
    ]
    docs = documents(spark, rows)
    benchmark = with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))
    matches = find_benchmark_matches(docs, benchmark, block_chars=block_chars).collect()
    expected = [(10, 1), (11, 2), (12, 1), (13, 2), (None, 1), (None, 1)]
    assert_same_rows([row[:2] for row in matches], expected)
    matches_by_doc = {row.doc_id: row for row in matches}
    assert matches_by_doc[10][2:] == (len(long_text) + 1, len(rows[0][1]), 0, 1.0)
    assert matches_by_doc[11][2:] == (2, len(rows[1][1]), 0, 1.0)
    assert matches_by_doc[12].coverage < 0.5


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    item = random_text(Random(2), 20)
    docs = documents(spark, [(1, item), (2, None)])
    benchmark = make_df(spark, [(1, item)], ITEM_SCHEMA)
    assert_same_rows(drop_contaminated(docs, benchmark), docs.filter("doc_id = 2"))
    assert_same_rows(drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA)), docs)
    assert_same_rows(
        drop_contaminated(docs, make_df(spark, [(1, None)], ITEM_SCHEMA)), docs
    )
    assert find_benchmark_matches(documents(spark, []), benchmark).count() == 0


def test_reports_all_verbatim_leaks_in_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = queries.read_table(spark, data_dir, "documents").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    verbatim = {
        (doc[0], item[0]) for doc in docs for item in items if item.text in doc.text
    }
    reported = {row[:2] for row in queries.benchmark_leaks(spark, data_dir).collect()}
    assert verbatim and verbatim <= reported and len(reported) <= 1.1 * len(verbatim)
