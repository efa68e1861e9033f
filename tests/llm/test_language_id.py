"""Tests for language identification, using a byte-level reference PPM coder and held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import language_id, queries
from shoptrail.llm.language_id import fit_language_models, identify_languages
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df

EXAMPLE_SCHEMA = "text string, lang string"
ENGLISH = ["The cat sat on the mat.", "then the other one sat there"]
GERMAN = ["Die Größe der Katze.", "der die das und dann die Matte"]
TRAINING_ROWS = [
    *((text, "en") for text in ENGLISH),
    *((text, "de") for text in GERMAN),
]


def contexts_and_bytes(text: str, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + text.lower().encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in contexts_and_bytes(sample, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in contexts_and_bytes(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    rows = [*TRAINING_ROWS, (None, "en"), ("", "xx"), ("no language", None)]
    return fit_language_models(
        with_conflicting_columns(make_df(spark, rows, EXAMPLE_SCHEMA)), max_order=3
    )


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_code_lengths_match_reference(models, chunk, monkeypatch):
    monkeypatch.setattr(language_id, "_CHUNK_BYTES", chunk)
    texts = ["the mat sat", "", "Größe?", "中文", "t", "the the the katze"]
    expected = [
        [reference_code_length(samples, text, 3) for samples in (GERMAN, ENGLISH)]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_probabilities_sum_to_one_in_full_and_pruned_trees(spark, models):
    pruned = fit_language_models(
        make_df(spark, TRAINING_ROWS, EXAMPLE_SCHEMA), max_order=3, max_entries=80
    )
    assert 0 < sum(len(tree.grams) for tree in pruned.trees.values()) <= 80
    for tree in (models.trees["en"], pruned.trees["en"]):
        for context in (b" th", b"zat", b"zzz"):
            ngrams = int.from_bytes(b"\x01" + context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark, models):
    mostly_german = "the cat " * 1_000 + "die katze " * 600_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, mostly_german),
        *[(None, "THE CAT")] * 2,
    ]
    predictions = identify_languages(documents(spark, rows), models).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "en",
    ]
    assert [round(row.score) for row in predictions] == [0, 0, 0, 1, 1, 1]
    assert identify_languages(documents(spark, []), models).count() == 0


def test_ties_break_alphabetically_and_untrained_models_return_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    tied_models = fit_language_models(
        make_df(spark, [("same", "b"), ("same", "a")], EXAMPLE_SCHEMA)
    )
    assert identify_languages(docs, tied_models).first()[1:3] == ("a", 0.5)
    untrained_models = fit_language_models(make_df(spark, [], EXAMPLE_SCHEMA))
    assert identify_languages(docs, untrained_models).first()[1:] == ("und", 0.0, None)


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = queries.read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.languages(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows) > 200
