"""Tests for toxicity scoring and lexicon learning. All insults and threats are synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.toxicity.lexicon import SEED_LEXICON, learn_lexicon
from shoptrail.llm.toxicity.scoring import ClauseMatcher, drop_toxic, score_toxicity
from shoptrail.llm.toxicity.transducers import (
    Arc,
    compose,
    shortest_path_cost,
    build_transducer,
)
from tests.llm.support import documents, random_text, replace_random_words
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, toxic int"
MATCHER = ClauseMatcher(SEED_LEXICON)


def chance(text: str) -> float:
    return max((match[2] for match in MATCHER.in_text(text)), default=0.0)


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "You’re so stupid!",
        "What a MORON",
        "I will kill you.",
        "Go hang yourself",
        "Du bist ein Vollidiot.",
        "Ich werde dich umbringen.",
        "Je vais te tuer.",
        "It is not my fault, you idiot.",
        'She said "sorry", and you are an idiot.',
    ],
)
def test_attacks_are_toxic(text):
    assert chance(text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I don't think you are stupid.",
        "I will never hurt you.",
        "Du bist kein Idiot.",
        "He called you an idiot.",
        'The note read "You idiot. I will kill you." and was unsigned.',
        "I am such an idiot.",
        "We will kill the process.",
        "Smoking can kill you.",
        "The idiotype of an antibody.",
    ],
)
def test_negated_reported_and_benign_uses_are_not_toxic(text):
    assert chance(text) < 0.5


def test_target_and_intensifier_each_increase_score():
    assert (
        chance("an idiot")
        < chance("you are an idiot")
        < chance("you are such an idiot")
    )


def test_compose_chains_transducers_and_sums_costs():
    replace_with_b = build_transducer(
        0, lambda _, symbol: [Arc("b", 0, 1.0), Arc(symbol, 0)], "ab"
    )
    at_least_two_b = build_transducer(
        0,
        lambda b_count, symbol: [Arc(symbol, min(b_count + (symbol == "b"), 2))],
        "ab",
        lambda b_count: 0.25 if b_count == 2 else None,
    )
    composed = compose(replace_with_b, at_least_two_b)
    costs = [
        shortest_path_cost(composed, [((c, 0.0),) for c in word])
        for word in ("bb", "ab", "aaa", "b")
    ]
    assert costs == [0.25, 1.25, 2.25, math.inf]


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    filler = random_text(Random(1), 400) + ". "
    scattered_insults = f"Pathetic. {filler}" * 5
    adjacent_insults = "Pathetic. Worthless."
    rows = [
        (1, None),
        (2, ""),
        (3, filler * 300 + "You moron."),
        (4, scattered_insults),
        (5, adjacent_insults),
    ]
    docs_df = documents(spark, [*rows, (None, "fine"), (2, "")])
    scores = score_toxicity(docs_df).collect()
    assert [row.score >= 0.5 for row in scores] == [
        False,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert scores[0].score == scores[1].score == 0
    (clause,) = scores[2].clauses
    assert rows[2][1][clause.start : clause.end] == " You moron"
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2, 4, None, 2]


def test_empty_input_returns_seed_lexicon_and_no_scores(spark):
    assert (
        learn_lexicon(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
        == SEED_LEXICON
    )
    assert score_toxicity(documents(spark, [])).count() == 0


def test_lexicon_learns_insults_but_not_benign_words_from_near_duplicates(spark):
    rng = Random(2)
    insults = ["zorblat", "quenfic", "drivmog"]
    base_text = f"{random_text(rng, 200)} zorblat"
    toxic_texts = [f"{random_text(rng, 30)} {rng.choice(insults)}" for _ in range(90)]
    toxic_texts += [replace_random_words(rng, base_text, 1) for _ in range(100)]
    clean_texts = [f"{random_text(rng, 30)} fool" for _ in range(400)]
    rows = list(enumerate([*toxic_texts, *clean_texts, None]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    labels += [(0, 1), (1, None), (None, 1), (10**9, 1)]
    lexicon = learn_lexicon(
        documents(spark, rows), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert set(lexicon) - set(SEED_LEXICON) == set(insults)
    assert min(lexicon[word] for word in insults) > 0.75 and lexicon["fool"] < 0.05


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.97 * sum(row.predicted for row in rows)
