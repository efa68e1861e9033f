"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from shoptrail.llm.pii.candidates import generate_candidates
from shoptrail.llm.pii.detection import find_personal_data, fit_detector, redact
from shoptrail.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import documents, get_physical_plan


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    weighted = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+ (\n0é",
    "x.y",
    "255.",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 0100",
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert sorted(generate_candidates(text)[0]) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 ann.lee@mail.example.com, 10.0.0.7", "😀 [EMAIL], [IP]"),
        ("Write to ann [at] example [dot] org today", "Write to [EMAIL] today"),
        ("Please call (212) 555-0142.", "Please call [PHONE]."),
        ("My card is 4111 1111 1111 1112.", "My card is [CARD]."),
        ("Her SSN is 123-45-6789", "Her SSN is [NATIONAL_ID]"),
        ("Pay to DE89 3704 0044 0532 0130 00.", "Pay to [IBAN]."),
        ("seen from 2001:db8::8a2e:370:7334 once", "seen from [IPV6] once"),
        ('token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"', 'token = "[SECRET]"'),
        ("mail 4111111111111111@example.com", "mail [EMAIL]"),
    ],
)
def test_personal_data_is_redacted(detector, text, expected):
    assert detector.redacted(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Your order 4111 1111 1111 1112 has shipped.",
        "Use part 123-45-6789 instead",
        "Fixed in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c.",
        "On 2024-03-08 at 12:30:45 version 2.10.3 cost 199.99, up from 1998-2004.",
        "The manual is available at example.com for free; 3 of 4 read it.",
    ],
)
def test_hard_negatives_are_not_redacted(detector, text):
    assert detector.redacted(text) == text


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 2_000, seed=99).collect()
    outcomes = [(bool(row.spans), bool(detector.find(row.text))) for row in examples]
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((False, True)))


def test_trees_learn_feature_interaction_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:2_000], labels[:2_000])
    assert ((trees.margins(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.96
    logits = rng.normal(0, 2, 20_000)
    calibration = fit_calibration(4 * logits, rng.random(len(logits)) < sigmoid(logits))
    assert calibration == pytest.approx((0.25, 0), abs=0.04)


def test_handles_edge_case_rows(spark, detector):
    long_text = (
        "".join(unit * 100_000 for unit in ("a", "7", "@", "a.", " "))
        + "bob@example.org"
    )
    docs = documents(
        spark, [(1, None), (2, ""), (3, long_text), *[(None, "a@b.c")] * 2]
    )
    findings = [row.findings for row in find_personal_data(docs, detector).collect()]
    assert findings[:2] == [[], []] and findings[3] == findings[4] == [
        ("email", 0, 5, 1.0)
    ]
    assert findings[2][-1] == ("email", len(long_text) - 15, len(long_text), 1.0)
    redacted = redact(docs.filter("doc_id IS DISTINCT FROM 3"), detector)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [None, "", "[EMAIL]", "[EMAIL]"]
    assert find_personal_data(documents(spark, []), detector).count() == 0


def test_redact_updates_length_only_for_changed_text_and_runs_udf_once(spark, detector):
    docs = documents(spark, [(1, "clean"), (2, "a@b.c")]).selectExpr(
        "text", "99L AS n_chars"
    )
    redacted = redact(docs, detector, "n_chars")
    assert get_physical_plan(redacted).count("redacted(") == 1
    assert redacted.collect() == [("clean", 99), ("[EMAIL]", 7)]


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="look-alikes"):
        fit_detector(generate_synthetic_examples(spark, 10).limit(0))


def test_query_counts_and_hashes_strict_spans(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    for row in queries.personal_data(spark, data_dir).join(texts, "doc_id").collect():
        spans = reference_spans(row.text)
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS
        )
        assert set(span_strings) <= set(row.spans.split(","))
