"""PII detection: generate candidate spans, score them with boosted trees and apply thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import slice_batches
from shoptrail.llm.corpus import sanitize_text, select_texts
from shoptrail.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from shoptrail.llm.pii.candidates import PII_KINDS, Span, generate_candidates

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "chance": pa.float64(),
        }
    )
)
_FINDINGS_DDL = "array<struct<kind: string, start: long, end: long, chance: double>>"

# A candidate is positive if its overlap with a labelled span covers at least this fraction of both.
_MIN_OVERLAP = 0.8
_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, calibration (slope, intercept) and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """Return (kind, start, end, probability) for each PII span, sorted by start and kind.

        Strict matches have probability 1. Candidates that meet their threshold are selected in
        descending order of probability, skipping any that overlap an already selected candidate
        or are fully covered by strict matches.
        """
        strict_spans, candidates = generate_candidates(text)
        findings = [(*span, 1.0) for span in strict_spans]
        if candidates:
            strict_mask, selected_mask = np.zeros((2, len(text)), bool)
            for span in strict_spans:
                strict_mask[span.start : span.end] = True
            for prob, span in sorted(self._likely(candidates), reverse=True):
                span_slice = slice(span.start, span.end)
                if not (
                    selected_mask[span_slice].any() or strict_mask[span_slice].all()
                ):
                    selected_mask[span_slice] = True
                    findings.append((*span, prob))
        return sorted(
            findings, key=lambda finding: (finding[1], PII_KINDS.index(finding[0]))
        )

    def redacted(self, text: str) -> str:
        """Replace each group of overlapping findings with a placeholder such as [EMAIL]."""
        parts, cursor = [], 0
        for kind, start, end, _ in self.find(text):
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    f"[{kind.removeprefix('loose_').upper()}]",
                ]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _likely(
        self, candidates: Sequence[tuple[Span, list[float]]]
    ) -> Iterator[tuple[float, Span]]:
        slope, intercept = self.calibration
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            spans, features = zip(*batch)
            probs = sigmoid(
                slope * self.trees.margins(np.array(features, float)) + intercept
            )
            for span, prob in zip(spans, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    yield prob, span


def fit_detector(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> Detector:
    """Train a detector on `examples` (text, spans), where spans holds the offsets of all PII.

    Samples at most `max_candidates` candidates and fits the trees on two thirds of them. The rest
    are held out for calibration and to select the minimum-cost threshold for each kind, with
    `false_negative_cost` given relative to the cost of a false positive. Null spans are treated as
    empty. Both splits must contain positive and negative candidates.
    """
    schema = "kind string, features array<double>, personal boolean, luck long"
    text = sanitize_text("text")
    sample = (
        examples.select(text.alias("text"), "spans", F.xxhash64(text).alias("luck"))
        .mapInArrow(_label_candidates, schema)
        .orderBy("luck", "features", "personal")
        .limit(max_candidates)
        .toArrow()
    )
    kinds, labels = sample["kind"].to_numpy(), sample["personal"].to_numpy()
    held_out = sample["luck"].to_numpy() % 3 == 0
    if any(len(set(labels[split])) < 2 for split in (held_out, ~held_out)):
        raise ValueError("The examples must hold both personal data and look-alikes.")

    features = np.stack(sample["features"].to_numpy())
    trees = fit_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return Detector(trees, (slope, intercept), thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return (doc_id, findings) for every row of `docs` (doc_id, text), without a shuffle.

    `findings` is the result of `Detector.find` on the full text, and is empty for null or empty
    text. Duplicate rows are preserved.
    """

    def detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            findings = pa.array(
                map(detector.find, batch["text"].to_pylist()), _FINDINGS_TYPE
            )
            yield batch.select(["doc_id"]).append_column("findings", findings)

    return select_texts(docs).mapInArrow(
        detect_pii, f"doc_id long, findings {_FINDINGS_DDL}"
    )


def redact(
    docs: DataFrame, detector: Detector, length_column: str | None = None
) -> DataFrame:
    """Replace detected PII in the `text` column with placeholders.

    If given, `length_column` is updated with the new length of each redacted text. Null texts and
    all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (detector.redacted(text.as_py()) for text in texts), pa.string()
        )

    redacted_text = redact_texts(sanitize_text("text"))
    is_changed = redacted_text != sanitize_text("text")
    updates = {"text": redacted_text} | (
        {length_column: F.length(redacted_text)} if length_column else {}
    )
    return docs.withColumns(
        {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = [
            {
                "kind": span.kind,
                "features": [float(feature) for feature in features],
                "personal": any(
                    _spans_match(span, true_span)
                    for true_span in example["spans"] or ()
                ),
                "luck": example["luck"],
            }
            for example in batch.to_pylist()
            for span, features in generate_candidates(example["text"])[1]
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _spans_match(span: Span, true_span: dict) -> bool:
    overlap = min(span.end, true_span["end"]) - max(span.start, true_span["start"])
    return overlap >= _MIN_OVERLAP * max(
        span.end - span.start, true_span["end"] - true_span["start"]
    )


def _select_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold minimizing held-out cost; ties go to the nearest to Bayes-optimal."""
    predicted = probs >= _THRESHOLDS[:, None]
    costs = (predicted & ~labels).sum(axis=1) + false_negative_cost * (
        ~predicted & labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(
        best_thresholds[
            np.abs(best_thresholds - 1 / (1 + false_negative_cost)).argmin()
        ]
    )
