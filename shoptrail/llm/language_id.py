"""Language identification using prediction by partial matching (Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed. Each longer context first emits an escape symbol, whose count is
the number of distinct bytes observed in that context (method C), and those bytes are then excluded.
The counts are static, so a byte's code length depends only on the few preceding bytes. The
predicted language is the one that encodes the text in the fewest bits. Texts are lowercased first.

Byte n-grams are packed into integers with a leading 1 bit, so different lengths never collide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from shoptrail.llm.corpus import sanitize_text, select_texts
from shoptrail.sources.scratch import materialize_as_parquet

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe as start-of-text padding.
_START = b"\xff"
_CHUNK_BYTES = 2 * SLICE_BYTES


class ContextTree:
    """Static n-gram counts for one language. Every suffix of an n-gram must also be present."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        sort_idx = np.argsort(ngrams)
        self.grams = ngrams[sort_idx]
        self.counts = counts[sort_idx].astype(float)
        context_starts = find_run_starts(self.grams >> 8)
        self.contexts = self.grams[context_starts] >> 8
        self.escapes = np.diff(context_starts, append=len(ngrams)).astype(float)
        self.totals = np.add.reduceat(self.counts, context_starts) + self.escapes

        orders = np.searchsorted(1 << 8 * np.arange(2, 8), self.grams, "right")
        suffix_idx, has_suffix = _search_sorted(
            self.grams, _ngram_suffix(self.grams, orders)
        )
        self.excluded = np.add.reduceat(
            self.counts[suffix_idx] * has_suffix, context_starts
        )

    def code_lengths(self, ngrams: np.ndarray, max_order: int) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte given `max_order` bytes of context."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for order in range(max_order, -1, -1):
            rows = np.flatnonzero(pending)
            suffixes = _ngram_suffix(ngrams[rows], order + 1)
            nodes, has_context = _search_sorted(self.contexts, suffixes >> 8)
            rows = rows[has_context]
            nodes = nodes[has_context]
            ngram_idx, has_ngram = _search_sorted(self.grams, suffixes[has_context])
            symbol_counts = np.where(
                has_ngram, self.counts[ngram_idx], self.escapes[nodes]
            )
            bits[rows] += np.log2((self.totals[nodes] - excluded[rows]) / symbol_counts)
            excluded[rows], pending[rows] = self.excluded[nodes], ~has_ngram
        bits[pending] += np.log2(256 - self.escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ContextTree]
    max_order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_idx in _grams(texts, self.max_order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            text_starts = find_run_starts(text_idx)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_ngrams, self.max_order).take(
                    codes
                )
                bits[text_idx[text_starts], lang_idx] += np.add.reduceat(
                    bits_per_byte, text_starts
                )
        return bits


def fit_language_models(
    examples: DataFrame, max_order: int = 4, max_entries: int = 2_000_000
) -> LanguageModels:
    """Fit a model per language on `examples` (text, lang) with contexts up to `max_order` bytes.

    The models store at most `max_entries` counts, split evenly across languages. Larger trees have
    their least frequent n-grams pruned, and those bytes back off to shorter contexts. Rows without
    a language or text are ignored. Duplicate rows are counted each time they occur.
    """
    if not 0 <= max_order <= 6:
        raise ValueError(f"max_order must be from 0 to 6, not {max_order}")
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        sanitize_text("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    suffixes = (
        F.col("gram").bitwiseAND((1 << 8 * size) - 1) + (1 << 8 * size)
        for size in range(1, max_order + 2)
    )
    count_ngrams = partial(_count_ngrams, max_order=max_order)
    counts = materialize_as_parquet(
        labelled.mapInArrow(count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", F.explode(F.array(*suffixes)).alias("gram"), "uses")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    min_counts = _compute_min_counts(counts, max_entries)
    if not min_counts:
        return LanguageModels({}, max_order)
    min_count_map = F.create_map(
        *(F.lit(item) for pair in min_counts.items() for item in pair)
    )
    pruned_counts = counts.filter(
        F.col("uses") >= min_count_map[F.col("lang")]
    ).toArrow()
    trees = {}
    for lang in sorted(min_counts):
        lang_counts = pruned_counts.filter(pc.equal(pruned_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["uses"].to_numpy()
        )
    return LanguageModels(trees, max_order)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return (doc_id, lang_pred, score, bits) per row of `docs` (doc_id, text), without a shuffle.

    `bits` is the code length of the whole text in the predicted language, and `score` is that
    language's posterior under a uniform prior. Ties are broken alphabetically. If the text is null
    or has no letters, or if `models` is empty, the result is `und` with a score of 0 and null bits.
    Rows are not deduplicated.
    """
    labels = np.array([*models.trees, UNDETERMINED], object)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CHUNK_BYTES * 3 // 4):
            has_letters = pc.match_substring_regex(batch["text"], r"\pL")
            scorable = has_letters.to_numpy(zero_copy_only=False) & bool(models.trees)
            label_idx = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            min_bits = np.zeros(len(batch))
            if scorable.any():
                bits = models.code_lengths(batch["text"].filter(scorable))
                label_idx[scorable], min_bits[scorable] = bits.argmin(axis=1), bits.min(
                    axis=1
                )
                scores[scorable] = 1 / np.exp2(min_bits[scorable, None] - bits).sum(
                    axis=1
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[label_idx],
                    "score": scores,
                    "bits": pa.array(min_bits, mask=~scorable),
                }
            )

    schema = "doc_id long, lang_pred string, score double, bits double"
    return select_texts(docs).mapInArrow(predict_batches, schema)


def _compute_min_counts(counts: DataFrame, max_entries: int) -> dict[str, int]:
    """Return the lowest count threshold that keeps each language within its entry budget.

    Counts that sum to n have at most sqrt(2n) distinct values, so the collected histogram is small.
    """
    histogram = counts.groupBy("lang", "uses").count().collect()
    budget_per_lang = max_entries // max(len({row.lang for row in histogram}), 1)
    min_counts, cumulative_entries = {}, Counter()
    for lang, frequency, num_entries in sorted(histogram, key=lambda row: -row.uses):
        cumulative_entries[lang] += num_entries
        if cumulative_entries[lang] <= budget_per_lang:
            min_counts[lang] = frequency
    return min_counts


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * _CHUNK_BYTES):
        for lang in batch["lang"].unique():
            for ngrams, _ in _grams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), max_order
            ):
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": unique_ngrams,
                        "uses": counts,
                    }
                )


def _grams(texts: pa.Array, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (n-grams, text indices), packing each byte with the `max_order` before it."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer((_START * max_order).join([b"", *lowercased]), np.uint8)
    offsets = lengths_to_offsets(
        np.array([len(text) + max_order for text in lowercased])
    )
    for start in range(max_order, len(data), _CHUNK_BYTES):
        end = min(start + _CHUNK_BYTES, len(data))
        ngrams = np.ones(end - start, np.int64)
        for lag in range(max_order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(offsets.clip(start, end))
        )
        is_text_byte = data[start:end] != _START[0]
        yield ngrams[is_text_byte], text_idx[is_text_byte]


def _ngram_suffix(ngrams: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Return the last `size` bytes of each n-gram."""
    sentinel_bit = np.int64(1) << 8 * size
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index into `sorted_keys` for each value, and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
