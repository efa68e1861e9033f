"""BM25 (Robertson and Zaragoza, 2009): corpus-wide statistics and a per-shard inverted index.

A term is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Its id is a hash of its length and its first and last eight bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_batches,
)

SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Count terms in slices small enough for the working arrays to fit in the CPU cache.
TERM_SLICE_BYTES = 1 << 18

# A term hash and a document or posting index are packed into one 64-bit sort key.
_TERM_BITS, _NUMBER_BITS = 36, 27
# Document frequencies are stored per hash slot, so the table size is independent of the corpus.
_NUM_HASH_SLOTS = 1 << 20
_NUM_STRIPES = 64
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)


class Postings(NamedTuple):
    """Parallel arrays of document index, term hash, and count or weight, sorted by document."""

    docs: np.ndarray
    terms: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CorpusStatistics:
    """Total document, term and byte counts, plus document frequencies by hash slot."""

    documents: int
    terms: int
    size: int
    holders_by_slot: np.ndarray

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's document frequency, which hash collisions may overestimate."""
        return self.holders_by_slot[terms & (_NUM_HASH_SLOTS - 1)]

    def weighted(self, texts: pa.Array) -> Postings:
        """Return the distinct terms of each text with their BM25 weights."""
        docs, terms, term_freqs = count_terms(texts)
        relative_length = (
            np.bincount(docs, term_freqs) * self.documents / max(self.terms, 1)
        )
        length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        doc_freqs = np.minimum(self.holders(terms), self.documents)
        idf = np.log((self.documents + 1) / (doc_freqs + 0.5))
        weights = idf * term_freqs * (SATURATION + 1) / (term_freqs + length_norm[docs])
        return Postings(docs, terms, weights.astype(np.float32))


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over `texts` by building partial counts per task and summing by stripe."""
    schema = "stripe long, counts binary"
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, schema
    )
    totals = np.zeros(_NUM_HASH_SLOTS + 3, np.int64)
    for stripe, counts in (
        partial_counts.groupBy("stripe")
        .applyInArrow(_sum_stripe_counts, schema)
        .collect()
    ):
        totals[stripe::_NUM_STRIPES] = np.frombuffer(counts, np.int64)
    return CorpusStatistics(
        *totals[_NUM_HASH_SLOTS:].tolist(), totals[:_NUM_HASH_SLOTS].astype(np.float32)
    )


def count_terms(texts: pa.Array) -> Postings:
    """Return the distinct terms of each text with their term frequencies."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"\0".join([b"", *encoded, bytes(8)]).translate(_NORMALIZATION_TABLE)
    is_term_byte = np.frombuffer(data, np.uint8) > 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = byte_windows[starts] << excess_bits
    suffixes = byte_windows[starts + np.maximum(lengths - 8, 0)] << excess_bits
    terms = mix64(mix64(prefixes) + suffixes + lengths.astype(np.uint64)) >> (
        64 - _TERM_BITS
    )

    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
    docs = offsets_to_parent_indices(np.searchsorted(starts, text_starts))
    keys, term_freqs = np.unique(
        docs << _TERM_BITS | terms.view(np.int64), return_counts=True
    )
    return Postings(
        (keys >> _TERM_BITS).astype(np.int32),
        keys & ((1 << _TERM_BITS) - 1),
        term_freqs,
    )


class InvertedIndex:
    """Posting lists for one shard, built from consecutive chunks of its postings."""

    def __init__(self, posting_chunks: Iterable[Postings], num_docs: int) -> None:
        docs, keys, self._own_weights = map(np.concatenate, zip(*posting_chunks))
        keys <<= _NUMBER_BITS
        keys |= np.arange(len(keys), dtype=np.int32)
        keys.sort()
        term_order = keys.astype(np.int32) & ((1 << _NUMBER_BITS) - 1)
        keys >>= _NUMBER_BITS
        self._list_bounds = np.append(find_run_starts(keys), len(keys))
        del keys
        self._docs, self._weights = docs[term_order], self._own_weights[term_order]

        list_sizes = np.diff(self._list_bounds)
        shared_list_ids = np.where(
            list_sizes > 1, np.arange(len(list_sizes), dtype=np.int32), -1
        )
        self._own_lists = np.empty_like(term_order)
        self._own_lists[term_order] = np.repeat(shared_list_ids, list_sizes)
        self._own_bounds = docs.searchsorted(np.arange(num_docs + 1, dtype=np.int32))

    def neighbours(
        self, seed_doc: int, is_unused: np.ndarray, query_terms: int
    ) -> Iterator[int]:
        """Yield unused documents that match any query term, in descending score order.

        The query is the seed document's highest-weighted terms among those that also occur in
        another document in this shard.
        """
        seed_slice = slice(self._own_bounds[seed_doc], self._own_bounds[seed_doc + 1])
        is_shared = self._own_lists[seed_slice] >= 0
        top_indices = np.argsort(
            -self._own_weights[seed_slice][is_shared], kind="stable"
        )[:query_terms]
        list_ids = self._own_lists[seed_slice][is_shared][top_indices]
        starts = self._list_bounds[list_ids]
        posting_indices = concat_ranges(
            starts, self._list_bounds[list_ids + 1] - starts
        )
        scores = np.bincount(
            self._docs[posting_indices], self._weights[posting_indices], len(is_unused)
        )
        candidates = np.flatnonzero(is_unused & (scores > 0))
        # A window only consumes the top few results, so select lazily instead of sorting them all.
        scores = scores[candidates]
        for _ in candidates:
            best = scores.argmax()
            scores[best] = 0
            yield int(candidates[best])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per hash slot. Three extra slots hold the document, term and byte totals."""
    totals = np.zeros(_NUM_HASH_SLOTS + 3, np.int64)
    for batch in slice_batches(batches, TERM_SLICE_BYTES):
        postings = count_terms(batch["text"])
        np.add.at(totals, postings.terms & (_NUM_HASH_SLOTS - 1), 1)
        num_bytes = batch["text"].cast(pa.large_binary()).total_values_length
        totals[_NUM_HASH_SLOTS:] += len(batch), postings.values.sum(), num_bytes
    stripes = [totals[stripe::_NUM_STRIPES].tobytes() for stripe in range(_NUM_STRIPES)]
    yield pa.record_batch({"stripe": range(_NUM_STRIPES), "counts": stripes})


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(
            np.frombuffer(counts.as_buffer(), np.int64) for counts in batch["counts"]
        )
    yield pa.record_batch({"stripe": batch["stripe"][:1], "counts": [total.tobytes()]})
