"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of w characters that occurs with at most k edits leaves at least
w + 1 - q(k + 1) of its q-grams intact, and they lie on at most k + 1 neighbouring diagonals of the
alignment matrix (Rasmussen, Stoye and Myers, 2006). Shared q-grams are therefore counted in
overlapping bands of diagonals. Only regions that reach this threshold are verified by banded
alignment, and the filter has no false negatives.

Before comparison, texts are lowercased and each run of characters other than letters, digits and
marks is collapsed to a single space.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from shoptrail.llm.corpus import sanitize_text, select_texts, exclude_documents
from shoptrail.sources.scratch import materialize_as_parquet

_MATCH_SCHEMA = (
    "doc_id long, item_id long, start long, end long, edits long, coverage double"
)
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 18
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class PassageRule:
    """Criteria for matching benchmark passages.

    Each item is split into sliding windows (passages) of `length` characters, `stride` apart, with
    the last one aligned to the item's end. A shorter item forms a single passage. Items under
    `min_length` characters are skipped as too short to indicate contamination. A match may have
    `error_rate` edits per character, capped so that at least one q-gram stays intact.
    """

    length: int = 64
    stride: int = 8
    min_length: int = 24
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.min_length <= self.length and self.stride > 0):
            raise ValueError(
                f"Expected 0 < q <= min_length <= length and a stride: {self}"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            np.floor(lengths * self.error_rate), lengths // self.q - 1
        ).astype(int)

    @property
    def band(self) -> int:
        """Band width in diagonals. Bands overlap by half, so any valid alignment fits within one."""
        return 2 * (int(self.edit_budget(np.array(self.length))) + 1)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: PassageRule = PassageRule(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return one row per matching pair of document (doc_id, text) and benchmark item (item_id, text).

    `start` and `end` are code point offsets spanning the matched passages, accurate to within the
    edit budget. `edits` is their minimum edit distance, and `coverage` is the fraction of the item's
    passages that matched. The benchmark is indexed in blocks of at most `block_chars` characters; a
    longer item gets its own block. All documents are scanned once per block, without a shuffle.

    Null and empty texts never match, and long texts are searched in full. Benchmark items are
    deduplicated, duplicate documents are reported separately, and null ids are preserved.
    """
    texts = select_texts(docs)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        match_dfs.append(
            materialize_as_parquet(
                texts.mapInArrow(PassageIndex(items, rule).search, _MATCH_SCHEMA)
            )
        )
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Drop every doc_id that has a match in `benchmark`, preserving all columns of `docs`."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, rule))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield distinct benchmark items in blocks, checking each block's size before collecting it."""

    def collect_blocks(items: DataFrame, depth: int) -> Iterator[list[Row]]:
        num_items, total_chars = items.agg(
            F.count("*"), F.sum(F.length("text") + 1)
        ).first()
        if num_items > 1 and total_chars > block_chars:
            num_buckets = math.ceil(1.2 * total_chars / block_chars)
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), "text", F.isnull("item_id"), "item_id"),
                num_buckets,
            )
            for bucket_id in range(num_buckets):
                yield from collect_blocks(items.filter(bucket == bucket_id), depth + 1)
        elif num_items:
            yield items.collect()

    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    return collect_blocks(materialize_as_parquet(items.distinct()), 0)


class _NormalizedTexts(NamedTuple):
    """Concatenated normalized texts, padded so that no alignment can span two texts.

    `origins` maps each position in `chars` to its position before normalization. `firsts` and `sizes`
    hold each text's start offset and length in that original concatenation.
    """

    chars: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray


def _build_normalization_table() -> np.ndarray:
    """Build a BMP code point lookup that lowercases word characters and maps the rest to spaces."""
    chars = map(chr, range(1 << 16))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in chars
    )
    return np.fromiter(map(ord, normalized), np.uint32)


class PassageIndex:
    """A q-gram index for finding passages from one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: PassageRule
    ) -> None:
        self.rule = rule
        self.folding = _build_normalization_table()
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())

        translation_table = self.folding.tolist()
        texts = [
            " ".join(text.translate(translation_table).split()) for _, text in items
        ]
        texts = [text if len(text) >= rule.min_length else "" for text in texts]
        item_lengths = np.array([len(text) for text in texts])
        item_offsets = lengths_to_offsets(item_lengths)
        self.chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)

        passage_lengths = np.minimum(item_lengths, rule.length)
        self.passage_counts = np.where(
            item_lengths > 0, -((passage_lengths - item_lengths) // rule.stride) + 1, 0
        )
        self.item_of = offsets_to_parent_indices(
            lengths_to_offsets(self.passage_counts)
        )
        offsets = (
            concat_ranges(np.zeros_like(item_lengths), self.passage_counts)
            * rule.stride
        )
        self.starts = item_offsets[self.item_of] + np.minimum(
            offsets, (item_lengths - passage_lengths)[self.item_of]
        )
        self.ends = self.starts + passage_lengths[self.item_of]

        min_hits = (
            passage_lengths + 1 - rule.q * (rule.edit_budget(passage_lengths) + 1)
        )
        self.hits_needed = np.repeat(min_hits, item_lengths).astype(np.int32)

        item_positions = concat_ranges(
            item_offsets[:-1], np.maximum(item_lengths - rule.q + 1, 0)
        )
        hashes = self._grams(self.chars)[item_positions]
        order = np.argsort(hashes, kind="stable")
        self.places = item_positions[order].astype(np.int32)
        self.grams = hashes[order]
        slot_bits = min(len(item_positions).bit_length() + 4, 22)
        self.shift = np.uint32(32 - slot_bits)
        slot_counts = np.bincount(self.grams >> self.shift, minlength=1 << slot_bits)
        self.occupied = slot_counts > 0
        self.slots = lengths_to_offsets(slot_counts).astype(np.int32)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches of (doc_id, text) and yield matches as described in `find_benchmark_matches`."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            normalized = self._fold(batch["text"].to_pylist())
            matches = [
                self._by_passage(normalized, *aligned)
                for aligned in self._occurrences(normalized)
            ]
            if matches:
                yield self._by_item(batch, pa.concat_tables(matches))

    def _fold(self, texts: list[str]) -> _NormalizedTexts:
        pad_width = 2 * self.rule.band
        lengths = np.array([len(text) for text in texts])
        pad_starts = lengths_to_offsets(lengths + pad_width)
        code_points = np.frombuffer(
            (" " * pad_width).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        chars = self.folding.take(code_points, mode="clip")
        np.copyto(chars, code_points, where=code_points >= len(self.folding))
        chars[concat_ranges(pad_starts, np.full_like(pad_starts, pad_width))] = 0
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        original_positions = np.flatnonzero(keep_mask)
        return _NormalizedTexts(
            chars[original_positions],
            original_positions,
            pad_starts[:-1] + pad_width,
            lengths,
        )

    def _grams(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add candidates that fail verification."""
        num_grams = max(len(chars) - self.rule.q + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self.rule.q):
            hashes += chars[offset : offset + num_grams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _occurrences(
        self, normalized: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passages, edit distances, end offsets in the normalized text) in bounded chunks."""
        for doc_positions, item_positions in self._hits(normalized.chars):
            diagonals, passages = self._regions(doc_positions, item_positions)
            for start in range(0, len(passages), _ALIGNMENTS_AT_ONCE):
                chunk = slice(start, start + _ALIGNMENTS_AT_ONCE)
                aligned = self._align(
                    normalized.chars, diagonals[chunk], passages[chunk]
                )
                if len(aligned[0]):
                    yield aligned

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (document positions, item positions) of shared q-grams for each chunk of text.

        Chunks overlap by more than the maximum match length.
        """
        hashes = self._grams(chars)
        doc_positions = np.flatnonzero(self.occupied.take(hashes >> self.shift))
        hashes = hashes[doc_positions]
        slots = (hashes >> self.shift).astype(np.intp)
        slot_starts = self.slots[slots]
        counts = self.slots[slots + 1] - slot_starts
        overlap = self.rule.length + self.rule.band
        chunk_starts = np.unique(
            find_run_starts(lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE)
            // overlap
            * overlap
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(doc_positions)]):
            chunk = slice(start, end + overlap)
            entries = concat_ranges(slot_starts[chunk], counts[chunk])
            is_hit = self.grams[entries] == np.repeat(hashes[chunk], counts[chunk])
            yield np.repeat(doc_positions[chunk], counts[chunk])[is_hit], self.places[
                entries[is_hit]
            ]

    def _regions(
        self, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (band start diagonals, passages) for candidates that meet the q-gram threshold."""
        band_stride = self.rule.band // 2
        diagonal_offset = len(self.chars) + self.rule.band
        keys = (
            (doc_positions - item_positions + diagonal_offset) // band_stride
        ) << 32 | item_positions
        keys = np.concatenate([keys, keys - (1 << 32)])
        keys.sort()

        last_hit_indices = (
            np.arange(len(keys)) + self.hits_needed[keys & 0xFFFFFFFF] - 1
        )
        spans = keys.take(last_hit_indices, mode="clip") - keys
        is_candidate = (spans <= self.rule.length - self.rule.q) & (
            last_hit_indices < len(keys)
        )
        bands = keys[is_candidate] >> 32
        span_starts = keys[is_candidate] & 0xFFFFFFFF
        spans = spans[is_candidate]

        first_passages = np.searchsorted(self.ends, span_starts + spans + self.rule.q)
        counts = np.maximum(
            np.searchsorted(self.starts, span_starts, "right") - first_passages, 0
        )
        regions = np.unique(
            np.repeat(bands, counts) << 32 | concat_ranges(first_passages, counts)
        )
        return (regions >> 32) * band_stride - diagonal_offset, regions & 0xFFFFFFFF

    def _align(
        self, chars: np.ndarray, diagonals: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run banded semi-global alignment and keep the matches within the edit budget."""
        band_width = self.rule.band
        starts = self.starts[passages]
        lengths = self.ends[passages] - starts
        rows = np.arange(lengths.max() + band_width)[:, None]
        passage_chars = self.chars.take(starts + rows, mode="clip")
        doc_chars = chars.take(starts + diagonals + rows, mode="clip")

        band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.zeros((band_width, len(passages)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                doc_chars[row : row + band_width] != passage_chars[row]
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)

        edits = costs.min(axis=0)
        ends = starts + lengths + diagonals + costs.argmin(axis=0)
        is_match = edits <= self.rule.edit_budget(lengths)
        return passages[is_match], edits[is_match].astype(np.int64), ends[is_match]

    def _by_passage(
        self,
        normalized: _NormalizedTexts,
        passages: np.ndarray,
        edits: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Table:
        starts = ends - (self.ends - self.starts)[passages]
        row_indices = (
            np.searchsorted(
                normalized.firsts, normalized.origins[(starts + ends) // 2], "right"
            )
            - 1
        )
        doc_starts = normalized.firsts[row_indices]
        doc_lengths = normalized.sizes[row_indices]
        occurrences = pa.table(
            {
                "row": row_indices,
                "item": self.item_of[passages],
                "passage": passages,
                "start": np.maximum(normalized.origins[starts] - doc_starts, 0),
                "end": np.minimum(
                    normalized.origins[ends - 1] + 1 - doc_starts, doc_lengths
                ),
                "edits": edits,
            }
        )
        return _merge_occurrences(occurrences, ["row", "item", "passage"])

    def _by_item(
        self, batch: pa.RecordBatch, passage_matches: pa.Table
    ) -> pa.RecordBatch:
        (merged,) = (
            _merge_occurrences(passage_matches, ["row", "item"])
            .combine_chunks()
            .to_batches()
        )
        item_indices = merged["item"].to_numpy()
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(merged["row"]),
                "item_id": self.item_ids.take(item_indices),
                **{name: merged[name] for name in ("start", "end", "edits")},
                "coverage": merged["passages"].to_numpy()
                / self.passage_counts[item_indices],
            }
        )


def _merge_occurrences(occurrences: pa.Table, keys: list[str]) -> pa.Table:
    """Compute the enclosing span, minimum edit distance and distinct passage count per key."""
    aggregations = [
        ("start", "min"),
        ("end", "max"),
        ("edits", "min"),
        ("passage", "count_distinct"),
    ]
    merged = occurrences.group_by(keys, use_threads=False).aggregate(aggregations)
    return merged.rename_columns([*keys, "start", "end", "edits", "passages"])
