"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply `slice_batch` to each of a task's batches, then release unused memory."""
    for batch in batches:
        yield from slice_batch(batch, target_bytes)
    release_memory()


def slice_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose `text` column exceeds `target_bytes` by at most one row."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    slice_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, and both the Arrow and glibc allocators retain freed memory.
    Without this, a worker would hold the peak allocation of both indefinitely.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_words(texts: pa.Array, separator: str | None = None) -> TokenizedTexts:
    """Split texts on the `separator` regex, or on ASCII whitespace by default."""
    if separator is None:
        word_lists = pc.ascii_split_whitespace(texts)
    else:
        word_lists = pc.split_pattern_regex(texts, separator)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    filtered_offsets = offsets - np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), filtered_offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    run_starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(values))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = np.repeat(starts - np.cumsum(lengths, dtype=np.int64) + lengths, lengths)
    return shifts + np.arange(len(shifts))
