"""Word shingles and their MinHash signatures.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. Its shingles are the
distinct n-grams of `width` words. A shorter text yields one shingle, and an empty text yields none.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    mix64,
    split_words,
)


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes per text, with text i at `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def exact_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as tuples of words."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hashed_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return the sorted, deduplicated shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolling_hashes = padded[:-width]
    for shift in range(1, width):
        rolling_hashes = mix64(rolling_hashes) + padded[shift : shift - width]

    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    unique_mask = np.ones(len(hashes), bool)
    unique_mask[1:] = hashes[1:] != hashes[:-1]
    unique_mask[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(hashes[unique_mask], lengths_to_offsets(unique_mask)[offsets])


def compute_minhashes(
    shingle_sets: ShingleSets, num_hashes: int, dtype: type = np.uint32
) -> np.ndarray:
    """Return `num_hashes` MinHash values per set, one per permutation. Empty sets get zeros."""
    values = shingle_sets.hashes.astype(dtype)
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(dtype) | 1
    non_empty = np.flatnonzero(np.diff(shingle_sets.bounds))
    signatures = np.zeros((len(shingle_sets.bounds) - 1, num_hashes), dtype)
    for column, multiplier in enumerate(multipliers):
        signatures[non_empty, column] = np.minimum.reduceat(
            values * multiplier, shingle_sets.bounds[non_empty]
        )
    return signatures
