"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three layers of random sign flips and Hadamard transforms approximate a random rotation. A direction
hashes to the signed axis closest to it after rotation. A bucket ID concatenates the hashes from
several rotations, the last of which may use only a subset of the axes.
"""

from __future__ import annotations

import numpy as np

_LAYERS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to rows of power-of-two length."""
    dim = vectors.shape[-1]
    for _ in range(dim.bit_length() - 1):
        even, odd = vectors[..., ::2], vectors[..., 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=-1)
    return vectors / np.sqrt(dim)


class CrossPolytopeLSH:
    """Hashes directions from `centre` into `tables` independent tables of 2 ** `bits` buckets."""

    def __init__(self, centre: np.ndarray, tables: int, bits: int, seed: int) -> None:
        self.centre = centre
        self.tables = tables
        self.bits = bits
        self._size = 1 << (len(centre) - 1).bit_length()
        full_hashes, extra_bits = divmod(bits, self._size.bit_length())
        self._axes = [self._size] * full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (len(self._axes), _LAYERS, tables, self._size)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the best buckets to probe as [vector, table, rank], each vector's own first.

        The larger a vector's projection onto an axis, the more likely a neighbour hashes to it, so
        a bucket's score is the sum of those projections. Bucket IDs are unique across tables.
        """
        buckets = np.tile(np.arange(self.tables)[:, None], (len(vectors), 1, 1))
        scores = np.zeros(buckets.shape)
        for signs, num_axes in zip(self._signs, self._axes):
            rotated = self._rotated(vectors, signs)[..., :num_axes]
            projections = np.concatenate([rotated, -rotated], axis=-1)
            sums = (scores[..., None] + projections[:, :, None, :]).reshape(
                *scores.shape[:2], -1
            )
            top_idx = _top_k_indices(sums, probes)
            scores = np.take_along_axis(sums, top_idx, axis=-1)
            prefix_idx, vertex = np.divmod(top_idx, 2 * num_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_idx, axis=-1) * 2 * num_axes + vertex
            )
        return buckets

    def rows_at_once(self, probes: int) -> int:
        """Return a batch size that limits the memory use of `buckets` to tens of megabytes."""
        return max((1 << 20) // (self.tables * probes * self._size), 1)

    def _rotated(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        centred = vectors - self.centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        unit_vectors = centred / np.where(norms > 0, norms, 1)
        rotated = np.pad(unit_vectors, ((0, 0), (0, self._size - len(self.centre))))[
            :, None, :
        ]
        for layer_signs in signs:
            rotated = hadamard_transform(rotated * layer_signs)
        return rotated


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values along the last axis, largest first."""
    if k == 1:
        return values.argmax(axis=-1, keepdims=True)
    return np.argsort(-values, axis=-1, kind="stable")[..., :k]
