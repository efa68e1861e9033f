"""Rerank each query's candidate vectors by exact distance within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm.batches import get_positions_in_runs, find_run_starts

PAIR_SCHEMA = "query_id long, vec_id long, score double"

_PAIR_BATCH_SIZE = 1 << 15
_PAIR_BUFFER_SIZE = 1 << 20


class Vectors(NamedTuple):
    """Vector IDs and a double-precision matrix with one row per ID."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Vectors:
        """Build from the vec_id and embedding columns of a non-empty batch."""
        values = batch["embedding"].flatten().to_numpy().astype(float)
        return cls(batch["vec_id"].to_numpy(), values.reshape(len(batch), -1))

    def take(self, rows: slice | np.ndarray) -> Vectors:
        """Return the vectors at the given row indices."""
        return Vectors(self.ids[rows], self.values[rows])


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_nearest_pairs(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[Pairs]:
    """Yield (query IDs, candidate IDs, distances) that include each query's `k` nearest candidates.

    Candidates are shortlisted with a matrix product, allowing for rounding error. Distances are
    then computed directly, so a pair gets the same distance in every bucket and task.
    """
    squared_norms = (candidates.values**2).sum(axis=1)
    kth = min(k, len(candidates.ids)) - 1
    batch_size = max(_PAIR_BATCH_SIZE // len(candidates.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        query_ids, query_values = queries.take(slice(start, start + batch_size))
        approx_scores = squared_norms - 2 * query_values @ candidates.values.T
        tolerance = 1e-12 * ((query_values**2).sum(axis=1) + squared_norms.max())
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        rows, columns = np.nonzero(approx_scores <= threshold[:, None])
        distances = np.sqrt(
            ((query_values[rows] - candidates.values[columns]) ** 2).sum(axis=1)
        )
        yield query_ids[rows], candidates.ids[columns], distances


def find_pairs_in_cells(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[Pairs]:
    """Run `find_nearest_pairs` on rows sorted by `cell`, then candidates before queries (`asks`).

    Each query is compared with the candidates in its `buckets`. Only one cell's candidates are
    buffered, so any number of queries can be streamed through a cell.
    """
    current_cell, candidates = None, []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.union1d(find_run_starts(cells), find_run_starts(is_query)), len(batch)]
        ):
            if cells[start] != current_cell:
                current_cell, candidates = cells[start], []
            if not is_query[start]:
                candidates.append(batch[start:end])
            elif candidates:
                yield from _find_pairs_in_buckets(
                    batch[start:end], pa.concat_batches(candidates), k
                )


def stream_top_k_pairs(
    pair_batches: Iterable[Pairs], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer pairs and yield each query's `k` nearest distinct pairs on every flush."""
    buffer, num_buffered = [], 0
    for pairs in pair_batches:
        buffer.append(pairs)
        num_buffered += len(pairs[0])
        if num_buffered >= _PAIR_BUFFER_SIZE:
            yield _select_top_k(buffer, k)
            buffer, num_buffered = [], 0
    if buffer:
        yield _select_top_k(buffer, k)


def _find_pairs_in_buckets(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[Pairs]:
    query_vecs = Vectors.of(queries)
    candidate_vecs = Vectors.of(candidates)
    bucket_rows = _group_rows_by_bucket(candidates)
    for bucket, query_rows in _group_rows_by_bucket(queries).items():
        if bucket in bucket_rows:
            yield from find_nearest_pairs(
                query_vecs.take(query_rows), candidate_vecs.take(bucket_rows[bucket]), k
            )


def _group_rows_by_bucket(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    buckets = batch["buckets"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(batch)), batch["buckets"].value_lengths().to_numpy())
    order = np.argsort(buckets, kind="stable")
    run_starts = find_run_starts(buckets[order])
    return dict(
        zip(buckets[order[run_starts]].tolist(), np.split(rows[order], run_starts[1:]))
    )


def _select_top_k(buffer: list[Pairs], k: int) -> pa.RecordBatch:
    query_ids, vec_ids, distances = map(np.concatenate, zip(*buffer))
    order = np.lexsort((vec_ids, distances, query_ids))
    order = order[
        np.union1d(find_run_starts(query_ids[order]), find_run_starts(vec_ids[order]))
    ]
    order = order[get_positions_in_runs(query_ids[order]) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[order],
            "vec_id": vec_ids[order],
            "score": distances[order],
        }
    )
