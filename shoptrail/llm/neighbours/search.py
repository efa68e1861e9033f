"""Batch approximate nearest neighbour search using multi-probe LSH and a shuffle on hash buckets.

The bucket count scales with the number of vectors, and buckets that share their leading axes form a
block. Each vector is shuffled to its block in every hash table. Each query is sent once per probed
block, with the list of buckets to probe there, so an extra probe usually adds a bucket id rather
than a copy of the vector. Oversized blocks are salted into cells, and their queries are replicated
to every cell.

The probe count is tuned on the data: a brute-force scan finds the exact neighbours for a sample of
the queries, and probes are added until the sample reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import find_run_starts
from shoptrail.llm.neighbours.hashing import CrossPolytopeLSH
from shoptrail.llm.neighbours.reranking import (
    PAIR_SCHEMA,
    Vectors,
    stream_top_k_pairs,
    find_nearest_pairs,
    find_pairs_in_cells,
)
from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join, spread
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import materialize_as_parquet

_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)


@dataclass(frozen=True)
class IndexSettings:
    """LSH index parameters and the target recall for probe tuning.

    Each vector is shuffled once per hash table. Fewer `tables` need more probes to reach the same
    `recall`, which reduces shuffle volume at the cost of more distance computations.

    A bucket holds about `bucket_rows` vectors. A cell, which a task keeps in memory, holds at most
    about `cell_rows`, and the average block up to half as many. `sample_rows` limits both the
    queries used to measure recall and the vectors whose mean is used to centre the hashes.
    """

    tables: int = 3
    bucket_rows: int = 32
    cell_rows: int = 4096
    recall: float = 0.97
    sample_rows: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.tables, self.bucket_rows, self.cell_rows, self.sample_rows)
        if min(sizes) < 1 or not 0 <= self.recall <= 1:
            raise ValueError(f"Sizes must be positive and recall from 0 to 1: {self}")

    @property
    def block_bits(self) -> int:
        """Number of low-order bits of a bucket id that identify the bucket within its block."""
        return max((self.cell_rows // self.bucket_rows).bit_length() - 2, 0)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns (query_id, rank, vec_id, score, sample_recall). Both inputs need vec_id and embedding
    columns, and a query never matches its own id. `score` is the exact Euclidean distance; ties go
    to the smaller vec_id. Queries with too few candidates are retried with more probes, so each has
    `k` rows unless there are too few vectors. `sample_recall` is the recall measured on a sample.

    Rows are dropped if the id is null, or the vector is null, all zeros, not of the most common
    dimension, or has a null or non-finite component. Duplicate ids keep the minimum vector.
    """
    spark = vectors.sparkSession
    vectors = materialize_as_parquet(_prepare_vectors(vectors))
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    vectors = vectors.filter(F.size("embedding") == dim)
    queries = materialize_as_parquet(
        _prepare_vectors(queries).filter(F.size("embedding") == dim)
    )
    if queries.isEmpty():
        return spark.createDataFrame([], _RESULT_SCHEMA)

    bits = max(round(math.log2(num_vectors / settings.bucket_rows)), 1)
    centre = _sample_vectors(vectors, settings.sample_rows).values.mean(axis=0)
    hashes = CrossPolytopeLSH(centre, settings.tables, bits, settings.seed)
    # Deduplicate queries by embedding. Fetch k + 1 neighbours, since one may be the query itself.
    distinct_queries = materialize_as_parquet(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    probes, recall = _tune_probes(
        hashes,
        vectors,
        _sample_vectors(distinct_queries, settings.sample_rows),
        k,
        settings,
    )
    neighbours = _Index(vectors, hashes, settings).search(
        distinct_queries, probes, k + 1
    )
    return _select_top_k_excluding_self(
        _expand_to_all_queries(neighbours, distinct_queries, queries), k
    ).select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("sample_recall")
    )


class _Index:
    """LSH index of materialized vectors, their buckets, and the cell count per oversized block."""

    def __init__(
        self, vectors: DataFrame, hashes: CrossPolytopeLSH, settings: IndexSettings
    ) -> None:
        self._hashes = hashes
        self._block_bits = settings.block_bits
        self._members = materialize_as_parquet(self._hashed(vectors, 1))
        by_block = self._members.select(
            F.explode("stops.block").alias("block")
        ).groupBy("block")
        cell_counts = by_block.agg(
            F.ceil(F.count("*") / settings.cell_rows).alias("cells")
        )
        self._full_blocks = broadcast_if_small(
            materialize_as_parquet(cell_counts.filter("cells > 1"))
        )

    def search(self, queries: DataFrame, probes: int, k: int) -> DataFrame:
        """Return the top `k` neighbours per query as (query_id, vec_id, score, rank).

        Starts with `probes` buckets per table and retries incomplete queries with more probes.
        """
        neighbours = materialize_as_parquet(self._probed(queries, probes, k))
        if probes >= 1 << self._hashes.bits:
            return neighbours
        completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = materialize_as_parquet(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if incomplete_queries.isEmpty():
            return neighbours
        retry_results = self.search(incomplete_queries, 4 * probes, k)
        return neighbours.join(completed_ids, "query_id", "semi").unionByName(
            retry_results
        )

    def _probed(self, queries: DataFrame, probes: int, k: int) -> DataFrame:
        num_cells = F.coalesce("cells", F.lit(1))
        salted_vectors = self._by_block(self._members).withColumns(
            {"part": F.pmod(F.xxhash64("vec_id"), num_cells), "asks": F.lit(False)}
        )
        replicated_queries = (
            self._by_block(self._hashed(queries, probes))
            .withColumn("part", F.explode(F.sequence(F.lit(0), num_cells - 1)))
            .withColumn("asks", F.lit(True))
        )
        cell_assignments = salted_vectors.unionByName(replicated_queries).select(
            F.xxhash64("block", "part").alias("cell"),
            "asks",
            "vec_id",
            "embedding",
            "buckets",
        )
        pairs = (
            spread(cell_assignments, "cell")
            .sortWithinPartitions("cell", "asks")
            .mapInArrow(
                lambda batches: stream_top_k_pairs(find_pairs_in_cells(batches, k), k),
                PAIR_SCHEMA,
            )
        )
        distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        return _select_top_k(distinct_pairs, k)

    def _hashed(self, vectors: DataFrame, probes: int) -> DataFrame:
        assign_blocks = partial(
            _with_probe_blocks,
            hashes=self._hashes,
            probes=probes,
            bits=self._block_bits,
        )
        blocks_ddl = "stops array<struct<block: long, buckets: array<int>>>"
        return vectors.mapInArrow(
            assign_blocks, f"{vectors.schema.toDDL()}, {blocks_ddl}"
        )

    def _by_block(self, hashed: DataFrame) -> DataFrame:
        exploded = hashed.select("vec_id", "embedding", F.inline("stops"))
        return exploded.join(self._full_blocks, "block", "left")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Only rows with a duplicate id are shuffled."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    vec_id = F.col("vec_id").cast("long")
    rows = vectors.filter(vec_id.isNotNull()).select(
        vec_id.alias("vec_id"), "embedding"
    )
    ids = rows.groupBy("vec_id").count().filter(F.col("count") > 1).select("vec_id")
    duplicate_ids = broadcast_if_small(materialize_as_parquet(ids))
    rows = rows.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    duplicate_groups = rows.join(duplicate_ids, "vec_id", "semi").groupBy("vec_id")
    deduplicated = duplicate_groups.agg(F.min("embedding").alias("embedding"))
    return rows.join(duplicate_ids, "vec_id", "anti").unionByName(deduplicated)


def _sample_vectors(vectors: DataFrame, sample_size: int) -> Vectors:
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    return Vectors.of(sample.combine_chunks().to_batches()[0])


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, "query_id", ["score", "vec_id"], k, "rank")


def _select_top_k_excluding_self(pairs: DataFrame, k: int) -> DataFrame:
    return _select_top_k(pairs.filter(F.col("query_id") != F.col("vec_id")), k)


def _expand_to_all_queries(
    neighbours: DataFrame, distinct_queries: DataFrame, queries: DataFrame
) -> DataFrame:
    """Join results for `distinct_queries` back to all `queries` as (query_id, vec_id, score)."""
    representatives = distinct_queries.withColumnRenamed("vec_id", "searched")
    return (
        queries.withColumnRenamed("vec_id", "query_id")
        .join(prepare_for_skew_join(representatives), "embedding")
        .join(
            prepare_for_skew_join(neighbours.withColumnRenamed("query_id", "searched")),
            "searched",
        )
        .select("query_id", "vec_id", "score")
    )


def _tune_probes(
    hashes: CrossPolytopeLSH,
    vectors: DataFrame,
    sample: Vectors,
    k: int,
    settings: IndexSettings,
) -> tuple[int, float]:
    """Return the probes per table needed for the target recall, and the sample recall achieved."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_results = (
            find_nearest_pairs(sample, Vectors.of(batch), k + 1) for batch in batches
        )
        return stream_top_k_pairs(
            (pairs for result in batch_results for pairs in result), k + 1
        )

    # Safe to broadcast: at most k rows per sampled query.
    nearest = F.broadcast(
        _select_top_k_excluding_self(
            vectors.mapInArrow(brute_force_search, PAIR_SCHEMA), k
        )
    )
    ground_truth = vectors.join(nearest, "vec_id").toArrow().combine_chunks()
    if not len(ground_truth):
        return 1, 1.0
    neighbour_buckets = hashes.buckets(Vectors.of(ground_truth.to_batches()[0]).values)[
        ..., 0
    ]
    query_ids = ground_truth["query_id"].to_numpy()

    max_probes = 16
    while True:
        probes_needed = np.empty(len(neighbour_buckets))
        for query_id, query in zip(*sample):
            hits = neighbour_buckets[query_ids == query_id][
                ..., None
            ] == hashes.buckets(query[None], max_probes)
            ranks = np.where(hits, np.arange(1, hits.shape[-1] + 1), np.inf)
            probes_needed[query_ids == query_id] = ranks.min(axis=(1, 2))
        probes = np.sort(probes_needed)[
            max(math.ceil(settings.recall * len(probes_needed)), 1) - 1
        ]
        if probes < np.inf:
            return int(probes), float((probes_needed <= probes).mean())
        max_probes *= 4


def _with_probe_blocks(
    batches: Iterator[pa.RecordBatch], hashes: CrossPolytopeLSH, probes: int, bits: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = hashes.rows_at_once(probes)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            buckets = hashes.buckets(Vectors.of(chunk).values, probes)
            yield chunk.append_column(
                "stops", group_buckets_by_block(buckets.reshape(len(chunk), -1), bits)
            )


def group_buckets_by_block(buckets: np.ndarray, bits: int) -> pa.ListArray:
    """Group each row of `buckets` by block, keeping the low `bits` bits of each bucket id."""
    num_rows, width = buckets.shape
    blocks, local_buckets = np.divmod(np.sort(buckets).ravel(), 1 << bits)
    row_offsets = np.arange(num_rows + 1) * width
    offsets = np.union1d(find_run_starts(blocks), row_offsets)
    bucket_lists = pa.ListArray.from_arrays(offsets, local_buckets.astype(np.int32))
    block_structs = pa.StructArray.from_arrays(
        [pa.array(blocks[offsets[:-1]]), bucket_lists], ["block", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, row_offsets), block_structs
    )
