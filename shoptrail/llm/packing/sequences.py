"""Pack lexically related documents into training sequences.

Each document's shard key is one of its terms, sampled by weight so that similar documents tend to
get the same key. A single shuffle therefore produces fixed-size topical shards. A task indexes a
shard and fills context windows: first a seed document, then the unused documents with the highest
BM25 scores for it. A document that overflows is split, and its remainder seeds the next window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    release_memory,
    find_run_starts,
    mix64,
    slice_batches,
    slice_batch,
)
from shoptrail.llm.corpus import select_texts
from shoptrail.llm.packing.bm25 import (
    TERM_SLICE_BYTES,
    CorpusStatistics,
    InvertedIndex,
    Postings,
    compute_corpus_statistics,
)
from shoptrail.llm.packing.tokens import ID_BYTES, Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Per-document memory overhead, excluding the text. This caps the number of documents per shard.
_ROW_BYTES = 256
# Maximum fraction of a shard taken up, on average, by the documents routed by a single term.
_TERM_SHARE = 1 / 16


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: `window` size in tokens, end-of-document token id, query and shard sizes.

    A task needs about ten times `shard_bytes` of memory.
    """

    window: int = 2048
    end_id: int = 1
    query_terms: int = 24
    shard_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window, self.query_terms) < 1
            or not 0 < self.shard_bytes <= 1 << 27
        ):
            raise ValueError(
                f"Sizes must be positive and a shard at most 128 MiB: {self}"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences and return one row per document piece.

    Each document is encoded with a `tokenizers` file into `doc_tokens` tokens, the last being the
    end-of-document token. A piece covers `length` tokens from `start`, stored as little-endian
    32-bit integers in `ids`, and is placed at `offset` in `sequence_id`. Every sequence is full
    except the last of each shard. The result does not depend on how `docs` is partitioned, and
    retrieval ties go to the smaller doc_id.

    A null or empty text yields only the end-of-document token, and a long text spans multiple
    sequences. Every row is packed, including duplicates and rows with a null doc_id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = select_texts(docs)
    statistics = compute_corpus_statistics(texts)
    total_bytes = statistics.size + _ROW_BYTES * statistics.documents
    shards = max(math.ceil(total_bytes / packing.shard_bytes), 1)
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    assign_shards = partial(
        _assign_shards, statistics=statistics, shards=shards, packing=packing
    )
    pack_shards = partial(
        _pack_shards, statistics=statistics, definition=definition, packing=packing
    )
    return (
        texts.withColumn("luck", F.xxhash64("doc_id", "text"))
        .mapInArrow(assign_shards, "doc_id long, text string, shard int")
        .repartitionById(min(shards, max_partitions), "shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_shards, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Returns (sequence_id, ids, lengths), where `lengths` lists the token count of each piece.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch],
    statistics: CorpusStatistics,
    shards: int,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TERM_SLICE_BYTES):
        row_hashes = batch["luck"].to_numpy().view(np.uint64)
        docs, terms = _sample_terms(statistics.weighted(batch["text"]), statistics)
        doc_bytes = pc.binary_length(batch["text"]).to_numpy()[docs] + float(_ROW_BYTES)
        num_salts = np.ceil(
            statistics.holders(terms) * doc_bytes / (_TERM_SHARE * packing.shard_bytes)
        )
        shard_keys = row_hashes.copy()
        shard_keys[docs] = mix64(terms.view(np.uint64)) + row_hashes[
            docs
        ] % num_salts.astype(np.uint64)
        shard_ids = pa.array((mix64(shard_keys) % np.uint64(shards)).astype(np.int32))
        yield batch.select(["doc_id", "text"]).append_column("shard", shard_ids)


def _sample_terms(
    postings: Postings, statistics: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one term by weight from each document that has terms, returning (docs, terms).

    Each term hashes to an exponential variate that is the same in every document. The variate is
    divided by the term's weight, and the smallest result is selected. Terms that occur in only one
    document rank last.
    """
    docs, terms, weights = postings
    uniform = ((mix64(terms.view(np.uint64)) >> 40).astype(np.float32) + 0.5) / (
        1 << 24
    )
    sample_keys = np.where(
        statistics.holders(terms) > 1, -np.log(uniform) / weights, np.inf
    )
    doc_starts = find_run_starts(docs)
    min_keys = np.repeat(
        np.minimum.reduceat(sample_keys, doc_starts),
        np.diff(doc_starts, append=len(docs)),
    )
    selected = np.flatnonzero(sample_keys == min_keys)
    selected = selected[find_run_starts(docs[selected])]
    return docs[selected], terms[selected]


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    statistics: CorpusStatistics,
    definition: str,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        )
    )
    for shard_id, shard_batches in groupby(
        runs, key=lambda run: run["shard"][0].as_py()
    ):
        yield from _pack_shard(
            shard_id,
            *_read_shard(shard_batches, statistics, encoder, packing.end_id),
            packing,
        )
        release_memory()


def _pack_shard(
    shard_id: int,
    doc_ids: pa.Array,
    token_ids: list[bytes],
    posting_chunks: list[Postings],
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    # Release the memory used for tokenization, and free each postings chunk once it is indexed.
    release_memory()
    index = InvertedIndex(
        (posting_chunks.pop(0) for _ in range(len(posting_chunks))), len(token_ids)
    )
    token_counts = np.array([len(ids) // ID_BYTES for ids in token_ids])
    find_neighbours = partial(index.neighbours, query_terms=packing.query_terms)

    for pieces in batched(
        _fill_windows(token_counts.tolist(), find_neighbours, packing.window), 1024
    ):
        docs, starts, lengths, positions = np.array(pieces).T
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(docs),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[docs],
                "sequence_id": (shard_id << 32) + positions // packing.window,
                "offset": positions % packing.window,
                "ids": [
                    token_ids[doc][ID_BYTES * start : ID_BYTES * (start + length)]
                    for doc, start, length, _ in pieces
                ],
            }
        )


def _read_shard(
    batches: Iterator[pa.RecordBatch],
    statistics: CorpusStatistics,
    encoder: Encoder,
    end_id: int,
) -> tuple[pa.Array, list[bytes], list[Postings]]:
    """Return the document ids, token ids and BM25-weighted postings for a shard."""
    doc_ids, posting_chunks = [], []

    def iter_texts() -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            for chunk in slice_batch(batch, TERM_SLICE_BYTES):
                docs, terms, weights = statistics.weighted(chunk["text"])
                posting_chunks.append(Postings(docs + len(doc_ids), terms, weights))
                doc_ids.extend(chunk["doc_id"].to_pylist())
            yield batch["text"]

    token_ids = encoder.encode(iter_texts())
    for doc, ids in enumerate(token_ids):
        token_ids[doc] = ids + end_id.to_bytes(ID_BYTES, "little")
    return pa.array(doc_ids, pa.int64()), token_ids, posting_chunks


def _fill_windows(
    token_counts: list[int],
    find_neighbours: Callable[[int, np.ndarray], Iterator[int]],
    window_size: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield pieces as (document index, start, length, position in the shard's token stream)."""
    is_unused = np.ones(len(token_counts), bool)
    unused_docs = (doc for doc in range(len(token_counts)) if is_unused[doc])
    position, seed_doc, candidates = 0, None, iter(())
    for _ in token_counts:
        if seed_doc is not None:
            seed_doc, candidates = None, find_neighbours(seed_doc, is_unused)
        doc = next(candidates, None)
        if doc is None:
            seed_doc = doc = next(unused_docs)
        is_unused[doc] = False
        if position % window_size + token_counts[doc] >= window_size:
            seed_doc = doc

        start = 0
        while start < token_counts[doc]:
            length = min(
                token_counts[doc] - start, window_size - position % window_size
            )
            yield doc, start, length, position
            start = start + length
            position = position + length
