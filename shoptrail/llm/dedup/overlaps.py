"""Exact set similarity on full shingle sets: pair verification and candidate filtering."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import offsets_to_parent_indices, slice_batches
from shoptrail.llm.dedup.shingles import exact_shingles, hashed_shingles
from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join, spread
from shoptrail.sources.scratch import materialize_as_parquet

# A parity bitmap has one bit per hash bucket, set if the bucket has an odd number of shingles.
_PARITY_WORDS = 16
# Documents that share a shingle are joined in tiles of about this many documents per side.
_TILE_SIZE = 64
_TILE_KEYS = ["shingle", "row", "column"]


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the `pairs` (doc_id, other) whose exact Jaccard similarity meets the threshold."""
    other_texts = texts.select(
        F.col("doc_id").alias("other"), F.col("text").alias("other_text")
    )
    # Join on the skewed key last so Spark can split it and the replicated texts are not shuffled.
    text_pairs = pairs.join(texts.select("doc_id", "text"), "doc_id").join(
        other_texts, "other"
    )
    filter_fn = partial(_filter_similar_pairs, width=width, min_percent=min_percent)
    return materialize_as_parquet(
        text_pairs.mapInArrow(filter_fn, "doc_id long, other long")
    )


def find_cross_component_candidates(
    docs: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return candidate pairs (doc_id, other) covering every edge between components of `docs`.

    `docs` has doc_id, component and text. With shingles ordered by ascending frequency, the overlap
    of two sets is bounded by their suffixes from the first shared shingle. This prefix filter
    excludes documents that only share a passage without pairing them. Documents in a shingle's
    dominant component are not paired with each other either, so the cost of a large duplicate
    cluster is linear in its size. Remaining pairs are dropped during the join if the Hamming
    distance between their parity bitmaps is too large.
    """
    schema = "doc_id long, component long, size long, shingles array<long>, parity array<long>"
    shingle_sets = materialize_as_parquet(
        docs.mapInArrow(partial(_build_shingle_lists, width=width), schema)
    )
    prefix_shingles = _select_prefix_shingles(shingle_sets, min_percent)
    can_be_smaller = F.col("reach") >= F.col("size")
    shingle_stats = (
        prefix_shingles.filter(can_be_smaller)
        .groupBy("shingle", "component")
        .agg(
            F.count("*").alias("held"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("held", "component"))["component"].alias("leader"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    candidates = materialize_as_parquet(
        prefix_shingles.join(prepare_for_skew_join(shingle_stats), "shingle")
        .filter(
            (F.col("reach") >= F.col("least_size"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select(
            *prefix_shingles.columns,
            (F.col("component") == F.col("leader")).alias("leads"),
        )
        .join(
            shingle_sets.select("doc_id", "size", "parity").distinct(),
            ["doc_id", "size"],
        )
    )
    smaller = candidates.filter(can_be_smaller)
    is_dominant = F.col("leads")
    return (
        _join_candidate_pairs(candidates.filter(~is_dominant), smaller, min_percent)
        .unionByName(
            _join_candidate_pairs(
                candidates.filter(is_dominant),
                smaller.filter(~is_dominant),
                min_percent,
            )
        )
        .distinct()
    )


def _select_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Select the shingles that could be the first shared with a match in another component.

    `reach` is the maximum set size of such a match.
    """
    doc_shingles = shingle_sets.select(
        "doc_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") < F.max("component")
    cross_component_shingles = materialize_as_parquet(
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_components.alias("spans"))
        .filter("spans")
        .drop("spans")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("holders"), "shingle"
    )
    overlap = F.col("overlap").cast("long")
    max_match_size = F.floor(overlap * (100 + min_percent) / min_percent) - F.col(
        "size"
    )
    return materialize_as_parquet(
        doc_shingles.join(broadcast_if_small(cross_component_shingles), "shingle")
        .withColumn("overlap", F.dense_rank().over(frequency_window))
        .filter(100 * overlap >= min_percent * F.col("size"))
        .select("shingle", "doc_id", "component", "size", max_match_size.alias("reach"))
    )


def _assign_tiles(larger: DataFrame, smaller: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so a join on `_TILE_KEYS` yields each pair exactly once per shingle."""
    row_counts, column_counts = (
        df.groupBy("shingle").agg(F.ceil(F.count("*") / _TILE_SIZE).alias(count_col))
        for df, count_col in ((larger, "rows"), (smaller, "columns"))
    )
    grid_sizes = prepare_for_skew_join(row_counts.join(column_counts, "shingle"))

    def add_tile_keys(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid_sizes, "shingle")
            .withColumn(salt_col, F.pmod(F.xxhash64("doc_id"), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
        )

    return add_tile_keys(larger, "row", "column"), add_tile_keys(
        smaller, "column", "row"
    )


def _join_candidate_pairs(
    larger: DataFrame, smaller: DataFrame, min_percent: int
) -> DataFrame:
    larger, smaller = _assign_tiles(larger, smaller)
    # The Hamming distance is a lower bound on the size of the sets' symmetric difference.
    parity_diffs = (
        F.expr(f"a.parity[{n}] ^ b.parity[{n}]") for n in range(_PARITY_WORDS)
    )
    hamming_distance = sum(map(F.bit_count, parity_diffs))
    return (
        spread(larger, *_TILE_KEYS)
        .alias("a")
        .join(smaller.alias("b"), _TILE_KEYS)
        .filter(F.col("a.component") != F.col("b.component"))
        .filter(F.col("a.size").between(F.col("b.size"), F.col("b.reach")))
        .filter(F.col("b.size") <= F.col("a.reach"))
        .filter(
            (100 + min_percent) * hamming_distance
            <= (100 - min_percent) * F.expr("a.size + b.size")
        )
        .select(F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("other"))
    )


def _build_shingle_lists(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = hashed_shingles(batch["text"], width)
        hashes = shingle_sets.hashes.view(np.int64)
        parities = np.zeros((len(batch), _PARITY_WORDS), np.int64)
        word_indices = (
            offsets_to_parent_indices(shingle_sets.bounds) * _PARITY_WORDS
            + (hashes >> 6) % _PARITY_WORDS
        )
        np.bitwise_xor.at(parities.reshape(-1), word_indices, 1 << (hashes & 63))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "component": batch["component"],
                "size": np.diff(shingle_sets.bounds),
                "shingles": pa.ListArray.from_arrays(shingle_sets.bounds, hashes),
                "parity": list(parities),
            }
        )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    cached_text, other_shingles = None, set()
    for batch in batches:
        mask = []
        for text, other_text in zip(batch["text"], batch["other_text"]):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = exact_shingles(other_text.as_py(), width)
            shingles = exact_shingles(text.as_py(), width)
            overlap = len(shingles & other_shingles)
            mask.append(
                100 * overlap
                >= min_percent * (len(shingles) + len(other_shingles) - overlap)
                > 0
            )
        yield batch.select(["doc_id", "other"]).filter(pa.array(mask, pa.bool_()))
