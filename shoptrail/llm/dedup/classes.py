"""Near-duplicate document clustering.

1. Compute a shingle set digest and a MinHash signature for each text in a single pass. Documents
   with identical sets are deduplicated to one representative.
2. Generate candidate pairs from each document's longest-common-prefix neighbours in the LSH forest.
   Verify the best candidates on the full sets and merge the edges into connected components.
3. Skip the forest regions whose documents all belong to one component. Run an exact filter on the
   documents in the remaining regions to find the missing edges.

An edge is therefore missed only if its documents share no region in any tree, regardless of how
large the regions are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import slice_batches
from shoptrail.llm.corpus import select_texts, exclude_documents
from shoptrail.llm.dedup.forest import LABEL_BYTES, LSHForest
from shoptrail.llm.dedup.overlaps import verify_pairs, find_cross_component_candidates
from shoptrail.llm.dedup.shingles import hashed_shingles, compute_minhashes
from shoptrail.operators.graphs import connected_components, assign_group_ids
from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join
from shoptrail.sources.scratch import materialize_as_parquet


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Two documents share an edge if their sets of `width`-word shingles have a Jaccard similarity of
    at least `min_percent` percent. component_id is the smallest doc_id in the connected component,
    and only that document is marked `kept`. There are no false positive edges. If `forest` is
    omitted, one is sized for a false negative rate below six in a million at the threshold.

    Null and empty texts have no shingles and no edges. Texts are never truncated. Duplicate rows
    each produce an output row, and rows with the same doc_id count as one document. A row with a
    null doc_id has no edges, gets a null component_id and is kept.
    """
    forest = forest or LSHForest.for_similarity(min_percent / 100)
    texts = select_texts(docs)
    sketches = _with_representative(texts, width, forest)
    entries = forest.plant(sketches.filter("size > 0 AND doc_id = representative"))
    candidate_ids = broadcast_if_small(
        materialize_as_parquet(entries.select("doc_id").distinct())
    )
    candidate_docs = materialize_as_parquet(texts.join(candidate_ids, "doc_id", "semi"))

    candidate_pairs = _select_candidate_pairs(forest.neighbours(entries), min_percent)
    edges = verify_pairs(candidate_pairs, candidate_docs, width, min_percent)
    components = _find_connected_components(edges)

    unresolved = candidate_docs.join(
        broadcast_if_small(_find_unresolved_documents(entries, components)), "doc_id"
    )
    cross_component_edges = verify_pairs(
        find_cross_component_candidates(unresolved, width, min_percent),
        candidate_docs,
        width,
        min_percent,
    )
    if not cross_component_edges.isEmpty():
        components = _find_connected_components(
            edges.unionByName(cross_component_edges)
        )

    component_lookup = broadcast_if_small(
        components.toDF("representative", "component")
    )
    component_id = F.coalesce("component", "representative")
    return sketches.join(component_lookup, "representative", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` keeps, with all their columns.

    Rows with the same doc_id are deduplicated to the one whose text sorts first.
    """
    dedup_status = (
        cluster_near_duplicates(docs, width, min_percent, forest)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicates = materialize_as_parquet(dedup_status.filter("NOT kept OR rows > 1"))
    unaffected_docs = exclude_documents(docs, duplicates)
    duplicate_ids = duplicates.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    row_struct = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    deduplicated = (
        docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by(row_struct, F.struct("text")).alias("row"))
    )
    return unaffected_docs.unionByName(deduplicated.select("row.*"))


def _with_representative(texts: DataFrame, width: int, forest: LSHForest) -> DataFrame:
    """Return (doc_id, size, signature, representative) for each text.

    The representative is the smallest doc_id with an identical shingle set.
    """
    sketch_fn = partial(_compute_sketches, width=width, labels=forest.labels)
    schema = "doc_id long, size long, digest binary, signature binary"
    sketches = materialize_as_parquet(texts.mapInArrow(sketch_fn, schema))
    duplicate_digests = materialize_as_parquet(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    representative = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")
    )
    return sketches.join(
        broadcast_if_small(duplicate_digests), "digest", "left"
    ).select("doc_id", "size", "signature", representative.alias("representative"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, labels: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = hashed_shingles(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
            for start, end in pairwise(shingle_sets.bounds)
        ]
        signatures = compute_minhashes(shingle_sets, labels).astype(f">u{LABEL_BYTES}")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(shingle_sets.bounds),
                "digest": digests,
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _select_candidate_pairs(neighbours: DataFrame, min_percent: int) -> DataFrame:
    """Pair each document with its best region centre and lower-id neighbour, by shared labels.

    Considering only lower ids makes a group's pairs form a spanning tree, not reciprocal pairs.
    """
    size_cols = ("size", "other_size")
    return (
        neighbours.filter(
            100 * F.least(*size_cols) >= min_percent * F.greatest(*size_cols)
        )
        .filter("central OR other < doc_id")
        .groupBy("doc_id", "central", "other")
        .agg(F.sum("depth").alias("labels"))
        .groupBy("doc_id", "central")
        .agg(F.max(F.struct("labels", "other"))["other"].alias("other"))
        .drop("central")
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component) for each vertex, labelling components by their smallest id."""
    members = connected_components(edges.toDF("item_a", "item_b"))
    assignments = assign_group_ids(members, "component").select(
        "item_id", "component_id"
    )
    return materialize_as_parquet(assignments.toDF("doc_id", "component"))


def _find_unresolved_documents(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return (doc_id, component) for documents that share a region with another component."""
    assignments = entries.join(broadcast_if_small(components), "doc_id", "left").select(
        "region", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    regions = assignments.groupBy("region").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_regions = prepare_for_skew_join(regions.filter("mixed"))
    return materialize_as_parquet(
        assignments.join(mixed_regions, "region", "semi").drop("region").distinct()
    )
