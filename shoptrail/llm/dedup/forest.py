"""A DataFrame implementation of an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts documents by its own slice of the MinHash signature, whose values are called labels.
Documents that share a prefix form a node. A region is the LSH bucket for a prefix of `root_depth`
labels. Oversized nodes are split by extending the prefix one label at a time, so dense parts of the
corpus are partitioned more finely than sparse ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join
from shoptrail.sources.scratch import materialize_as_parquet

LABEL_BYTES = 2

# Above this many trees, reducing the root depth is cheaper than using longer signatures.
_MANY_TREES_THRESHOLD = 128


@dataclass(frozen=True)
class LSHForest:
    """LSH forest configuration. A node with more than `leaf_size` documents is oversized."""

    trees: int = 32
    root_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.leaf_size) < 1
            or not 0 < self.root_depth < self.max_depth
        ):
            raise ValueError(
                f"Sizes must be positive and root_depth below max_depth: {self}"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 6e-6
    ) -> LSHForest:
        """Size a forest for a false negative rate of at most `max_miss_rate` at `similarity`."""
        if not (0 < similarity <= 1 and 0 < max_miss_rate < 1):
            raise ValueError(
                f"Expected shares above 0, not {similarity} and {max_miss_rate}"
            )
        if cls().miss_chance(similarity) <= max_miss_rate:
            return cls()
        for depth in range(cls.root_depth, 0, -1):
            num_trees = math.ceil(
                math.log(max_miss_rate) / math.log1p(-(similarity**depth))
            )
            if num_trees <= _MANY_TREES_THRESHOLD:
                break
        return cls(num_trees, depth)

    @property
    def labels(self) -> int:
        """The number of MinHash values in a signature."""
        return self.trees * self.max_depth

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no region."""
        return (1 - similarity**self.root_depth) ** self.trees

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build index entries (doc_id, size, tree, key, region, crowd), omitting singleton regions.

        `signatures` has doc_id, size and signature. `crowd` is the region's document count.
        """
        key_bytes = LABEL_BYTES * self.max_depth
        key = F.substring("signature", F.col("tree") * key_bytes + 1, key_bytes)
        entries = (
            signatures.withColumn(
                "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
            )
            .select("doc_id", "size", "tree", key.alias("key"))
            .withColumn("region", _node_hash(F.lit(self.root_depth)))
        )
        region_counts = entries.groupBy("region").agg(F.count("*").alias("crowd"))
        shared_regions = materialize_as_parquet(
            region_counts.filter(F.col("crowd") > 1)
        )
        return materialize_as_parquet(
            entries.join(broadcast_if_small(shared_regions), "region")
        )

    def neighbours(self, entries: DataFrame) -> DataFrame:
        """Find each document's longest-common-prefix neighbours.

        Returns (doc_id, size, other, other_size, depth, central). Within a leaf, the neighbours are
        the previous and next documents in sort order, and `depth` is the common prefix length. In
        an oversized region, each document is also paired with the most `central` one. That document
        has the greatest total depth in oversized nodes across all trees, as is typical of an
        original among its copies. Each tree therefore yields up to three rows per document.
        """
        entries_with_depth = materialize_as_parquet(self._descended(entries))
        columns = ("doc_id", "size", "other", "other_size", "depth")
        return (
            self._adjacent(entries_with_depth)
            .select(*columns, F.lit(False).alias("central"))
            .unionByName(
                _with_centre(entries_with_depth).select(
                    *columns, F.lit(True).alias("central")
                )
            )
            .filter(F.col("doc_id") != F.col("other"))
        )

    def _descended(self, entries: DataFrame) -> DataFrame:
        """Add the `depth` of each entry's deepest oversized node, or null if there is none."""
        is_oversized = F.col("crowd") > self.leaf_size
        entries_with_depth = entries.withColumn(
            "depth", F.when(is_oversized, self.root_depth)
        )
        levels = {
            f"level{n}": n for n in range(self.root_depth + 1, self.max_depth + 1)
        }
        oversized_nodes = broadcast_if_small(
            materialize_as_parquet(
                entries.filter(is_oversized)
                .withColumns(
                    {level: _node_hash(F.lit(depth)) for level, depth in levels.items()}
                )
                .rollup(*levels)
                .count()
                .filter(F.col("count") > self.leaf_size)
                .select(
                    F.coalesce(*reversed(levels)).alias("node"),
                    F.lit(True).alias("crowded"),
                )
            )
        )
        for depth in levels.values():
            entries_with_depth = (
                entries_with_depth.withColumn("node", _node_hash(F.lit(depth)))
                .join(oversized_nodes, "node", "left")
                .withColumn(
                    "depth", F.when(F.col("crowded"), depth).otherwise(F.col("depth"))
                )
                .drop("node", "crowded")
            )
        return entries_with_depth

    def _adjacent(self, entries: DataFrame) -> DataFrame:
        leaf_depth = F.coalesce(F.col("depth") + 1, F.lit(self.root_depth))
        leaf_entries = entries.filter(leaf_depth <= self.max_depth).select(
            "doc_id", "size", "key", _node_hash(leaf_depth).alias("leaf")
        )
        window = Window.partitionBy("leaf").orderBy("key", "doc_id")
        entry = F.struct("doc_id", "size", "key")
        adjacent_entries = F.array(
            F.lag(entry).over(window), F.lead(entry).over(window)
        )
        common_prefix_length = sum(
            (_prefix("key", depth) == _prefix("next.key", depth)).cast("int")
            for depth in range(1, self.max_depth + 1)
        )
        return (
            leaf_entries.withColumn("beside", adjacent_entries)
            .withColumn("next", F.explode(F.array_compact("beside")))
            .select(
                "doc_id",
                "size",
                F.col("next.doc_id").alias("other"),
                F.col("next.size").alias("other_size"),
                common_prefix_length.alias("depth"),
            )
        )


def _with_centre(entries: DataFrame) -> DataFrame:
    """Return entries in oversized regions, with the region's most central document as `other`."""
    oversized_entries = entries.filter(F.col("depth").isNotNull())
    centrality = oversized_entries.groupBy("doc_id").agg(
        F.sum("depth").alias("centrality")
    )
    most_central = F.min(
        F.struct((-F.col("centrality")).alias("rank"), "size", "doc_id")
    )
    centres = (
        oversized_entries.join(prepare_for_skew_join(centrality), "doc_id")
        .groupBy("region")
        .agg(
            most_central["doc_id"].alias("other"),
            most_central["size"].alias("other_size"),
        )
    )
    return oversized_entries.join(prepare_for_skew_join(centres), "region")


def _prefix(key_col: str, depth: Column | int) -> Column:
    return F.substring(key_col, 1, depth * LABEL_BYTES)


def _node_hash(depth: Column) -> Column:
    return F.xxhash64("tree", _prefix("key", depth))
