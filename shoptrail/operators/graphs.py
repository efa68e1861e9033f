"""Iterative algorithms on item graphs, with intermediate results written to shared storage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import flows
from shoptrail.operators.baskets import (
    symmetrize_pairs,
    build_purchase_baskets,
    find_strong_pairs,
)
from shoptrail.operators.joins import prepare_for_skew_join
from shoptrail.sources.scratch import materialize_as_parquet

# Edges per shard; about 100 MB when packed.
SHARD_SIZE = 6_000_000

_CHECKPOINT_INTERVAL = 7


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (item_id, component) for every item in the undirected (item_a, item_b) `pairs`.

    Uses graph contraction: each node merges into the lowest-hash node among itself and its
    neighbours. Each hash seed is used for two iterations, which collapses a star of any size.
    Reseeding then removes a steady fraction of the nodes, so even a chain of n items takes only
    about log n iterations, each on a smaller graph than the last.
    """
    edges = materialize_as_parquet(pairs.select("item_a", "item_b"))
    parent_maps = []
    for iteration in count():
        seed = F.lit(iteration // 2)
        node_key, neighbour_key = (
            F.struct(
                F.xxhash64(seed, node_col).alias("luck"), F.col(node_col).alias("node")
            )
            for node_col in ("item_a", "item_b")
        )
        edges_by_node = symmetrize_pairs(edges).groupBy(F.col("item_a").alias("node"))
        parent_map = materialize_as_parquet(
            edges_by_node.agg(
                F.min(F.least(node_key, neighbour_key))["node"].alias("into")
            )
        )
        parent_maps.append(parent_map)
        edges = materialize_as_parquet(
            edges.join(parent_map.toDF("item_a", "a"), "item_a")
            .join(parent_map.toDF("item_b", "b"), "item_b")
            .filter(F.col("a") != F.col("b"))
            .select(
                F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    # Compose the mappings from the smallest graph first, so the full item set is joined only once.
    components = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        components = parent_map.join(
            components.toDF("into", "last"), "into", "left"
        ).select("node", F.coalesce("last", "into").alias("into"))
    return materialize_as_parquet(components.toDF("item_id", "component"))


def assign_group_ids(members: DataFrame, group_col: str) -> DataFrame:
    """Return (item_id, <group_col>_id, <group_col>_size); a group's id is its smallest item id."""
    group_stats = members.groupBy(group_col).agg(
        F.min("item_id").alias(f"{group_col}_id"),
        F.count("*").alias(f"{group_col}_size"),
    )
    return members.join(prepare_for_skew_join(group_stats), group_col).drop(group_col)


def copurchase_bundles(
    events: DataFrame, min_users: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Group items into bundles, the connected components formed by strong co-purchase pairs.

    Two items are linked if they have at least `min_users` common buyers, who make up at least
    `min_share` of each item's buyers.
    """
    strong_pairs = find_strong_pairs(
        build_purchase_baskets(events), min_users, min_share
    )
    return assign_group_ids(
        connected_components(strong_pairs).toDF("item_id", "bundle"), "bundle"
    )


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Run fixed-iteration PageRank on (source, target, weight) edges and return (item_id, score).

    Scores are initialized uniformly and always sum to 1; the score of a dangling node (no outgoing
    edges) is redistributed across all items.

    Edges are packed once, by source, into shards of at most about `shard_size` edges; a high-degree
    source spans several shards. After that, only each shard's per-target sums are shuffled.
    """
    id_columns = (F.col(node_col).cast("long") for node_col in ("source", "target"))
    edges = materialize_as_parquet(
        edges.select(*id_columns, F.col("weight").cast("double"))
    )
    endpoints = F.array(
        F.struct(F.col("source").alias("item_id"), F.col("weight")),
        F.struct(F.col("target").alias("item_id"), F.lit(None).alias("weight")),
    )
    nodes = materialize_as_parquet(
        edges.select(F.inline(endpoints))
        .groupBy("item_id")
        .agg(F.sum("weight").alias("outgoing"), F.count("weight").alias("degree"))
    )
    node_cnt, edge_cnt = nodes.agg(F.count("*"), F.sum("degree")).first()
    if node_cnt == 0:
        return nodes.select("item_id", F.lit(0.0).alias("score"))
    partition_ranges = flows.plan_partitions(nodes, edge_cnt, shard_size)
    tiles = flows.build_edge_tiles(
        edges.dropna(), nodes.dropna(), partition_ranges
    ).persist()

    messages = flows.initial_messages(tiles)
    try:
        # Materialize the cache first; Spark only uses its partitioning once it is populated.
        tiles.count()
        for iteration in range(1, iterations + 1):
            messages = flows.propagate_scores(
                tiles, messages, partition_ranges, node_cnt, damping
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                messages = materialize_as_parquet(messages)
        contributions = materialize_as_parquet(
            flows.aggregate_messages(messages, partition_ranges)
        )
    finally:
        tiles.unpersist()

    # An item's score is the sum of its incoming contributions plus a uniform base score.
    base_score = (1 - (contributions.agg(F.sum("amount")).first()[0] or 0.0)) / node_cnt
    score = F.coalesce("amount", F.lit(0.0)) + base_score
    return nodes.join(contributions, "item_id", "left").select(
        "item_id", score.alias("score")
    )
