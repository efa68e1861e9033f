"""Community detection for co-purchased items.

The item-item co-purchase graph is never materialized. Communities are detected on the buyer-item
graph, which holds the same information in one edge per purchase, by optimizing its bipartite
modularity (Barber, 2007): the fraction of edges within communities minus the fraction expected by
chance. Each iteration assigns all buyers and then all items to their best community, then merges
communities to escape local optima made up of many small groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.baskets import (
    count_item_buyers,
    symmetrize_pairs,
    build_purchase_baskets,
)
from shoptrail.operators.graphs import assign_group_ids
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.scratch import checkpoint, materialize_as_parquet

# Modularity changes below this threshold are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-9


def copurchase_communities(events: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Return (item_id, community_id, community_size) for every purchased item.

    An item with no co-purchases forms a singleton community. Iterates until modularity stops
    improving, and raises RuntimeError if it has not converged after `max_iterations`.
    """
    baskets = build_purchase_baskets(events)
    edges = baskets.filter(F.col("basket_size") > 1).select("user_id", "item")
    labels = _BipartiteGraph.of(edges).best_labels(max_iterations)
    members = count_item_buyers(baskets).join(labels, "item", "left")
    community = F.coalesce("community", "item").alias("community")
    return assign_group_ids(
        members.select(F.col("item").alias("item_id"), community), "community"
    )


@dataclass(frozen=True)
class _BipartiteGraph:
    """A graph of (user_id, item) edges annotated with the degrees of both endpoints."""

    edges: DataFrame
    edge_cnt: int
    node_cnt: int

    @classmethod
    def of(cls, edges: DataFrame) -> _BipartiteGraph:
        for node_col in ("user_id", "item"):
            edges = edges.join(
                edges.groupBy(node_col).agg(F.count("*").alias(f"{node_col}_degree")),
                node_col,
            )
        edges = checkpoint(edges)
        node_cnt_expr = F.sum(1 / F.col("user_id_degree") + 1 / F.col("item_degree"))
        edge_cnt, node_cnt = edges.agg(F.count("*"), node_cnt_expr).first()
        return cls(edges, edge_cnt, round(node_cnt or 0))

    def best_labels(self, max_iterations: int) -> DataFrame:
        """Optimize modularity, starting from singleton communities; return (item, community)."""
        items = self.edges.selectExpr(
            "item", "item AS community", "item_degree AS degree"
        )
        best_assignment = items = items.distinct()
        best_modularity = 0.0
        for _ in range(max_iterations):
            users = self._pick("user_id", items, "item")
            items = self._pick("item", users, "user_id")
            modularity = (items.agg(F.sum("gain")).first()[0] or 0) / max(
                self.edge_cnt, 1
            )
            if modularity >= best_modularity:
                best_assignment = items
            if modularity < best_modularity + _FLOAT_TOLERANCE:
                return best_assignment.select("item", "community")
            best_modularity = modularity
            items = self._merge(users, items)
        raise RuntimeError(
            f"The communities still improve after {max_iterations} iterations"
        )

    def _per_node(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.node_cnt)

    def _pick(self, node_col: str, labels: DataFrame, neighbour_col: str) -> DataFrame:
        """Assign each node on one side to the adjacent community with the highest modularity gain.

        Nodes on the same side share no edges, so all can move at once without lowering modularity.
        """
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        expected_edges = F.col("degree") / self.edge_cnt * F.col("volume")
        best_community = F.max(
            F.struct((F.col("count") - expected_edges).alias("gain"), "community")
        )
        return checkpoint(
            self.edges.join(
                self._per_node(labels.select(neighbour_col, "community")), neighbour_col
            )
            .groupBy(node_col, F.col(f"{node_col}_degree").alias("degree"), "community")
            .count()
            .join(self._per_node(volumes), "community")
            .groupBy(node_col, "degree")
            .agg(best_community.alias("best"))
            .select(node_col, "degree", "best.*")
        )

    def _merge(self, users: DataFrame, items: DataFrame) -> DataFrame:
        """Move each community's items to the larger community with the highest positive gain."""
        user_labels = self._per_node(
            users.selectExpr("user_id", "community AS community_a")
        )
        item_labels = self._per_node(
            items.selectExpr("item", "community AS community_b")
        )
        inter_community_edges = (
            self.edges.join(user_labels, "user_id")
            .join(item_labels, "item")
            .filter(F.col("community_a") != F.col("community_b"))
            .select("community_a", "community_b")
        )
        volumes = (
            users.selectExpr("community", "degree AS buying", "0 AS selling")
            .unionByName(
                items.selectExpr("community", "0 AS buying", "degree AS selling")
            )
            .groupBy("community")
            .agg(
                *(
                    F.sum(name).cast("double").alias(name)
                    for name in ("buying", "selling")
                )
            )
        )
        pairs = (
            symmetrize_pairs(inter_community_edges)
            .groupBy("community_a", "community_b")
            .count()
        )
        for side in ("a", "b"):
            side_volumes = volumes.toDF(*(f"{name}_{side}" for name in volumes.columns))
            pairs = pairs.join(self._per_node(side_volumes), f"community_{side}")
        expected_edges = (
            F.expr("buying_a * selling_b + buying_b * selling_a") / self.edge_cnt
        )
        size_a, size_b = (
            F.expr(
                f"struct(buying_{side} + selling_{side} AS volume, community_{side} AS community)"
            )
            for side in ("a", "b")
        )
        merge_targets = (
            pairs.withColumn("gain", F.col("count") - expected_edges)
            .filter((F.col("gain") > 0) & (size_b > size_a))
            .groupBy(F.col("community_a").alias("community"))
            .agg(F.max(F.struct("gain", "community_b"))["community_b"].alias("target"))
        )
        return materialize_as_parquet(
            items.join(self._per_node(merge_targets), "community", "left").select(
                "item", "degree", F.coalesce("target", "community").alias("community")
            )
        )
