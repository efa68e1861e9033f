"""Tests for PageRank message passing between packed graph partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import flows, graphs
from tests.odd_rows import MAX_LONG, MIN_LONG
from tests.support import assert_same_rows, make_df


def test_propagation_bounds_message_volume_and_splits_high_degree_source(spark):
    edges_df = spark.range(6_000).selectExpr(
        "if(id < 4000, 0, id) AS source", "id % 4000 + 1 AS target", "1D AS weight"
    )
    nodes_df = edges_df.groupBy(F.col("source").alias("item_id")).agg(
        F.sum("weight").alias("outgoing"), F.count("*").alias("degree")
    )
    partition_ranges = flows.plan_partitions(nodes_df, 6_000, part_size=1_500)
    tiles_df = flows.build_edge_tiles(edges_df, nodes_df, partition_ranges)
    partition_sizes = [
        size
        for _, size in tiles_df.groupBy("part")
        .agg(F.sum(F.length("shares") / 8))
        .collect()
    ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 1_650

    messages = flows.propagate_scores(
        tiles_df, flows.initial_messages(tiles_df), partition_ranges, 6_000, 0.85
    ).collect()
    assert len(messages) <= partition_ranges[-1].stop ** 2
    unique_messages = [
        message
        for message in messages
        if any(message.to_part == r.start for r in partition_ranges)
    ]
    assert (
        sum(len(message.ids) + len(message.sums) for message in unique_messages)
        < 11 * 6_000
    )
    total_score = sum(np.frombuffer(message.sums).sum() for message in unique_messages)
    assert total_score == pytest.approx(0.85 * 2_001 / 6_000)


@pytest.mark.parametrize("iterations", [0, 8])
def test_pagerank_handles_extreme_ids_and_duplicate_edges(spark, iterations):
    node_ids = [MIN_LONG, -1, 0, 7, MAX_LONG]
    edges = [
        (0, 4, 1),
        (0, 4, 2),
        (4, 0, 1),
        (0, 1, 5),
        (1, 2, 1),
        (3, 0, 2),
        (3, 4, 1),
    ]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[2] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edge_rows = [
        (node_ids[source], node_ids[target], weight) for source, target, weight in edges
    ]
    edges_df = make_df(spark, edge_rows, "source long, target long, weight long")
    assert_same_rows(
        graphs.pagerank(edges_df, iterations), zip(node_ids, scores.tolist())
    )
