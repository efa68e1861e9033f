"""Block-partitioned score propagation over a weighted graph with integer node ids.

Items are hashed into blocks. Each block's outgoing edges are packed once into one or more
partitions and are not shuffled again. In each iteration, a partition pre-aggregates its
contributions by target and sends one message per destination partition. Only messages are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_ARRAYS = ("items", "sources", "shares", "starts", "targets")
_TILE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "block": pa.int32(),
        **dict.fromkeys(_TILE_ARRAYS, pa.binary()),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "to_part": pa.int32(),
        "all_sent": pa.float64(),
        "ids": pa.binary(),
        "sums": pa.binary(),
    }
)


def plan_partitions(nodes: DataFrame, edge_cnt: int, part_size: int) -> list[range]:
    """Return the range of partition ids for each block, given (item_id, degree) nodes.

    Blocks are sized to fill half a partition. A block oversized by a high-degree source is split.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    block_cnt = max(2 * edge_cnt // part_size + 1, parallelism)
    block_sizes = dict(
        nodes.groupBy(_block_id("item_id", block_cnt)).sum("degree").collect()
    )
    partition_ranges, start = [], 0
    for block in range(block_cnt):
        partition_ranges.append(
            range(start, start + block_sizes.get(block, 0) // part_size + 1)
        )
        start = partition_ranges[-1].stop
    return partition_ranges


def build_edge_tiles(
    edges: DataFrame, nodes: DataFrame, partition_ranges: Sequence[range]
) -> DataFrame:
    """Pack edges into one tile per partition and target block, partitioned by `part`.

    Edges in a tile are sorted by target. Each stores its source's index into the partition's
    `items` array (kept only in the first tile) and its share of that source's `outgoing` weight.
    """

    def pack_tiles(
        key: tuple, edge_table: pa.Table, source_nodes: pa.Table
    ) -> pa.Table:
        source_nodes = source_nodes.sort_by("item_id")
        edge_table = edge_table.sort_by(
            [("block", "ascending"), ("target", "ascending")]
        )
        items = source_nodes["item_id"].to_numpy()
        targets = edge_table["target"].to_numpy()
        source_indices = np.searchsorted(items, edge_table["source"].to_numpy()).astype(
            np.int32
        )
        shares = (
            edge_table["weight"].to_numpy()
            / source_nodes["outgoing"].to_numpy()[source_indices]
        )
        block_offsets = np.searchsorted(
            edge_table["block"].to_numpy(), np.arange(len(partition_ranges) + 1)
        )
        tiles = []
        for block in range(len(partition_ranges)):
            block_slice = slice(block_offsets[block], block_offsets[block + 1])
            unique_targets, target_offsets = np.unique(
                targets[block_slice], return_index=True
            )
            tiles.append(
                {
                    "part": key[0].as_py(),
                    "block": block,
                    "items": items.tobytes() if block == 0 else b"",
                    "sources": source_indices[block_slice].tobytes(),
                    "shares": shares[block_slice].tobytes(),
                    "starts": target_offsets.astype(np.int32).tobytes(),
                    "targets": pa.compress(
                        np.diff(unique_targets, prepend=0), "zstd", asbytes=True
                    ),
                }
            )
        return pa.Table.from_pylist(tiles, _TILE_SCHEMA)

    def get_partition_bounds(item_col: str) -> tuple[Column, Column]:
        offsets = F.lit(
            [
                *(id_range.start for id_range in partition_ranges),
                partition_ranges[-1].stop,
            ]
        )
        block = _block_id(item_col, len(partition_ranges))
        return offsets[block], offsets[block + 1]

    start, end = get_partition_bounds("source")
    keyed_edges = edges.select(
        (start + F.pmod(F.hash("target"), end - start)).alias("part"),
        _block_id("target", len(partition_ranges)).alias("block"),
        "source",
        "target",
        "weight",
    )
    start, end = get_partition_bounds("item_id")
    source_nodes = nodes.where("degree > 0").select(
        F.explode(F.sequence(start, end - 1)).alias("part"), "item_id", "outgoing"
    )
    groups = _group_by_partition(keyed_edges, "part", partition_ranges).cogroup(
        _group_by_partition(source_nodes, "part", partition_ranges)
    )
    tiles = groups.applyInArrow(pack_tiles, from_arrow_schema(_TILE_SCHEMA))
    return tiles.repartitionById(
        partition_ranges[-1].stop, "part"
    ).sortWithinPartitions("part")


def initial_messages(tiles: DataFrame) -> DataFrame:
    """Return an empty message DataFrame to seed the first iteration."""
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return tiles.sparkSession.range(0).select(*null_columns)


def propagate_scores(
    tiles: DataFrame,
    messages: DataFrame,
    partition_ranges: Sequence[range],
    node_cnt: int,
    damping: float,
) -> DataFrame:
    """Return the next iteration's messages, in which each item sends `damping` times its score.

    An item's score is the sum of its incoming contributions plus a uniform share of the score mass
    not propagated along edges.
    """

    def compute_messages(partition_tiles: pa.Table, incoming: pa.Table) -> pa.Table:
        if len(partition_tiles) == 0:
            return _MESSAGE_SCHEMA.empty_table()
        items = np.frombuffer(b"".join(partition_tiles["items"].to_pylist()), np.int64)
        scores = np.full(
            len(items), (1 - sum(incoming["all_sent"].to_pylist())) / node_cnt
        )
        for ids, sums in map(_decode_message, incoming["ids"], incoming["sums"]):
            indices = np.minimum(np.searchsorted(items, ids), len(items) - 1)
            is_source = items[indices] == ids
            scores[indices[is_source]] += sums[is_source]

        outgoing, total_sent = [], 0.0
        for row_index in range(len(partition_tiles)):
            (tile,) = partition_tiles.slice(row_index, 1).to_pylist()
            contributions = scores[
                np.frombuffer(tile["sources"], np.int32)
            ] * np.frombuffer(tile["shares"])
            sums = (
                np.add.reduceat(contributions, np.frombuffer(tile["starts"], np.int32))
                * damping
            )
            total_sent += sums.sum()
            message = {"ids": tile["targets"], "sums": sums.tobytes()}
            outgoing += [
                message | {"to_part": partition_id}
                for partition_id in partition_ranges[tile["block"]]
            ]
        return pa.Table.from_pylist(
            [message | {"all_sent": total_sent} for message in outgoing],
            _MESSAGE_SCHEMA,
        )

    groups = tiles.groupBy("part").cogroup(
        _group_by_partition(messages, "to_part", partition_ranges)
    )
    return groups.applyInArrow(compute_messages, from_arrow_schema(_MESSAGE_SCHEMA))


def aggregate_messages(
    messages: DataFrame, partition_ranges: Sequence[range]
) -> DataFrame:
    """Return (item_id, amount), the sum of incoming contributions for each item."""

    def sum_by_item(incoming: pa.Table) -> pa.Table:
        ids, sums = map(
            np.concatenate,
            zip(*map(_decode_message, incoming["ids"], incoming["sums"])),
        )
        items, indices = np.unique(ids, return_inverse=True)
        return pa.table(
            {"item_id": items, "amount": np.bincount(indices, sums).astype(float)}
        )

    deduplicated = messages.where(
        F.col("to_part").isin([id_range.start for id_range in partition_ranges])
    )
    return _group_by_partition(deduplicated, "to_part", partition_ranges).applyInArrow(
        sum_by_item, "item_id long, amount double"
    )


def _group_by_partition(
    df: DataFrame, partition_col: str, partition_ranges: Sequence[range]
) -> GroupedData:
    """Group by partition id, one task per id; hash partitioning could put several in one task."""
    return df.repartitionById(partition_ranges[-1].stop, partition_col).groupBy(
        partition_col
    )


def _block_id(item_col: str, block_cnt: int) -> Column:
    return F.pmod(F.xxhash64(item_col), block_cnt).cast("int")


def _decode_message(
    ids: pa.BinaryScalar, sums: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a message's ascending ids (delta-encoded and compressed) and their sums."""
    amounts = np.frombuffer(sums.as_py())
    deltas = pa.decompress(ids.as_py(), amounts.nbytes, "zstd", asbytes=True)
    return np.frombuffer(deltas, np.int64).cumsum(), amounts
