"""Main text extraction using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged node by node. Templates repeat the same layout and text across many
pages, while articles vary in both, and entropy measures that variation. The merge is an aggregation
by node and feature, so no task holds an entire site, regardless of its page count.

Sites with few pages provide weak statistics, so the importance score also uses markup hints, such
as `<nav>` or a class named `comments`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import slice_batches
from shoptrail.llm.corpus import sanitize_text
from shoptrail.llm.extraction.outline import fingerprint, parse_outline
from shoptrail.llm.extraction.pruning import NodeStats, select_main_text
from shoptrail.operators.joins import prepare_for_skew_join
from shoptrail.sources.scratch import materialize_as_parquet

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_NODES_DDL = "array<struct<node: long, style: long, blocks: array<struct<hash: long, size: long>>>>"
_BLOCKS_TYPE = pa.list_(pa.struct({"hash": pa.int64(), "size": pa.int64()}))
_NODES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "style": pa.int64(), "blocks": _BLOCKS_TYPE})
)

# Assume this many extra pages with distinct content, so that two pages matching by chance do not
# cause a node to be pruned.
_SMOOTHING_PAGES = 2


def extract_main_text(
    pages: DataFrame,
    cutoff: float = 0.75,
    article_cutoff: float = 0.4,
    max_shipped_nodes: int = 200_000,
) -> DataFrame:
    """Return (page_id, url, text) for every row of `pages` (page_id, url, html).

    `text` concatenates the blocks that `pruning.select_main_text` selects with the two cutoffs,
    with character references decoded and whitespace collapsed. If there are at most
    `max_shipped_nodes` shared nodes in total, their statistics are sent in the task closure.
    Otherwise they are joined to the pages, with the same result.

    Null or empty html yields empty text, and long pages are never truncated. Each page without a
    host is treated as its own site. Duplicate pages within a host count once in the statistics,
    but each produces an output row.
    """
    host = F.regexp_extract(F.lower(F.trim(sanitize_text("url"))), _HOST_PATTERN, 1)
    html = sanitize_text("html")
    site_key = F.when(host != "", host).otherwise(F.xxhash64(html).cast("string"))
    source_pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        site_key.alias("host"),
        html.alias("text"),
    )
    keyed_pages = source_pages.withColumn("page", F.xxhash64("host", "text"))
    outlines = keyed_pages.select("page", "host", "text").mapInArrow(
        _parse_outlines, f"page long, nodes {_NODES_DDL}"
    )
    nodes = materialize_as_parquet(outlines.dropDuplicates(["page"])).select(
        "page", F.inline("nodes")
    )
    node_stats = materialize_as_parquet(aggregate_node_stats(nodes))

    collected_stats = {}
    if node_stats.count() <= max_shipped_nodes:
        collected_stats = {node: tuple(stats) for node, *stats in node_stats.collect()}
    else:
        stats_list = F.collect_list(F.struct(*node_stats.columns)).alias("varieties")
        page_node_stats = nodes.select("page", "node").join(
            prepare_for_skew_join(node_stats), "node"
        )
        source_pages = keyed_pages.join(
            prepare_for_skew_join(page_node_stats.groupBy("page").agg(stats_list)),
            "page",
            "left",
        )

    prune_fn = partial(
        _prune_pages,
        shipped=collected_stats,
        cutoff=cutoff,
        article_cutoff=article_cutoff,
    )
    return source_pages.mapInArrow(
        prune_fn, source_pages.select("page_id", "url", "text").schema
    )


def aggregate_node_stats(nodes: DataFrame) -> DataFrame:
    """Return (node, styles, presentation, content, chars) for nodes shared by multiple pages.

    `nodes` has one row per page and node, with its `style` (the sequence of its children) and its
    distinct `blocks`. Presentation importance is the base-m entropy of the styles across the node's
    m pages. Content importance is 1 minus the length-weighted mean entropy of each block's
    distribution over those pages. `chars` is the total length of the distinct blocks.
    """
    page_count = F.sum("count")
    entropy_terms = F.sum(F.col("count") * F.log("count"))
    style_stats = (
        nodes.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            page_count.alias("pages"),
            F.count("*").alias("styles"),
            (1 - F.try_divide(entropy_terms, page_count * F.log(page_count))).alias(
                "presentation"
            ),
        )
        .filter("pages > 1")
    )
    block_stats = (
        nodes.select("node", F.inline("blocks"))
        .groupBy("node", "hash")
        .agg(F.count("*").alias("count"), F.max("size").alias("size"))
        .groupBy("node")
        .agg(
            (F.sum(F.col("size") * F.log("count")) / F.sum("size")).alias("spread"),
            F.sum("size").alias("chars"),
        )
    )
    content_importance = 1 - F.col("spread") / F.log(F.col("pages") + _SMOOTHING_PAGES)
    node_stats = (
        style_stats.join(block_stats, "node", "left")
        .fillna(0)
        .withColumn("content", content_importance)
    )
    return node_stats.select("node", *NodeStats._fields)


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        nodes = [
            [
                (
                    node.key,
                    fingerprint(",".join(node.layout)),
                    list(
                        {
                            fingerprint(block): len(block) for block in node.blocks
                        }.items()
                    ),
                )
                for node in parse_outline(page["host"], page["text"]).nodes
            ]
            for page in batch.to_pylist()
        ]
        yield batch.select(["page"]).append_column(
            "nodes", pa.array(nodes, _NODES_TYPE)
        )


def _prune_pages(
    batches: Iterator[pa.RecordBatch],
    shipped: dict[int, tuple],
    cutoff: float,
    article_cutoff: float,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = []
        for page in batch.to_pylist():
            joined_stats = (entry.values() for entry in page.get("varieties") or ())
            site_stats = shipped or {node: stats for node, *stats in joined_stats}
            outline = parse_outline(page["host"], page["text"])
            texts.append(select_main_text(outline, site_stats, cutoff, article_cutoff))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
