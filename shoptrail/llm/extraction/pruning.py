"""Prune low-importance branches from a page using node statistics from its site's style tree."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from statistics import fmean
from typing import NamedTuple

from shoptrail.llm.extraction.outline import HEADING_TAGS, Node, Outline

# The more styles an element has, the more its own importance counts relative to its descendants'.
_ATTENUATION = 0.9
# Fraction of a node's importance that comes from its enclosing branch.
_BRANCH_WEIGHT = 0.25
# Article markup is trusted if it contains at least this fraction of the importance-weighted text.
_ARTICLE_SHARE = 0.1

_BRANCH_ROOT_TAGS = ("body", "main", "article", "section", "div", "td")


class NodeStats(NamedTuple):
    """Site-wide node statistics: style count, two importance scores (0 to 1) and text length."""

    styles: int = 1
    presentation: float = 1.0
    content: float = 1.0
    chars: int = 0


def select_main_text(
    outline: Outline,
    site_stats: Mapping[int, tuple],
    cutoff: float,
    article_cutoff: float,
) -> str:
    """Return the text of the nodes whose importance meets a threshold relative to the main node.

    The main node has the most importance-weighted text across the site. If the page marks up its
    article, only that article is considered and the threshold is `article_cutoff`; otherwise it is
    `cutoff`. A node missing from `site_stats` is treated as unique to the page.
    """
    node_stats = {
        node: NodeStats(*site_stats.get(node.key, ())) for node in outline.nodes
    }
    importance = _compute_importance(node_stats)
    weights = {
        node: score * max(node_stats[node].chars, sum(map(len, node.blocks)))
        for node, score in importance.items()
    }
    article_weights = {
        node: weight for node, weight in weights.items() if node.in_article
    }
    if article_weights and sum(article_weights.values()) >= _ARTICLE_SHARE * sum(
        weights.values()
    ):
        weights, cutoff = article_weights, article_cutoff
    if not weights:
        return ""
    main_node = max(weights, key=weights.get)
    selected_nodes = {
        node for node in weights if importance[node] >= cutoff * importance[main_node]
    }
    blocks = [(node, block) for node, block in outline.blocks if node in selected_nodes]

    # Trim trailing blocks: user comments vary as much as the article, but follow it in a separate
    # branch.
    main_branch = _find_main_branch(outline, main_node, selected_nodes)
    while blocks[-1][0] not in main_branch:
        blocks.pop()
    return " ".join(block for _, block in blocks)


def _find_main_branch(
    outline: Outline, main_node: Node, selected_nodes: set[Node]
) -> set[Node]:
    """Return the nodes in the main node's article or container, and in same-shape containers."""
    containers, articles = {None: None}, {None: None}
    for node in outline.nodes:
        containers[node] = (
            node if node.tag in _BRANCH_ROOT_TAGS else containers[node.parent]
        )
        articles[node] = node if node.tag == "article" else articles[node.parent]
    root = articles[main_node] or containers[main_node]
    paragraph_containers = {
        containers[node] for node in selected_nodes if node.tag == "p"
    }
    while containers[root.parent] in paragraph_containers:
        root = containers[root.parent]

    # Unnamed containers are indistinguishable, so a shape match includes only their direct content.
    is_distinctive = bool(root.names) or root.tag in ("section", "article")
    branch_nodes = {root}
    for node in outline.nodes:
        if node.parent in branch_nodes or (is_distinctive and node.shape == root.shape):
            branch_nodes.add(node)
    shapes = (
        {root.shape, root.parent.shape}
        if root is main_node and root.parent
        else {root.shape}
    )
    return branch_nodes | {
        node for node in outline.nodes if containers[node].shape in shapes
    }


def _compute_importance(node_stats: dict[Node, NodeStats]) -> dict[Node, float]:
    """For each node with a positive text score, blend that score with its parent's branch score."""
    text_scores = {}
    branch_scores = {}
    partial_scores = defaultdict(list)
    for node, stats in reversed(node_stats.items()):
        if node.blocks:
            text_scores[node] = stats.content * _prose_ratio(node)
            partial_scores[node].append(text_scores[node])
        if partial_scores[node]:
            attenuation = _ATTENUATION**stats.styles if node.layout else 1.0
            blended_score = (
                attenuation * fmean(partial_scores[node])
                + (1 - attenuation) * stats.presentation
            )
            branch_scores[node] = 0.0 if node.furniture else blended_score
            partial_scores[node.parent].append(branch_scores[node])
    return {
        node: (1 - _BRANCH_WEIGHT) * score
        + _BRANCH_WEIGHT * branch_scores[node.parent or node]
        for node, score in text_scores.items()
        if score > 0
    }


def _prose_ratio(node: Node) -> float:
    """Score a node on page-level features: 0 for boilerplate, below 1 for high link density."""
    if node.furniture:
        return 0.0
    if node.in_article and (node.tag == "p" or node.tag in HEADING_TAGS):
        return 1.0
    non_link_ratio = 1 - node.link_chars / sum(map(len, node.blocks))
    return min(max(2 * non_link_ratio, 0.0), 1.0)
