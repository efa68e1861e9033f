"""Market basket analysis: association rules, similar items and "also bought" recommendations.

With N baskets, of which nA contain A, nB contain B and nAB contain both, the rule A -> B has
support nAB / N, confidence nAB / nA and lift nAB * N / (nA * nB).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.ratios import ratio
from shoptrail.operators.baskets import (
    count_item_buyers,
    symmetrize_pairs,
    count_item_pairs,
    build_purchase_baskets,
    find_strong_pairs,
    find_top_neighbours,
    join_item_attributes,
)
from shoptrail.operators.items import DEFAULT_TOP_N, top_items_period
from shoptrail.operators.joins import broadcast_if_small, prepare_for_skew_join, spread
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import checkpoint, materialize_as_parquet

_ITEMS_PER_BLOCK = 64


def _count_users(df: DataFrame) -> int:
    return df.select("user_id").distinct().count()


def _association_rule_metrics(
    joint_cnt_col: str,
    antecedent_cnt_col: str,
    consequent_cnt_col: str,
    basket_cnt: int,
) -> list[Column]:
    joint_cnt = F.col(joint_cnt_col).cast("double")
    return [
        ratio(joint_cnt, F.lit(basket_cnt)).alias("support"),
        ratio(joint_cnt, antecedent_cnt_col).alias("confidence"),
        ratio(
            joint_cnt * basket_cnt,
            F.col(antecedent_cnt_col).cast("double") * F.col(consequent_cnt_col),
        ).alias("lift"),
    ]


def _pair_association_rules(baskets: DataFrame, basket_cnt: int) -> DataFrame:
    pairs = symmetrize_pairs(
        join_item_attributes(
            count_item_pairs(baskets), prepare_for_skew_join(count_item_buyers(baskets))
        )
    )
    metrics = _association_rule_metrics(
        "pair_users", "buyers_a", "buyers_b", basket_cnt
    )
    return pairs.select("item_a", "item_b", "pair_users", *metrics)


def item_associations(events: DataFrame) -> DataFrame:
    """Return an association rule for every ordered pair of co-purchased items.

    The output is quadratic in the size of the largest basket. `best_seller_associations`,
    `similar_items` and `also_bought` answer narrower questions without that cost.
    """
    baskets = build_purchase_baskets(events)
    return _pair_association_rules(baskets, _count_users(baskets))


def best_seller_associations(
    events: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `item_associations` rows where both items are among the `top_n` best sellers."""
    best_sellers = checkpoint(
        top_items_period(events, top_n, by=["buy_cnt"]).select("item_id")
    )
    baskets = build_purchase_baskets(
        events.join(broadcast_if_small(best_sellers), "item_id", "left_semi")
    )
    return _pair_association_rules(baskets, _count_users(events.filter(is_buy())))


def category_associations(events: DataFrame) -> DataFrame:
    """Return association rules between categories, ignoring purchases without a category."""
    baskets = build_purchase_baskets(events, of="category_id")
    rules = _pair_association_rules(baskets, _count_users(baskets))
    return rules.withColumnsRenamed({"item_a": "category_a", "item_b": "category_b"})


def similar_items(
    events: DataFrame, min_jaccard: float = 0.25, min_buyers: int = 3
) -> DataFrame:
    """Return item pairs whose buyer sets have a Jaccard similarity of at least `min_jaccard`.

    Most co-purchased pairs are pruned before counting, but no qualifying pair is missed.
    """
    # Minimum overlap for two items with `min_buyers` each, less an epsilon for floating-point error.
    min_overlap = math.ceil(2 * min_buyers * min_jaccard / (1 + min_jaccard) - 1e-9)
    pairs = find_strong_pairs(
        build_purchase_baskets(events), max(min_overlap, 1), min_jaccard, min_buyers
    )
    jaccard = F.col("pair_users") / (
        F.col("buyers_a") + F.col("buyers_b") - F.col("pair_users")
    )
    scored = pairs.select("item_a", "item_b", "pair_users", jaccard.alias("jaccard"))
    return scored.filter(F.col("jaccard") >= min_jaccard)


def also_bought(events: DataFrame, n: int = 10, neighbours: int = 20) -> DataFrame:
    """Recommend up to `n` unpurchased items per buyer using item-based collaborative filtering.

    Each purchased item contributes its top `neighbours` co-purchased items as candidates, which are
    scored by their summed co-purchase counts. Ties go to the smaller item id.
    """
    baskets = build_purchase_baskets(events)
    top_neighbours = find_top_neighbours(baskets, neighbours).withColumnRenamed(
        "item_a", "item"
    )
    neighbour_scores = baskets.join(
        prepare_for_skew_join(top_neighbours), "item"
    ).selectExpr("user_id", "item_b AS item_id", "pair_users AS vote", "false AS owned")
    purchases = baskets.selectExpr(
        "user_id", "item AS item_id", "0 AS vote", "true AS owned"
    )
    candidates = (
        neighbour_scores.unionByName(purchases)
        .groupBy("user_id", "item_id")
        .agg(F.sum("vote").alias("score"), F.bool_or("owned").alias("owned"))
        .filter(~F.col("owned"))
    )
    recommendations = top_n_per_group(
        candidates, "user_id", [F.desc("score"), "item_id"], n, "rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "item_id", "score")


def basket_rules(
    events: DataFrame,
    min_baskets: int = 5,
    one_in: int = 1_000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with antecedents of any size.

    A frequent itemset occurs in at least `min_baskets` baskets and has support >= 1 / `one_in`.
    """
    baskets = build_purchase_baskets(events)
    basket_cnt = _count_users(baskets)
    min_count = max(min_baskets, -(-basket_cnt // one_in))
    frequent_items = materialize_as_parquet(
        count_item_buyers(baskets).filter(F.col("buyers") >= min_count)
    )
    singletons = frequent_items.select(
        F.array("item").alias("items"), F.col("buyers").alias("freq")
    )
    larger_itemsets = _iter_frequent_itemsets(
        baskets.join(frequent_items, "item", "left_semi"), min_count
    )
    itemsets = reduce(DataFrame.unionByName, larger_itemsets, singletons)
    rules = (
        itemsets.filter(F.size("items") > 1)
        .select(
            "items", F.col("freq").alias("rule_users"), F.explode("items").alias("item")
        )
        .withColumn("items", F.array_except("items", F.array("item")))
        .join(itemsets, "items")
        .join(frequent_items, "item")
    )
    return rules.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("antecedent"),
        F.col("item").alias("consequent"),
        "rule_users",
        *_association_rule_metrics("rule_users", "freq", "buyers", basket_cnt),
    ).filter(F.col("confidence") >= min_confidence)


def _iter_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size 2, 3 and so on, as sorted `items` with their `freq`.

    `baskets` must contain only frequent items, which caps even a bot's basket size at the total
    purchases divided by `min_count`. As in Apriori, a basket generates a candidate only from two
    frequent itemsets that differ in their last item. Itemsets are extended through shuffles rather
    than a prefix tree, because one large basket makes such a tree deep enough to overflow the stack.
    """
    user_itemsets = baskets.select(
        "user_id", F.array().cast("array<bigint>").alias("prefix"), "item"
    )
    extended_prefix = F.array_append("prefix", F.col("item"))
    while True:
        prefix_groups = user_itemsets.groupBy("user_id", "prefix").agg(
            F.sort_array(F.collect_list("item")).alias("lasts")
        )
        # Split large baskets into blocks and repartition before building each item's suffix array.
        block_starts = F.sequence(F.lit(1), F.size("lasts"), F.lit(_ITEMS_PER_BLOCK))
        blocks = (
            prefix_groups.filter(F.size("lasts") > 1)
            .withColumn("first", F.explode(block_starts))
            .withColumn("lasts", F.slice("lasts", F.col("first"), F.size("lasts")))
        )
        block_items = F.posexplode(F.slice("lasts", 1, _ITEMS_PER_BLOCK)).alias(
            "position", "item"
        )
        blocks = materialize_as_parquet(spread(blocks, "user_id", "prefix", "first"))
        prefixes = blocks.select("*", block_items).select(
            "user_id",
            extended_prefix.alias("prefix"),
            F.slice("lasts", F.col("position") + 2, F.size("lasts")).alias("rest"),
        )
        candidates = prefixes.select(
            "user_id", "prefix", F.explode("rest").alias("item")
        )
        counts = candidates.groupBy("prefix", "item").agg(F.count("*").alias("freq"))
        frequent_itemsets = materialize_as_parquet(
            counts.filter(F.col("freq") >= min_count)
        )
        if frequent_itemsets.isEmpty():
            return
        yield frequent_itemsets.select(extended_prefix.alias("items"), "freq")
        user_itemsets = candidates.join(
            frequent_itemsets, ["prefix", "item"], "left_semi"
        )
