"""Exact co-purchase counts for item pairs, robust to heavily skewed basket sizes.

A basket is the set of items that a user ever bought, stored as (user_id, item, basket_size) rows.
Two techniques handle large baskets:

* *Tiling.* A large basket is split into blocks, and each pair of blocks (a tile) is processed
  independently, so no task holds a whole basket or generates all of its pairs.
* *Deferred counting.* When only pairs with several common buyers matter, each item's largest few
  baskets are excluded from candidate generation. A pair with more common buyers than that is still
  found through the remaining baskets, and the deferred ones are then looked up to complete its
  count. This avoids generating pairs that only a bot bought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.operators.joins import prepare_for_skew_join, spread
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import checkpoint

# Expected items per block; a tile generates about BLOCK_SIZE ** 2 pairs.
BLOCK_SIZE = 256
_MAX_LONG = 2**63 - 1


def build_purchase_baskets(events: DataFrame, of: str = "item_id") -> DataFrame:
    """Build basket rows from the non-null values of column `of`, checkpointed for reuse."""
    user_items = (
        events.filter(is_buy() & F.col(of).isNotNull())
        .select("user_id", F.col(of).alias("item"))
        .distinct()
    )
    basket_sizes = user_items.groupBy("user_id").agg(F.count("*").alias("basket_size"))
    return checkpoint(user_items.join(prepare_for_skew_join(basket_sizes), "user_id"))


def count_item_buyers(baskets: DataFrame) -> DataFrame:
    """Return (item, buyers), the number of baskets containing each item."""
    return baskets.groupBy("item").agg(F.count("*").alias("buyers"))


def join_item_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join attributes (one row per `item`) to both sides of each pair, suffixed _a and _b."""
    for side in ("a", "b"):
        pairs = pairs.join(
            attributes.toDF(*(f"{name}_{side}" for name in attributes.columns)),
            f"item_{side}",
        )
    return pairs


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions by swapping all columns suffixed _a and _b."""

    def swap_suffix(name: str) -> str:
        return name[:-2] + {"_a": "_b", "_b": "_a"}.get(name[-2:], name[-2:])

    reversed_pair = F.struct(
        *(F.col(swap_suffix(name)).alias(name) for name in pairs.columns)
    )
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), reversed_pair)))


def count_item_pairs(baskets: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return (item_a, item_b, pair_users) for all co-purchased items, with item_a < item_b."""
    block_cnt = F.ceil(F.col("basket_size") / block_size)
    tile_keys = ["user_id", "low", "high"]
    tile_items = (
        baskets.withColumn("block", F.pmod(F.xxhash64("item"), block_cnt))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), block_cnt - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*tile_keys, "item", (F.col("block") == F.col("low")).alias("in_low"))
    )
    tiles = (
        spread(tile_items, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list(F.when(F.col("in_low"), F.col("item"))).alias("low_items"),
            F.collect_list(F.when(~F.col("in_low"), F.col("item"))).alias("high_items"),
        )
    )
    later_in_block = F.slice("low_items", F.col("position") + 2, F.size("low_items"))
    paired_items = F.when(F.col("low") == F.col("high"), later_in_block).otherwise(
        F.col("high_items")
    )
    return (
        tiles.select("*", F.posexplode("low_items").alias("position", "one"))
        .select("one", F.explode(paired_items).alias("two"))
        .groupBy(
            F.least("one", "two").alias("item_a"),
            F.greatest("one", "two").alias("item_b"),
        )
        .agg(F.count("*").alias("pair_users"))
    )


def find_strong_pairs(
    baskets: DataFrame, min_users: int, min_share: float, min_buyers: int = 1
) -> DataFrame:
    """Find all item pairs that meet the support and confidence thresholds.

    A pair needs at least `min_users` common buyers, who must make up at least `min_share` of each
    item's buyers. Returns item_a < item_b with `pair_users`, `buyers_a` and `buyers_b`. Items with
    fewer than `min_buyers` buyers are excluded.
    """
    # Deferring only half of the required buyers lets most candidates be pruned before the lookup.
    max_deferred = F.greatest(
        F.lit(min_users - 1), F.floor(F.col("buyers") * min_share / 2)
    )
    items = _plan_deferred_baskets(baskets, max_deferred).filter(
        F.col("buyers") >= max(min_users, min_buyers)
    )
    items = checkpoint(items)

    def meets_thresholds(user_cnt: Column) -> Column:
        return (user_cnt >= min_users) & (
            user_cnt / F.greatest("buyers_a", "buyers_b") >= min_share
        )

    candidates = _generate_candidate_pairs(baskets, items, BLOCK_SIZE)
    viable_candidates = candidates.filter(
        meets_thresholds(F.col("pair_users") + F.col("unchecked"))
    )
    pairs = _add_deferred_counts(
        viable_candidates, baskets, items, keep=["buyers_a", "buyers_b"]
    )
    return pairs.filter(meets_thresholds(F.col("pair_users")))


def find_top_neighbours(
    baskets: DataFrame, n: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (item_a, item_b, pair_users) for each item_a's top `n` neighbours by common buyers.

    Ties go to the smaller id. An item's largest basket is deferred if it exceeds one block.
    Neighbours found only in that basket all have one common buyer, so only its `n` smallest other
    item ids can rank in the top `n`.
    """
    is_large = F.col("basket_size") > block_size
    large_baskets = baskets.filter(is_large)
    if large_baskets.isEmpty():
        neighbours = symmetrize_pairs(count_item_pairs(baskets, block_size))
    else:
        items = checkpoint(_plan_deferred_baskets(baskets, is_large.cast("int")))
        pair_counts = _add_deferred_counts(
            _generate_candidate_pairs(baskets, items, block_size),
            baskets,
            items,
            keep=[],
        )
        smallest_items = (
            top_n_per_group(large_baskets, "user_id", ["item"], n + 1, "place")
            .groupBy("user_id")
            .agg(F.collect_list("item").alias("head"))
        )
        fallback_pairs = (
            large_baskets.join(prepare_for_skew_join(smallest_items), "user_id")
            .select(F.col("item").alias("item_a"), F.explode("head").alias("item_b"))
            .filter(F.col("item_a") != F.col("item_b"))
        )
        neighbours = (
            symmetrize_pairs(pair_counts)
            .unionByName(fallback_pairs.withColumn("pair_users", F.lit(1)))
            .groupBy("item_a", "item_b")
            .agg(F.max("pair_users").alias("pair_users"))
        )
    order_by = [F.desc("pair_users"), "item_b"]
    return top_n_per_group(neighbours, "item_a", order_by, n, "place").drop("place")


def _plan_deferred_baskets(baskets: DataFrame, max_deferred: Column) -> DataFrame:
    """Choose the baskets to defer for each item and return (item, buyers, held, held_from).

    Baskets of size `held_from` or more are deferred; `held` is their count, as high as
    `max_deferred` permits. Uses a histogram of basket sizes to avoid sorting a hot item's buyers.
    """
    item_window = Window.partitionBy("item")
    size_histogram = (
        baskets.groupBy("item", "basket_size")
        .count()
        .withColumn(
            "this_large",
            F.sum("count").over(item_window.orderBy(F.desc("basket_size"))),
        )
        .withColumn("buyers", F.sum("count").over(item_window))
    )
    within_limit = F.col("this_large") <= max_deferred
    return size_histogram.groupBy("item", "buyers").agg(
        F.max(F.when(within_limit, F.col("this_large")).otherwise(0)).alias("held"),
        F.min(F.when(within_limit, F.col("basket_size")).otherwise(_MAX_LONG)).alias(
            "held_from"
        ),
    )


def _split_baskets(baskets: DataFrame, items: DataFrame, held: bool) -> DataFrame:
    is_deferred = F.col("basket_size") >= F.col("held_from")
    return (
        baskets.join(items, "item").filter(is_deferred == held).select(*baskets.columns)
    )


def _generate_candidate_pairs(
    baskets: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Count pairs over the baskets that are not deferred for either item.

    All remaining common buyers are deferred for the item with the lower size threshold (`holder`),
    so `pair_users` undercounts by at most `unchecked`.
    """
    pair_counts = count_item_pairs(
        _split_baskets(baskets, items, held=False), block_size
    )
    a_has_lower_threshold = F.col("held_from_a") <= F.col("held_from_b")

    def choose_column(if_a: str, if_b: str) -> Column:
        return F.when(a_has_lower_threshold, F.col(if_a)).otherwise(F.col(if_b))

    return join_item_attributes(pair_counts, items).withColumns(
        {
            "holder": choose_column("item_a", "item_b"),
            "other": choose_column("item_b", "item_a"),
            "unchecked": choose_column("held_a", "held_b"),
        }
    )


def _add_deferred_counts(
    candidates: DataFrame, baskets: DataFrame, items: DataFrame, keep: list[str]
) -> DataFrame:
    """Make `pair_users` exact by adding the deferred buyers of `holder` who also bought `other`."""
    deferred_buyers = _split_baskets(baskets, items, held=True).selectExpr(
        "item AS holder", "user_id"
    )
    purchases = baskets.selectExpr("user_id", "item AS other", "true AS found")
    return (
        candidates.join(prepare_for_skew_join(deferred_buyers), "holder", "left")
        .join(purchases, ["user_id", "other"], "left")
        .groupBy("item_a", "item_b", *keep)
        .agg((F.max("pair_users") + F.count("found")).alias("pair_users"))
    )
