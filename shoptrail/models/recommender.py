"""Recommend unpurchased items to every buyer, ranked by the predicted odds of a purchase.

The score is linear in item features, buyer features, the buyer's interactions with the item (views,
favourites and carts) and the buyer's affinity for its category. Weights are trained on a feature
snapshot from two weeks before the cutoff, labelled with the purchases made since.

The top-N lists are exact without cross joining buyers with the catalogue. Among a buyer's unseen
items (those with no interaction), only the item component of the score varies within a category.
The best of them therefore rank first in the *candidate pools*: one global pool and one per category
(the `shelf` column), each sorted by that component. It is enough to take the top `n` unseen items
from the global pool and from each category the buyer has interacted with. These candidates far
outnumber the events, so their features and scores are computed map-side, and only those that can
still reach the top `n` are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy, is_cart, is_intent, is_view
from shoptrail.functions.dates import add_days, between_days
from shoptrail.models.learning import Classifier, ModelRun
from shoptrail.operators.joins import skew_aware_lookup, prepare_for_skew_join
from shoptrail.operators.ranking import top_n_per_group, with_global_row_number
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources.scratch import materialize_as_parquet
from shoptrail.sources.tables import RECOMMENDATIONS
from shoptrail.sources.warehouse import Warehouse

MODEL_NAME = "personal_recommendations"
REG_PARAM = 1e-4

ITEM_FEATURES = ("log_buyers", "log_audience")
BUYER_FEATURES = ("log_owned", "log_touched", "log_idle_days")
INTERACTION_FEATURES = (
    "log_views",
    "log_favourites",
    "log_carts",
    "freshness",
    "touched_before",
)
AFFINITY_FEATURE = "taste"
FEATURES = (*ITEM_FEATURES, *BUYER_FEATURES, *INTERACTION_FEATURES, AFFINITY_FEATURE)

_GLOBAL_POOL = "all"
_USER_ITEM_KEYS = ["user_id", "item_id"]
_USER_POOL_KEYS = ["user_id", "shelf"]
_ITEM_COLUMNS = ["item_id", "shelf", "buyers", "audience"]
_INTERACTION_COLUMNS = ["views", "favourites", "carts", "age"]


def recommend(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    n: int = 10,
    horizon_days: int = 14,
) -> DataFrame:
    """Write and return (user_id, rec_rank, item_id, score) for everyone who bought by the cutoff.

    Each buyer gets the top `n` items that others have bought and they have not. The hit count over
    the horizon is recorded alongside that of a best-seller baseline.
    """
    spark = warehouse.spark
    classifier, snapshot = run_concurrently(
        spark,
        lambda: _train(events, add_days(cutoff, -horizon_days), horizon_days, n),
        lambda: FeatureSnapshot.as_of(events, cutoff),
    )
    future_purchases = _get_future_purchases(events, cutoff, horizon_days)

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(
            future_purchases, _USER_ITEM_KEYS, "left_semi"
        ).count()

    def write_and_evaluate() -> int:
        recommendations = snapshot.personal_lists(classifier, n).withColumn(
            "dt", F.lit(cutoff)
        )
        warehouse.overwrite_partition(RECOMMENDATIONS, cutoff, recommendations)
        return count_hits(warehouse.read(RECOMMENDATIONS, cutoff, cutoff))

    model_hits, baseline_hits, path = run_concurrently(
        spark,
        write_and_evaluate,
        lambda: count_hits(snapshot.best_seller_lists(n)),
        lambda: classifier.save(warehouse, MODEL_NAME),
    )
    ModelRun(MODEL_NAME, cutoff, path, "hits", model_hits, baseline_hits).record(
        warehouse
    )
    return warehouse.read(RECOMMENDATIONS, cutoff, cutoff).drop("dt")


def preference_score(classifier: Classifier) -> Column:
    """Score a user-item pair. Candidate generation relies on the affinity term being non-negative."""
    affinity = F.col(AFFINITY_FEATURE) * max(classifier.weights[AFFINITY_FEATURE], 0.0)
    return (
        classifier.log_odds((*ITEM_FEATURES, *BUYER_FEATURES, *INTERACTION_FEATURES))
        + affinity
    )


@dataclass(frozen=True)
class FeatureSnapshot:
    """Point-in-time aggregates for buyers, purchased items and their interactions (`contacts`)."""

    contacts: DataFrame
    items: DataFrame
    buyers: DataFrame

    @classmethod
    def as_of(cls, events: DataFrame, snapshot_date: date) -> FeatureSnapshot:
        """Build a snapshot from the events up to `snapshot_date`."""
        interactions = materialize_as_parquet(
            events.filter(between_days(last=snapshot_date))
            .groupBy(*_USER_ITEM_KEYS)
            .agg(
                F.count_if(is_view()).alias("views"),
                F.count_if(is_intent() & ~is_cart()).alias("favourites"),
                F.count_if(is_cart()).alias("carts"),
                F.bool_or(is_buy()).alias("owned"),
                F.datediff(F.lit(snapshot_date), F.max("dt")).alias("age"),
                F.max("category_id").alias("category_id"),
            )
        )
        items = materialize_as_parquet(
            interactions.groupBy("item_id")
            .agg(
                F.count_if("owned").alias("buyers"),
                F.count("*").alias("audience"),
                F.max("category_id").cast("string").alias("shelf"),
            )
            .filter(F.col("buyers") > 0)
        )
        enriched = skew_aware_lookup(
            interactions.drop("category_id"), items, "item_id", "audience"
        )
        seen_in_category = F.count("*").over(Window.partitionBy(*_USER_POOL_KEYS))
        interactions = materialize_as_parquet(
            enriched.withColumn("touched_on_shelf", seen_in_category)
        )
        user_stats = interactions.groupBy("user_id").agg(
            F.count("*").alias("touched"),
            F.count_if("owned").alias("owned_cnt"),
            F.min("age").alias("idle_days"),
        )
        return cls(
            interactions,
            items,
            materialize_as_parquet(user_stats.filter(F.col("owned_cnt") > 0)),
        )

    @property
    def tastes(self) -> DataFrame:
        """(user_id, shelf, touched_on_shelf) for each category a user has interacted with."""
        categorized = self.contacts.filter(F.col("shelf").isNotNull())
        return categorized.select(*_USER_POOL_KEYS, "touched_on_shelf").distinct()

    def shortlist(
        self, item_score: Column, n: int, refill: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return each buyer's candidates with their features, as two disjoint DataFrames.

        The first holds seen but unpurchased items and candidates from the global pool, the second
        those from the buyer's category pools. Each pool contributes the unseen items among its top
        `n` by `item_score`, or with `refill` its top `n` unseen items.
        """
        interactions = self._with_buyers(self.contacts)
        categorized = interactions.filter(F.col("shelf").isNotNull())
        category_top_n, global_top_n = run_concurrently(
            interactions.sparkSession,
            lambda: self._offers(
                categorized, F.col("shelf"), "touched_on_shelf", item_score, n, refill
            ),
            lambda: self._offers(
                interactions, F.lit(_GLOBAL_POOL), "touched", item_score, n, refill
            ),
        )
        # Deduplicate: a top global item in one of the buyer's categories also comes from that pool.
        global_only = materialize_as_parquet(
            global_top_n.drop("passed").join(
                categorized.select(*_USER_POOL_KEYS).distinct(),
                _USER_POOL_KEYS,
                "left_anti",
            )
        )
        base_candidates = interactions.filter(~F.col("owned")).unionByName(
            global_only, allowMissingColumns=True
        )
        unseen = category_top_n.withColumns(
            dict.fromkeys(_INTERACTION_COLUMNS, F.lit(None).cast("int"))
        )
        category_candidates = unseen.withColumnRenamed("passed", "touched_on_shelf")
        return _with_features(base_candidates), _with_features(category_candidates)

    def personal_lists(self, classifier: Classifier, n: int) -> DataFrame:
        """Return each buyer's top `n` unpurchased items by `preference_score`."""
        base_candidates, category_candidates = (
            df.select(*_USER_ITEM_KEYS, preference_score(classifier).alias("score"))
            for df in self.shortlist(classifier.log_odds(ITEM_FEATURES), n, refill=True)
        )
        # Prune candidates scoring below the n-th best base candidate; they cannot reach the top `n`.
        base_top_n = materialize_as_parquet(_select_top_n(base_candidates, n))
        nth_scores = base_top_n.filter(F.col("rec_rank") == n).selectExpr(
            "user_id", "score AS bar"
        )
        thresholds = materialize_as_parquet(
            self.buyers.select("user_id", "touched").join(nth_scores, "user_id", "left")
        )
        qualifying = skew_aware_lookup(
            category_candidates, thresholds, "user_id", "touched"
        ).filter("bar IS NULL OR score >= bar")
        return _select_top_n(
            base_top_n.drop("rec_rank").unionByName(
                qualifying.select(*_USER_ITEM_KEYS, "score")
            ),
            n,
        )

    def best_seller_lists(self, n: int) -> DataFrame:
        """Return each buyer's top `n` unpurchased items by buyer count."""
        purchases = self._with_buyers(self.contacts.filter("owned"))
        candidates = self._offers(
            purchases, F.lit(_GLOBAL_POOL), "owned_cnt", F.col("buyers"), n, True
        )
        return candidates.selectExpr(
            *_USER_ITEM_KEYS, "buyers AS score", "nth + 1 AS rec_rank"
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Compute features for the buyer-item pairs whose item only other users have bought."""
        enriched = (
            pairs.join(
                self.contacts.select(*_USER_ITEM_KEYS, *_INTERACTION_COLUMNS, "owned"),
                _USER_ITEM_KEYS,
                "left",
            )
            .filter(~F.col("owned").eqNullSafe(True))
            .join(self.items, "item_id")
            .join(self.buyers, "user_id")
            .join(self.tastes, _USER_POOL_KEYS, "left")
        )
        return _with_features(enriched).select(*_USER_ITEM_KEYS, *FEATURES)

    def _with_buyers(self, df: DataFrame) -> DataFrame:
        return skew_aware_lookup(df, self.buyers, "user_id", "touched")

    def _offers(
        self,
        seen: DataFrame,
        pool_key: Column,
        seen_cnt_col: str,
        item_score: Column,
        n: int,
        refill: bool,
    ) -> DataFrame:
        """Return up to `n` unseen items, with their attributes, per buyer and pool in `seen`.

        `pool_key` groups the items into candidate pools. `seen_cnt_col` names the column with the
        buyer's row count in that pool, which is returned as `passed`.
        """
        ranked_items = self._placed(pool_key, item_score)
        scan_depth = F.least(F.col("size"), F.col("passed") + n if refill else F.lit(n))
        item_positions = ranked_items.select(
            "item_id", "place", "top", "size", "audience"
        )
        interactions = seen.select(
            *_USER_ITEM_KEYS, F.col(seen_cnt_col).alias("passed")
        )
        offset_in_range = F.when(
            F.col("place") < F.col("end"), F.col("place") - F.col("top")
        )
        user_pools = materialize_as_parquet(
            skew_aware_lookup(interactions, item_positions, "item_id", "audience")
            .withColumn("end", F.col("top") + scan_depth)
            .groupBy(
                "user_id", "top", "passed", (F.col("end") - F.col("top")).alias("depth")
            )
            .agg(F.collect_list(offset_in_range).alias("taken"))
        )
        unseen_offsets = F.array_except(
            F.sequence(F.lit(0), F.col("depth") - 1), "taken"
        )
        candidate_offsets = self._with_buyers(user_pools).select(
            *self.buyers.columns,
            "passed",
            "top",
            F.posexplode(F.slice(unseen_offsets, 1, n)),
        )
        candidate_positions = candidate_offsets.selectExpr(
            *self.buyers.columns, "passed", "pos AS nth", "top + col AS place"
        )
        item_lookup = ranked_items.selectExpr(
            *_ITEM_COLUMNS, "place", "top - place AS height"
        )
        return skew_aware_lookup(
            candidate_positions, item_lookup, "place", "height"
        ).drop("place", "height")

    def _placed(self, pool_key: Column, item_score: Column) -> DataFrame:
        """Number items by pool and score (`place`), adding each pool's start (`top`) and `size`."""
        pooled_items = (
            self.items.withColumns(_item_features())
            .select(*_ITEM_COLUMNS, pool_key.alias("rack"), item_score.alias("appeal"))
            .filter(F.col("rack").isNotNull())
        )
        ranked_items = with_global_row_number(
            pooled_items, ["rack", F.desc("appeal"), "item_id"], "place"
        )
        pool_bounds = ranked_items.groupBy("rack").agg(
            F.min("place").alias("top"), F.count("*").alias("size")
        )
        return materialize_as_parquet(
            ranked_items.join(prepare_for_skew_join(pool_bounds), "rack").drop(
                "rack", "appeal"
            )
        )


def _item_features() -> dict[str, Column]:
    return {"log_buyers": F.log("buyers"), "log_audience": F.log("audience")}


def _with_features(pairs: DataFrame) -> DataFrame:
    count_cols = ("touched", "idle_days", "views", "favourites", "carts")
    features = {
        **{f"log_{name}": F.log1p(name) for name in count_cols},
        "log_owned": F.log1p("owned_cnt"),
        "freshness": F.exp(-F.col("age") / 7),
        "touched_before": F.col("age").isNotNull().cast("double"),
        AFFINITY_FEATURE: F.when(
            F.col("shelf").isNotNull(), F.col("touched_on_shelf") / F.col("touched")
        ),
    }
    zero_filled = {
        name: F.coalesce(expr, F.lit(0.0)) for name, expr in features.items()
    }
    return pairs.withColumns(_item_features() | zero_filled)


def _train(
    events: DataFrame, snapshot_date: date, horizon_days: int, n: int
) -> Classifier:
    snapshot = FeatureSnapshot.as_of(events, snapshot_date)
    positives = materialize_as_parquet(
        _get_future_purchases(events, snapshot_date, horizon_days)
    ).withColumn("hit", F.lit(True))

    # Build a 64-bit Bloom filter of each buyer's future purchases. A pair whose bit is unset is a
    # definite negative, so only the few remaining pairs are joined with the purchases.
    item_bit = F.expr("shiftleft(1L, pmod(hash(item_id), 64))")
    bloom_filters = positives.groupBy("user_id").agg(F.bit_or(item_bit).alias("marks"))
    buyers = materialize_as_parquet(
        snapshot.buyers.join(bloom_filters, "user_id", "left").fillna({"marks": 0})
    )
    base_candidates, category_candidates = (
        df.select(*_USER_ITEM_KEYS, *FEATURES, "marks")
        for df in replace(snapshot, buyers=buyers).shortlist(
            F.col("buyers"), n, refill=False
        )
    )
    candidates = base_candidates.union(category_candidates)
    might_match = F.col("marks").bitwiseAND(item_bit) != 0
    labelled = (
        candidates.filter(might_match)
        .join(positives, _USER_ITEM_KEYS, "left")
        .fillna({"hit": False})
    )
    negatives = candidates.filter(~might_match).withColumn("hit", F.lit(False))
    return Classifier.train(
        negatives.unionByName(materialize_as_parquet(labelled)),
        FEATURES,
        "hit",
        REG_PARAM,
    )


def _get_future_purchases(
    events: DataFrame, snapshot_date: date, horizon_days: int
) -> DataFrame:
    in_horizon = between_days(
        add_days(snapshot_date, 1), add_days(snapshot_date, horizon_days)
    )
    return events.filter(is_buy() & in_horizon).select(*_USER_ITEM_KEYS).distinct()


def _select_top_n(scored: DataFrame, n: int) -> DataFrame:
    pairs = scored.select(*_USER_ITEM_KEYS, "score")
    return top_n_per_group(
        pairs, "user_id", [F.desc("score"), "item_id"], n, "rec_rank"
    )
