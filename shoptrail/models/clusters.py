"""Buyer segmentation with k-means instead of fixed recency and frequency thresholds.

A buyer's feature vector is (ln(1 + R), ln F), standardised over all buyers. Many buyers share a
vector, so k-means runs on the distinct points, weighted by buyer count.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.segments import DEFAULT_RULE
from shoptrail.models.learning import ModelRun
from shoptrail.operators.rfm import rfm_snapshot
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import CLUSTER_CENTRES
from shoptrail.sources.warehouse import Warehouse

# K-means finds only a local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class BuyerClusters:
    """The scaling parameters and cluster centres needed to assign any buyer to a cluster."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, warehouse: Warehouse, as_of: date) -> BuyerClusters:
        """Load the clusters fitted as of the given date."""
        rows = (
            warehouse.read(CLUSTER_CENTRES, as_of, as_of)
            .orderBy("cluster_id")
            .collect()
        )
        if not rows:
            raise LookupError(f"No buyer clusters were learned as of {as_of}")
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])

    def save(self, warehouse: Warehouse, as_of: date) -> None:
        """Overwrite the `as_of` partition with one row per cluster."""
        model_df = warehouse.one_row(dt=as_of, **vars(self))
        centres_df = model_df.select(
            "*", F.posexplode("centres").alias("cluster_id", "centre")
        )
        warehouse.overwrite_partition(CLUSTER_CENTRES, as_of, centres_df)

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add the `cluster_id` of the nearest centre to rows with `r_value` and `f_value`."""
        x, y = _standardize_features(self.means, self.deviations)
        distances = F.array(*(F.hypot(x - cx, y - cy) for cx, cy in self.centres))
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return buyers.withColumn("cluster_id", nearest_index.cast("int"))


def cluster_buyers(
    warehouse: Warehouse, events: DataFrame, as_of: date, k: int = 4
) -> DataFrame:
    """Fit and save `k` clusters. Returns (user_id, r_value, f_value, cluster_id)."""
    buyers = checkpoint(
        rfm_snapshot(events, as_of).select("user_id", "r_value", "f_value")
    )
    buyer_cnt, means, stddevs = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, _axes())),
        F.array(*map(F.stddev_pop, _axes())),
    ).first()
    if buyer_cnt == 0:
        return buyers.withColumn("cluster_id", F.lit(0))

    x, y = _standardize_features(means, stddevs)
    counts = buyers.groupBy("r_value", "f_value").count()
    points = checkpoint(counts.withColumns({"x": x, "y": y}))
    fit_jobs = (
        partial(_fit_k_means, points, k, seed) for seed in range(NUM_INITIALIZATIONS)
    )
    baseline_cost, *fit_results = run_concurrently(
        warehouse.spark, partial(_rule_baseline_cost, points), *fit_jobs
    )
    cost, centres = min(fit_results)

    clusters = BuyerClusters(means, stddevs, centres)
    path = warehouse.folder(CLUSTER_CENTRES.name)
    run = ModelRun("buyer_clusters", as_of, path, "sum_of_squares", cost, baseline_cost)
    clusters.save(warehouse, as_of)
    run.record(warehouse)
    return clusters.assign(buyers)


def _axes() -> list[Column]:
    return [F.log1p("r_value"), F.log("f_value")]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_axes(), means, stddevs)
    ]


def _fit_k_means(
    points: DataFrame, k: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit k-means with one seed. Returns the sum of squares and the centres, most recent first."""
    training_df = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "count"
    )
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=1e-3).fit(
        training_df
    )
    return model.summary.trainingCost, sorted(
        centre.tolist() for centre in model.clusterCenters()
    )


def _rule_baseline_cost(points: DataFrame) -> float:
    """Return the within-segment sum of squares for the fixed-threshold baseline."""
    weight = F.col("count")
    sums_of_squares = (
        F.sum(weight * feature * feature) - F.sum(weight * feature) ** 2 / F.sum(weight)
        for feature in (F.col("x"), F.col("y"))
    )
    segments = points.groupBy(DEFAULT_RULE.label(F.col("r_value"), F.col("f_value")))
    return (
        segments.agg(sum(sums_of_squares).alias("cost")).agg(F.sum("cost")).first()[0]
    )
