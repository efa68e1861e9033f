"""Purchase propensity and churn models for recently active users.

Both models score users active in the last 30 days, using 30-day, 7-day and lifetime features. They
train on earlier snapshots of the same features, taken a week apart and early enough that their
labels are fully observed by the cutoff. `training_weeks` sets the number of training snapshots,
and so the maximum number of labelled rows per user.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days, between_days
from shoptrail.models.learning import Classifier, ModelRun, area_under_roc
from shoptrail.operators.activity import user_day_activity
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources.scratch import checkpoint_with_shuffle_partitions
from shoptrail.sources.warehouse import Warehouse

RECENT_DAYS = 30
PENALTY = 0.01

# Target number of (user-day, `as_of` date) rows per feature aggregation task.
ROWS_PER_TASK = 1_000_000


def purchase_propensity(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict purchases after the cutoff. Returns (user_id, recent_buy_cnt, score, bought)."""
    user_features = build_user_features(
        events, _get_snapshot_dates(cutoff, horizon_days, training_weeks), horizon_days
    )
    label = F.col("later_buys") > 0
    predictions = _train_and_predict(
        warehouse, "purchase_propensity", user_features, cutoff, label, "recent_buy_cnt"
    )
    return predictions.withColumnsRenamed({"chance": "score", "outcome": "bought"})


def churn_risk(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict churn (no events within the horizon). Returns (user_id, idle_days, risk, churned)."""
    user_features = build_user_features(
        events, _get_snapshot_dates(cutoff, horizon_days, training_weeks), horizon_days
    )
    predictions = _train_and_predict(
        warehouse,
        "churn_risk",
        user_features,
        cutoff,
        F.col("later_days") == 0,
        "idle_days",
    )
    return predictions.withColumnsRenamed({"chance": "risk", "outcome": "churned"})


def _get_snapshot_dates(
    cutoff: date, horizon_days: int, training_weeks: int
) -> list[date]:
    return [
        cutoff,
        *(add_days(cutoff, -horizon_days - 7 * week) for week in range(training_weeks)),
    ]


def _user_feature_aggregates() -> dict[str, Column]:
    """Return the user feature aggregates, for activity rows with an `age` in days."""
    age = F.col("age")
    lifetime = age >= 0
    last_month = age.between(0, RECENT_DAYS - 1)
    last_week = age.between(0, 6)
    has_purchase = F.col("buy_cnt") > 0
    tenure_days = F.max(age)
    # Normalise lifetime counts per month, or they would drift upwards between training and scoring.
    tenure_months = F.greatest(tenure_days, F.lit(0)) / RECENT_DAYS + 1

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return {
        "idle_days": F.min(F.when(last_month, age)).cast("long"),
        "known_days": tenure_days,
        "days_without_buying": F.coalesce(
            F.min(F.when(lifetime & has_purchase, age)), tenure_days
        ),
        "monthly_active_days": F.count_if(lifetime) / tenure_months,
        "monthly_buy_cnt": sum_if(lifetime, "buy_cnt") / tenure_months,
        "active_days": F.count_if(last_month),
        "purchase_days": F.count_if(last_month & has_purchase),
        "recent_pv_cnt": sum_if(last_month, "pv_cnt"),
        "recent_intent_cnt": sum_if(last_month, "fav_cart_cnt"),
        "recent_buy_cnt": sum_if(last_month, "buy_cnt"),
        "week_active_days": F.count_if(last_week),
        "week_pv_cnt": sum_if(last_week, "pv_cnt"),
        "week_intent_cnt": sum_if(last_week, "fav_cart_cnt"),
        "week_buy_cnt": sum_if(last_week, "buy_cnt"),
    }


def build_user_features(
    events: DataFrame, days: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build one feature row per `as_of` date and user active in the 30 days up to it.

    Features use no data after `as_of`; `later_days` and `later_buys` provide the labels. Counts
    are also log-transformed so that bots do not dominate the fit.

    Activity (at most one row per user and day) is repartitioned by user before it is exploded by
    `as_of` date. The partition count scales with the number of user-days, which bounds the rows per
    task in both the activity and feature aggregations. The result is materialised eagerly.
    """
    events_in_range = events.filter(
        between_days(last=add_days(max(days), horizon_days))
    )
    is_future = F.col("age") < 0
    feature_aggs = _user_feature_aggregates()
    # An estimate is enough to size partitions; an exact count would need the shuffle being sized.
    (user_day_cnt,) = events_in_range.agg(
        F.approx_count_distinct(F.xxhash64("dt", "user_id"))
    ).first()
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(user_day_cnt * len(days) // ROWS_PER_TASK + 1, parallelism)
    user_features = (
        user_day_activity(events_in_range)
        .repartition(num_partitions, "user_id")
        .withColumn("as_of", F.explode(F.lit(list(days))))
        .withColumn("age", F.datediff("as_of", "dt"))
        .filter(F.col("age") >= -horizon_days)
        .groupBy("as_of", "user_id")
        .agg(
            *(expr.alias(name) for name, expr in feature_aggs.items()),
            F.count_if(is_future).alias("later_days"),
            F.count_if(is_future & (F.col("buy_cnt") > 0)).alias("later_buys"),
        )
        .filter(F.col("active_days") > 0)
        .withColumns({f"log_{name}": F.log1p(name) for name in feature_aggs})
    )
    return checkpoint_with_shuffle_partitions(user_features, num_partitions)


def _train_and_predict(
    warehouse: Warehouse,
    name: str,
    user_features: DataFrame,
    cutoff: date,
    outcome: Column,
    baseline_col: str,
) -> DataFrame:
    """Train, score, save and record one model. Returns (user_id, `baseline_col`, chance, outcome)."""
    user_features = user_features.withColumn("outcome", outcome)
    is_current = F.col("as_of") == F.lit(cutoff)

    feature_cols = [
        "idle_days",
        *(f"log_{feature}" for feature in _user_feature_aggregates()),
    ]
    classifier = Classifier.train(
        user_features.filter(~is_current), feature_cols, "outcome", PENALTY
    )
    predictions = user_features.filter(is_current).select(
        "user_id", baseline_col, classifier.probability().alias("chance"), "outcome"
    )
    path, model_auc, baseline_auc = run_concurrently(
        warehouse.spark,
        lambda: classifier.save(warehouse, name),
        lambda: area_under_roc(predictions, "chance", "outcome"),
        lambda: area_under_roc(predictions, baseline_col, "outcome"),
    )
    ModelRun(name, cutoff, path, "area_under_roc", model_auc, baseline_auc).record(
        warehouse
    )
    return predictions
