"""Tests that models outperform simple baselines on held-out days without data leakage."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest

from shoptrail import Warehouse
from shoptrail.functions.dates import between_days
from shoptrail.models import clusters, demand
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.queries import cross_selling
from shoptrail.queries.common import RUN_DAY, WITH_LOG, log_events
from shoptrail.sources import tables
from tests.odd_rows import INVALID_EVENTS, MAX_LONG, MIN_LONG
from tests.support import assert_same_rows, connect, event, write_inputs


@pytest.fixture(scope="module")
def events(spark, data_root):
    return log_events(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def log(data_root) -> list[tuple]:
    """Read the same events with DuckDB as (user, item, category, is_purchase, day) tuples."""
    sql = f"{WITH_LOG} SELECT user_id, item_id, category_id, behavior_type = 'buy', d FROM events"
    return connect(f"{data_root}/sf0.01").sql(sql).fetchall()


def run_with_leakage_check(
    job, warehouse, events, cutoff, evaluation_column=""
) -> pd.DataFrame:
    """Return the job's result after asserting that post-cutoff events do not affect it."""
    spark = warehouse.spark
    full_result, cutoff_result = run_concurrently(
        spark,
        partial(job, warehouse, events, cutoff),
        partial(
            job,
            Warehouse.scratch(spark),
            events.where(between_days(last=cutoff)),
            cutoff,
        ),
    )
    assert_same_rows(
        full_result.drop(evaluation_column), cutoff_result.drop(evaluation_column)
    )
    return pd.DataFrame(full_result.collect(), columns=full_result.columns)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_recorded_run(warehouse):
    (run,) = warehouse.read(tables.MODEL_RUNS).collect()
    return run


def test_cluster_model_converges_beats_baseline_and_can_be_reloaded(warehouse, events):
    result = clusters.cluster_buyers(warehouse, events, RUN_DAY)
    buyers = pd.DataFrame(result.collect(), columns=result.columns)
    features = pd.DataFrame(
        {"x": np.log1p(buyers.r_value), "y": np.log(buyers.f_value)}
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups) -> float:
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == buyers.cluster_id).mean() > 0.99
    inertias = [
        compute_inertia(buyers.cluster_id),
        compute_inertia([buyers.r_value <= 30, buyers.f_value >= 5]),
    ]
    assert inertias[0] < inertias[1]
    run = get_recorded_run(warehouse)
    assert [run.model_value, run.baseline_value] == pytest.approx(inertias, rel=1e-3)
    saved_model = clusters.BuyerClusters.load(warehouse, RUN_DAY)
    assert_same_rows(saved_model.assign(result.drop("cluster_id")), result)


def test_shop_forecast_preserves_weekly_seasonality_and_ignores_outliers():
    totals = np.array([150.0, 150, 100, 100, 100, 100, 100] * 8)
    totals[3], totals[12] = 900, 0
    assert demand.forecast_shop_totals(totals, 7) == pytest.approx(
        [100] * 5 + [150] * 2, rel=0.05
    )
    assert demand.forecast_shop_totals(np.zeros(56), 7).tolist() == [0] * 7


TWO_BUYERS = [
    event(MIN_LONG, MAX_LONG, "buy", "2024-02-20", category=None),
    event(MIN_LONG, 2, "buy", "1970-01-02", category=MIN_LONG),
    event(2, 2, "buy", "2024-02-20"),
    event(2, 2, "pv", "2024-02-20"),
    event(2, 3, "pv", "2024-02-20"),
]


@pytest.mark.parametrize(
    ("query", "row_cnt"),
    [
        (cross_selling.copurchase_communities, 2),
    ],
)
def test_query_handles_sparse_and_empty_history(
    spark, tmp_path_factory, query, row_cnt
):
    def run_query(rows):
        data_dir = write_inputs(
            tmp_path_factory.mktemp(f"log{len(rows)}-"), behavior_log=rows
        )
        return query(spark, data_dir).collect()

    sparse_result, empty_result = run_concurrently(
        spark,
        lambda: run_query(TWO_BUYERS + INVALID_EVENTS),
        lambda: run_query(INVALID_EVENTS),
    )
    assert (len(sparse_result), empty_result) == (row_cnt, [])
    numeric_values = [
        value for row in sparse_result for value in row if not isinstance(value, str)
    ]
    assert all(np.isfinite(value).all() for value in numeric_values)
