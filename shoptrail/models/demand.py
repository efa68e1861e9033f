"""Forecast next week's purchases per category.

Most categories are too sparse to model individually, so the forecast is top-down: the shop's
deseasonalised level, times its weekday seasonality, times the category's recent share. Spikes from
promotions or duplicate events are excluded from all three, and outages from the first two. The full
history is used, with exponential decay. The half-life for the shares is selected by backtesting
several values on the last week before the cutoff.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import is_buy
from shoptrail.functions.dates import add_days, between_days
from shoptrail.models.learning import ModelRun
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import DEMAND_FORECAST
from shoptrail.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
BASELINE_DAYS = 4 * DAYS_PER_WEEK
SHARE_HALF_LIVES = (56, 28, 14, 7)
LEVEL_HALF_LIFE = 14
# A day is an outlier if its purchases are above or below the weighted median by this factor.
OUTLIER_FACTOR = 2.5


def forecast_demand(
    warehouse: Warehouse,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Write and return (category_id, dt, forecast, actual_cnt) for the days after the cutoff.

    Every category with a purchase by the cutoff is forecast. The RMSE is recorded alongside that
    of a baseline, the category's unweighted 28-day mean.
    """
    sales = checkpoint(
        events.filter(is_buy() & F.col("category_id").isNotNull())
        .filter(between_days(last=add_days(cutoff, horizon_days)))
        .groupBy("category_id", F.datediff(F.lit(cutoff), "dt").alias("age"))
        .agg(F.count("*").alias("buys"))
    )
    history = sales.filter(F.col("age") >= 0)
    totals = _collect_daily_totals(history)
    categories = history.groupBy("category_id").agg(
        _category_share(totals, _select_half_life(history, totals)).alias("share"),
        (_sum_recent_purchases(BASELINE_DAYS) / BASELINE_DAYS).alias("baseline"),
    )
    shop_forecast = F.lit(forecast_shop_totals(totals, horizon_days).tolist())
    forecasts = checkpoint(
        categories.select("*", F.posexplode(shop_forecast).alias("step", "shop_buys"))
        .withColumn("age", -F.col("step") - 1)
        .join(sales, ["category_id", "age"], "left")
        .select(
            "category_id",
            F.date_sub(F.lit(cutoff), F.col("age")).alias("dt"),
            (F.col("share") * F.col("shop_buys")).alias("forecast"),
            F.coalesce("buys", F.lit(0)).alias("actual_cnt"),
            "baseline",
        )
    )
    warehouse.overwrite(DEMAND_FORECAST, forecasts)
    errors = forecasts.agg(
        *(
            F.sqrt(F.avg((F.col(c) - F.col("actual_cnt")) ** 2))
            for c in ("forecast", "baseline")
        )
    ).first()
    ModelRun(
        "category_demand", cutoff, None, "root_mean_squared_error", *errors
    ).record(warehouse)
    return forecasts.drop("baseline")


def forecast_shop_totals(totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast shop-wide daily purchases from past daily totals, given newest first."""
    lower, upper = _compute_outlier_bounds(totals)
    ages = np.flatnonzero((totals >= lower) & (totals <= upper))
    if not totals[ages].any():
        return np.zeros(horizon_days)
    totals = totals[ages]

    # Add one average pseudo-observation per weekday to shrink sparse weekdays towards the mean.
    weekday_sums = np.bincount(
        ages % DAYS_PER_WEEK, totals / totals.mean(), minlength=DAYS_PER_WEEK
    )
    seasonality = (weekday_sums + 1) / (
        np.bincount(ages % DAYS_PER_WEEK, minlength=DAYS_PER_WEEK) + 1
    )
    level = np.average(
        totals / seasonality[ages % DAYS_PER_WEEK],
        weights=0.5 ** (ages / LEVEL_HALF_LIFE),
    )
    return level * seasonality[-np.arange(1, horizon_days + 1) % DAYS_PER_WEEK]


def _compute_outlier_bounds(totals: np.ndarray) -> tuple[float, float]:
    """Return (lower, upper) bounds around the recency-weighted median of the non-zero totals."""
    if not (ages := np.flatnonzero(totals)).size:
        return 0.0, 0.0
    weights = 0.5 ** ((ages - ages[0]) / max(SHARE_HALF_LIVES))
    median = np.quantile(totals[ages], 0.5, weights=weights, method="inverted_cdf")
    # Small counts are noisy, so always allow three standard deviations of Poisson noise.
    noise_margin = 3 * np.sqrt(median + 1)
    return (
        min(median / OUTLIER_FACTOR, median - noise_margin),
        max(median * OUTLIER_FACTOR, median + noise_margin),
    )


def _collect_daily_totals(history: DataFrame) -> np.ndarray:
    """Collect daily purchase totals, newest first. At most one row per day reaches the driver."""
    totals_by_age = dict(history.groupBy("age").sum("buys").collect())
    return np.array(
        [totals_by_age.get(age, 0) for age in range(max(totals_by_age, default=0) + 1)],
        float,
    )


def _sum_recent_purchases(days: int) -> Column:
    return F.sum(F.when(F.col("age") < days, F.col("buys")).otherwise(0))


def _category_share(totals: np.ndarray, half_life: int, min_age: int = 0) -> Column:
    """Aggregate a category's decayed share of purchases aged `min_age` or more, excluding spikes."""
    ages = np.arange(len(totals))
    is_spike = totals > _compute_outlier_bounds(totals)[1]
    weighted_total = float(
        (totals * 0.5 ** (ages / half_life))[(ages >= min_age) & ~is_spike].sum()
    )
    is_included = (F.col("age") >= min_age) & ~F.col("age").isin(
        ages[is_spike].tolist()
    )
    weighted_buys = F.col("buys") * F.pow(0.5, F.col("age") / half_life)
    return F.sum(F.when(is_included, weighted_buys).otherwise(0.0)) / (
        weighted_total or 1.0
    )


def _select_half_life(history: DataFrame, totals: np.ndarray) -> int:
    """Return the share half-life with the lowest squared error when the last week is held out."""
    holdout_total = float(totals[:DAYS_PER_WEEK].sum())
    residuals = history.groupBy("category_id").agg(
        *(
            (
                _category_share(totals, days, min_age=DAYS_PER_WEEK) * holdout_total
                - _sum_recent_purchases(DAYS_PER_WEEK)
            ).alias(f"h{days}")
            for days in SHARE_HALF_LIVES
        )
    )
    errors = residuals.agg(
        *(F.sum(F.col(f"h{days}") ** 2) for days in SHARE_HALF_LIVES)
    ).first()
    return SHARE_HALF_LIVES[int(np.argmin([error or 0.0 for error in errors]))]
