"""Run data quality checks against the warehouse and store the results.

All checks share one result schema, (check_name, dt, subject, observed, passed), so that a single
notifier can monitor them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import add_days
from shoptrail.operators import quality
from shoptrail.sources import tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse

VOLATILITY = "volatility"
NULL_RATE = "null_rate"
NOT_EMPTY = "not_empty"
RECONCILIATION = "reconciliation"

KEY_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type")

# Maps each check to its subject columns and its observed value column.
_CHECK_RESULT_COLUMNS = {
    VOLATILITY: (("metric",), "change_rate"),
    NULL_RATE: (("table_name", "column_name"), "null_rate"),
    NOT_EMPTY: (("table_name",), "row_cnt"),
    RECONCILIATION: (("table_name",), "fault_cnt"),
}


def _normalise_check_results(
    check_name: str, results: DataFrame, day: date | None = None
) -> DataFrame:
    subject_cols, observed_col = _CHECK_RESULT_COLUMNS[check_name]
    return results.select(
        F.lit(check_name).alias("check_name"),
        (F.col("dt") if "dt" in results.columns else F.lit(day).cast("date")).alias(
            "dt"
        ),
        F.concat_ws(".", *subject_cols).alias("subject"),
        F.col(observed_col).cast("double").alias("observed"),
        "passed",
    )


def raise_alerts(
    warehouse: Warehouse, check_name: str, results: DataFrame
) -> DataFrame:
    """Overwrite a check's alerts with its failures and return all results, checkpointed."""
    results = checkpoint(results)
    failures = _normalise_check_results(check_name, results).filter(~F.col("passed"))
    warehouse.overwrite_partition(tables.ALERTS, check_name, failures)
    return results


def check_day(
    warehouse: Warehouse, day: date, key_columns: Sequence[str] = KEY_COLUMNS
) -> None:
    """Run one day's traffic volatility, null key and empty table checks and store the results."""
    traffic = warehouse.read(tables.TRAFFIC, add_days(day, -1), day)
    detail_keys = warehouse.read(tables.DETAIL, day, day).select(*key_columns)
    # Skip retention, since a day's partition is not written until a week later.
    required_tables = {
        t.name: warehouse.read(t)
        for t in tables.DERIVED_TABLES
        if t != tables.RETENTION
    }
    results = {
        VOLATILITY: quality.check_volatility(traffic),
        NULL_RATE: quality.check_null_rate({tables.DETAIL.name: detail_keys}),
        NOT_EMPTY: quality.check_not_empty(required_tables, day, day),
    }
    normalised = (
        _normalise_check_results(name, df, day) for name, df in results.items()
    )
    warehouse.overwrite_partition(
        tables.VERDICTS, day, reduce(DataFrame.unionByName, normalised)
    )
