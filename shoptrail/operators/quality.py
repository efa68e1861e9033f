"""Data quality checks. Each returns rows with the measured values and a `passed` flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import between_days
from shoptrail.functions.ratios import ratio
from shoptrail.operators.exploration import profile_table


def check_volatility(
    traffic: DataFrame, metrics: Sequence[str] = ("pv", "uv"), max_change: float = 0.5
) -> DataFrame:
    """Check that each metric's relative day-over-day change is at most `max_change`.

    A day passes if the previous calendar day has no value. After a zero, only another zero passes.
    """
    previous_day_window = (
        Window.partitionBy("metric").orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    value = F.col("metric_value")
    previous = F.col("previous_value")
    passed = (
        F.when(previous.isNull(), True)
        .when(previous == 0, value == 0)
        .otherwise(F.col("change_rate") <= max_change)
    )
    return (
        traffic.unpivot("dt", list(metrics), "metric", "metric_value")
        .withColumn("previous_value", F.max(value).over(previous_day_window))
        .withColumn("change_rate", F.try_divide(F.abs(value - previous), previous))
        .withColumn("passed", passed)
    )


def check_null_rate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that no column in `tables` contains nulls; select the key columns before calling."""
    profiles = (
        profile_table(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    null_count = F.col("row_cnt") - F.col("non_null_cnt")
    return reduce(DataFrame.unionByName, profiles).select(
        "table_name",
        "column_name",
        "row_cnt",
        null_count.alias("null_cnt"),
        ratio(null_count, "row_cnt").alias("null_rate"),
        (null_count == 0).alias("passed"),
    )


def check_not_empty(
    tables: Mapping[str, DataFrame], first: date, last: date
) -> DataFrame:
    """Check that each table has rows for every day from `first` to `last`, inclusive.

    Rows are counted, so a partition that exists but is empty fails.
    """
    weighted_dfs = []
    for name, df in tables.items():
        offsets = df.sparkSession.range((last - first).days + 1, numPartitions=1)
        date_spine = offsets.select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias("dt")
        )
        rows_in_range = df.filter(between_days(first, last))
        weighted_dfs += [
            source.select(
                F.lit(name).alias("table_name"), "dt", F.lit(weight).alias("weight")
            )
            for source, weight in ((date_spine, 0), (rows_in_range, 1))
        ]
    return (
        reduce(DataFrame.unionByName, weighted_dfs)
        .groupBy("table_name", "dt")
        .agg(F.sum("weight").alias("row_cnt"))
        .withColumn("passed", F.col("row_cnt") > 0)
    )
