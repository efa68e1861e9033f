"""Count the date spans covering each day with a sweep line, without exploding the spans.

Each span emits +1 on its first day and -1 on the day after its last. These deltas are
pre-aggregated by day before the shuffle, and a running total in date order gives the counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_spans(
    df: DataFrame,
    spans: Mapping[str, tuple[Column, Column]],
    days: DataFrame | None = None,
) -> DataFrame:
    """Count the rows whose span covers each day, with one output column per entry in `spans`.

    A span is a pair of date columns defining the half-open interval [start, end). It is ignored if
    the start is null or the end is not after the start; a null end makes it open-ended. The result
    covers the dates in `days`, defaulting to those on which at least one span starts.
    """
    names = list(spans)
    bounds = df.select(
        *(start.alias(f"start_{i}") for i, (start, _) in enumerate(spans.values())),
        *(end.alias(f"end_{i}") for i, (_, end) in enumerate(spans.values())),
    )
    endpoints = []
    for index in range(len(names)):
        start, end = F.col(f"start_{index}"), F.col(f"end_{index}")
        is_valid = start.isNotNull() & (end.isNull() | (end > start))
        endpoints += [
            _span_boundary(F.when(is_valid, start), index, 1),
            _span_boundary(F.when(is_valid, end), index, -1),
        ]
    deltas = (
        bounds.select(F.inline(F.array(*endpoints)))
        .filter(F.col("dt").isNotNull())
        .withColumn("wanted", F.col("step") > 0 if days is None else F.lit(False))
    )
    if days is not None:
        output_days = days.select("dt", F.lit(True).alias("wanted"))
        deltas = deltas.unionByName(output_days, allowMissingColumns=True)
    daily_deltas = deltas.groupBy("dt").agg(
        F.bool_or("wanted").alias("wanted"),
        *(
            F.sum(F.when(F.col("span") == index, F.col("step")).otherwise(0)).alias(
                name
            )
            for index, name in enumerate(names)
        ),
    )
    date_window = Window.orderBy("dt")
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(date_window) for name in names}
    )
    return totals.filter("wanted").select("dt", *names)


def _span_boundary(day: Column, span_index: int, delta: int) -> Column:
    return F.struct(
        day.alias("dt"), F.lit(span_index).alias("span"), F.lit(delta).alias("step")
    )
