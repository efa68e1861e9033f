"""Grouping sets, rollups and cubes: totals at several grains in one result.

A rolled-up dimension is null and has grouping flag 1. A null in the data forms its own group and
has grouping flag 0. `flags` maps each dimension, in order, to the name of its flag column.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.behaviors import BEHAVIORS
from shoptrail.sources.scratch import materialize_as_parquet

EVENT_FLAGS = {"dt": "g_dt", "category_id": "g_category"}


def _grouping_flag_columns(flags: Mapping[str, str]) -> list[Column]:
    return [
        F.grouping(dimension).cast("int").alias(flag)
        for dimension, flag in flags.items()
    ]


def grouping_sets_report(
    df: DataFrame,
    flags: Mapping[str, str],
    grouping_sets: Sequence[Sequence[str]],
    measure: str,
) -> DataFrame:
    """Compute `row_cnt` and `total_<measure>` for every group in each grouping set.

    Rows are pre-aggregated at the finest grain, so only those aggregates are replicated for the
    coarser grains.
    """
    total_col = f"total_{measure}"
    base_agg = df.groupBy(*flags).agg(
        F.count("*").alias("row_cnt"), F.sum(measure).alias(total_col)
    )
    return base_agg.groupingSets(grouping_sets, *flags).agg(
        *_grouping_flag_columns(flags),
        F.sum("row_cnt").alias("row_cnt"),
        F.sum(total_col).cast(base_agg.schema[total_col].dataType).alias(total_col),
    )


def rollup_report(
    df: DataFrame, flags: Mapping[str, str], labels: Sequence[str], measure: str
) -> DataFrame:
    """Compute totals at each hierarchy level, named by `labels` from finest to grand total."""
    hierarchy = list(flags)
    if len(labels) != len(hierarchy) + 1:
        raise ValueError(
            f"{len(hierarchy)} dimensions need {len(hierarchy) + 1} level labels"
        )
    levels = [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
    rollup_level = sum((F.col(flag) for flag in flags.values()), F.lit(0))
    label = F.get(F.lit(list(labels)), rollup_level)
    return grouping_sets_report(df, flags, levels, measure).select(
        *hierarchy, *flags.values(), label.alias("level_label"), f"total_{measure}"
    )


def _subsets(dimensions: Collection[str]) -> list[list[str]]:
    sizes = range(len(dimensions) + 1)
    return [list(subset) for size in sizes for subset in combinations(dimensions, size)]


def cube_report(df: DataFrame, flags: Mapping[str, str], measure: str) -> DataFrame:
    """Compute totals for every combination of the dimensions."""
    return grouping_sets_report(df, flags, _subsets(flags), measure)


def event_cube(events: DataFrame, flags: Mapping[str, str] = EVENT_FLAGS) -> DataFrame:
    """Count events and exact distinct users for every combination of dimensions and behavior type.

    A plain cube with a distinct count would shuffle every user's rows once per combination.
    Pivoting behaviors into columns halves the combinations. The events are scanned once to build
    per-user counts at the finest grain, and each coarser cuboid is aggregated from those.
    """
    base_cuboid = materialize_as_parquet(
        events.groupBy(*flags, "user_id").agg(
            *(
                F.count_if(F.col("behavior_type") == name).alias(name)
                for name in BEHAVIORS
            )
        )
    )
    return reduce(
        DataFrame.unionByName,
        (_aggregate_cuboid(base_cuboid, flags, s) for s in _subsets(flags)),
    )


def _aggregate_cuboid(
    base_cuboid: DataFrame, flags: Mapping[str, str], group_cols: list[str]
) -> DataFrame:
    """Aggregate the base cuboid by `group_cols`, both per behavior and across all behaviors."""
    per_user = base_cuboid
    if len(group_cols) < len(flags):
        sums = (F.sum(name).alias(name) for name in BEHAVIORS)
        per_user = base_cuboid.groupBy(*group_cols, "user_id").agg(*sums)

    def build_cell(behavior: str | None, count: Column) -> Column:
        return F.struct(
            F.lit(behavior).cast("string").alias("behavior_type"),
            F.sum(count).alias("event_cnt"),
            F.count_if(count > 0).alias("user_cnt"),
        )

    cells = [build_cell(name, F.col(name)) for name in BEHAVIORS]
    cells.append(build_cell(None, sum(map(F.col, BEHAVIORS))))
    return (
        per_user.groupBy(*group_cols)
        .agg(F.array(*cells).alias("cells"))
        .select(*group_cols, F.inline("cells"))
        .filter(F.col("event_cnt") > 0)
        .select(
            *(
                (F.col(name) if name in group_cols else F.lit(None)).alias(name)
                for name in flags
            ),
            "behavior_type",
            *(
                F.lit(int(name not in group_cols)).alias(flag)
                for name, flag in flags.items()
            ),
            F.col("behavior_type").isNull().cast("int").alias("g_behavior"),
            "event_cnt",
            "user_cnt",
        )
    )
