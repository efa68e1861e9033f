"""Ranking and row numbering that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.sources.scratch import checkpoint


def with_rank(
    df: DataFrame,
    count_col: str,
    output_col: str,
    partition_cols: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Add the rank by descending `count_col` within groups; ties share a rank and leave gaps.

    A rank depends only on how many rows have a larger count, so it is computed on the histogram
    of counts and joined back. Counts that sum to n have at most sqrt(2n) + 1 distinct values,
    regardless of the number of rows. If `top` is set, only rows ranked `top` or better are kept.
    The columns in `partition_cols` must not be null.
    """
    rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc(count_col))
    rank_lookup = (
        df.groupBy(*partition_cols, count_col)
        .agg(F.count("*").alias("tied"))
        .select(
            *partition_cols,
            count_col,
            (F.sum("tied").over(rank_window) - F.col("tied") + 1).alias(output_col),
        )
    )
    if top is not None:
        rank_lookup = rank_lookup.filter(F.col(output_col) <= top)
    return df.join(rank_lookup, [*partition_cols, count_col]).select(
        *df.columns, output_col
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    For `n` up to 1,000 Spark limits every group to `n` rows per task before the shuffle, so a huge
    group is never sent in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order.

    Each range partition is sorted and numbered locally, then offset by the sizes of those before it.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = (
        partitioned.groupBy("part")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select("part", (preceding_rows - F.col("first_serial") + 1).alias("offset"))
    )
    return partitioned.join(F.broadcast(offsets), "part").select(
        *df.columns, (F.col("serial") + F.col("offset")).alias(output_col)
    )
