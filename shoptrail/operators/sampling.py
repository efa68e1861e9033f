"""Deterministic hash-based sampling, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import repeat_rows
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.scratch import checkpoint


def _uniform_hash(*cols: Column) -> Column:
    """Map the columns to a uniform value in [0, 1) using the top 53 bits of their hash."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def sample_users(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a fraction of users and keep all their rows, so per-user metrics stay unbiased.

    Selection depends only on the seed and the user id. Rows with a null user id are dropped.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    user_id = F.col("user_id")
    return df.filter(
        user_id.isNotNull() & (_uniform_hash(F.lit(seed), user_id) < fraction)
    )


def sample_exact(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer.

    The rows with the smallest hashes are selected. Duplicate rows are numbered so that each copy is
    sampled independently. Only a candidate set slightly larger than the sample is sorted.
    """
    if size < 0:
        raise ValueError(f"size must not be negative, not {size}")
    total_rows = df.count()
    if total_rows <= size:
        return df
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    # Oversample by six standard deviations, so the chance of a retry is about one in a billion.
    threshold = (size + 6 * math.sqrt(size) + 30) / total_rows
    while (
        candidates := checkpoint(
            _sample_below_threshold(row_counts, df.columns, seed, threshold)
        )
    ).count() < size:
        threshold *= 2
    numbered = with_global_row_number(candidates, ["draw", *df.columns], "place")
    return numbered.filter(F.col("place") <= size).select(*df.columns)


def _sample_below_threshold(
    row_counts: DataFrame, columns: list[str], seed: int, threshold: float
) -> DataFrame:
    """Return one row for each copy whose uniform hash is below `threshold`."""
    # Hashing skips nulls, so include null flags: (null, 5) must not hash the same as (5, null).
    hash_inputs = [
        *(F.col(name) for name in columns),
        *(F.isnull(name) for name in columns),
    ]

    def hash_copy(copy_no: Column) -> Column:
        return _uniform_hash(F.lit(seed), copy_no.cast("long"), *hash_inputs)

    prefiltered = row_counts.filter(
        (F.col("copies") > 1) | (hash_copy(F.lit(1)) < threshold)
    )
    copies = repeat_rows(prefiltered, "copies", "copy")
    return copies.select(*columns, hash_copy(F.col("copy")).alias("draw")).filter(
        F.col("draw") < threshold
    )
