"""Broadcast, skew and repartitioning helpers for scalable joins and row expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranking import with_rank

# With a few numeric columns per row, this gives a hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_COPIES_PER_CHUNK = 65_536


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if small enough, else apply `prepare_for_skew_join`.

    AQE would detect a small side too, but only after shuffling the large side. The rows are
    counted unless `row_count` is given, so they should be materialised or cheap to compute.
    """
    num_rows = rows.count() if row_count is None else row_count
    return (
        F.broadcast(rows)
        if num_rows <= MAX_BROADCAST_ROWS
        else prepare_for_skew_join(rows)
    )


def skew_aware_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Join a materialised `lookup`, unique on `key`, to a large DataFrame with minimal shuffling.

    The hottest keys, by the count in `frequency_col`, are broadcast: at most `limit` of them, by
    default `MAX_BROADCAST_ROWS`. Only rows with other join keys are shuffled.
    """
    limit = MAX_BROADCAST_ROWS if limit is None else limit
    if lookup.count() <= limit:
        return rows.join(F.broadcast(lookup), key)
    top_frequencies = with_rank(
        lookup.select(frequency_col), frequency_col, "rank", top=limit + 1
    )
    is_hot_key = (
        F.col(frequency_col) > top_frequencies.agg(F.min(frequency_col)).first()[0]
    )
    hot_joined = rows.join(F.broadcast(lookup.filter(is_hot_key)), key)
    cold_rows = rows.join(
        F.broadcast(lookup.filter(is_hot_key).select(key)), key, "left_anti"
    )
    return hot_joined.unionByName(cold_rows.join(lookup.filter(~is_hot_key), key))


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to possibly skewed data.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key and would not be shuffled, so the hint forces it.
    """
    return df.hint("rebalance")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` at full parallelism before a step that greatly expands its input.

    Without an explicit partition count, Spark would coalesce the small input into a few tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repeat_rows(rows: DataFrame, count_col: str, name: str) -> DataFrame:
    """Replicate each row `count_col` times (at least 1), numbering the copies from 1 in `name`.

    Large counts are split into chunks so that several tasks can explode one row in parallel.
    """
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_COPIES_PER_CHUNK))
    chunks = spread(
        rows.withColumn("chunk", F.explode(chunk_starts)), "chunk", *rows.columns
    )
    chunk_end = F.least(F.col("chunk") + _COPIES_PER_CHUNK - 1, F.col(count_col))
    return chunks.select(
        *rows.columns, F.explode(F.sequence("chunk", chunk_end)).alias(name)
    )
