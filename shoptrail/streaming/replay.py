"""Replay stored tables through streaming jobs to rebuild live tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.concurrency import run_concurrently
from shoptrail.sources import csv_files
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3

JobBuilder = Callable[[Warehouse, DataFrame], StreamJob]


def stored_order() -> Column:
    """Return each row's index in its Parquet file. Requires a DataFrame read directly from files."""
    return F.col("_metadata.row_index")


def arrival_order() -> Column:
    """Return the time the collector received each feed record, in epoch seconds."""
    return F.unix_seconds("received_at")


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` similarly sized ranges of a non-null numeric key."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.01
    )
    batches = []
    for low, high in pairwise([None, *sorted(set(boundaries)), None]):
        batch_df = df if low is None else df.filter(sort_key > low)
        batches.append(batch_df if high is None else batch_df.filter(sort_key <= high))
    return batches


def replay(
    warehouse: Warehouse, batches: Sequence[DataFrame], *jobs: JobBuilder
) -> None:
    """Write batches to a landing directory one at a time, restarting the jobs to process each."""
    spark = warehouse.spark
    landing_dir = new_scratch_path(spark, "deliveries")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_dir)
        _run_catch_up_jobs(
            warehouse,
            spark.readStream.schema(batch_df.schema).parquet(landing_dir),
            jobs,
        )


def replay_uploads(
    warehouse: Warehouse, batches: Sequence[DataFrame], *jobs: JobBuilder
) -> None:
    """Like `replay`, but write batches of (file_name, line_text) rows as CSV files."""
    spark = warehouse.spark
    landing_dir = new_scratch_path(spark, "uploads")
    for batch_df in batches:
        csv_files.write_uploads(batch_df, landing_dir)
        _run_catch_up_jobs(
            warehouse, csv_files.read_uploads(spark.readStream, landing_dir), jobs
        )


def _run_catch_up_jobs(
    warehouse: Warehouse, stream_df: DataFrame, jobs: Sequence[JobBuilder]
) -> None:
    run_concurrently(
        warehouse.spark, *(job(warehouse, stream_df).catch_up for job in jobs)
    )
