"""Streaming ingestion of uploads and the live feed, plus shared feed preprocessing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import (
    MAX_EPOCH_SECONDS,
    seconds_to_date,
    to_local_seconds,
)
from shoptrail.operators import feed as feed_rules
from shoptrail.operators.cleaning import rejected_rows, reportable_events
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.late_events import append_new_records, merge_feed
from shoptrail.sources import csv_files, tables
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.job import StreamJob, write_batch_rows

# In arrival order, an on-time event always lags previous on-time events by less than this delay.
WATERMARK_DELAY_SECONDS = feed_rules.MAX_EARLY_SECONDS + feed_rules.MAX_LATE_SECONDS + 1


def filter_on_time_events(feed: DataFrame, tz: str) -> DataFrame:
    """Return the feed's valid, on-time events without deduplicating them."""
    return reportable_events(feed, tz).filter(feed_rules.is_on_time())


def deduplicate_within_watermark(events: DataFrame) -> DataFrame:
    """Deduplicate on-time events, read in arrival order, using a watermark on `event_time`.

    Only on-time events advance the watermark, so clock skew cannot cause valid events to be
    dropped. Streaming `dropDuplicates` has no map-side combine, so records are first deduplicated
    per input partition to keep a heavily duplicated record from overloading a single task.
    """
    return (
        events.withColumn("event_time", F.timestamp_seconds("event_ts"))
        .withWatermark("event_time", f"{WATERMARK_DELAY_SECONDS} seconds")
        .withColumn("lane", F.spark_partition_id())
        .dropDuplicates(["record_id", "event_time", "lane"])
        .drop("lane")
        .dropDuplicates(["record_id", "event_time"])
    )


def ingest_uploads(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Append events from new files to the raw uploads table by date; quarantine malformed lines."""
    day = seconds_to_date(to_local_seconds(F.col("event_ts"), warehouse.tz))
    partition_date = F.when(
        F.col("event_ts").between(1, MAX_EPOCH_SECONDS),
        F.when(day <= F.lit(date.max), day),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("well_formed").withColumn("dt", partition_date)
        malformed_df = batch_df.filter(~F.col("well_formed"))
        run_concurrently(
            warehouse.spark,
            lambda: write_batch_rows(
                warehouse, tables.UPLOADED_EVENTS, batch_id, valid_df
            ),
            lambda: write_batch_rows(
                warehouse, tables.MALFORMED_UPLOADS, batch_id, malformed_df
            ),
        )

    return StreamJob(
        warehouse, "ingest_uploads", csv_files.parse_lines(lines), write_batch
    )


def sync_uploads(warehouse: Warehouse, upload_dir: str) -> None:
    """Incrementally load unprocessed files from the warehouse's upload directory."""
    lines = csv_files.read_uploads(warehouse.spark.readStream, upload_dir)
    ingest_uploads(warehouse, lines).catch_up()


def upload_report(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and quarantined lines of each uploaded file."""
    loaded_df, malformed_df = (
        warehouse.read(table).select("file_name", F.lit(is_valid).alias("good"))
        for table, is_valid in (
            (tables.UPLOADED_EVENTS, True),
            (tables.MALFORMED_UPLOADS, False),
        )
    )
    return (
        loaded_df.unionByName(malformed_df)
        .groupBy("file_name")
        .agg(
            F.count_if("good").alias("loaded_cnt"),
            F.count_if(~F.col("good")).alias("quarantined_cnt"),
        )
    )


def clean_feed(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Write valid records to the detail table and quarantine rejected ones, without duplicates.

    Records are deduplicated against their target date partitions, so the stream is stateless.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records = checkpoint(batch_df)
        rejected_df = rejected_rows(records).withColumn("dt", feed_rules.received_day())
        run_concurrently(
            warehouse.spark,
            lambda: merge_feed(warehouse, records),
            lambda: append_new_records(warehouse, tables.REJECTED_RECORDS, rejected_df),
        )

    return StreamJob(warehouse, "clean_feed", feed, write_batch)


def set_aside_untimely(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Write valid records excluded by `filter_on_time_events` to a side table, deduplicated."""
    untimely_df = reportable_events(feed, warehouse.tz).filter(~feed_rules.is_on_time())

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records = checkpoint(batch_df.withColumn("dt", feed_rules.received_day()))
        append_new_records(warehouse, tables.UNTIMELY_RECORDS, records)

    return StreamJob(warehouse, "set_aside_untimely", untimely_df, write_batch)
