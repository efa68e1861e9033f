"""Schemas and readers for the shop's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior_type", StringType()),
        StructField("event_ts", LongType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampType()),
        *EVENT_SCHEMA,
    ]
)

UPLOAD_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

TURNOVER_SCHEMA = StructType(
    [
        StructField("region_name", StringType()),
        StructField("branch_name", StringType()),
        StructField("store_name", StringType()),
        StructField("product_name", StringType()),
        StructField("amount", DecimalType(14, 2)),
    ]
)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log. It has no primary key, so identical rows are separate events."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{data_dir}/behavior_log.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events synced after the log was loaded. A record may be delivered more than once."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/behavior_feed.parquet")


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of uploaded CSV files."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(f"{data_dir}/behavior_csv.parquet")


def read_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail chain's revenue data, one row per sale."""
    return spark.read.schema(TURNOVER_SCHEMA).parquet(
        f"{data_dir}/store_turnover.parquet"
    )
