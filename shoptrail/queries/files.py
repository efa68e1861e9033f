"""CSV ingestion, CSV export and sampling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import loading
from shoptrail.sources import csv_files, inputs, tables
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.warehouse import Warehouse


def stage_upload_files(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded lines to files in a scratch directory and return its path."""
    upload_dir = new_scratch_path(spark, "uploads")
    csv_files.write_uploads(inputs.read_uploaded_lines(spark, data_dir), upload_dir)
    return upload_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded CSV files, quarantine malformed lines and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    loading.ingest_csv(warehouse, stage_upload_files(spark, data_dir))
    return warehouse.read(tables.RAW)


_NUMBER_PATTERN = '([+-]?[0-9]+|"[+-]?[0-9]+"|""|)'
PARSED_LINES = rf"""(
    WITH lines AS (
        SELECT file_name, regexp_replace(line_text, '\r$', '') AS line FROM behavior_csv
    ),
    matched AS (
        SELECT file_name, unnest(regexp_extract(
            line, '^({_NUMBER_PATTERN},{_NUMBER_PATTERN},{_NUMBER_PATTERN},("(?:[^"]|"")*"|[^,"]*),{_NUMBER_PATTERN})$',
            ['whole', 'who', 'what', 'category', 'kind', 'moment']
        ))
        FROM lines WHERE trim(line, ' ') <> '' AND line <> '{csv_files.HEADER}'
    ),
    unquoted AS (
        SELECT *, [nullif(trim(x, '"'), '') FOR x IN [who, what, category, moment]] AS digits
        FROM matched
    )
    SELECT file_name, numbers[1] AS user_id, numbers[2] AS item_id, numbers[3] AS category_id,
           nullif(if(kind LIKE '"%', replace(kind[2:-2], '""', '"'), kind), '') AS behavior_type,
           numbers[4] AS event_ts,
           whole <> '' AND list_count(numbers) = list_count(digits) AS good
    FROM (SELECT *, [TRY_CAST(x AS BIGINT) FOR x IN digits] AS numbers FROM unquoted)
)"""
CSV_INGEST_SQL = f"SELECT * EXCLUDE (file_name, good) FROM {PARSED_LINES} WHERE good"


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw log through CSV; lossless except that empty strings become null."""
    export_dir = loading.export_csv(
        Warehouse.scratch(spark), inputs.read_log(spark, data_dir)
    )
    return csv_files.read_export(spark, export_dir)


CSV_EXPORT_SQL = (
    "SELECT * REPLACE (nullif(behavior_type, '') AS behavior_type) FROM behavior_log"
)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 50,000 raw events and export it to CSV."""
    raw = inputs.read_log(spark, data_dir)
    return loading.export_event_sample(
        Warehouse.scratch(spark), raw, size=50_000, seed=42
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all raw events for a 5% sample of users."""
    warehouse = Warehouse.scratch(spark)
    loading.store_user_sample(
        warehouse, inputs.read_log(spark, data_dir), fraction=0.05, seed=111
    )
    return warehouse.read(tables.USER_SAMPLE)
