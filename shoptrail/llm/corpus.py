"""Shared helpers for reading and filtering document tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.scratch import materialize_as_parquet

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select (doc_id, text, *extra_columns), applying `sanitize_text` to the text.

    Text rows are wide, so this also lowers the session's Arrow batch size limit from Spark's default
    to save memory in both the JVM and Python. An explicitly configured limit is left unchanged.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_text("text").alias("text"), *extra_columns)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose doc_id appears in `excluded_docs`, using a null-safe anti join."""
    excluded_ids = materialize_as_parquet(excluded_docs.select("doc_id").distinct())
    return docs.join(
        broadcast_if_small(excluded_ids),
        docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]),
        "anti",
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
