"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the `documents`, `labels` and `benchmark` tables. Every stage except the last returns documents with
all input columns preserved. Null and empty texts pass through all stages, long texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.dedup.classes import drop_near_duplicates
from shoptrail.llm.packing.sequences import pack_documents
from shoptrail.llm.pii.detection import fit_detector, redact
from shoptrail.llm.pii.examples import generate_synthetic_examples
from shoptrail.llm.queries import (
    PACKING_TOKENIZER,
    build_piece_manifest,
    read_table,
    read_training_labels,
)
from shoptrail.llm.toxicity.lexicon import learn_lexicon
from shoptrail.llm.toxicity.scoring import drop_toxic
from shoptrail.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5, using a lexicon learned from the labelled corpus."""
    lexicon = learn_lexicon(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, lexicon)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update n_chars if present. No documents are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact(docs, fit_detector(generate_synthetic_examples(spark)), length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their token ids."""
    return build_piece_manifest(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER)), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
