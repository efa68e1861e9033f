"""Preconfigured corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.chat import build_speaker_perspectives, with_tokens
from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.decontamination import find_benchmark_matches
from shoptrail.llm.dedup.classes import cluster_near_duplicates
from shoptrail.llm.extraction.style_tree import extract_main_text
from shoptrail.llm.language_id import fit_language_models, identify_languages
from shoptrail.llm.licenses.rules import PLAIN_NAME_RULES, RULES
from shoptrail.llm.licenses.scan import scan_licenses
from shoptrail.llm.neighbours.search import find_nearest_neighbours
from shoptrail.llm.packing.sequences import pack_documents
from shoptrail.llm.pii.candidates import STRICT_RECOGNIZERS
from shoptrail.llm.pii.detection import find_personal_data, fit_detector
from shoptrail.llm.pii.examples import generate_synthetic_examples
from shoptrail.llm.toxicity.lexicon import learn_lexicon
from shoptrail.llm.toxicity.scoring import score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: documents, labels, benchmark, pages, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `spans`, a comma-separated list of kind:start:end.

    Spans of the four strict kinds are also counted and hashed into base_sha256, so runs can be
    compared independently of the trained model's predictions.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    strict_kinds = [recognizer.kind for recognizer in STRICT_RECOGNIZERS]
    detector = fit_detector(generate_synthetic_examples(spark))
    return find_personal_data(
        read_table(spark, data_dir, "documents"), detector
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strict_kinds
        ),
        F.sha2(format_spans(filter_findings(*strict_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text, with boilerplate removed, and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only contaminated documents, with the matched benchmark item and match position."""
    documents = read_table(spark, data_dir, "documents")
    return find_benchmark_matches(documents, read_table(spark, data_dir, "benchmark"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(documents, read_training_labels(spark, data_dir))
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% flagged as held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vec_id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and positions of the three most common licence names.

    Labels for those names are included even when a more specific signature has suppressed them.
    """
    rule_ids = [RULES.index(rule) for rule in PLAIN_NAME_RULES]
    name_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches["label"]).alias("base_labels"),
        format_labels(F.concat(name_matches["label"], "labels")).alias("labels"),
        "score",
    )


PLAIN_LICENSE_NAMES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM words
), names AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public'
                     AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, max(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN names USING (doc_id)
GROUP BY doc_id"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(documents, get_tokenizer_path(PACKING_TOKENIZER))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations from each speaker's perspective as text, token ids and loss masks."""
    perspectives = build_speaker_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    return with_tokens(perspectives, get_tokenizer_path(CHAT_TOKENIZER))


def build_piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position and the CRC-32 of its token ids, then `extra_columns`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _in_fold(fold: int, of: int) -> Column:
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return bucket.eqNullSafe(fold)
