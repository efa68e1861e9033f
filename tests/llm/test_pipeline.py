"""End-to-end pipeline tests on hand-crafted cases. The toxic text and addresses are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.queries import PACKING_TOKENIZER, read_table
from shoptrail.sources.scratch import materialize_as_parquet
from tests.llm.support import documents, random_text, replace_random_words
from tests.support import make_df


def write_corpus(spark, data_dir, rows, benchmark_items) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    article = random_text(rng, 200)
    benchmark_item = random_text(rng, 25)
    long_text = random_text(rng, 20_000)
    rows = [
        (1, f"{article}. You are an idiot."),
        (2, article),
        (3, replace_random_words(rng, article, 2)),
        (4, f"{random_text(rng, 50)} {benchmark_item}"),
        (5, "Write to ann@example.org"),
        *[(6, None), (7, ""), (8, long_text), (8, long_text)],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_item)])
    docs = source = read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == source.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 8, 8],
        [2, 4, 5, 6, 7, 8],
        [2, 5, 6, 7, 8],
        [2, 5, 6, 7, 8],
    ]
    assert docs.filter("doc_id = 5").select("text", "n_chars").first() == (
        "Write to [EMAIL]",
        16,
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(ids_by_stage[-1])
    (redacted,) = (piece for piece in pieces if piece.doc_id == 5)
    token_ids = (
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
        .encode("Write to [EMAIL]")
        .ids
    )
    assert redacted.ids_crc32 == zlib.crc32(np.array([*token_ids, 1], "<u4"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
