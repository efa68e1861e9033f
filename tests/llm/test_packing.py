"""Tests for sequence packing: exact token ID round trips and retrieval checked against reference BM25."""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.corpus import select_texts, get_tokenizer_path
from shoptrail.llm.packing.bm25 import InvertedIndex, compute_corpus_statistics
from shoptrail.llm.packing.sequences import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from shoptrail.llm.packing.tokens import Encoder
from shoptrail.llm.queries import PACKING_TOKENIZER
from tests.llm.support import documents, get_physical_plan, random_text
from tests.support import assert_same_rows

FRAGMENTS = [*"aJİΣß'sS.,!<|> \n\t\x0b\x1c\x85\xa07́̌中😀\0", "<|endoftext|>", "Word"]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(PACKING_TOKENIZER)


def packed_ids(tokenizer: Tokenizer, text: str, *extra_ids: int) -> bytes:
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, *extra_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=3))
    @example(["İ. İİa, aİ!", "J̌. ΣΑΣ."])
    def assert_ids_match(texts):
        chunks = [pa.array(texts[:1]), pa.array(texts[1:], pa.string())]
        assert encoder.encode(chunks) == [packed_ids(tokenizer, text) for text in texts]

    assert_ids_match()


def test_packs_each_token_once_and_fills_sequences(spark, path):
    rng = Random(1)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(150)]
    texts += [texts[0]] * 80 + [None, "", " \n", "?!", random_text(rng, 5_000)]
    docs = documents(spark, list(enumerate(texts)))
    config = PackingConfig(window=128, shard_bytes=40_000)
    result = pack_documents(docs, path, config)
    assert get_physical_plan(result).count("Exchange") == 1
    pieces = result.collect()

    rebuilt_docs = defaultdict(bytes)
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(rebuilt_docs[piece.doc_id]),
            len(piece.ids),
        )
        rebuilt_docs[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(path)
    assert rebuilt_docs == {
        n: packed_ids(tokenizer, text or "", 1) for n, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.doc_tokens == len(rebuilt_docs[piece.doc_id])
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids

    partials_per_shard = Counter(
        seq_id >> 32 for seq_id, ids in sequences.items() if len(ids) != 4 * 128
    )
    assert len(partials_per_shard) > 1 and max(partials_per_shard.values()) == 1
    assert max(map(len, sequences.values())) == 4 * 128
    assert dict(assemble_sequences(result).drop("lengths").collect()) == sequences
    assert_same_rows(pack_documents(docs.repartition(5), path, config), pieces)


def test_packs_same_topic_documents_together(spark, path):
    rng = Random(2)
    topics = [random_text(rng, 25).split() for _ in range(20)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 20], k=20)))
        for doc_id in range(600)
    ]
    pieces = pack_documents(
        documents(spark, rows), path, PackingConfig(window=512, shard_bytes=100_000)
    )
    topic_ids = [
        row.doc_id % 20 for row in pieces.sort("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(topic_ids) == 0) > 0.85


def test_duplicate_documents_do_not_skew_shards(spark, path):
    text = random_text(Random(3), 30)
    docs = documents(spark, [(doc_id, text) for doc_id in range(2_000)])
    pieces = pack_documents(docs, path, PackingConfig(shard_bytes=150_000)).collect()
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(shard_sizes) > 5 and max(shard_sizes.values()) < 2 * len(pieces) / len(
        shard_sizes
    )


def test_neighbours_are_ranked_by_bm25(spark):
    rng = Random(4)
    vocabulary = random_text(rng, 60).split()
    doc_term_counts = [
        Counter(rng.choices(vocabulary, k=rng.randint(3, 40))) for _ in range(50)
    ]
    texts = [", ".join(counts.elements()).title() for counts in doc_term_counts]
    mean_length = np.mean([counts.total() for counts in doc_term_counts])

    def score_term(term: str, counts: Counter) -> float:
        doc_freq = sum(term in other for other in doc_term_counts)
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        idf = math.log(1 + (len(doc_term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * 2.2 * counts[term] / (counts[term] + length_norm)

    statistics = compute_corpus_statistics(
        select_texts(documents(spark, list(enumerate(texts))))
    )
    index = InvertedIndex([statistics.weighted(pa.array(texts))], len(texts))
    unused_mask = np.arange(50) % 5 > 0
    scores = {
        n: sum(score_term(term, doc_term_counts[n]) for term in doc_term_counts[0])
        for n in np.flatnonzero(unused_mask)
    }
    expected = sorted(filter(scores.get, scores), key=lambda n: -scores[n])
    assert list(index.neighbours(0, unused_mask, query_terms=60)) == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    pieces = pack_documents(documents(spark, [(1, None), (1, None), (None, "")]), path)
    assert_same_rows(pieces.select("doc_id", "offset"), [(None, 0), (1, 1), (1, 2)])
    assert pack_documents(documents(spark, []), path).count() == 0
