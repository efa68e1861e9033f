"""Seed insult lexicon and lexicon learning from labelled documents.

A lexicon maps a lowercase word, or a stem followed by `*`, to the probability that it is used as
an insult.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    offsets_to_parent_indices,
    slice_batches,
    split_words,
)
from shoptrail.llm.corpus import select_texts
from shoptrail.llm.dedup.shingles import hashed_shingles, compute_minhashes
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.scratch import materialize_as_parquet

Lexicon = dict[str, float]

# Common insults in English, German, French and Spanish, plus context-dependent insults.
_UNAMBIGUOUS_INSULTS = """idiot idiots moron morons imbecile imbeciles cretin scumbag asshole assholes
    bastard bitch dumbass dimwit halfwit jackass douchebag arschloch vollidiot dummkopf trottel
    mistkerl abschaum connard connasse salaud abruti imbécile crétin idiota imbécil gilipollas
    pendejo cabrón"""
_AMBIGUOUS_INSULTS = """stupid dumb loser losers fool jerk scum vermin worthless useless pathetic
    disgusting ugly freak dumm blöd versager stupide débile minable estúpido estúpida inútil"""
SEED_LEXICON: Lexicon = {
    **dict.fromkeys(_UNAMBIGUOUS_INSULTS.split(), 0.9),
    **dict.fromkeys(_AMBIGUOUS_INSULTS.split(), 0.65),
}

STEM_LENGTHS = range(4, 9)

# Purity is the fraction of an entry's documents that are toxic. Higher tiers are selected first.
_PURITY_TIERS = (0.99, 0.9, 0.75)
# Log-likelihood ratio at which a word's association with toxicity is very unlikely to be noise.
_STRONG_EVIDENCE_THRESHOLD = 8.0
# Smoothing for learned weights: a pseudocount of clean documents and a multiplier on observed ones.
_DOUBT, _DOUBT_PER_CLEAN = 5, 3
# Strength of a seed entry's prior, as an equivalent number of labelled documents.
_SEED_PRIOR_WEIGHT = 4
# Number of MinHash values and shingle size in words, used to deduplicate the examples.
_MARKS, _MARK_WIDTH = 4, 5


class _EntryStats(NamedTuple):
    """An entry's purity, occurrence count in toxic documents and bitset of matching examples."""

    entry: str
    purity: float
    uses: int
    examples: int

    @property
    def toxic(self) -> int:
        return self.examples.bit_count()

    @property
    def clean(self) -> float:
        """The clean document count estimated from the purity and the sampled toxic count."""
        return self.toxic * (1 / self.purity - 1)

    def surprise(self, base_rate: float) -> float:
        """Return the log-likelihood ratio of the labels under this purity versus the base rate."""
        clean_log_ratio = (
            math.log((1 - self.purity) / (1 - base_rate)) if self.clean else 0.0
        )
        return (
            self.toxic * math.log(self.purity / base_rate)
            + self.clean * clean_log_ratio
        )


def get_matching_entries(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_candidates: int = 5_000,
    max_examples: int = 20_000,
) -> Lexicon:
    """Reweight and extend the seed lexicon using `labels` (doc_id, toxic as 0 or 1).

    Words and stems are counted over all labelled documents after deduplication. Of those found
    mostly in toxic documents, the `max_candidates` most frequent are candidates for covering a
    sample of at most `max_examples` toxic documents. Null labels and unknown ids are ignored, and
    a document with conflicting labels is toxic. Returns the seed lexicon if there are no labels.
    """
    texts = select_texts(docs)
    deduplicated_labels = _deduplicate_labels(texts, labels)
    (base_rate,) = deduplicated_labels.agg(
        (F.count_if("toxic") + 1) / (F.count("*") + 2)
    ).first()
    examples = texts.join(broadcast_if_small(deduplicated_labels), "doc_id")
    counts = _find_candidate_entries(examples)
    lexicon = dict(SEED_LEXICON)
    for row in counts.filter(F.col("entry").isin(*SEED_LEXICON)).collect():
        prior = _SEED_PRIOR_WEIGHT * SEED_LEXICON[row.entry]
        lexicon[row.entry] = (row.toxic + prior) / (
            row.toxic + row.clean + _SEED_PRIOR_WEIGHT
        )

    candidates = (
        counts.orderBy(F.desc("toxic"), "entry").limit(max_candidates).collect()
    )
    for stats in _select_entries(
        _collect_entry_stats(examples, candidates, max_examples), base_rate
    ):
        penalty = _DOUBT + _DOUBT_PER_CLEAN * stats.clean
        lexicon.setdefault(stats.entry, stats.toxic / (stats.toxic + penalty))
    return lexicon


def _deduplicate_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, toxic) with near-duplicate documents removed.

    A document is dropped if it shares a MinHash value and label with a lower doc_id. Otherwise
    every rare word in a heavily duplicated toxic text would look like an insult.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = materialize_as_parquet(
        labels_by_doc.agg((F.max("toxic").cast("int") == 1).alias("toxic"))
    )
    labelled_texts = texts.join(broadcast_if_small(doc_labels), "doc_id")
    return materialize_as_parquet(
        labelled_texts.mapInArrow(
            _compute_minhash_rows, "doc_id long, toxic boolean, mark long"
        )
        .groupBy("toxic", "mark")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "toxic")
        .count()
        .filter(F.col("count") >= _MARKS)
        .drop("count")
    )


def _compute_minhash_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        minhashes = compute_minhashes(
            hashed_shingles(batch["text"], _MARK_WIDTH), _MARKS, np.uint64
        )
        rows = batch.select(["doc_id", "toxic"]).take(
            np.arange(minhashes.size) // _MARKS
        )
        yield rows.append_column("mark", pa.array(minhashes.ravel().view(np.int64)))


def _find_candidate_entries(examples: DataFrame) -> DataFrame:
    """Return (entry, toxic, clean, uses) for seed entries and mostly toxic entries.

    A stem's counts are summed over the words it matches.
    """
    totals = [F.sum(name).alias(name) for name in ("toxic", "clean", "uses")]
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    )
    mostly_toxic = F.col("toxic") >= min(_PURITY_TIERS) * (
        F.col("toxic") + F.col("clean")
    )
    return materialize_as_parquet(
        examples.mapInArrow(
            _count_words, "word string, toxic long, clean long, uses long"
        )
        .groupBy("word")
        .agg(*totals)
        .withColumn("entry", F.explode(F.array("word", *stems)))
        .filter(F.col("entry").isNotNull())
        .groupBy("entry")
        .agg(*totals)
        .filter(
            (mostly_toxic & (F.col("toxic") > 1)) | F.col("entry").isin(*SEED_LEXICON)
        )
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), r"\PL+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        words = _tokenize_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_indices = offsets_to_parent_indices(words.bounds)
        doc_word_keys, term_counts = np.unique(
            doc_indices << 32 | words.codes, return_counts=True
        )
        in_toxic_doc, codes = is_toxic[doc_word_keys >> 32], doc_word_keys & 0xFFFFFFFF
        weights = {
            "toxic": in_toxic_doc,
            "clean": ~in_toxic_doc,
            "uses": term_counts * in_toxic_doc,
        }
        sums = {
            name: np.bincount(codes, weight).astype(np.int64)
            for name, weight in weights.items()
        }
        yield pa.record_batch({"word": words.vocabulary, **sums})


def _collect_entry_stats(
    examples: DataFrame, candidates: list[Row], max_examples: int
) -> list[_EntryStats]:
    """Sample toxic documents and record which of them contain each candidate."""
    entry_to_index = {row.entry: index for index, row in enumerate(candidates)}

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _tokenize_words(batch["text"])
            word_matches = [
                [
                    entry_to_index[entry]
                    for entry in get_matching_entries(word)
                    if entry in entry_to_index
                ]
                for word in words.vocabulary.to_pylist()
            ]
            doc_matches = [
                list(
                    {
                        index
                        for code in words.codes[start:end].tolist()
                        for index in word_matches[code]
                    }
                )
                for start, end in pairwise(words.bounds)
            ]
            match_array = pa.array(doc_matches, pa.list_(pa.int32()))
            yield batch.select(["doc_id"]).append_column("held", match_array)

    toxic_docs = examples.filter("toxic").mapInArrow(
        match_candidates, "doc_id long, held array<int>"
    )
    sample = toxic_docs.orderBy(F.xxhash64("doc_id")).limit(max_examples).collect()
    bitsets = [0] * len(candidates)
    for example_index, example in enumerate(sample):
        for candidate_index in example.held:
            bitsets[candidate_index] |= 1 << example_index
    return [
        _EntryStats(row.entry, row.toxic / (row.toxic + row.clean), row.uses, bitset)
        for row, bitset in zip(candidates, bitsets)
        if bitset
    ]


def _select_entries(
    candidates: list[_EntryStats], base_rate: float
) -> list[_EntryStats]:
    """Select significant, non-redundant words, then run greedy set cover on uncovered examples."""
    words, covered = [], 0
    for word in sorted(
        candidates, key=lambda stats: stats.surprise(base_rate), reverse=True
    ):
        is_significant = (
            word.purity > base_rate
            and word.surprise(base_rate) >= _STRONG_EVIDENCE_THRESHOLD
        )
        non_overlap_counts = (
            (word.examples & ~other.examples).bit_count() for other in words
        )
        if (
            is_significant
            and not word.entry.endswith("*")
            and all(5 * n >= word.toxic for n in non_overlap_counts)
        ):
            words.append(word)
            covered |= word.examples

    def gain(candidate: _EntryStats) -> float:
        return (candidate.examples & ~covered).bit_count() - candidate.clean

    cover = []
    for min_purity in _PURITY_TIERS:
        eligible = [
            candidate for candidate in candidates if candidate.purity >= min_purity
        ]
        while eligible := [candidate for candidate in eligible if gain(candidate) > 1]:
            cover.append(
                max(
                    eligible,
                    key=lambda stats: (gain(stats), stats.uses, _specificity(stats)),
                )
            )
            covered |= cover[-1].examples
    return words + cover


def _specificity(candidate: _EntryStats) -> tuple[bool, int]:
    return not candidate.entry.endswith("*"), len(candidate.entry)
