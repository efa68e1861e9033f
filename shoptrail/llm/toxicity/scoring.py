"""Document toxicity scoring based on clauses matched by the grammar."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import slice_batches
from shoptrail.llm.corpus import select_texts, exclude_documents
from shoptrail.llm.toxicity import grammar
from shoptrail.llm.toxicity.lexicon import SEED_LEXICON, Lexicon, get_matching_entries
from shoptrail.llm.toxicity.transducers import Readings, shortest_path_cost

# A clause ends at a line break or at closing punctuation outside a short quotation.
_CLAUSE_PATTERN = re.compile(
    r'(?:[^.!?;\n"“„«]++|["“„«][^"“”»\n]{0,400}+["“”»]|["“„«])++'
)
_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'(?:t|re|ll|m)\b)?|["“”„«»,]""")

# A clause's start offset, end offset and toxicity probability.
Match = tuple[int, int, float]
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "chance": pa.float64()})
)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    weights: grammar.GrammarWeights = grammar.GrammarWeights(),
    passage_chars: int = 2_000,
) -> DataFrame:
    """Return (doc_id, score, clauses) for every row of `docs` (doc_id, text), without a shuffle.

    `clauses` lists each match with its code point offsets and its toxicity probability, taken from
    the shortest path through the grammar. `score` is the maximum noisy-OR of these probabilities
    over a sliding window of `passage_chars`, so ambiguous words scattered across a long text do
    not inflate it. Null and empty texts score 0, long texts are not truncated, and duplicate rows
    are preserved.
    """
    clauses_ddl = "array<struct<start: long, end: long, chance: double>>"

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(lexicon, weights)
        for batch in slice_batches(batches):
            matches = matcher.in_texts(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": [
                        _max_passage_score(doc_matches, passage_chars)
                        for doc_matches in matches
                    ],
                    "clauses": pa.array(matches, _CLAUSES_TYPE),
                }
            )

    return select_texts(docs).mapInArrow(
        score_batches, f"doc_id long, score double, clauses {clauses_ddl}"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Drop doc_ids with a toxicity score of at least `threshold`, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, lexicon).filter(F.col("score") >= threshold)
    )


class ClauseMatcher:
    """Runs the grammar over clauses that contain a trigger word (an insult or a harm verb)."""

    def __init__(
        self,
        lexicon: Lexicon,
        weights: grammar.GrammarWeights = grammar.GrammarWeights(),
    ) -> None:
        self._lexicon = lexicon
        self._grammar = grammar.build_clause_grammar(weights)
        self._classes = {
            word: name
            for name, words in grammar.WORD_CLASSES.items()
            for word in words.split()
        }
        triggers = [*lexicon, *grammar.WORD_CLASSES[grammar.HARM].split()]
        self._gate = "|".join(
            re.escape(trigger.removesuffix("*")) for trigger in triggers
        )
        self._readings = lru_cache(maxsize=1 << 17)(self._look_up)

    def in_texts(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matching clauses for each text."""
        has_trigger = pc.match_substring_regex(
            pc.utf8_lower(texts), self._gate
        ).to_pylist()
        return [
            self.in_text(text.as_py()) if hit else []
            for text, hit in zip(texts, has_trigger)
        ]

    def in_text(self, text: str) -> list[Match]:
        """Return a match for every clause that the grammar accepts."""
        matches = []
        for clause in _CLAUSE_PATTERN.finditer(text):
            tokens = list(
                map(
                    self._readings,
                    _TOKEN_PATTERN.findall(clause[0].lower().replace("’", "'")),
                )
            )
            if any(
                readings[0][0] in (grammar.INSULT, grammar.HARM) for readings in tokens
            ):
                cost = shortest_path_cost(self._grammar, tokens)
                if cost < math.inf:
                    matches.append((*clause.span(), math.exp(-cost)))
        return matches

    def _look_up(self, token: str) -> Readings:
        symbol = self._classes.get(token)
        insult_prob = max(
            self._lexicon.get(entry, 0.0) for entry in get_matching_entries(token)
        )
        if insult_prob > 0:
            return (grammar.INSULT, -math.log(insult_prob)), (
                symbol or grammar.FILLER,
                0.0,
            )
        return ((symbol or grammar.WORD, 0.0),)


def _max_passage_score(matches: list[Match], passage_chars: int) -> float:
    if not matches:
        return 0.0
    starts, ends, probs = np.array(matches).T
    cumulative_hazards = np.cumsum([0, *-np.log1p(-np.minimum(probs, 1 - 1e-12))])
    window_starts = np.searchsorted(ends, starts - passage_chars)
    return float(
        -np.expm1(-(cumulative_hazards[1:] - cumulative_hazards[window_starts]).max())
    )
