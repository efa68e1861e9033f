"""Toxic clause grammar, composed from five finite-state transducers (FSTs) over word classes.

The first two rewrite insults and threats as attacks. The next two add a cost for negation and
reported speech. The last accepts clauses with exactly one attack and weights them by target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from shoptrail.llm.toxicity.transducers import (
    Arc,
    Transducer,
    compose,
    build_transducer,
)

WORD = "word"
FILLER = "filler"
INSULT = "insult"
ATTACK = "attack"
INTENSIFIER = "intensifier"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
SPEAKER = "speaker"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"

# The closed word classes, in English, German, French and Spanish. Insults are kept in a lexicon.
WORD_CLASSES = {
    FILLER: """a an the is are am was were be being to all just at ever think
        ein eine bist seid ist sind bin un une es êtes suis una eres sois soy""",
    INTENSIFIER: """so such very really total totally complete completely absolute utter utterly
        fucking damn bloody sehr verdammter sale espèce vraiment muy maldito pedazo""",
    INTENT: """will i'll we'll gonna going shall should must deserve deserves hope want go
        werde werden vais allons voy vamos""",
    HARM: """kill murder hurt stab shoot strangle beat punch hang burn destroy torture lynch
        töten umbringen erschießen tuer frapper égorger matar golpear apuñalar""",
    TARGET: """you you're your yourself yourselves u he she him her they they're them
        du dich dir euch tu te toi vous tú usted vosotros""",
    SPEAKER: "i i'm myself ich je yo",
    NEGATOR: """not never no nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't
        wouldn't ain't nicht kein keine nie niemals pas jamais nunca jamás""",
    REPORT: """said says told wrote writes called calling claimed shouted yelled quoted alleged
        reported word term sagte nannte schrieb dit traité écrit dijo llamó escribió""",
    QUOTE: '" “ ” „ « »',
}
ALPHABET = (WORD, INSULT, ATTACK, *WORD_CLASSES)


@dataclass(frozen=True)
class GrammarWeights:
    """Multipliers applied to a clause's toxicity probability for each grammatical construction."""

    unintensified: float = 0.9
    threat: float = 0.95
    negated: float = 0.15
    reported: float = 0.25
    untargeted: float = 0.75
    self_directed: float = 0.3


def build_clause_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose the grammar into a single FST whose path costs are negative log probabilities."""
    builders = (
        _build_insult_fst,
        _build_threat_fst,
        _build_negation_fst,
        _build_reported_speech_fst,
        _build_target_fst,
    )
    return reduce(compose, (builder(weights) for builder in builders))


def _build_insult_fst(weights: GrammarWeights) -> Transducer:
    """Build an FST that rewrites insults as attacks, scoring them higher after an intensifier."""

    def transitions(intensified: bool, symbol: str) -> Iterator[Arc]:
        if symbol == INSULT:
            yield Arc(ATTACK, False, _cost(weights.unintensified, not intensified))
        else:
            yield Arc(
                symbol, symbol == INTENSIFIER or (intensified and symbol == FILLER)
            )

    return build_transducer(False, transitions, ALPHABET)


def _build_threat_fst(weights: GrammarWeights) -> Transducer:
    """Build an FST that rewrites intended or commanded harm to a person as an attack."""

    def transitions(state: str, symbol: str) -> Iterator[Arc]:
        if state == "needs victim":
            if symbol in (TARGET, FILLER):
                yield Arc(symbol, "idle" if symbol == TARGET else state)
        elif symbol == HARM:
            yield Arc(WORD, "idle")
            if state != "idle":
                next_state = "idle" if state == "has victim" else "needs victim"
                yield Arc(ATTACK, next_state, _cost(weights.threat))
        elif symbol == INTENT:
            yield Arc(symbol, "intends")
        elif symbol == TARGET and state == "intends":
            yield Arc(symbol, "has victim")
        else:
            yield Arc(
                symbol,
                state if symbol in (FILLER, INTENSIFIER, NEGATOR, QUOTE) else "idle",
            )

    def final_cost(state: str) -> float | None:
        return None if state == "needs victim" else 0.0

    return build_transducer("commands", transitions, ALPHABET, final_cost)


def _build_negation_fst(weights: GrammarWeights) -> Transducer:
    """Build an FST that downweights attacks after a negator with only function words in between."""

    def transitions(negated: bool, symbol: str) -> Iterator[Arc]:
        in_negation_scope = symbol == NEGATOR or (
            negated and symbol not in (WORD, ATTACK)
        )
        yield Arc(
            symbol,
            in_negation_scope,
            _cost(weights.negated, negated and symbol == ATTACK),
        )

    return build_transducer(False, transitions, ALPHABET)


def _build_reported_speech_fst(weights: GrammarWeights) -> Transducer:
    """Build an FST that downweights attacks inside quotation marks or after a reporting verb."""

    def transitions(state: str, symbol: str) -> Iterator[Arc]:
        if symbol == QUOTE:
            yield Arc(symbol, "own" if state == "quoted" else "quoted")
        elif symbol == REPORT and state == "own":
            yield Arc(symbol, "reported")
        else:
            yield Arc(
                symbol,
                state,
                _cost(weights.reported, state != "own" and symbol == ATTACK),
            )

    return build_transducer("own", transitions, ALPHABET)


def _build_target_fst(weights: GrammarWeights) -> Transducer:
    """Build an FST that accepts exactly one attack, downweighted if no other person is named."""
    factors = {TARGET: 1.0, SPEAKER: weights.self_directed, None: weights.untargeted}

    def transitions(state: tuple, symbol: str) -> Iterator[Arc]:
        has_attack, person = state
        if symbol in (TARGET, SPEAKER) and person != TARGET:
            person = symbol
        if not (has_attack and symbol == ATTACK):
            yield Arc(symbol, (has_attack or symbol == ATTACK, person))

    def final_cost(state: tuple) -> float | None:
        has_attack, person = state
        return _cost(factors[person]) if has_attack else None

    return build_transducer((False, None), transitions, ALPHABET, final_cost)


def _cost(factor: float, applies: bool = True) -> float:
    return -math.log(factor) if applies else 0.0
