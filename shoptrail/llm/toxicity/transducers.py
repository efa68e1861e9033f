"""Weighted finite-state transducers with one output symbol per input and additive path costs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to state `to` that emits `output` at the given `cost`."""

    output: str
    to: Hashable
    cost: float = 0.0


class Transducer(NamedTuple):
    """An FST with transitions in `arcs[state][symbol]` and accepting states in `final_costs`."""

    start: Hashable
    arcs: dict[Hashable, dict[str, list[Arc]]]
    final_costs: dict[Hashable, float]


# The candidate input symbols for a token, as (symbol, cost) pairs.
Readings = tuple[tuple[str, float], ...]


def build_transducer(
    start: Hashable,
    transitions: Callable[[Hashable, str], Iterable[Arc]],
    alphabet: Sequence[str],
    final_cost: Callable[[Hashable], float | None] = lambda state: 0.0,
) -> Transducer:
    """Build a transducer over all states reachable from `start` via `transitions`."""
    arcs, stack = {}, [start]
    while stack:
        state = stack.pop()
        if state not in arcs:
            arcs[state] = {
                symbol: list(transitions(state, symbol)) for symbol in alphabet
            }
            stack.extend(
                arc.to for outgoing in arcs[state].values() for arc in outgoing
            )
    final_costs = {
        state: cost for state in arcs if (cost := final_cost(state)) is not None
    }
    return Transducer(start, arcs, final_costs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, using the output of `first` as the input to `second`."""

    def transitions(state: tuple, symbol: str) -> Iterable[Arc]:
        for first_arc in first.arcs[state[0]][symbol]:
            for second_arc in second.arcs[state[1]][first_arc.output]:
                yield Arc(
                    second_arc.output,
                    (first_arc.to, second_arc.to),
                    first_arc.cost + second_arc.cost,
                )

    def final_cost(state: tuple) -> float | None:
        costs = first.final_costs.get(state[0]), second.final_costs.get(state[1])
        return None if None in costs else sum(costs)

    return build_transducer(
        (first.start, second.start),
        transitions,
        list(first.arcs[first.start]),
        final_cost,
    )


def shortest_path_cost(fst: Transducer, tokens: Iterable[Readings]) -> float:
    """Return the minimum path cost over all token readings, or infinity if no path is accepted."""
    costs = {fst.start: 0.0}
    for readings in tokens:
        next_costs = defaultdict(lambda: math.inf)
        for state, path_cost in costs.items():
            for symbol, reading_cost in readings:
                for arc in fst.arcs[state][symbol]:
                    next_costs[arc.to] = min(
                        next_costs[arc.to], path_cost + reading_cost + arc.cost
                    )
        costs = next_costs
    total_costs = (
        cost + fst.final_costs.get(state, math.inf) for state, cost in costs.items()
    )
    return min(total_costs, default=math.inf)
