"""Weighted finite-state transducers for the toxicity grammar, and their composition.

Each transition consumes one symbol and emits symbols for the next transducer, along with the names
of the weights it adds. Weights are referenced by name so their values can be learned from labels.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

CLAUSE_DELIMITERS = ("pause", "stop", "line")
SYMBOLS = (
    *("word", "insult", "violence", "intent", "target", "negator", "reporter", "quote"),
    *CLAUSE_DELIMITERS,
)
HOSTILE_SYMBOLS = ("insult", "violence")

# Number of following tokens within the scope of a negator or intent word.
MAX_TOKEN_DISTANCE = 3


class Arc(NamedTuple):
    """A transition: the next state, the output symbols and the names of the weights added."""

    state: Hashable
    output: tuple[str, ...]
    weights: tuple[str, ...] = ()


class Transducer(NamedTuple):
    """A deterministic finite-state transducer."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers: feed the output of ``first`` to ``second`` and add their weights."""

    def step(state: tuple, symbol: str) -> Arc:
        arc = first.step(state[0], symbol)
        second_state = state[1]
        output = ()
        weights = arc.weights
        for emitted_symbol in arc.output:
            second_state, second_output, second_weights = second.step(
                second_state, emitted_symbol
            )
            output = output + second_output
            weights = weights + second_weights
        return Arc((arc.state, second_state), output, weights)

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer,
) -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    """Index the reachable states from 0 and map each symbol to its next state and weights."""
    state_ids = {transducer.start: 0}
    states = [transducer.start]
    table = []
    while len(table) < len(states):
        transitions = {}
        for symbol in SYMBOLS:
            arc = transducer.step(states[len(table)], symbol)
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            transitions[symbol] = (state_ids[arc.state], arc.weights)
        table.append(transitions)
    return table


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Neutralize hostile words within a negator's scope, as in "you are not an idiot"."""
    if symbol == "negator":
        return Arc(MAX_TOKEN_DISTANCE, ("word",))
    if symbol in CLAUSE_DELIMITERS or not reach:
        return Arc(0, (symbol,))
    if symbol in HOSTILE_SYMBOLS:
        return Arc(reach - 1, ("word",), ("negated",))
    return Arc(reach - 1, (symbol,))


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Neutralize hostile words within quotes on a line, or after a reporting verb in a sentence."""
    quoted, reported = state
    if symbol in HOSTILE_SYMBOLS and (quoted or reported):
        return Arc(state, ("word",), ("reported",))
    quoted = symbol != "line" and quoted != (symbol == "quote")
    reported = symbol not in ("stop", "line") and (reported or symbol == "reporter")
    return Arc((quoted, reported), (symbol,))


def _threat_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Flag violence as a threat if it has stated intent ("will hurt") or a target ("hurt you")."""
    reach, after_violence = state
    if symbol == "violence" and reach:
        return Arc((0, False), ("abuse",), ("threat",))
    if symbol == "target" and after_violence:
        return Arc((0, False), ("abuse", "target"), ("threat",))
    reach = (
        MAX_TOKEN_DISTANCE
        if symbol == "intent"
        else 0 if symbol in CLAUSE_DELIMITERS else max(reach - 1, 0)
    )
    return Arc((reach, symbol == "violence"), (symbol,))


def _insult_transition(insulting: bool, symbol: str) -> Arc:
    """Flag a clause as abusive on its first insult, and add weight for each subsequent one."""
    if symbol == "insult":
        return Arc(True, ("abuse",), ("piled_on" if insulting else "insult",))
    return Arc(insulting and symbol not in CLAUSE_DELIMITERS, (symbol,))


def _target_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Add weight to abusive clauses that address someone directly."""
    is_abusive, has_target = state
    if symbol in CLAUSE_DELIMITERS:
        return Arc(
            (False, False), (symbol,), ("aimed",) if is_abusive and has_target else ()
        )
    return Arc(
        (is_abusive or symbol == "abuse", has_target or symbol == "target"), (symbol,)
    )


CASCADE = (
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer((0, False), _threat_transition),
    Transducer(False, _insult_transition),
    Transducer((False, False), _target_transition),
)


def grammar() -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    """Compile the transducer cascade into a single transition table."""
    return build_transition_table(reduce(compose, CASCADE))
