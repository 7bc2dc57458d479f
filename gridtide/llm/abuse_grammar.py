"""A grammar for detecting abusive clauses, composed of five small weighted finite-state transducers.

The input symbols are word classes. The first two transducers rewrite them into ``abuse`` and ``threat`` tags, and the
rest weight a clause's tags by context. Weights are multiplied along a path.
"""

import functools
import itertools
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

WORD_CLASSES = (
    "insult",
    "harm",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "word",
    "stop",
    "line_end",
)
CLAUSE_ENDS = ("stop", "line_end")
MARKS = ("abuse", "threat")
START = "start"


class Arc(NamedTuple):
    state: Hashable
    output: tuple[str, ...]
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. Symbols without an arc pass through with weight 1 and no state change."""

    arcs: Mapping[tuple[Hashable, str], Arc]
    start: Hashable = START

    def read(self, state: Hashable, symbols: Iterable[str]) -> Arc:
        """Consume ``symbols`` starting from ``state`` and return the resulting path as a single arc."""
        output, weight = (), 1.0
        for symbol in symbols:
            arc = self.arcs.get((state, symbol)) or Arc(state, (symbol,))
            state = arc.state
            output = output + arc.output
            weight = weight * arc.weight
        return Arc(state, output, weight)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer with integer states that reads word classes and feeds this one's output to ``other``."""
        state_pairs = [(self.start, other.start)]
        state_ids, arcs = {state_pairs[0]: 0}, {}
        for state_id, (left_state, right_state) in enumerate(state_pairs):
            for symbol in WORD_CLASSES:
                left_arc = self.read(left_state, [symbol])
                right_arc = other.read(right_state, left_arc.output)
                if (pair := (left_arc.state, right_arc.state)) not in state_ids:
                    state_ids[pair] = len(state_pairs)
                    state_pairs.append(pair)
                arcs[state_id, symbol] = Arc(
                    state_ids[pair],
                    right_arc.output,
                    left_arc.weight * right_arc.weight,
                )
        return Transducer(arcs, start=0)


def _build_clause_transducer(arcs: dict[tuple[Hashable, str], Arc]) -> Transducer:
    """Build a transducer that resets to the start state at clause boundaries, unless overridden by ``arcs``."""
    reset_arcs = {
        (arc.state, end): Arc(START, (end,))
        for arc in arcs.values()
        for end in CLAUSE_ENDS
    }
    return Transducer(reset_arcs | arcs)


def _build_scope_arcs(cue: str, max_gap: int) -> dict[tuple[Hashable, str], Arc]:
    """Build arcs that count plain words after ``cue`` in states 0 to ``max_gap``, then reset to the start state."""
    arcs = {(state, cue): Arc(0, (cue,)) for state in (START, *range(max_gap + 1))}
    return arcs | {
        (gap, "word"): Arc(gap + 1 if gap < max_gap else START, ("word",))
        for gap in range(max_gap + 1)
    }


def insults(piled_up: float) -> Transducer:
    """Tag insults as abuse. The first to directly follow another, as in "stupid idiot", gets weight ``piled_up``."""
    arcs = {("adjacent", symbol): Arc(START, (symbol,)) for symbol in WORD_CLASSES}
    arcs[START, "insult"] = Arc("adjacent", ("abuse",))
    arcs["adjacent", "insult"] = Arc("piled", ("abuse",), piled_up)
    arcs["piled", "insult"] = Arc("piled", ("abuse",))
    return _build_clause_transducer(arcs)


def build_threat_transducer(max_gap: int = 2) -> Transducer:
    """Tag a harm verb as a threat if it follows an intent word by at most ``max_gap`` plain words ("going to hurt")."""
    threat_arcs = {
        (state, "harm"): Arc(START, ("threat",)) for state in range(max_gap + 1)
    }
    return _build_clause_transducer(_build_scope_arcs("intent", max_gap) | threat_arcs)


def build_target_transducer(aimed: float, aimless_threat: float) -> Transducer:
    """Weight a tagged clause at its end by whether it targets a person ("will kill you" vs. "will kill the job")."""
    tracked_symbols, arcs = ("target", *MARKS), {}
    for size in range(len(tracked_symbols) + 1):
        for seen in map(frozenset, itertools.combinations(tracked_symbols, size)):
            weight = (
                aimed
                if seen > {"target"}
                else aimless_threat if seen == {"threat"} else 1.0
            )
            arcs |= {
                (seen or START, symbol): Arc(seen | {symbol}, (symbol,))
                for symbol in tracked_symbols
            }
            arcs |= {
                (seen or START, end): Arc(START, (end,), weight) for end in CLAUSE_ENDS
            }
    return Transducer(arcs)


def build_negation_transducer(denied: float, max_gap: int = 3) -> Transducer:
    """Downweight a clause if each of its tags follows a negation by at most ``max_gap`` plain words."""
    arcs = _build_scope_arcs("negation", max_gap)
    for (state, symbol), arc in list(arcs.items()):
        arcs[("denied", state), symbol] = arc._replace(state=("denied", arc.state))
    for tag in MARKS:
        arcs |= {
            (state, tag): Arc(("denied", state), (tag,), denied)
            for state in range(max_gap + 1)
        }
        arcs[START, tag] = Arc("affirmed", (tag,))
        arcs[("denied", START), tag] = Arc("affirmed", (tag,), 1 / denied)
    return _build_clause_transducer(arcs)


def build_reported_speech_transducer(reported: float) -> Transducer:
    """Downweight clauses whose tags follow a reporting verb, including in its quotation up to the end of the line."""
    arcs = {
        (START, "report"): Arc("reporting", ("report",)),
        ("reporting", "quote"): Arc("quoting", ("quote",)),
        **{(state, "quote"): Arc(START, ("quote",)) for state in ("quoting", "quoted")},
        **{
            (state, "stop"): Arc("quoting", ("stop",))
            for state in ("quoting", "quoted")
        },
    }
    for tag in MARKS:
        arcs[START, tag] = Arc("direct", (tag,))
        arcs["reporting", tag] = Arc("reported", (tag,), reported)
        arcs["quoting", tag] = Arc("quoted", (tag,), reported)
    return _build_clause_transducer(arcs)


@functools.cache
def clause_grammar(
    piled_up: float = 1.25,
    aimed: float = 2.0,
    aimless_threat: float = 0.1,
    denied: float = 0.1,
    reported: float = 0.15,
) -> Transducer:
    """Compose all five transducers into one that needs a single lookup per word. Weights must be positive."""
    context_fsts = (
        build_target_transducer(aimed, aimless_threat),
        build_negation_transducer(denied),
        build_reported_speech_transducer(reported),
    )
    return functools.reduce(
        Transducer.compose,
        (insults(piled_up), build_threat_transducer(), *context_fsts),
    )
