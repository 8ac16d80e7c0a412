"""Deterministic weighted finite-state transducers with one input and one output symbol per step (Mohri, 1997)."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

State = Hashable
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """`arc(state, symbol)` returns the next state, output symbol and weight; `final(state)` returns the final weight."""

    start: State
    arc: Callable[[State, str], Arc]
    final: Callable[[State], float] = lambda state: 1.0

    def __matmul__(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into `other` and multiplying their weights."""

        def arc(state: tuple[State, State], symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arc(state[0], symbol)
            second_state, output_symbol, second_weight = other.arc(
                state[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer(
            (self.start, other.start),
            arc,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def tabulate(self, alphabet: Sequence[str]) -> TransitionTable:
        """Build a transition table of the reachable states, with the start state numbered 0."""
        state_ids = {self.start: 0}
        states = [self.start]
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output_symbol, weight = self.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output_symbol, weight
        return TransitionTable(arcs, [self.final(state) for state in states])


@dataclass(frozen=True)
class TransitionTable:
    """A precomputed transducer that needs one lookup per symbol, regardless of how many transducers were composed."""

    arcs: list[dict[str, Arc]]
    finals: list[float]

    def run(self, symbols: Iterable[str]) -> tuple[list[tuple[str, float]], float]:
        """Return an (output symbol, weight) pair for each input symbol, along with the final weight."""
        state, path = 0, []
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            path.append((output_symbol, weight))
        return path, self.finals[state]
