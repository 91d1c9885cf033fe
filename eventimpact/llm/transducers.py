"""Deterministic weighted finite-state transducers with one output symbol per input symbol and multiplicative weights."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table that maps each state and input symbol to an arc. State 0 is the initial state."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        symbols: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
    ) -> "Transducer":
        """Build a transducer by evaluating ``transition(state, symbol)`` for every state reachable from ``start``."""
        symbols = list(symbols)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in symbols:
                next_state, output, weight = transition(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding the output of this one into ``other``."""

        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule(self.arcs[0], (0, 0), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
