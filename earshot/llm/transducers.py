"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the best path is the one with the highest weight.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Symbol = Hashable
State = Hashable
# (output symbol, weight, next state)
Arc = tuple[Symbol, float, State]
TransitionFunction = Callable[[State, Symbol], Iterable[Arc]]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` lists the transitions for an input symbol. States are integers; 0 is the start."""

    arcs: list[dict[Symbol, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def unfold(
        cls,
        alphabet: Sequence[Symbol],
        start: State,
        transition: TransitionFunction,
        is_final: Callable[[State], bool] = lambda _: True,
    ) -> "Transducer":
        """Build a transducer by enumerating the states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_or_assign_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        while len(arcs) < len(states):
            outgoing = {
                symbol: transition(states[len(arcs)], symbol) for symbol in alphabet
            }
            arcs.append(
                {
                    symbol: [
                        (output, weight, get_or_assign_id(target))
                        for output, weight, target in outgoing[symbol]
                    ]
                    for symbol in outgoing
                }
            )
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def outputs(self) -> list[Symbol]:
        """Return the distinct output symbols."""
        return list(
            dict.fromkeys(
                arc[0]
                for state_arcs in self.arcs
                for symbol_arcs in state_arcs.values()
                for arc in symbol_arcs
            )
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(state: tuple[int, int], symbol: Symbol) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[state[1]].get(
                    intermediate, ()
                ):
                    yield output, weight * other_weight, (next_state, other_next_state)

        def is_final(state: tuple[int, int]) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return self.unfold(list(self.arcs[0]), (0, 0), transition, is_final)

    def best_path(self, symbols: Iterable[Symbol]) -> list[tuple[Symbol, float]] | None:
        """Return ``(output, weight)`` per arc of the best accepting path (Viterbi), or ``None`` if there is none."""
        paths = {0: (1.0, None)}
        for symbol in symbols:
            # Normalize by the maximum path weight to avoid underflow on long inputs.
            scale = (
                max((path_weight for path_weight, _ in paths.values()), default=0.0)
                or 1.0
            )
            next_paths = {}
            for state, (path_weight, backpointer) in paths.items():
                for output, weight, next_state in self.arcs[state][symbol]:
                    if (
                        next_state not in next_paths
                        or path_weight / scale * weight > next_paths[next_state][0]
                    ):
                        next_paths[next_state] = path_weight / scale * weight, (
                            backpointer,
                            output,
                            weight,
                        )
            paths = next_paths
        accepting_paths = [
            path for state, path in paths.items() if state in self.finals
        ]
        if not accepting_paths:
            return None
        backpointer = max(accepting_paths, key=lambda path: path[0])[1]
        steps = []
        while backpointer:
            backpointer, output, weight = backpointer
            steps.append((output, weight))
        return steps[::-1]
