"""Weighted finite-state transducers, and a grammar of insults and threats built from them.

Weights are multiplied along a path and summed over paths. Each arc reads and writes one symbol.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(13)
# Input symbols: the word classes.
WORD, INSULT, HARM, INTENT, PERSON, COPULA, NEGATION, REPORT, CONTRAST = SYMBOLS[:9]
# Output tags for attacks. The IN_FOCUS variants mark the single attack that a path scores.
ABUSE, THREAT, ABUSE_IN_FOCUS, THREAT_IN_FOCUS = SYMBOLS[9:]
IN_FOCUS = (ABUSE_IN_FOCUS, THREAT_IN_FOCUS)

Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` lists (output, weight, next state) tuples. The start state is 0."""

    arcs: list[list[list[Arc]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, int], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda _: 1.0,
    ) -> Transducer:
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([[] for _ in SYMBOLS])
            for symbol in SYMBOLS:
                for output, weight, target in transition(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs[-1][symbol].append((output, weight, state_ids[target]))
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(pair: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for intermediate, weight, target in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_target in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (target, other_target)

        return Transducer.explore(
            (0, 0),
            transition,
            lambda pair: self.final_weights[pair[0]] * other.final_weights[pair[1]],
        )

    def weigh(self, symbols: Sequence[int], severities: Sequence[float]) -> float:
        """Sum the weights of all accepting paths, each scaled by its in-focus word's severity."""
        state_weights = {0: 1.0}
        for symbol, severity in zip(symbols, severities):
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, path_weight in prev_weights.items():
                for output, weight, target in self.arcs[state][symbol]:
                    state_weights[target] += (
                        path_weight * weight * (severity if output in IN_FOCUS else 1.0)
                    )
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )


@dataclass(frozen=True)
class ClauseGrammar:
    """Weight multipliers for a hostile word's clause context. ``reach`` is a window in words."""

    intended_harm: float = 0.7
    mentioned_harm: float = 0.05
    targeted: float = 3.0
    negated: float = 0.1
    reported: float = 0.2
    reach: int = 3

    def compile(self) -> Transducer:
        """Compose all rules into one transducer. Each accepting path scores a single attack."""
        rules = [
            Transducer.explore(None, self._insult),
            Transducer.explore(1, self._threat),
            Transducer.explore(False, self._focus, final_weight=float),
            Transducer.explore(0, self._target_of_insult),
            Transducer.explore(False, self._target_of_threat),
            Transducer.explore(0, self._negation),
            Transducer.explore(False, self._reported_speech),
        ]
        return reduce(Transducer.compose, rules)

    def _insult(self, state: None, symbol: int) -> Iterable[Arc]:
        yield ABUSE if symbol == INSULT else symbol, 1.0, state

    def _threat(self, intent_scope: int, symbol: int) -> Iterable[Arc]:
        """Tag harm words as threats, weighted higher after an intent word or as an opening command."""
        if symbol == HARM:
            yield THREAT, self.intended_harm if intent_scope else self.mentioned_harm, 0
        else:
            yield symbol, 1.0, (
                self.reach if symbol == INTENT else max(intent_scope - 1, 0)
            )

    def _focus(self, has_focus: bool, symbol: int) -> Iterable[Arc]:
        """Select exactly one attack per path for the later rules to score."""
        yield symbol, 1.0, has_focus
        if symbol in (ABUSE, THREAT) and not has_focus:
            yield ABUSE_IN_FOCUS if symbol == ABUSE else THREAT_IN_FOCUS, 1.0, True

    def _target_of_insult(self, scope: int, symbol: int) -> Iterable[Arc]:
        """Weight an insult as targeted if a person closely precedes it or is linked by a copula."""
        next_scope = {PERSON: 2, COPULA: (self.reach + 1) * (scope > 0)}.get(
            symbol, max(scope - 1, 0)
        )
        yield symbol, (
            self.targeted if symbol == ABUSE_IN_FOCUS and scope else 1.0
        ), next_scope

    def _target_of_threat(self, expects_object: bool, symbol: int) -> Iterable[Arc]:
        """Weight a threat as targeted if its object, the next word, is a person."""
        weight = self.targeted if expects_object and symbol == PERSON else 1.0
        yield symbol, weight, symbol == THREAT_IN_FOCUS

    def _negation(self, scope: int, symbol: int) -> Iterable[Arc]:
        next_scope = {NEGATION: self.reach, CONTRAST: 0}.get(symbol, max(scope - 1, 0))
        yield symbol, self.negated if symbol in IN_FOCUS and scope else 1.0, next_scope

    def _reported_speech(self, is_reported: bool, symbol: int) -> Iterable[Arc]:
        next_state = {REPORT: True, CONTRAST: False}.get(symbol, is_reported)
        yield symbol, (
            self.reported if symbol in IN_FOCUS and is_reported else 1.0
        ), next_state
