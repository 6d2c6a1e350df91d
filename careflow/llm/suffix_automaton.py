"""A word-level generalised suffix automaton that recognises every n-gram of its input sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Each state represents the n-grams that share the same end positions in the input sequences.

    ``longest`` is the length of a state's longest n-gram, and ``link`` is its suffix link, the
    state of the next shorter suffix. There are fewer than twice as many states as words.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT_STATE
            for word in sequence:
                state = self._extend(state, word)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for word in words:
            while state != ROOT_STATE and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, ROOT_STATE)
            length = length + 1 if state != ROOT_STATE else 0
            yield state, length

    def windows(self, sequence: Sequence[int], ngram_size: int) -> Iterator[int]:
        """Yield the state of each n-gram in ``sequence``, which must be an input sequence."""
        state = ROOT_STATE
        for position, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= ngram_size:
                state = self.link[state]
            if position >= ngram_size:
                yield state

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._tight_target(last_state, word)
        new_state = self._add_state(self.longest[last_state] + 1, ROOT_STATE, {})
        state = last_state
        while state >= ROOT_STATE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= ROOT_STATE:
            self.link[new_state] = self._tight_target(state, word)
        return new_state

    def _tight_target(self, state: int, word: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer n-grams."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT_STATE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone
