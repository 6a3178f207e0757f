"""A generalized suffix automaton over word sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring (consecutive words) of the input sequences, with at most two states per word.

    A state represents substrings with the same end positions. `depth` is the length of its longest
    substring, and `link` is its suffix link: the state of the longest suffix that also ends at other
    positions. State 0 is the initial state.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def stream(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
        """Yield `(words consumed, state, length of the longest match ending here)` for each in-vocabulary word."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        vocabulary = self.moves[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                length = depth[state]
            state = transitions[state][word]
            length += 1
            yield end, state, length

    def _add_state(
        self, depth: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.depth.append(depth)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self.depth[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a deeper one if needed."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            self.depth[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone
