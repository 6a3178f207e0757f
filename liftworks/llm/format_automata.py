"""Probabilistic automata for string formats, learned by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree with counts. Starting from the root, each state is merged
into a previously kept state if a Hoeffding test cannot distinguish their suffix distributions. A fixed
prefix such as `AKIA` remains a chain of states, while the random part after it collapses into a loop.
A loop cannot model length, so the end-of-string symbol also encodes the string's length.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
_END = len(ALPHABET)
_LONGEST_TOLD = 65
_SYMBOLS = _END + _LONGEST_TOLD + 1
_TO_SYMBOLS = bytes.maketrans(ALPHABET.encode(), bytes(range(_END)))

# Smoothing: the probability mass that each state reserves for unseen symbols.
_SURPRISE = 0.001
_CELLS_AT_ONCE = 500_000
_LANES = 64
_STRETCH = 256 * _LANES


class _State:
    __slots__ = ("counts", "following")

    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self.following: dict[int, _State] = {}


def learn_automaton(
    examples: Iterable[str], significance: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Learn an automaton and return its transition and cost (in bits) tables, indexed by state and symbol.

    State 0 is the start state. An unseen symbol has a high cost and transitions to the most
    visited state. The result does not depend on the order of the examples.
    """
    kept = [_build_prefix_tree(examples)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while edge := _most_frequent_frontier_edge(kept):
        parent, symbol = edge
        state = parent.following[symbol]
        closest = min(
            kept,
            key=lambda other: (
                not _are_compatible(other, state, hoeffding_factor),
                _merge_cost(other, state),
            ),
        )
        if _are_compatible(closest, state, hoeffding_factor):
            parent.following[symbol] = closest
            _merge_states(closest, state)
        else:
            kept.append(state)

    transitions = np.full(
        (len(kept), _SYMBOLS),
        np.argmax([state.counts.total() for state in kept]),
        np.int32,
    )
    for state_id, state in enumerate(kept):
        transitions[state_id, list(state.following)] = [
            kept.index(child) for child in state.following.values()
        ]
    return transitions, -np.log2(
        [
            [_symbol_probability(state, symbol) for symbol in range(_SYMBOLS)]
            for state in kept
        ]
    )


class FormatAutomata:
    """Several learned automata packed into one table for vectorised scoring of many strings."""

    def __init__(self, automata: Mapping[str, tuple[Sequence, Sequence]]):
        self.names = list(automata)
        transitions = [np.ravel(table) for table, _ in automata.values()]
        # Each state is represented by the offset of its row in the flattened tables.
        self._starts = np.cumsum([0, *(table.size for table in transitions)])[:-1]
        self._moves = np.concatenate(
            [
                table * _SYMBOLS + start
                for table, start in zip(transitions, self._starts, strict=True)
            ]
        )
        self._bits = np.concatenate([np.ravel(table) for _, table in automata.values()])

    def bits(self, values: Sequence[str]) -> np.ndarray:
        """Return the negative log2-likelihood of each full value (rows) under each automaton (columns)."""
        symbols = np.frombuffer(b"".join(map(_encode, values)), np.uint8)
        ends = np.cumsum([len(value) + 1 for value in values], dtype=np.int64)
        bits = np.zeros((len(values), len(self.names)))
        rows = np.arange(len(values))
        offsets = np.append(0, ends)[:-1]
        states = np.tile(self._starts, (len(values), 1))
        for row in np.flatnonzero(ends - offsets > _STRETCH):
            while ends[row] - offsets[row] > _STRETCH:
                cost, states[row] = self._read_in_lanes(
                    symbols[offsets[row] :][:_STRETCH], states[row]
                )
                bits[row] += cost
                offsets[row] += _STRETCH
        while len(rows):
            # Advance until the shortest remaining value ends or the batch size limit is reached.
            n_steps = min(
                (ends[rows] - offsets).min(), _CELLS_AT_ONCE // states.size + 1
            )
            cell_indices, states = self._walk(
                symbols[offsets + np.arange(n_steps)[:, None]], states
            )
            bits[rows] += self._bits.take(cell_indices).sum(axis=0)
            is_active = offsets + n_steps < ends[rows]
            rows = rows[is_active]
            offsets = offsets[is_active] + n_steps
            states = states[is_active]
        return bits

    def _walk(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of symbols from its row of states; return the visited table indices and the end states."""
        cell_indices = symbols[:, :, None] + np.zeros_like(states)
        for step_indices in cell_indices:
            step_indices += states
            states = self._moves.take(step_indices)
        return cell_indices, states

    def _read_in_lanes(
        self, stretch: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and end states for one chunk of a long value, such as an embedded image.

        The chunk is split into lanes that run in parallel from speculative start states, repeating until each
        lane starts in the previous lane's end state. Every iteration resolves at least one more lane. Two
        iterations usually suffice, because runs from different start states converge quickly.
        """
        lanes = stretch.reshape(_LANES, -1).T.copy()
        start_states = np.tile(states, (_LANES, 1))
        while True:
            cell_indices, end_states = self._walk(lanes, start_states)
            if np.array_equal(start_states[1:], end_states[:-1]):
                return (
                    self._bits.take(cell_indices).sum(axis=0).sum(axis=0),
                    end_states[-1],
                )
            start_states[1:] = end_states[:-1]


def _encode(value: str) -> bytes:
    return value.encode().translate(_TO_SYMBOLS) + bytes(
        [_END + min(len(value), _LONGEST_TOLD)]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state, (*symbols, end_symbol) = root, _encode(example)
        for symbol in symbols:
            state.counts[symbol] += 1
            state = state.following.get(symbol) or state.following.setdefault(
                symbol, _State()
            )
        state.counts[end_symbol] += 1
    return root


def _most_frequent_frontier_edge(kept: Sequence[_State]) -> tuple[_State, int] | None:
    """Return the most frequent edge from a kept state to an unprocessed state, or None if there is none."""
    kept_set = set(kept)
    edges = [
        (state, symbol)
        for state in kept
        for symbol, child in state.following.items()
        if child not in kept_set
    ]
    return max(edges, key=lambda edge: edge[0].counts[edge[1]], default=None)


def _symbol_probability(state: _State, symbol: int) -> float:
    return (1 - _SURPRISE) * state.counts[
        symbol
    ] / state.counts.total() + _SURPRISE / _SYMBOLS


def _merge_cost(kept: _State, candidate: _State) -> float:
    """Return the negative log-likelihood of the candidate's symbol counts under the kept state's distribution."""
    return -sum(
        count * math.log(_symbol_probability(kept, symbol))
        for symbol, count in candidate.counts.items()
    )


def _are_compatible(kept: _State, candidate: _State, hoeffding_factor: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, for these states and all successor pairs."""
    stack = [(kept, candidate)]
    while stack:
        first, second = stack.pop()
        first_total, second_total = first.counts.total(), second.counts.total()
        bound = hoeffding_factor * (first_total**-0.5 + second_total**-0.5)
        if hoeffding_factor * second_total**-0.5 >= 1:
            continue
        symbols = first.counts.keys() | second.counts.keys()
        if any(
            abs(first.counts[s] / first_total - second.counts[s] / second_total) > bound
            for s in symbols
        ):
            return False
        stack += [
            (first.following[s], child)
            for s, child in second.following.items()
            if s in first.following
        ]
    return True


def _merge_states(kept: _State, candidate: _State) -> None:
    """Merge a candidate state and its subtree into a kept state, so that the automaton stays deterministic."""
    stack = [(kept, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((target.following[symbol], child))
