"""Probabilistic automata for token formats, learned by state merging (ALERGIA; Carrasco and Oncina, 1994).

Each state stores next-character frequencies but transitions on the character's class. This lets
the automaton model an exact prefix without the random part of a token splitting the training
examples across some sixty branches at every step.
"""

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"+/_.=-",
)
ALPHABET = "".join(CHAR_CLASSES)
_END_SYMBOL = len(ALPHABET)
_CHAR_TO_SYMBOL = {char: symbol for symbol, char in enumerate(ALPHABET)}
_SYMBOL_TO_CLASS = [
    class_id for class_id, chars in enumerate(CHAR_CLASSES) for _ in chars
]
_CLASS_STARTS = [*map(_SYMBOL_TO_CLASS.index, range(len(CHAR_CLASSES))), _END_SYMBOL]


class Automaton(NamedTuple):
    """Transitions and log2 probabilities, indexed by state and symbol. The last symbol marks the end of a token."""

    moves: list[list[int]]
    bits: list[list[float]]

    def log_likelihood(self, token: str) -> float:
        """Return the log2 probability of a token whose characters are all in the alphabet."""
        state, total = 0, 0.0
        for symbol in map(_CHAR_TO_SYMBOL.__getitem__, token):
            total += self.bits[state][symbol]
            state = self.moves[state][symbol]
        return total + self.bits[state][_END_SYMBOL]


class _State:
    def __init__(self) -> None:
        self.counts = np.zeros(_END_SYMBOL + 1, np.int32)
        self.children: dict[int, _State] = {}


def infer_format(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree of the examples and merge states that are indistinguishable at level ``significance``.

    Uses red-blue merging, visiting the most frequent frontier state first. Each candidate is merged into the
    compatible red (finalized) state that gives it the highest likelihood, or is promoted to a new red state.
    """
    red_states = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, class_id)
        for state in red_states
        for class_id, child in state.children.items()
        if child not in red_states
    ]:
        parent, class_id = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].counts.sum()
        )
        candidate = parent.children[class_id]
        if compatible := [
            state
            for state in red_states
            if _are_compatible(state, candidate, tolerance)
        ]:
            parent.children[class_id] = max(
                compatible,
                key=lambda state: _compute_smoothed_bits(state.counts)
                @ candidate.counts,
            )
            _merge_states(parent.children[class_id], candidate)
        else:
            red_states.append(candidate)
    # Unseen transitions lead to a sink state with a uniform distribution over symbols.
    states = [*red_states, _State()]
    state_ids = {state: index for index, state in enumerate(states)}
    transitions = [
        [
            state_ids[state.children.get(class_id, states[-1])]
            for class_id in _SYMBOL_TO_CLASS
        ]
        for state in states
    ]
    return Automaton(
        transitions, [_compute_smoothed_bits(state.counts).tolist() for state in states]
    )


def fit_markov_chain(examples: Iterable[str]) -> Automaton:
    """Fit a first-order character Markov chain, which can model words and names but not token formats."""
    counts = np.zeros((_END_SYMBOL + 1, _END_SYMBOL + 1), np.int64)
    for example in examples:
        symbols = np.array([_CHAR_TO_SYMBOL[char] for char in example], np.int64)
        np.add.at(
            counts, (np.append(0, symbols + 1), np.append(symbols, _END_SYMBOL)), 1
        )
    return Automaton(
        [list(range(1, _END_SYMBOL + 1))] * len(counts),
        [_compute_smoothed_bits(row).tolist() for row in counts],
    )


def baseline_log_likelihood(token: str) -> float:
    """Return the log2 probability of a token under uniform sampling from the character classes it uses."""
    alphabet_size = sum(
        len(CHAR_CLASSES[class_id])
        for class_id in {_SYMBOL_TO_CLASS[_CHAR_TO_SYMBOL[char]] for char in set(token)}
    )
    return -(len(token) + 1) * math.log2(alphabet_size + 1)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in map(_CHAR_TO_SYMBOL.__getitem__, example):
            state.counts[symbol] += 1
            if _SYMBOL_TO_CLASS[symbol] not in state.children:
                state.children[_SYMBOL_TO_CLASS[symbol]] = _State()
            state = state.children[_SYMBOL_TO_CLASS[symbol]]
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(red_state: _State, candidate: _State, tolerance: float) -> bool:
    """Check that symbol and class frequencies agree within the Hoeffding bound for two states and their descendants."""
    pending = [(red_state, candidate)]
    while pending:
        state, other = pending.pop()
        visits = state.counts.sum()
        other_visits = other.counts.sum()
        bound = tolerance * (visits**-0.5 + other_visits**-0.5)
        freq_diffs = state.counts / visits - other.counts / other_visits
        if (
            max(
                np.abs(freq_diffs).max(),
                np.abs(np.add.reduceat(freq_diffs, _CLASS_STARTS)).max(),
            )
            > bound
        ):
            return False
        if other_visits > tolerance**2:
            pending += (
                (state.children[class_id], child)
                for class_id, child in other.children.items()
                if class_id in state.children
            )
    return True


def _merge_states(red_state: _State, candidate: _State) -> None:
    """Merge the subtree rooted at ``candidate`` into ``red_state`` in place."""
    pending = [(red_state, candidate)]
    while pending:
        target, source = pending.pop()
        target.counts += source.counts
        for class_id, child in source.children.items():
            if target.children.setdefault(class_id, child) is not child:
                pending.append((target.children[class_id], child))


def _compute_smoothed_bits(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed log2 probabilities, where more distinct symbols make an unseen one more likely."""
    num_distinct = max(1, np.count_nonzero(counts))
    return np.log2(
        (counts + num_distinct / len(counts)) / (counts.sum() + num_distinct)
    )
