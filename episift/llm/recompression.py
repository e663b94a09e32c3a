"""Run-length grammars built by recompression (Jeż, 2015), with longest common extension (LCE) queries (I, 2017).

Two steps alternate until one symbol is left. *Block compression* replaces each run of a repeated symbol
with a rule ``X -> Y^n``. *Pair compression* randomly partitions the symbols into left and right sets, and
replaces each adjacent left-right pair with a rule ``X -> Y Z``. Both steps are local, so equal substrings
compress to the same symbols, except for a few at their boundaries. Comparing two substrings therefore
takes a logarithmic number of steps regardless of the match length, with no risk of hash collisions.
"""

import numpy as np

FORWARD, BACKWARD = 0, 1


class Grammar:
    """A run-length grammar of a sequence of non-negative integers.

    A *gap* is a position between two items; gap 0 is before the first item.
    """

    def __init__(self, items: np.ndarray):
        sentinel = int(items.max(initial=0)) + 1
        self.size = sentinel + 1
        """The number of symbols: the terminals, a sentinel for the sequence boundary, and the rules."""
        capacity = self.size + len(items)
        self._length, self._power = np.ones((2, capacity), np.int32)
        self._outer_child = np.zeros((2, capacity), np.int32)
        # For each direction and gap: the longest symbol that starts there, and its repeat count within its rule.
        self._entry = np.full((2, len(items) + 1), sentinel, np.int32)
        self._copies = np.ones_like(self._entry)

        symbols = items.astype(np.int64)
        starts = np.arange(len(items))
        rng = np.random.default_rng(0)
        while len(symbols) > 1:
            symbols, starts = self._compress(
                symbols, starts, symbols[:-1] == symbols[1:]
            )
            multiplier, offset = rng.integers(-(2**63), 2**63, 2)
            is_left = symbols * multiplier + offset < 0
            symbols, starts = self._compress(
                symbols, starts, is_left[:-1] & ~is_left[1:]
            )
        if len(symbols):
            self._entry[FORWARD, 0] = self._entry[BACKWARD, -1] = symbols[0]

    def extensions(
        self, one: np.ndarray, other: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct gaps.

        Equal symbols are skipped whole, as many times as both repeat. If they differ, the longer one is expanded.
        """
        entry = self._entry[direction]
        copies_at = self._copies[direction]
        outer_child = self._outer_child[direction]
        lce, pending, gaps = (
            np.zeros(len(one), np.int64),
            np.arange(len(one)),
            np.stack([one, other]),
        )
        symbols, copies = entry[gaps], copies_at[gaps]
        while len(pending):
            lengths = self._length[symbols]
            are_equal = symbols[0] == symbols[1]
            match_length = are_equal * lengths[0] * copies.min(axis=0)
            max_length = lengths.max(axis=0)
            lce[pending] += match_length
            gaps += match_length if direction == FORWARD else -match_length
            copies = np.where(
                are_equal,
                copies_at[gaps],
                np.where(lengths == max_length, self._power[symbols], copies),
            )
            symbols = np.where(
                are_equal,
                entry[gaps],
                np.where(lengths == max_length, outer_child[symbols], symbols),
            )
            active = np.flatnonzero(are_equal | (max_length > 1))
            pending, gaps, symbols, copies = (
                arr.take(active, axis=-1) for arr in (pending, gaps, symbols, copies)
            )
        return lce

    def _compress(
        self, symbols: np.ndarray, starts: np.ndarray, merge_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each group of merged symbols with a rule.

        ``merge_mask`` flags the symbols that merge with the next one. The groups must be all blocks or all pairs.
        """
        first_idx, last_idx = (
            np.flatnonzero(np.diff(merge_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        merge_idx = np.flatnonzero(merge_mask)
        gaps = starts[merge_idx + 1]
        self._entry[FORWARD, gaps], self._entry[BACKWARD, gaps] = (
            symbols[merge_idx + 1],
            symbols[merge_idx],
        )
        self._copies[FORWARD, gaps] = (
            np.repeat(last_idx, last_idx - first_idx) - merge_idx
        )
        self._copies[BACKWARD, gaps] = (
            merge_idx + 1 - np.repeat(first_idx, last_idx - first_idx)
        )

        left = symbols[first_idx]
        right = symbols[last_idx]
        count = last_idx - first_idx + 1
        rule_bodies, rules = np.unique(
            left << 32 | np.where(left == right, count, right), return_inverse=True
        )
        rules += self.size
        self.size += len(rule_bodies)
        self._length[rules] = (count - 1) * self._length[left] + self._length[right]
        self._power[rules] = np.where(left == right, count, 1)
        self._outer_child[FORWARD, rules], self._outer_child[BACKWARD, rules] = (
            left,
            right,
        )
        symbols[first_idx] = rules
        keep_idx = np.flatnonzero(np.append(True, ~merge_mask))
        return symbols[keep_idx], starts[keep_idx]
