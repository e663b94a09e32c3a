"""Find word pairs at edit distance 1 in sorted lists using banded dynamic programming.

Each query word scans the candidates after it. A row of the edit matrix corresponds to a candidate prefix, so
rows for the common prefix of consecutive candidates are reused. Only the three cells around the diagonal
can be at most 1. Once all three exceed 1, the same holds for every word with that prefix, so the whole
range is pruned. All scans advance together as vectorised array operations.
"""

from collections.abc import Sequence

import numpy as np

from episift.llm.batches import expand_counts

# Padding after each word for the matrix rows of a longer word, filled with a sentinel that is not a code point.
_MARGIN, _NO_LETTER = 3, -1
_EQUAL_PREFIX_DISTANCE_ROW = (1, 0, 1)


class SortedWords:
    """Concatenated lists of distinct words in code-point order. ``is_list_start`` marks the first word of each list."""

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int64)
        word_indices, depth = expand_counts(self.lengths + _MARGIN)
        self._starts = np.flatnonzero(depth == 0)
        self._letters = np.full(len(word_indices), _NO_LETTER, np.int32)
        self._letters[depth < self.lengths[word_indices]] = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.int32
        )
        is_mismatch = self._letters != self._letters.take(
            self._starts[word_indices - 1] + depth, mode="clip"
        )
        lcp_lengths = np.minimum.reduceat(
            np.where(is_mismatch, depth, len(word_indices)), self._starts
        )
        # Length of each word's longest common prefix (LCP) with the previous word, or -1 at a list boundary.
        self._common = np.append(np.where(is_list_start, -1, lcp_lengths), -1)
        self._next_with_less = _next_smaller_indices(self._common.tolist())

    def near_pairs(self) -> np.ndarray:
        """Return the earlier index, later index and common prefix length of each pair at edit distance 1 in a list."""
        dp_rows = np.repeat(
            np.array(_EQUAL_PREFIX_DISTANCE_ROW, np.int8)[:, None],
            len(self._letters),
            axis=1,
        )
        queries = np.flatnonzero(self._common[1:] >= 0)
        candidates = queries + 1
        pairs = [np.empty((3, 0), np.int64)]
        depth = lcp_lengths = self._common[candidates]
        while len(queries):
            row = self._add_row(
                dp_rows,
                self._starts[queries] + depth,
                self._letters[self._starts[candidates] + depth],
            )
            depth = depth + 1
            length_diff = self.lengths[queries] - depth
            at_word_end = depth == self.lengths[candidates]
            completed = np.flatnonzero(at_word_end & (np.abs(length_diff) <= 1))
            matches = completed[row[length_diff[completed] + 1, completed] == 1]
            pairs.append(
                np.stack([queries[matches], candidates[matches], lcp_lengths[matches]])
            )

            should_prune = (row.min(axis=0) > 1) | (length_diff < 0)
            should_advance = at_word_end | should_prune
            candidates = self._past_prefixes(
                candidates + should_advance, depth, np.flatnonzero(should_prune)
            )
            depth = np.where(should_advance, self._common[candidates], depth)
            lcp_lengths = np.minimum(lcp_lengths, depth)
            active = np.flatnonzero(depth >= 0)
            queries = queries[active]
            candidates = candidates[active]
            depth = depth[active]
            lcp_lengths = lcp_lengths[active]
        return np.concatenate(pairs, axis=1)

    def _add_row(
        self, dp_rows: np.ndarray, offsets: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Store and return the matrix row for the next candidate character. Row n is stored at the query's offset n."""
        previous_row = dp_rows.take(offsets, axis=1)
        row = previous_row + (
            self._letters[offsets + np.array([[-1], [0], [1]])] != code_points
        )
        row[:2] = np.minimum(row[:2], previous_row[1:] + 1)
        for cell in (1, 2):
            row[cell] = np.minimum(row[cell], row[cell - 1] + 1)
        dp_rows[:, offsets + 1] = np.minimum(row, 2)
        return row

    def _past_prefixes(
        self, words: np.ndarray, depth: np.ndarray, pruned: np.ndarray
    ) -> np.ndarray:
        """Advance each ``pruned`` scan to the first word that does not share its prefix of ``depth`` characters."""
        while len(pruned := pruned[self._common[words[pruned]] >= depth[pruned]]):
            words[pruned] = self._next_with_less[words[pruned]]
        return words


def _next_smaller_indices(values: list[int]) -> np.ndarray:
    """Return the index of the next smaller element for each value, or the last index if there is none."""
    next_smaller = [len(values) - 1] * len(values)
    stack = []
    for index, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = index
        stack.append(index)
    return np.array(next_smaller)
