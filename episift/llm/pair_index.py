"""Vectorized byte-pair encoding (BPE) merges over many words, using an inverted index from pairs to positions."""

import heapq

import numpy as np

_SENTINEL = -1


class MergeTable:
    """BPE merge rules in rank order, stored as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        pair_keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(pair_keys, kind="stable")
        # Append a sentinel that matches no pair, so searchsorted always returns a valid index.
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _SENTINEL).astype(np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        pair_keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _SENTINEL
        )


def merge_pairs(
    symbols: np.ndarray, word_ends: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply all merges to concatenated words. Each token is stored at its start position; other positions become -1.

    The index maps the rank of each mergeable pair to all its start positions. The lowest pending
    rank is applied at all its positions in one step, and only the adjacent pairs are reindexed.
    Entries invalidated by an earlier merge are skipped lazily when their rank is popped.
    """
    symbols = symbols.astype(np.int32)
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[word_ends - 1] = _SENTINEL
    prev_pos[word_ends[:-1]] = _SENTINEL
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(starts: np.ndarray) -> None:
        ranks = table.ranks_of(symbols[starts], symbols[next_pos[starts]])
        order = np.argsort(ranks)
        ranks, starts = ranks[order], starts[order]
        offsets = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL)).tolist()
        for rank, begin, end in zip(
            ranks[offsets].tolist(), offsets, [*offsets[1:], len(ranks)]
        ):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(starts[begin:end])

    index_pairs(np.flatnonzero(next_pos != _SENTINEL).astype(np.int32))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left, right, merged = table.merges[rank]
        starts = np.sort(np.concatenate(positions_by_rank.pop(rank)))
        starts = starts[
            (symbols[starts] == left) & (symbols[next_pos[starts]] == right)
        ]
        if not len(starts):
            continue
        if left == right:
            starts = _drop_overlapping_pairs(starts, next_pos)
        right_pos = next_pos[starts]
        following = next_pos[right_pos]
        symbols[starts], symbols[right_pos], next_pos[starts] = (
            merged,
            _SENTINEL,
            following,
        )
        has_next = following != _SENTINEL
        prev_pos[following[has_next]] = starts[has_next]
        preceding = prev_pos[starts]
        preceding = preceding[(preceding != _SENTINEL) & (symbols[preceding] != merged)]
        index_pairs(np.concatenate([preceding, starts[has_next]]))
    return symbols


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left, so that merges do not overlap."""
    indices = np.arange(len(starts))
    is_run_start = np.append(True, next_pos[starts[:-1]] != starts[1:])
    return starts[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
