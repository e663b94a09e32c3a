"""Prefilter vector pairs using only their binary codes, with a bounded false negative rate.

Each bit of two codes differs with probability angle / pi, where angle is the angle between the vectors.
A pair passes if its Hamming distance is small enough and it collides in at least one bit-sampling LSH
table. Each table (a ``cut``) hashes a small random subset of the bits to a hash key (a ``cell``).
The test depends only on the two codes, so the same pairs pass whether a search compares all pairs or
only those that share a hash key, one table at a time.
"""

import itertools
import math

import numpy as np

from episift.llm.batches import splitmix64


class BinaryCodePrefilter:
    """Hamming distance and LSH prefilter for binary codes of length ``bits``.

    A pair with similarity ``min_cosine`` is rejected with probability at most ``miss_rate``, and collides in
    any one hash table with probability about ``cut_chance``. If ``miss_rate`` is 0, every pair passes.
    """

    def __init__(
        self,
        bits: int,
        min_cosine: float,
        miss_rate: float,
        cut_chance: float,
        seed: int = 0,
    ):
        self.most_differences, key_bits, num_tables = bits, 0, 1
        if miss_rate:
            flip_prob = math.acos(min_cosine) / math.pi
            distance_pmf = _binomial_pmf(bits, flip_prob)
            self.most_differences -= int(
                np.searchsorted(np.cumsum(distance_pmf[::-1]), miss_rate / 2, "right")
            )
            key_bits = min(
                bits // 12, round(math.log(cut_chance) / math.log1p(-flip_prob))
            )
            miss_probs = np.array(
                [
                    1 - math.comb(matches, key_bits) / math.comb(bits, key_bits)
                    for matches in range(bits, -1, -1)
                ]
            )
            num_tables = next(
                n
                for n in itertools.count(1)
                if distance_pmf @ miss_probs**n <= miss_rate / 2
            )
        bit_masks = np.random.default_rng([seed, 1]).permuted(
            np.tile(np.arange(bits) < key_bits, (num_tables, 1)), axis=1
        )
        self.cuts = np.packbits(bit_masks, axis=1).view(np.uint64)

    def cells(self, codes: np.ndarray, table_index: int) -> np.ndarray:
        """Return each code's hash key in the given hash table."""
        hashes = np.zeros(len(codes), np.uint64)
        for word in (codes & self.cuts[table_index]).T:
            hashes = splitmix64(hashes) + word
        return splitmix64(hashes)

    def passing(self, xor_codes: np.ndarray, table_index: int | None) -> np.ndarray:
        """Return the indices of the pairs that pass, given the XOR of their codes.

        If ``table_index`` is set, return only the pairs whose first collision is in that hash table.
        """
        candidates = np.flatnonzero(
            np.bitwise_count(xor_codes).sum(axis=1) <= self.most_differences
        )
        if table_index is not None:
            candidates = candidates[
                ~(xor_codes[candidates] & self.cuts[table_index]).any(axis=1)
            ]
        unmatched = candidates
        for mask in self.cuts[:table_index]:
            if not len(unmatched):
                break
            unmatched = unmatched[(xor_codes[unmatched] & mask).any(axis=1)]
        return (
            unmatched
            if table_index is not None
            else np.setdiff1d(candidates, unmatched, assume_unique=True)
        )


def _binomial_pmf(trials: int, prob: float) -> np.ndarray:
    """Return the probability of each number of successes.

    This assumes independent trials; Hamming distances between codes from a single rotation have lower variance.
    """
    successes = np.arange(trials + 1)
    log_coefficients = np.array([math.log(math.comb(trials, k)) for k in successes])
    return np.exp(
        log_coefficients
        + successes * math.log(prob)
        + (trials - successes) * math.log1p(-prob)
    )
