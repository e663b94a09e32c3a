"""Parity sketches of shingle sets, with bounds that guarantee a Jaccard similarity join has no false negatives.

Each shingle flips one bit of a sketch. Shingles common to two sets cancel out, so the Hamming
distance between their sketches is at most the size of their symmetric difference, which the threshold
bounds. Sets are grouped by size into *bands*. Each band splits its sketches into more *segments* than
two linked sets can differ in, so by the pigeonhole principle linked sets match in at least one segment.

A sketch has one bit per 64-bit hash, to avoid chance segment collisions at any corpus size. It is
never materialized: a segment is identified by the XOR of its set bit positions, and distances
are computed on the sketch folded to a few bits per shingle, which can only reduce them.
"""

import math
from fractions import Fraction

import numpy as np

from episift.llm.batches import hash_ngrams, splitmix64, hash_words

_FIRST_BAND_SIZE = 64
# Having more segments than can differ lets a set skip those it shares with many other sets.
_SEGMENTS_PER_DIFFERENCE = Fraction(3, 2)
_SPARE_SEGMENTS = 32
_FOLDED_BITS_PER_SHINGLE = 8


class ParitySketcher:
    """Builds sketches for sets of ``width``-word shingles, which link at a Jaccard similarity of at least ``threshold``."""

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._width = width
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_ratio = max(2, -(-self._whole // self._part))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        hashes = np.sort(hash_ngrams(hash_words(text), self._width))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def largest_in(self, band: int) -> int:
        """Return the maximum size of a set whose home band (the lowest band it fits in) is ``band``."""
        return _FIRST_BAND_SIZE * self._band_ratio**band

    def segments_in(self, band: int) -> int:
        """Return the number of segments per sketch in a band."""
        max_diffs = self.largest_in(band) * (self._whole - self._part) // self._part
        return math.ceil(max_diffs * _SEGMENTS_PER_DIFFERENCE) + _SPARE_SEGMENTS

    def bands_of(self, size: int) -> list[tuple[int, int]]:
        """Return (band, maximum symmetric difference) for each band in which a set is compared, home band first.

        Two sets are compared in the smaller set's home band, so the band below is included if the set could link there.
        """
        home_band = 0
        while self.largest_in(home_band) < size:
            home_band += 1
        bands = [
            (home_band, self.most_differences(size + size * self._whole // self._part))
        ]
        if home_band and self._part * size <= self._whole * self.largest_in(
            home_band - 1
        ):
            bands.append(
                (
                    home_band - 1,
                    self.most_differences(size + self.largest_in(home_band - 1)),
                )
            )
        return bands

    def most_differences[Size: (int, np.ndarray)](self, total_size: Size) -> Size:
        """Return the maximum symmetric difference at which two sets link, given the sum of their sizes."""
        return total_size * (self._whole - self._part) // (self._whole + self._part)

    def segment_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a 64-bit key for each non-zero segment. The low 32 bits are unique among a set's keys."""
        num_segments = self.segments_in(band)
        parities = np.zeros(num_segments, np.uint64)
        np.bitwise_xor.at(parities, (shingles % num_segments).astype(np.intp), shingles)
        indices = np.flatnonzero(parities).astype(np.uint64)
        index_bits = num_segments.bit_length()
        return (
            splitmix64(parities[indices] + band) >> index_bits << index_bits | indices
        )

    def folded(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the sketch XOR-folded to the band's bit width, as 64-bit words."""
        num_bits = _FOLDED_BITS_PER_SHINGLE * self.largest_in(band)
        words = np.zeros(num_bits // 64, np.uint64)
        np.bitwise_xor.at(
            words,
            (shingles % num_bits // 64).astype(np.intp),
            np.uint64(1) << shingles % 64,
        )
        return words

    def link(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        intersection_size = np.count_nonzero(
            other.take(np.searchsorted(other, one), mode="clip") == one
        )
        return self._whole * intersection_size >= self._part * (
            len(one) + len(other) - intersection_size
        )
