"""Detect periodic runs: consecutive repeats of a word sequence, typical of looping generators and broken templates.

A run of period q and length n has n - q consecutive words that equal the word q positions later. A grid
with that stride, computed for the shortest qualifying run, therefore hits every run. Across all periods,
the grid points per word sum to a harmonic number. From each point, the text's grammar (:mod:`.recompression`)
gives the exact longest common extension in both directions. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.llm.batches import (
    iter_chunks,
    expand_counts,
    configure_arrow_batch_size,
    iter_values,
)
from episift.llm.expressions import text_or_empty
from episift.llm.recompression import BACKWARD, FORWARD, Grammar

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run goes through its period at least twice, not {self.min_repeats} times"
            )

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum qualifying run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text: str = "text"
) -> DataFrame:
    """Add each text's periodic ``runs``, and a ``collapsed`` text in which every run is reduced to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``,
    a ``length`` and its smallest ``period``, all in words, and is maximal: no adjacent word extends it.
    Runs may overlap or nest, and are sorted by start, then period. ``collapsed`` omits every word
    that falls after the first period within any run, and joins the rest with single spaces.

    A null text is treated as empty: it has no runs and collapses to an empty string. Texts of any length are
    searched in full. Every row, including duplicates, is processed independently. Other columns are preserved,
    except an existing ``runs`` or ``collapsed``. Empty input gives empty output.
    Calls :func:`.batches.configure_arrow_batch_size` on the session.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(iter_values(batches)):
            yield _search(texts, rule)

    result = find_runs_udf(F.make_valid_utf8(text_or_empty(text)))
    return docs.withColumns({name: result[name] for name in ("runs", "collapsed")})


def _search(texts: list[str], rule: RunRule) -> pa.StructArray:
    """Find and collapse runs using one grammar for the concatenated texts. ``offsets`` holds each text's first word index."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word)
    offsets = _prefix_sums(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    starts, lengths, periods = _find_runs(
        words.dictionary_encode().indices.to_numpy(), offsets, rule
    )

    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            _prefix_sums(keep_mask)[offsets], words.filter(keep_mask)
        ),
        " ",
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(run_offsets, runs), collapsed], ["runs", "collapsed"]
    )


def _find_runs(word_ids: np.ndarray, offsets: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start, then period."""
    grammar = Grammar(word_ids)
    runs = [np.empty((3, 0), np.int64)]
    for text_ids, points, periods in _iter_grids(offsets, rule):
        is_match = word_ids[points] == word_ids[points + periods]
        text_ids = text_ids[is_match]
        points = points[is_match]
        periods = periods[is_match]
        starts = np.maximum(
            points - grammar.extensions(points, points + periods, BACKWARD),
            offsets[text_ids],
        )
        ends = np.minimum(
            points + periods + grammar.extensions(points, points + periods, FORWARD),
            offsets[text_ids + 1],
        )
        min_lengths = rule.shortest(periods)
        is_first_point = points - starts < min_lengths - periods
        runs.append(
            np.stack([starts, ends - starts, periods])[
                :, is_first_point & (ends - starts >= min_lengths)
            ]
        )
    runs = np.concatenate(runs, axis=1)
    # Deduplicate runs also found at multiples of their period. For the same start, a longer run has a longer period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _iter_grids(
    offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, word position and period of all grid points, one octave of periods at a time.

    Each octave has fewer points than there are words.
    """
    word_counts = np.diff(offsets)
    max_periods = word_counts // rule.min_repeats
    for octave in range(int(max_periods.max()).bit_length()):
        text_ids, periods = expand_counts(
            np.clip(max_periods + 1 - 2**octave, 0, 2**octave)
        )
        periods += 2**octave
        strides = rule.shortest(periods) - periods
        grid_ids, steps = expand_counts((word_counts[text_ids] - periods) // strides)
        yield text_ids[grid_ids], (offsets[text_ids] + strides - 1)[
            grid_ids
        ] + steps * strides[grid_ids], periods[grid_ids]


def _prefix_sums(mask: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(mask))
