"""Group spelling variants in a corpus by mapping each rare word to a much more frequent one at edit distance 1.

The vocabulary stays distributed. Two words whose edit falls within a *window* of positions match before
and after it, so that prefix and suffix form their blocking key. Every word starts with two windows (its
halves) at its own length and two at length + 1. A *block* that is too large for one task has its window
halved repeatedly, down to one position, where the alphabet size bounds the block. Each task sorts and
scans its blocks (:mod:`.sorted_scan`) and returns per-word aggregates rather than individual pairs.
"""

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import text_or_empty
from episift.llm.sorted_scan import SortedWords
from episift.operators.joins import Lookup
from episift.sources.folders import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_BLOCKS_PER_WORD = 4
_LETTERS_PER_SCAN = 2**19
_MIN_WORDS_TO_SPLIT = 8


@dataclass(frozen=True)
class VariantRule:
    """Words need ``min_length`` code points and ``min_count`` occurrences. A form must be ``dominance`` times as frequent."""

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "Words need at least one letter, and a form must be commoner than its variants"
            )


def extract_words(
    docs: DataFrame, text: str = "text", letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one row per ``word``: a maximal run of the regex character class ``letters``, with A-Z lowercased.

    Null and empty texts yield no rows, and long texts are not truncated. Columns other than the text
    are repeated for each word, and an existing ``word`` column is overwritten.
    """
    tokens = F.regexp_extract_all(text_or_empty(text), F.lit(f"[{letters}]+"), 0)
    words = docs.withColumn("word", F.explode_outer(tokens)).where("word IS NOT NULL")
    # ``translate`` is slow, so apply it only to the few words that contain uppercase letters.
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(
        lowercased
    )
    return words.withColumn("word", lowercased).drop(*{text} - {"word"})


def group_spelling_variants(
    occurrences: DataFrame,
    rule: VariantRule = VariantRule(),
    word: str = "word",
    block_letters: int = 2**16,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per eligible word, given one row per occurrence.

    ``n`` is the word's frequency, and ``n_near`` counts the words that differ from it by one inserted, deleted or
    substituted code point. The most frequent of these (ties go to the lowest by code point) is its ``form`` if its
    frequency, ``form_n``, is high enough; otherwise both are null. ``root`` is the end of the chain of forms.
    ``block_letters`` is the approximate maximum block size in characters and does not affect the result.

    Nulls are ignored, long words are not truncated, and duplicate rows count as additional occurrences.
    Other columns are ignored, and empty input returns an empty result.
    """
    long_words = occurrences.select(F.col(word).cast("string").alias("word")).where(
        F.length("word") >= rule.min_length
    )
    counts = long_words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    vocabulary, total_letters = materialize_with_metric(
        counts.where(F.col("n") >= rule.min_count), "sum(length(word))"
    )

    parallelism = occurrences.sparkSession.sparkContext.defaultParallelism
    n_scans = max(
        parallelism, _BLOCKS_PER_WORD * (total_letters or 0) // _LETTERS_PER_SCAN
    )
    blocks = _assign_blocks(vocabulary, block_letters).withColumn(
        "scan", F.pmod(F.xxhash64("block"), F.lit(n_scans))
    )
    neighbour_stats = blocks.groupBy("scan").applyInArrow(
        _scan, "word string, n_near long, best string, best_n long"
    )
    word_stats = (
        vocabulary.unionByName(neighbour_stats, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr("min(if(best IS NULL, NULL, struct(-best_n, best))).best AS best"),
            F.max("best_n").alias("best_n"),
        )
    )
    is_dominant = F.col("best_n") >= rule.dominance * F.col("n")
    form = F.when(is_dominant, F.col("best"))
    form_n = F.when(is_dominant, F.col("best_n"))
    word_forms = materialize(
        word_stats.select(
            "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
        )
    )
    release_scratch_tables(vocabulary)
    return _resolve_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocks(vocabulary: DataFrame, block_letters: int) -> DataFrame:
    """Assign words to blocks, each covering pairs of maximum length ``longer`` with an edit in ``[since, until)``."""
    with_lengths = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = _split_blocks(
        with_lengths.selectExpr("*", "0 AS since", "longer AS until")
    )
    completed = []
    while True:
        block_sizes = (
            pending.where("until - since > 1").groupBy("block", "longer").count()
        )
        is_oversized = (
            f"count >= {_MIN_WORDS_TO_SPLIT} AND count * longer > {block_letters}"
        )
        oversized_blocks = Lookup.stored(
            block_sizes.where(is_oversized).select("block")
        )
        if oversized_blocks.table.isEmpty():
            return reduce(DataFrame.union, completed, pending).drop("since")
        completed.append(oversized_blocks.join(pending, ["block"], "left_anti"))
        pending = _split_blocks(
            materialize(
                oversized_blocks.join(pending, ["block"], "left_semi").drop("block")
            )
        )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    midpoint = "int((since + until) DIV 2)"
    halves = blocks.selectExpr(
        "word",
        "n",
        "longer",
        f"stack(2, since, {midpoint}, {midpoint}, until) AS (since, until)",
    )
    block_key = "concat_ws(' ', longer, since, until, left(word, since) || right(word, longer - until))"
    return halves.where("since < until").withColumn("block", F.expr(block_key))


def _scan(blocks: pa.Table) -> pa.Table:
    """Return the number of neighbours at edit distance 1 and the most frequent one, per word and block."""
    blocks = blocks.sort_by([("block", "ascending"), ("word", "ascending")])
    block_ids = blocks["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    words = SortedWords(blocks["word"].to_pylist(), np.diff(block_ids, prepend=-1) != 0)
    left, right, first_mismatch = words.near_pairs()
    frequencies, max_lengths, window_ends = (
        blocks[name].to_numpy() for name in ("n", "longer", "until")
    )
    # A pair can appear in several blocks. Count it only in the one whose window contains its first mismatch.
    pairs = np.stack([left, right])
    pairs = pairs[
        :,
        (words.lengths[pairs].max(axis=0) == max_lengths[left])
        & (first_mismatch < window_ends[left]),
    ]
    word_indices = pairs.ravel()
    neighbours = pairs[::-1].ravel()
    order = np.lexsort((neighbours, -frequencies[neighbours], word_indices))
    word_indices, group_starts, n_near = np.unique(
        word_indices[order], return_index=True, return_counts=True
    )
    best = neighbours[order[group_starts]]
    word_column = blocks["word"]
    return pa.table(
        {
            "word": word_column.take(word_indices),
            "n_near": n_near,
            "best": word_column.take(best),
            "best_n": frequencies[best],
        }
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer doubling. Frequency grows geometrically along a chain, so chains are short."""
    roots = Lookup.of(
        word_forms.where("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not roots.table.where("moved").isEmpty():
        next_hops = roots.renamed(
            {"root": "further", "word": "root", "moved": "moved_before"}
        )
        updated_roots = next_hops.join(roots.table, ["root"]).withColumn(
            "root", F.coalesce("further", "root")
        )
        roots = Lookup.stored(
            updated_roots.selectExpr("word", "root", "further IS NOT NULL AS moved")
        )
    return word_forms.join(roots.table, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
