"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source with a sampling rate of 1.4 contributes each document once, and a second time with
probability 0.4. The draws are dependent: two undecided documents randomly transfer inclusion probability,
preserving their expected word count, until one reaches 0 or 1. Groups of bounded size are rounded
in parallel, and each passes its remaining undecided document up a reduction tree. As a result, every
source ends within half a document of its target, regardless of its size.
"""

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import text_or_empty
from episift.llm.frames import fingerprint, pack_columns, uniform, unpack_columns
from episift.operators.joins import Lookup
from episift.operators.slices import with_row_number
from episift.sources.folders import materialize, materialize_with_metric

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ("doc_id", "source", "text")
_ROW_COPIES_EXPR = "copies DIV rows + if(place <= copies % rows, 1, 0)"

type Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cycling_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], ["source"], "place")
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return numbered.withColumn(
            "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Source mixing configuration. ``weigh`` adds ``weight`` to a DataFrame of ``source`` and ``source_size``.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed. A task rounds about ``fan_in`` documents at a time.
    """

    weigh: Weighting
    share: float = 1.0
    max_repeats: int = 3
    fan_in: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("A reduction tree needs a fan-in of at least 2")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` to sample.

    The result depends on the rows and the seed, not on row order or partitioning. Null is treated as
    a separate source. Texts that are null or have no words have size 0 and are never sampled. Texts of any
    length are counted and sampled in full, so a source misses its target by at most half its longest text.
    Duplicate rows (same id, source and text) each get an output row, with the document's copies split among
    them as evenly as possible. Other columns are ignored. Empty input gives empty output.
    """
    plan = _plan_document_copies(docs, config)
    chunks = plan.where("rows > 1").selectExpr(
        "*", f"explode(sequence(1, rows, {config.fan_in})) AS start"
    )
    row_number_expr = (
        f"explode(sequence(start, least(rows, start + {config.fan_in - 1}))) AS place"
    )
    duplicates = (
        chunks.repartition("key", "start")
        .selectExpr("*", row_number_expr)
        .withColumn("copies", F.expr(_ROW_COPIES_EXPR))
    )
    row_plan = plan.where("rows = 1").unionByName(duplicates.drop("start", "place"))
    return row_plan.select(
        "doc_id", "source", "size", "source_size", "target", F.col("copies").cast("int")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all columns unchanged, as many times as :func:`plan_mix` specifies.

    Among rows with the same id, source and text, any may receive the extra copies from an uneven split.
    """
    plan = _plan_document_copies(docs, config).select("key", "rows", "copies")
    duplicate_lookup = Lookup.stored(plan.where("rows > 1"))
    joined = duplicate_lookup.join(
        pack_columns(docs, key=fingerprint(*_DOCUMENT_KEY)), ["key"], salt_by=["key"]
    )
    unique_plan = plan.where("rows = 1 AND copies > 0").drop("rows")
    sampled = (
        joined.where("rows IS NULL")
        .select("key", "row")
        .join(unique_plan.hint("shuffle_hash"), "key")
    )
    if not duplicate_lookup.table.isEmpty():
        duplicates = materialize(
            joined.where("copies > 0").withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        duplicates = with_row_number(duplicates, ["key"], ["serial"], "place")
        sampled = sampled.unionByName(
            duplicates.selectExpr("key", "row", f"{_ROW_COPIES_EXPR} AS copies").where(
                "copies > 0"
            )
        )
    return unpack_columns(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Each iteration redistributes the budget left by capped sources. The capped set can only grow, so iterate until stable.
    """
    weighted = config.weigh(materialize(sources)).withColumn(
        "weight", F.expr("greatest(double(weight), 0D)")
    )
    weighted, total_words = materialize_with_metric(
        weighted, "coalesce(sum(source_size), 0)"
    )
    max_words = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (config.share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return weighted.select(
                *sources.columns,
                F.least(max_words, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _plan_document_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, with its ``key``, input row count (``rows``) and total ``copies``."""
    doc_sizes = docs.select(
        fingerprint(*_DOCUMENT_KEY).alias("key"),
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    num_leaves = F.ceil(F.count("*") / config.fan_in)
    sources = distinct_docs.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), num_leaves.alias("nodes")
    )
    with_targets = Lookup.stored(compute_source_targets(sources, config)).join(
        distinct_docs, ["source"], salt_by=["key"]
    )
    expected_copies = F.expr("if(size = 0, 0, target / source_size * rows)")
    leaf_id = F.expr("pmod(xxhash64(key), nodes)")
    pending = with_targets.withColumns(
        {
            "whole": F.floor(expected_copies),
            "chance": expected_copies % 1,
            "words": F.col("size"),
            "node": leaf_id,
        }
    )

    level_results = []
    needs_next_level = "chance > 0 AND chance < 1 AND nodes > 1"
    for level in itertools.count():
        with_draws = pending.withColumn(
            "draw", uniform(F.lit(config.seed), F.lit(level), "key")
        )
        rounded = with_draws.groupBy("source", "node").applyInArrow(
            pair_off, with_draws.schema.toNullable()
        )
        rounded, num_pending = materialize_with_metric(
            rounded.drop("draw"), f"count_if({needs_next_level})"
        )
        level_results.append(rounded.where(f"NOT ({needs_next_level})"))
        if not num_pending:
            break
        parent_columns = {
            "node": F.expr(f"node DIV {config.fan_in}"),
            "nodes": F.ceil(F.col("nodes") / config.fan_in),
        }
        pending = rounded.where(needs_next_level).withColumns(parent_columns)
    # At most one document is undecided at each source's root; round it in the direction closer to the target.
    return reduce(DataFrame.unionByName, level_results).withColumn(
        "copies", F.expr("whole + bigint(round(chance))")
    )


def pair_off(group: pa.Table) -> pa.Table:
    """Round all but at most one ``chance`` to 0 or 1, preserving each expected value and the ``words``-weighted sum.

    The longest documents are processed first, so the one left undecided tends to be short.
    """
    group = group.sort_by([("words", "descending"), ("key", "ascending")])
    word_counts, probs, draws = (
        group[name].to_pylist() for name in ("words", "chance", "draw")
    )
    pivot = None
    for current, prob in enumerate(probs):
        if not 0 < prob < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        pivot_mass = probs[pivot] * word_counts[pivot]
        current_mass = prob * word_counts[current]
        gain = min(word_counts[pivot] - pivot_mass, current_mass)
        loss = min(word_counts[current] - current_mass, pivot_mass)
        winner, loser = (
            (pivot, current)
            if draws[current] * (gain + loss) < loss
            else (current, pivot)
        )
        winner_mass = min(word_counts[winner], pivot_mass + current_mass)
        probs[winner], probs[loser] = (
            winner_mass / word_counts[winner],
            (pivot_mass + current_mass - winner_mass) / word_counts[loser],
        )
        pivot = next((i for i in (winner, loser) if 0 < probs[i] < 1), None)
    return group.set_column(
        group.schema.get_field_index("chance"), "chance", pa.array(probs, pa.float64())
    )
