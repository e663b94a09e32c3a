"""Anomaly detection for maternity episodes that pass every rule-based check.

The joint distribution of the features is modelled as a dependence tree (Chow and Liu, 1968): each
feature is conditioned on the one other feature that is most informative about it. An episode is
anomalous if any of its values has a much higher surprisal than expected given the parent feature.
"""

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import format_literals, build_balanced_sum
from episift.maternity.checks import RECORD_CHECKS
from episift.maternity.episodes import clean_episodes
from episift.operators import slices
from episift.operators.checks import failed_check_count, with_score_summaries
from episift.sources.folders import materialize, materialize_with_metric

# SQL expressions for the features of a cleaned episode, as 32-bit integers. Measurements are binned.
FEATURES = {
    "gestat1": "nullif(gestat1, 99) DIV 2",
    "birweit1": "nullif(birweit1, 9999) DIV 400",
    "birstat1": "birstat1",
    "biresus1": "biresus1",
    "delmeth1": "try_cast(nullif(delmeth1, 'X') AS INT)",
    "delplace1": "delplace1",
    "delstat1": "delstat1",
    "birorder1": "birorder1",
    "numbaby": "numbaby",
    "babies_recorded": "int(birstat1 IS NOT NULL) + int(birstat2 IS NOT NULL) + int(birstat3 IS NOT NULL)",
    "epitype": "epitype",
    "matage": "matage DIV 4",
    "age_by_birth_date": "datediff(admidate, dob) DIV 1461",
    "days_of_stay": "datediff(epiend, epistart)",
    "days_until_birth": "datediff(dobbaby1, admidate)",
}

# Values from 0 to 31 each get their own bin. Larger and negative values use power-of-two bins.
_BIN_EXPR = "CASE WHEN n < 0 THEN -length(bin(-bigint(n))) WHEN n < 32 THEN n ELSE 26 + length(bin(n)) END"
_PRIOR_EPISODES = 5
# Per-bin decay of the smoothing kernel, so that surprisal grows with distance from the observed values.
_SPREAD = 0.25


def rank_unusual_episodes(
    episodes: DataFrame, features: Mapping[str, str] = FEATURES
) -> DataFrame:
    """Rank episodes with no illegal or infeasible score by excess surprisal (``surprise_bits``), starting at 1.

    ``oddest_trait`` is the feature that contributes most, conditioned on ``given_trait``. Missing values
    score zero because the rule-based checks already report them. Feature scores are averaged as odds
    rather than bits, so that typical features cannot mask an extreme outlier.
    """
    names = list(features)
    bins_expr = f"transform(array({', '.join(f'int({feature})' for feature in features.values())}), n -> {_BIN_EXPR})"
    failures = {"failures": failed_check_count(RECORD_CHECKS)}
    binned = with_score_summaries(
        clean_episodes(episodes), RECORD_CHECKS, failures
    ).selectExpr("source_row", "year", "procode", "failures", f"{bins_expr} AS bands")
    bin_range_expr = "struct(least(min(array_min(bands)), 0) AS lowest, greatest(max(array_max(bands)), 0) AS highest)"
    binned, (min_bin, max_bin) = materialize_with_metric(binned, bin_range_expr)
    # Levels are 1-based bin indices, with 0 reserved for missing values. There are at most 91.
    num_levels = max_bin - min_bin + 2
    levels_expr = F.expr(f"transform(bands, band -> coalesce(band + {1 - min_bin}, 0))")
    valid_episodes = binned.where("failures = 0").withColumn("levels", levels_expr)

    joint_counts = _compute_joint_counts(valid_episodes, len(names), num_levels)
    parents = _build_chow_liu_tree(joint_counts)
    surprisals = [
        F.from_json(
            F.lit(
                json.dumps(
                    _compute_excess_surprisal(joint_counts[parent, feature])
                    .ravel()
                    .tolist()
                )
            ),
            "array<double>",
        )[F.expr(f"levels[{parent}] * {num_levels} + levels[{feature}]")]
        for feature, parent in enumerate(parents)
    ]
    odds_sum = build_balanced_sum(
        [f"pow(2, surprises[{feature}])" for feature in range(len(names))]
    )
    top_feature_index = "int(array_position(surprises, array_max(surprises))) - 1"
    scored = valid_episodes.withColumn("surprises", F.array(*surprisals)).selectExpr(
        "source_row",
        "year",
        "procode",
        f"-log2({odds_sum} / {len(names)}) AS usualness",
        f"array({format_literals(names)})[{top_feature_index}] AS oddest_trait",
        f"array({format_literals(names[parent] for parent in parents)})[{top_feature_index}] AS given_trait",
    )
    ranked = slices.with_rank(
        materialize(scored), ["usualness"], "unusual_rank", "source_row"
    )
    return ranked.selectExpr(
        "source_row",
        "year",
        "procode",
        "-usualness AS surprise_bits",
        "unusual_rank",
        "oddest_trait",
        "given_trait",
    )


def _compute_joint_counts(
    binned: DataFrame, num_features: int, num_levels: int
) -> np.ndarray:
    """Build a contingency table for each feature pair.

    The amount of data collected to the driver is bounded by the number of features and levels.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_features, num_features, num_levels**2), np.int64)
        for batch in batches:
            features = (
                batch["levels"].flatten().to_numpy().reshape(-1, num_features).T.copy()
            )
            for i, j in zip(*np.triu_indices(num_features, 1)):
                counts[i, j] += np.bincount(
                    features[i] * num_levels + features[j], minlength=num_levels**2
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    partial_counts = binned.select("levels").mapInArrow(
        count_pairs, "cell bigint, count bigint"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    joint_counts = np.zeros((num_features, num_features, num_levels, num_levels))
    joint_counts.flat[cells.to_numpy()] = counts.to_numpy()
    return joint_counts + joint_counts.transpose(1, 0, 3, 2)


def _build_chow_liu_tree(joint_counts: np.ndarray) -> list[int]:
    """Return each feature's parent in the maximum spanning tree weighted by mutual information.

    The root uses its most informative child as its parent.
    """
    non_null_counts = joint_counts[:, :, 1:, 1:] + 1e-9
    joint_probs = non_null_counts / non_null_counts.sum(axis=(2, 3), keepdims=True)
    marginal_product = joint_probs.sum(axis=2, keepdims=True) * joint_probs.sum(
        axis=3, keepdims=True
    )
    mutual_info = (joint_probs * np.log2(joint_probs / marginal_product)).sum(
        axis=(2, 3)
    )
    parents = {0: 1 + int(mutual_info[0, 1:].argmax())}
    while len(parents) < len(joint_counts):
        edges = (
            (parent, feature)
            for parent in parents
            for feature in range(len(joint_counts))
            if feature not in parents
        )
        parent, feature = max(edges, key=mutual_info.__getitem__)
        parents[feature] = parent
    return [parents[feature] for feature in range(len(joint_counts))]


def _compute_excess_surprisal(counts: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits for each (parent level, feature level), minus the mean for that parent level.

    Uses leave-one-out counts so that a value seen only once does not inflate its own probability.
    """
    non_null_counts = counts[:, 1:]
    indices = np.arange(non_null_counts.shape[1])
    kernel = _SPREAD ** np.abs(indices[:, None] - indices) - np.eye(len(indices))
    marginal = non_null_counts.sum(axis=0)
    smoothing = marginal @ kernel + _SPREAD ** len(indices)
    prior_weight = _PRIOR_EPISODES / (marginal + smoothing).sum()
    totals = non_null_counts.sum(axis=1, keepdims=True) + _PRIOR_EPISODES
    probs = (non_null_counts + prior_weight * (marginal + smoothing)) / totals
    loo_probs = (
        np.maximum(non_null_counts - 1, 0)
        + prior_weight * (np.maximum(marginal - 1, 0) + smoothing)
    ) / totals
    return np.pad(
        (probs * np.log2(probs)).sum(axis=1, keepdims=True) - np.log2(loo_probs),
        ((0, 0), (1, 0)),
    )
