"""Detect missing operation codes by learning which diagnoses usually co-occur with an operation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.fields import CodeFields
from episift.functions.codes import distinct_codes, non_empty_codes
from episift.learning.holdout import is_holdout
from episift.operators.joins import Lookup
from episift.sources.folders import materialize, materialize_with_metric

# Weights are summed as fixed-point integers so that identical diagnosis sets get exactly equal probabilities.
_FIXED_POINT_SCALE = 1_000_000


def predict_operation_probabilities(
    episodes: DataFrame, fields: CodeFields, prior_episodes: int = 4
) -> DataFrame:
    """Return each episode's ``operation_probability`` given its diagnoses, along with ``has_operation``.

    Each diagnosis is weighted by how far it shifts the log-odds of an operation. Weights are smoothed with
    ``prior_episodes`` pseudo-observations at the base rate to limit the influence of rare codes. Diagnoses
    within an episode are correlated, so their summed weight is divided by the square root of their count.
    An episode with no known diagnosis gets the base rate.
    """
    labelled, (num_train, num_positive) = materialize_with_metric(
        episodes.select(
            "episode_id",
            is_holdout("episode_id").alias("is_holdout"),
            (F.size(non_empty_codes(fields.operations)) > 0).alias("has_operation"),
            distinct_codes(fields.diagnoses).alias("codes"),
        ),
        "array(count_if(NOT is_holdout), count_if(NOT is_holdout AND has_operation))",
    )
    base_rate = (num_positive + 1) / (num_train + 2)
    base_log_odds = f"{math.log(base_rate / (1 - base_rate))}D"
    odds = (
        f"(count_if(has_operation) + {prior_episodes * base_rate}D)"
        f" / (count_if(NOT has_operation) + {prior_episodes * (1 - base_rate)}D)"
    )
    diagnoses = labelled.withColumn("code", F.explode_outer("codes")).drop("codes")
    code_weights = materialize(
        diagnoses.where("NOT is_holdout AND code IS NOT NULL")
        .groupBy("code")
        .agg(
            F.expr(
                f"bigint((ln({odds}) - {base_log_odds}) * {_FIXED_POINT_SCALE}) AS evidence"
            )
        )
    )
    log_odds_shift = f"coalesce(sum(evidence) / {_FIXED_POINT_SCALE} / sqrt(greatest(count(evidence), 1)), 0)"
    return (
        Lookup.of(code_weights)
        .join(diagnoses, ["code"])
        .groupBy("episode_id", "is_holdout", "has_operation")
        .agg(
            F.expr(
                f"1 / (1 + exp(-({base_log_odds} + {log_odds_shift}))) AS operation_probability"
            )
        )
    )
