"""A model-based plausibility check for birth weights, using only gestational age and sex."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.learning.holdout import is_holdout
from episift.maternity.birth_weights import CHART_KEY
from episift.operators.checks import inclusive_range
from episift.sources.folders import materialize

VIABLE_WEEKS = inclusive_range(22, 44)

# Baseline weight, predicted when there is no training data.
_TYPICAL_GRAMS = 3400
_SCALED_GESTATION = "((gestat - 39) / 10)"
_CURVE_TERMS = (
    "1",
    _SCALED_GESTATION,
    f"pow({_SCALED_GESTATION}, 2)",
    f"pow({_SCALED_GESTATION}, 3)",
    "(sexbaby - 1.5D)",
)
_RIDGE_PENALTY = 0.01


def predict_birth_weights(births: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Predict each birth's ``expected_grams``, with a prediction interval targeting the given ``coverage``.

    A cubic growth curve is fitted to the log median weight per sex and week, which is robust to mistyped
    weights. The interval comes from quantiles of the ratio of observed to expected weight.
    Both are computed from counts per gram, so training scans the births only once.
    """
    flagged_df = births.withColumn("is_holdout", is_holdout("source_row"))
    weight_counts = materialize(
        flagged_df.where("NOT is_holdout").groupBy(*CHART_KEY, "birweit").count()
    )
    prediction_sql = _fit_growth_curve(weight_counts)
    quantiles_sql = f"array({(1 - coverage) / 2}D, {(1 + coverage) / 2}D)"
    lower_ratio, upper_ratio = weight_counts.selectExpr(
        f"percentile(birweit / {prediction_sql}, {quantiles_sql}, count)"
    ).first()[0] or (1, 1)
    return flagged_df.selectExpr(
        "source_row",
        "is_holdout",
        "birweit",
        f"{prediction_sql} AS expected_grams",
        f"{prediction_sql} * {min(lower_ratio, 1)}D AS low_grams",
        f"{prediction_sql} * {max(upper_ratio, 1)}D AS high_grams",
    )


def _fit_growth_curve(weight_counts: DataFrame) -> str:
    """Fit the growth curve and return it as an SQL expression. Collects one row per sex and week to the driver."""
    training_df = (
        weight_counts.groupBy(*CHART_KEY)
        .agg(
            F.expr("sum(count) AS births"),
            F.expr("percentile(birweit, 0.5, count) AS median"),
        )
        .selectExpr("births", f"ln(median / {_TYPICAL_GRAMS})", *_CURVE_TERMS)
    )
    training_data = np.array(sorted(training_df.collect()), dtype=float).reshape(
        -1, len(training_df.columns)
    )
    birth_counts = training_data[:, 0]
    targets = training_data[:, 1]
    features = training_data[:, 2:]
    weighted_features = features.T * birth_counts
    coefficients = np.linalg.solve(
        weighted_features @ features + _RIDGE_PENALTY * np.eye(len(_CURVE_TERMS)),
        weighted_features @ targets,
    )
    exponent = " + ".join(
        f"{term} * {coefficient:.12e}"
        for term, coefficient in zip(_CURVE_TERMS, coefficients)
    )
    return f"({_TYPICAL_GRAMS} * exp({exponent}))"
