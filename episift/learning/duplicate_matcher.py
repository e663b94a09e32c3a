"""Predict whether two health records describe the same episode, using labels from clerical review."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.duplicates.families import DIAGNOSES
from episift.functions.codes import distinct_codes
from episift.functions.fields import is_valid_person_id
from episift.functions.text import blank_to_null, recode
from episift.learning.holdout import is_holdout
from episift.operators.joins import Lookup
from episift.sources.folders import materialize, materialize_with_metric

_DIFFERING_KEY_FIELDS = " + ".join(
    f"int(NOT a.{name} <=> b.{name})" for name in ("id", "dob", "epistart", "epiend")
)

# Boolean features comparing records a and b. Each is symmetric in a and b; null is treated as false.
MATCH_FEATURES = (
    "a.id = b.id",
    "levenshtein(a.id, b.id, 2) > 0",
    "levenshtein(a.id, b.id, 2) < 0",
    "a.dob = b.dob",
    "a.dob <> b.dob",
    "a.epistart = b.epistart",
    "abs(datediff(a.epistart, b.epistart)) > 2",
    "a.epiend = b.epiend",
    "abs(datediff(a.epiend, b.epiend)) > 2",
    f"{_DIFFERING_KEY_FIELDS} = 0",
    f"{_DIFFERING_KEY_FIELDS} > 1",
    "a.epistart > b.epiend OR b.epistart > a.epiend",
    "a.epiend <> b.epiend AND (a.epistart = b.epiend OR b.epistart = a.epiend)",
    "a.sex <> b.sex",
    "a.ethnicity <> b.ethnicity",
    "a.diag_01 = b.diag_01",
    "a.diag_01 <> b.diag_01",
    "a.diag_02 = b.diag_02 OR a.diag_03 = b.diag_03",
    "a.diag_02 <> b.diag_02 OR a.diag_03 <> b.diag_03",
    "arrays_overlap(a.codes, b.codes)",
    "size(array_intersect(a.codes, b.codes)) = least(size(a.codes), size(b.codes))",
)


def match_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return a ``match_probability`` and a ``predicted`` label for each pair whose records both exist.

    The model is a logistic regression on :data:`MATCH_FEATURES`, trained on the labelled pairs outside
    the holdout set. To score new candidates, add them to ``pairs`` without a label.
    """
    paired_ids = Lookup.stored(
        pairs.selectExpr(
            "explode(array(left_record_id, right_record_id)) AS record_id"
        ).distinct()
    )
    record_lookup = Lookup.stored(
        _normalize_records(paired_ids.join(records, ["record_id"], "left_semi"))
    )
    joined = pairs
    for join_key, side in (("left_record_id", "a"), ("right_record_id", "b")):
        joined = record_lookup.renamed({"record_id": join_key, "fields": side}).join(
            joined, [join_key], "inner", like=pairs
        )
    features = F.expr(
        f"array({', '.join(f'if({feature}, 1, 0)' for feature in MATCH_FEATURES)})"
    )
    pair_features = materialize(
        joined.select(
            "pair_id",
            is_holdout("pair_id").alias("is_holdout"),
            "same_episode",
            features.alias("evidence"),
        )
    )
    probability = _fit_match_model(
        pair_features.where("NOT is_holdout AND same_episode IN (0, 1)")
    )
    scored = pair_features.select(
        "pair_id", "is_holdout", probability.alias("match_probability")
    )
    return scored.withColumn("predicted", F.expr("int(match_probability >= 0.5)"))


def _normalize_records(records: DataFrame) -> DataFrame:
    """Normalize data-entry differences and pack each record's comparison fields into a struct."""
    normalized = records.withColumns(
        {
            "id": F.upper(F.trim("patient_id")),
            "sex": recode("sex", {"M": "1", "F": "2"}),
            **{
                name: F.upper(blank_to_null(name)) for name in ("ethnicity", *DIAGNOSES)
            },
        }
    ).withColumns(
        {
            "id": F.when(is_valid_person_id("id"), F.col("id")),
            "codes": distinct_codes(DIAGNOSES),
        }
    )
    fields = F.struct(
        "id", "dob", "epistart", "epiend", "sex", "ethnicity", "codes", *DIAGNOSES
    )
    return normalized.select("record_id", fields.alias("fields"))


def _fit_match_model(labelled: DataFrame) -> Column:
    """Fit the model and return its probability expression.

    Pairs with identical features and labels are aggregated into one weighted row.
    """
    weighted_rows, (num_pairs, num_matches) = materialize_with_metric(
        labelled.groupBy("evidence", "same_episode")
        .count()
        .sortWithinPartitions("evidence", "same_episode"),
        "array(coalesce(sum(count), 0), coalesce(sum(count * same_episode), 0))",
    )
    if num_matches in (0, num_pairs):
        return F.lit((num_matches + 1) / (num_pairs + 2))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="same_episode",
        weightCol="count",
        regParam=1 / num_pairs,
        tol=1e-3,
    )
    model = regression.fit(
        weighted_rows.withColumn("features", array_to_vector(F.col("evidence")))
    )
    terms = (
        f"evidence[{index}] * {weight:.12e}"
        for index, weight in enumerate(model.coefficients)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.12e} + {' + '.join(terms)})))")
