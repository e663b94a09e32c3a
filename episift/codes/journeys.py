"""Code transitions between a patient's consecutive visits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.codes import non_empty_codes
from episift.functions.fields import is_valid_person_id
from episift.operators.groups import GroupOperations
from episift.operators.joins import Lookup
from episift.operators.workload import per_growing_group
from episift.sources.folders import materialize

UNKNOWN_DATE = date(1900, 1, 1)

_PATIENT_KEY = ["patient_id"]
# Estimated fan-out per row: each code is paired with the codes of an adjacent visit of roughly the same size.
_OUTPUT_ROWS_EXPR = "(size(codes) + 1) * (size(codes) + 1)"


def count_code_transitions(admissions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the count, number of patients and mean gap in days for each ``code`` to ``next_code`` transition.

    A visit is the set of non-empty codes across a patient's rows for one day, so duplicate rows have no effect.
    Each visit is paired with the patient's next visit, even if that has no codes. ``share`` is the fraction of
    transitions from ``code`` that lead to ``next_code``. Rows without a valid patient id or date are excluded.
    """
    valid_admissions = admissions.where(
        is_valid_person_id("patient_id") & (F.col("admission_date") != UNKNOWN_DATE)
    )
    coded = valid_admissions.select(
        *_PATIENT_KEY,
        F.col("admission_date").alias("day"),
        non_empty_codes(fields).alias("codes")
    )
    transition_counts = materialize(
        per_growing_group(
            coded, _PATIENT_KEY, _count_transitions_per_patient, _OUTPUT_ROWS_EXPR
        )
        .groupBy("code", "next_code")
        .agg(
            F.sum("successions").alias("successions"),
            F.count("*").alias("patients"),
            F.sum("days").alias("days"),
        )
    )
    outgoing_totals = Lookup.of(
        transition_counts.where("next_code IS NULL").selectExpr(
            "code", "successions AS departures"
        )
    )
    return outgoing_totals.join(
        transition_counts.where("next_code IS NOT NULL"), ["code"]
    ).selectExpr(
        "code",
        "next_code",
        "successions",
        "patients",
        "days / successions AS mean_days",
        "successions / departures AS share",
    )


def _count_transitions_per_patient(
    coded: DataFrame, groups: GroupOperations
) -> DataFrame:
    """Count transitions per patient. A null ``next_code`` holds each code's total, computed in the same pass."""
    visits = (
        coded.select(*_PATIENT_KEY, "day", F.explode_outer("codes").alias("code"))
        .groupBy(*_PATIENT_KEY, "day")
        .agg(F.collect_set("code").alias("codes"))
    )
    return (
        groups.with_previous(visits, _PATIENT_KEY, ["day"], ["day", "codes"])
        .selectExpr(
            *_PATIENT_KEY,
            "codes",
            "datediff(day, previous_day) AS days",
            "explode(previous_codes) AS code"
        )
        .selectExpr(
            *_PATIENT_KEY,
            "code",
            "days",
            "explode(array_append(codes, string(NULL))) AS next_code"
        )
        .groupBy(*_PATIENT_KEY, "code", "next_code")
        .agg(F.count("*").alias("successions"), F.sum("days").alias("days"))
    )
