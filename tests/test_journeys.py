"""Tests for code transitions against hand-calculated values. All admissions are synthetic."""

from datetime import date

from episift import settings
from episift.codes import journeys
from episift.codes.journeys import UNKNOWN_DATE, count_code_transitions
from episift.sources.folders import materialize
from tests.support import (
    count_fixed_shuffle_partitions,
    create_df,
    create_session,
    tuples,
)


def test_transitions_deduplicate_codes_per_visit_and_do_not_skip_uncoded_visits(spark):
    january_visits = [
        ("A", 1, "x", "x"),
        ("A", 1, "x", "y"),
        ("A", 3, "x", ""),
        ("A", 7, "x", None),
        ("A", 8, "", None),
    ]
    january_visits += [("A", 9, "z", None), ("a", 1, "x", None), ("a", 10, "x", None)]
    january_visits += [
        (placeholder_id, day, "x", None)
        for placeholder_id in (None, "", "UNLINKED")
        for day in (1, 2)
    ]
    rows = [
        (patient_id, date(2020, 1, day), *codes)
        for patient_id, day, *codes in january_visits
    ]
    rows += [("A", UNKNOWN_DATE, "z", None), ("A", None, "z", None)]
    admissions_df = create_df(
        spark,
        "patient_id string, admission_date date, one string, two string",
        rows * 2,
    )
    assert tuples(count_code_transitions(admissions_df, ["one", "two"])) == [
        ("x", "x", 3, 2, (2 + 4 + 9) / 3, 3 / 4),
        ("y", "x", 1, 1, 2.0, 1.0),
    ]


def test_partitions_scale_with_patient_count_and_long_journeys_are_split(
    spark, monkeypatch
):
    session = create_session(spark, {settings.ROWS_PER_TASK: "400"})
    partition_counts = []

    def materialize_spy(df):
        partition_counts.append(count_fixed_shuffle_partitions(df, "patient_id"))
        return materialize(df)

    monkeypatch.setattr(journeys, "materialize", materialize_spy)
    num_partitions = spark.sparkContext.defaultParallelism + 2
    num_patients = 50 * num_partitions
    two_visits_df = session.range(2 * num_patients).selectExpr(
        "string(id DIV 2) AS patient_id", "id % 2 AS day"
    )
    visits_df = two_visits_df.union(session.range(201).selectExpr("'daily'", "id"))
    admissions_df = visits_df.selectExpr(
        "patient_id", "DATE'2020-01-01' + int(day) AS admission_date", "'x' AS one"
    )
    assert tuples(count_code_transitions(admissions_df, ["one"])) == [
        ("x", "x", num_patients + 200, num_patients + 1, 1.0, 1.0)
    ]
    assert partition_counts == [num_partitions]
