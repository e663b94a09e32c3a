"""Tests for reports on small synthetic datasets, checked against hand-calculated values."""

from datetime import date, datetime, timezone
from math import sqrt

from pytest import approx

from episift.codes.providers import find_code_outliers, compute_delivery_timeliness
from episift.codes.trends import compute_pair_trends
from episift.duplicates.families import merge_duplicates
from episift.maternity.birth_weights import rounding_by_provider
from episift.maternity.checks import CROSS_FIELD_CHECKS
from episift.maternity.score_reports import weak_checks
from episift.maternity.scoring import check_records
from episift.sources.schemas import TABLES
from tests.support import make_baby, make_episode, create_df, tuples

CODED_SCHEMA = "year int, healthcare_provider string, a string, b string"


def may_date(day):
    return date(2016, 5, day)


def test_all_cross_field_check_branches(spark):
    # Unless overridden, the mother is 34 and stays from 15 to 17 May, and one baby is born on the 16th.
    twins = make_baby(2, may_date(16))
    triplets = make_baby(2, may_date(16)) | make_baby(3, may_date(16))
    cases_by_check = {
        "stated_age": [
            *(
                ({"matage": age}, score)
                for age, score in [
                    ("34", 8),
                    ("33", 7),
                    ("35", 7),
                    ("36", 2),
                    (None, 3),
                ]
            ),
            ({"matage": "34", "dob": date(1982, 5, 15)}, 8),
            ({"matage": "34", "dob": date(1982, 5, 16)}, 7),
            *(
                ({"matage": "34", null_column: None}, 3)
                for null_column in ("dob", "admidate")
            ),
        ],
        "stay_dates": [
            ({"epiend": may_date(15)}, 8),
            ({"epiend": may_date(14)}, 1),
            ({"epistart": may_date(14), "epiend": None}, 1),
            *(
                ({null_column: None}, 3)
                for null_column in ("admidate", "epistart", "epiend")
            ),
        ],
        "born_during_stay": [
            *(
                ({f"dobbaby{baby_number}": birth_date}, score)
                for baby_number in (1, 2, 3)
                for birth_date, score in [
                    (date(2010, 5, 16), 2),
                    (may_date(14), 2),
                    (may_date(15), 8),
                    (may_date(17), 8),
                    (may_date(18), 2),
                ]
            ),
            ({"dobbaby1": may_date(15), "epistart": may_date(16)}, 8),
            ({"dobbaby1": may_date(14), "admidate": None, "epiend": None}, 2),
            ({"admidate": None, "epistart": None}, 3),
            *(({null_column: None}, 3) for null_column in ("dobbaby1", "epiend")),
        ],
        "baby_count": [
            *(
                ({"numbaby": stated_count}, score)
                for stated_count, score in [("1", 8), ("2", 1), ("9", 4), (None, 3)]
            ),
            (twins, 1),
            (twins | {"numbaby": "2"}, 8),
            (triplets | {"numbaby": "5"}, 8),
        ],
    }
    all_cases = [
        (check, overrides, score)
        for check, cases in cases_by_check.items()
        for overrides, score in cases
    ]
    rows = [
        make_episode(index, **overrides)
        for index, (_, overrides, _) in enumerate(all_cases)
    ]
    scored_df = check_records(
        create_df(spark, TABLES["maternity_episodes"], rows), CROSS_FIELD_CHECKS
    )
    for (check, overrides, score), row in zip(
        all_cases, scored_df.toArrow().sort_by("source_row").to_pylist(), strict=True
    ):
        assert row[f"dq_intra_{check}"] == score, (check, overrides)


def test_merge_fills_nulls_per_patient_and_skips_placeholder_ids(spark):
    rows = [
        dict(record_id=1, sex="1"),
        dict(record_id=2, diag_01="a", diag_02="b"),
        dict(record_id=3, diag_01="c"),
    ]
    records = [
        row | dict(record_id=row["record_id"] + id_offset, patient_id=patient_id)
        for id_offset, patient_id in [(0, "P"), (10, "UNLINKED"), (20, None)]
        for row in rows
    ]
    merged_df = merge_duplicates(create_df(spark, TABLES["health_records"], records))
    unmerged_rows = [(1, "1", None), (2, None, "a"), (3, None, "c")]
    assert tuples(
        merged_df, "record_id", "sex", "diag_01", "family_size", "borrowed_fields"
    ) == [
        (2, "1", "a", 3, 1),
        *(
            (id_offset + record_id, sex, code, 1, 0)
            for id_offset in (10, 20)
            for record_id, sex, code in unmerged_rows
        ),
    ]


def test_weight_rounding_rate_is_compared_with_other_providers(spark):
    weights_by_provider = {
        "A": ["3000", "3100", "3200", "3250", "9999"],
        "B": ["3000", "3001", "3010", "3333", None],
    }
    rows = [
        make_episode(0, procode=provider, birweit1=grams)
        for provider, weights in weights_by_provider.items()
        for grams in weights
    ]
    # The pooled rounding rate is 4/8, so the difference of two proportions (n = 4 each) has variance 1/4 * (1/4 + 1/4).
    assert tuples(
        rounding_by_provider(create_df(spark, TABLES["maternity_episodes"], rows))
    ) == [
        ("A", 4, 3, 0.75, 0.25, approx(sqrt(2))),
        ("B", 4, 1, 0.25, 0.75, approx(-sqrt(2))),
    ]


def test_timeliness_deduplicates_redelivered_admissions(spark):
    def make_admission(admission_id, received_day, admission_date=may_date(1)):
        received_at = datetime(2016, 5, received_day, 23, tzinfo=timezone.utc)
        return dict(
            admission_id=admission_id,
            admission_date=admission_date,
            received_at=received_at,
        )

    rows = [
        make_admission(1, 1),
        make_admission(2, 3),
        *[make_admission(3, 23)] * 3,
        make_admission(4, 9, admission_date=None),
    ]
    report_df = compute_delivery_timeliness(
        create_df(spark, TABLES["admission_records"], rows)
    )
    assert tuples(report_df) == [(None, 2016, 3, 2, 2.0, approx(2 + 0.9 * 20), 22)]


def test_expected_code_count_uses_yearly_rate_and_provider_volume(spark):
    rows = [(2020, "A", "x", "x")] * 4 + [(2020, "B", "y", None)] * 4
    rows += [
        (2021, "A", "x", None),
        (2021, "A", None, None),
        *[(2021, "B", "z", None)] * 2,
        (2021, None, "x", None),
    ]
    # Provider A has 4 records in 2020, when the rate of code x is 1/2, and 2 in 2021, when it is 1/4.
    assert tuples(
        find_code_outliers(create_df(spark, CODED_SCHEMA, rows), ["a", "b"])
    ) == [("A", "x", 5, 2.5, 2.0, approx(sqrt(2.5)))]


def test_pair_trend_is_slope_of_yearly_share(spark):
    rows = [(1900, "A", "x", "y"), (None, "A", "x", "y")]
    for year, pair_count in [(2020, 1), (2021, 2), (2022, 3)]:
        rows += [(year, "A", "y", "x")] * pair_count + [(year, "A", "x", "x")] * (
            4 - pair_count
        )
    assert tuples(
        compute_pair_trends(create_df(spark, CODED_SCHEMA, rows), ["a", "b"])
    ) == [("x", "y", 6, 2020, 2022, approx(0.25))]


def test_weak_checks_flags_provider_mean_far_below_overall_mean(spark):
    check = CROSS_FIELD_CHECKS[0]
    scored_df = create_df(
        spark, f"procode string, {check.name} int", [("A", 2)] * 16 + [("B", 8)] * 16
    )
    # Every score is 3 from the overall mean of 5, so the standard error of the mean for n = 16 is 3/4.
    assert tuples(weak_checks(scored_df, [check])) == [
        ("A", check.name, 16, 2.0, 5.0, approx(-4), True),
        ("B", check.name, 16, 8.0, 5.0, approx(4), False),
    ]
