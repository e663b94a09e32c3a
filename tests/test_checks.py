"""Test every branch of the maternity data quality checks, from raw text to score."""

from datetime import date, timedelta

import pytest

from episift.maternity.checks import ALL_CHECKS, WEIGHT_LIMITS, baby_checks
from episift.maternity.scoring import (
    Scoring,
    check_records,
    score_episodes,
    weighted_episode_scores,
)
from episift.operators.checks import Check, Score, Weights
from episift.sources.schemas import TABLES
from tests.support import make_episode, create_df, tuples

# Raw values of each check's field, grouped by expected score in an otherwise valid single-birth episode.
VALUES_BY_SCORE = {
    "dq_field_year": {3: [None], 8: [2016]},
    "dq_field_dob": {2: [date(1956, 12, 31)], 3: [None], 8: [date(1957, 1, 1)]},
    "dq_field_ethnos": {
        1: ["a", "I", "AB", "0"],
        3: [" "],
        4: ["X"],
        5: ["9", "Z"],
        6: ["8", "S"],
        8: ["7", " R "],
    },
    "dq_field_admidate": {2: [date(2015, 12, 31)], 3: [None], 8: [date(2016, 1, 1)]},
    "dq_field_procode": {3: [None, " "], 8: ["\t"]},
    "dq_field_sex": {
        1: ["3"],
        2: ["M", "1"],
        3: ["", "f", " F"],
        4: ["U", "0"],
        5: ["9"],
        8: ["F", "+02 "],
    },
    "dq_field_epitype": {
        1: ["0", "7"],
        3: ["2.0", "2\t", "٢", "2147483648"],
        8: ["1", "6"],
    },
    "dq_field_epistart": {3: [None], 8: [date(1900, 1, 1)]},
    "dq_field_epiend": {3: [None], 8: [date(1900, 1, 1)]},
    "dq_field_epiorder": {
        1: ["0", "88"],
        3: ["NK"],
        4: ["99"],
        5: ["98", " ", None],
        8: ["1", "87"],
    },
    "dq_field_matage": {1: ["0", "110"], 3: [None], 8: ["-1", "111"]},
    "dq_field_numbaby": {1: ["0", "7"], 2: ["6"], 3: ["X"], 4: ["9"], 8: ["1", "5"]},
    "dq_intra_dobbaby1": {1: [date(2016, 5, 14)], 3: [None], 8: [date(2016, 5, 15)]},
    "dq_intra_delstat2": {1: ["0", "4"], 3: [None], 4: ["9"], 6: ["8"], 8: ["1", "3"]},
    "dq_intra_biresus3": {1: ["0", "7"], 3: [""], 4: ["9"], 5: ["8"], 8: ["1", "6"]},
    "dq_intra_birorder1": {1: ["0"], 3: ["X "], 4: ["9", "X"], 5: ["8"], 8: ["1", "7"]},
    "dq_intra_birstat2": {1: ["0", "5"], 3: [None], 4: ["9"], 8: ["1", "4"]},
    "dq_intra_birweit3": {
        1: ["-1", "7001", "9998"],
        2: ["0", "200", "5000", "7000"],
        3: ["3.4kg"],
        4: ["9999"],
        8: ["201", "4999", "10000", "2147483647"],
    },
    "dq_intra_delmeth1": {1: ["01", "x"], 3: [" "], 4: [" X"], 6: ["9"], 8: ["0", "8"]},
    "dq_intra_delplace2": {
        1: ["-1", "10"],
        3: [None],
        4: ["9"],
        6: ["8"],
        8: ["0", "7"],
    },
    "dq_intra_gestat3": {1: ["9", "50"], 3: [None], 4: ["99"], 8: ["10", "49"]},
    "dq_intra_sexbaby1": {1: ["3"], 3: ["M"], 4: ["0"], 5: ["9"], 8: ["1", "2"]},
}

CASES = [
    *(
        (check, {check.split("_")[2]: value}, score)
        for check, values_by_score in VALUES_BY_SCORE.items()
        for score, values in values_by_score.items()
        for value in values
    ),
    ("dq_field_dob", dict(year=None, dob=date(1900, 1, 1)), 8),
    ("dq_field_admidate", dict(year=None), 8),
    ("dq_intra_dobbaby1", dict(admidate=None), 8),
    ("dq_intra_dobbaby2", dict(numbaby=None), 8),
    ("dq_intra_birweit1", dict(numbaby=None, birweit1="-1"), 8),
    ("dq_intra_gestat1", dict(numbaby=None), 1),
    ("dq_intra_gestat1", dict(numbaby="0"), 1),
    ("dq_intra_gestat2", dict(numbaby="0"), 8),
    *(
        ("dq_intra_realistic_baby_weight1", overrides, score)
        for overrides, score in [
            *(
                ({missing_field: None}, 3)
                for missing_field in ["birstat1", "gestat1", "sexbaby1", "birweit1"]
            ),
            (dict(birstat1="9"), 3),
            (dict(sexbaby1="0"), 3),
            (dict(gestat1="50"), 3),
            (dict(birstat1="2", birweit1="9000"), 8),
            (dict(birweit1="7000", numbaby="0"), 8),
            (dict(birweit1="7001", gestat1="24"), 7),
        ]
    ),
    *(
        (
            "dq_intra_realistic_baby_weight1",
            dict(sexbaby1=str(sex), gestat1=str(weeks), birweit1=str(grams)),
            score,
        )
        for (sex, weeks), (low, high) in WEIGHT_LIMITS.items()
        for grams, score in [(low - 1, 2), (low, 8), (high, 8), (high + 1, 2)]
    ),
]


def create_episodes_df(spark, rows):
    return create_df(spark, TABLES["maternity_episodes"], rows)


def test_each_branch_returns_expected_score(spark):
    rows = [make_episode(i, **overrides) for i, (_, overrides, _) in enumerate(CASES)]
    scored_rows = (
        check_records(create_episodes_df(spark, rows))
        .toArrow()
        .sort_by("source_row")
        .to_pylist()
    )
    assert [
        (check, overrides, row[check])
        for (check, overrides, _), row in zip(CASES, scored_rows, strict=True)
    ] == CASES


def test_max_total_score_is_4336():
    assert len(ALL_CHECKS) == 47
    assert sum(Score.VALID * Weights().of(check) for check in ALL_CHECKS) == 4336


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Weights(1, 0, 100)


def test_slot_aware_checks_require_unused_slots_to_be_empty(spark):
    rows = [
        make_episode(1),
        make_episode(2, gestat2="40"),
        make_episode(3, numbaby="2"),
        make_episode(4, numbaby="9", gestat2="40"),
    ]
    scored_df = check_records(
        create_episodes_df(spark, rows), baby_checks(slot_aware=True)
    )
    assert tuples(scored_df, "source_row", "dq_intra_gestat2") == [
        (1, 8),
        (2, 1),
        (3, 3),
        (4, 8),
    ]


def test_birth_intervals_count_whole_weeks_and_only_live_births(spark):
    first_admission = date(2016, 1, 1)
    later_births = [
        (160, {}),
        (161, {}),
        (181, {}),
        (182, {}),
        (7, dict(birstat1="2")),
        (7, dict(numbaby="2")),
    ]
    rows = [make_episode(-i, f"M{i}", first_admission) for i in range(1, 7)] + [
        make_episode(i, f"M{i}", first_admission + timedelta(days), **overrides)
        for i, (days, overrides) in enumerate(later_births, 1)
    ]
    keep_columns = ["source_row", "weeks_between_pregnancies"]
    scored_df = score_episodes(
        create_episodes_df(spark, rows), Scoring(record_checks=()), keep_columns
    )
    outcomes = [row[1:3] for row in tuples(scored_df.where("source_row > 0"))]
    assert outcomes == [(22, 2), (23, 7), (25, 7), (26, 8), (1, 8), (1, 8)]


def test_scoring_supports_custom_checks(spark):
    stay_check = Check("stay", "intra", [("epiend < epistart", Score.ILLEGAL)])
    episodes_df = create_episodes_df(
        spark, [make_episode(1, "M1"), make_episode(2, "M2", epiend=date(2016, 1, 1))]
    )
    scored_df = weighted_episode_scores(
        episodes_df, Scoring(record_checks=[stay_check])
    )
    assert tuples(scored_df, "source_row", "dq_intra_stay", "total_record_score") == [
        (1, 80, 1680),
        (2, 10, 1610),
    ]
