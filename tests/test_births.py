"""Test the live birth register against a worked example and the reference SQL."""

from datetime import date, timedelta

import pytest

from episift.maternity import sql
from episift.operators.keys import KeyViolationError
from episift.plans.birth_register import (
    DELIVERIES,
    EPISODE_OUTCOMES,
    REGISTER,
    run_birth_register,
)
from episift.sources.schemas import TABLES
from episift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_baby,
    make_episode,
    create_df,
    run_sql,
    tuples,
)


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def test_delivery_window_starts_at_first_admission_and_keeps_most_complete_record(
    spark, tmp_path
):
    twins = dict(numbaby="2") | make_baby(2, day(101), birweit=" 1800 ")
    eligible = [
        make_episode(1, "M", day(0)),
        make_episode(2, " M", day(100), **twins),
        make_episode(3, "M", day(160)),
    ]
    eligible += [
        make_episode(5, "M", day(200)),
        make_episode(4, "M", day(360), procode="P2"),
        make_episode(6, "M", day(361)),
    ]
    excluded = {
        "no_year": make_episode(10, year=None),
        "no_mother": make_episode(11, "UNLINKED"),
        "no_admission_date": make_episode(12, admidate=None),
        "not_one_to_three_babies": make_episode(13, numbaby="NK"),
        "not_all_born_alive": make_episode(14, numbaby="2"),
    }
    episodes_df = create_df(
        spark,
        TABLES["maternity_episodes"],
        [*eligible, make_episode(7, "m", day(1)), *excluded.values()],
    )
    tables = run_birth_register(episodes_df, str(tmp_path))

    assert tuples(tables.read(DELIVERIES).drop("admidates")) == [
        ("M", 1, day(0), 3, 2, 2, 0),
        ("M", 2, day(200), 2, 4, 1, 2),
        ("M", 3, day(361), 1, 6, 1, 3),
        ("m", 1, day(1), 1, 7, 1, 0),
    ]
    babies = tuples(tables.read(REGISTER), "source_row", "baby_slot", "birweit")
    assert babies == [
        (2, 1, 2000),
        (2, 2, 1800),
        (4, 1, 2000),
        (6, 1, 2000),
        (7, 1, 2000),
    ]
    outcomes = tuples(
        tables.read(EPISODE_OUTCOMES),
        "source_row",
        "delivery_no || is_kept",
        "excluded_because",
    )
    assert outcomes[:7] == [
        (row, outcome, None)
        for row, outcome in enumerate(["1N", "1Y", "1N", "2Y", "2N", "3Y", "1Y"], 1)
    ]
    assert outcomes[7:] == [
        (row["source_row"], None, reason) for reason, row in excluded.items()
    ]


def test_key_violation_writes_nothing_and_rerun_overwrites_tables(
    spark, awkward_dir, tmp_path
):
    duplicates_df = create_df(
        spark, TABLES["maternity_episodes"], [make_episode(1), make_episode(1)]
    )
    with pytest.raises(KeyViolationError, match=REGISTER):
        run_birth_register(duplicates_df, str(tmp_path))
    assert list(tmp_path.iterdir()) == []

    run_birth_register(duplicates_df.limit(1), str(tmp_path))
    tables = run_birth_register(
        read_table(spark, awkward_dir, "maternity_episodes"), str(tmp_path)
    )
    assert_same_rows(tables.read(REGISTER), run_sql(awkward_dir, sql.LIVE_BIRTHS))
    outcomes_df = tables.read(EPISODE_OUTCOMES).select(
        "source_row", "delivery_no", "is_kept"
    )
    assert_same_rows(outcomes_df, run_sql(awkward_dir, sql.EPISODE_DELIVERIES))
