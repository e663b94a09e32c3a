"""Tests that hash-based key validation finds exactly the same violations as grouping by key."""

import pytest

from episift.operators import keys
from tests.support import create_df, create_session, tuples


@pytest.mark.parametrize(
    ("session", "hashes"), [("spark", 2**62), ("spark", 2), ("crowded_spark", 2)]
)
def test_hash_validation_is_exact_despite_collisions(
    request, monkeypatch, session, hashes
):
    original_key_hash = keys._key_hash
    monkeypatch.setattr(
        keys, "_key_hash", lambda *args: original_key_hash(*args) % hashes
    )
    visits = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        (None, 3),
        ("b", None),
        ("b", None),
        *(("c", day) for day in range(4, 40)),
    ]
    df = create_df(request.getfixturevalue(session), "ward string, day int", visits)
    tables = [
        (df, ["ward", "day"]),
        (df, ["day"]),
        (df.where("ward = 'c'"), ["day"]),
        (df.limit(0), ["ward"]),
    ]
    expected = [tuples(keys.key_violations(*table)) for table in tables]
    assert list(map(tuples, keys.find_key_violations_by_hash(tables))) == expected
    assert list(map(len, expected)) == [3, 2, 0, 0]


@pytest.mark.parametrize("longest_run", [2, 100])
def test_hash_validation_is_exact_when_key_runs_are_split_or_non_contiguous(
    spark, monkeypatch, longest_run
):
    monkeypatch.setattr(keys, "_LONGEST_RUN", longest_run)
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )
    valid_rows = [(year, *pair) for year in range(5) for pair in ("ab", "ba")]
    run_with_duplicate = [*((year, "c", "d") for year in range(7)), (0, "c", "d")]
    null_key_rows = [(None, "a", "b"), (None, "c", "d"), (1, None, "b")]
    rows = [
        (1, "e", "f"),
        (1, "g", "h"),
        *valid_rows,
        *run_with_duplicate,
        *null_key_rows,
        (1, "e", "f"),
        (2, "g", "h"),
    ]
    df = create_df(session, "year int, one string, other string", rows)
    key_columns = ["year", "one", "other"]
    tables = [
        (df.coalesce(1), key_columns),
        (df.repartition(3), key_columns),
        (df.limit(0), key_columns),
        (df, ["year", "one"]),
    ]
    expected = [tuples(keys.key_violations(*table)) for table in tables]
    assert (
        list(
            map(
                tuples,
                keys.find_key_violations_by_hash(tables, adjacent=["one", "other"]),
            )
        )
        == expected
    )
    assert list(map(len, expected)) == [5, 5, 0, 5]


def test_run_of_unique_keys_is_shuffled_as_one_hash(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id DIV 7000 AS _hash", "id AS _key"
    )
    assert tuples(keys._hash_per_run(df)) == [(run_hash,) for run_hash in range(5)]
