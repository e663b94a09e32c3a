"""Tests that a small delivery or batch reads only a fraction of a large history. All records are synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from episift.plans import running_counts
from episift.sources.output import OutputFolder
from episift.sources.skipping import build_skipping_filter
from episift.sources.table_layouts import Sorted
from episift.sources.tables import read_table_stream
from episift.streaming import maternity
from episift.streaming.keyed_memory import IS_NEW_ROW, IS_OVERFLOW, KeyedState
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    measure_bytes_read,
    create_df,
    create_metered_session,
    records,
    tuples,
)

PSEUDONYM_EXPR = "upper(left(md5(string(id DIV 2)), 10))"
DATE_EXPR = "date_add(DATE '2020-01-01', int(pmod(xxhash64(id), 360)))"
BIRTH_EXPRS = dict(
    source_row="id",
    year="2020",
    extract_hes_id=PSEUDONYM_EXPR,
    admidate=DATE_EXPR,
    numbaby="1",
    birstat1="1",
)
CORRECTION_EXPRS = BIRTH_EXPRS | dict(
    correction_id="id", change_kind="'replace'", corrected_at="timestamp_seconds(0)"
)


@pytest.fixture(scope="module")
def session(spark):
    return create_metered_session(spark)


def get_stored_bytes(tables, *table_names):
    paths = (Path(path) for name in table_names for path in tables.paths(name))
    return sum(file.stat().st_size for path in paths for file in path.glob("*.parquet"))


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            [
                *EDGE_CASE_STRINGS,
                "a\x00",
                "${env:HOME}",
                "é" * 40,
                *map(str, range(300)),
            ],
        ),
        ("bigint", [-(2**63), 2**63 - 1, *range(-150, 150)]),
        (
            "date",
            [
                date.min,
                date.max,
                date(1582, 10, 10),
                *map(date.fromordinal, range(730_000, 730_300)),
            ],
        ),
    ],
)
def test_skipping_filter_matches_all_keys_for_any_range_limit(spark, kind, values):
    df = create_df(
        spark, f"`the value` {kind}", [(value,) for value in [*values, None]]
    )
    for keys in ([*values[:21], *values[21::3], None], values[1::2], []):
        keys_df = create_df(spark, df.schema, [(value,) for value in keys * 2])
        assert (
            tuples(df.where(build_skipping_filter(keys_df, "the value")))
            == tuples(keys_df)[::2]
        )
        assert set(
            tuples(
                df.where(build_skipping_filter(keys_df, "the value", most_ranges=12))
            )
        ) >= set(tuples(keys_df))


def test_skipping_filter_merges_adjacent_values_and_ignores_unsupported_types(spark):
    keys_df = spark.range(900_000, 1_000_000).union(spark.range(5, 500_000, 100_000))
    assert (
        100_005
        <= spark.range(1_000_000).where(build_skipping_filter(keys_df, "id")).count()
        < 101_000
    )
    doubles_df = spark.range(4).selectExpr("id / 2 AS half")
    assert (
        doubles_df.where(build_skipping_filter(doubles_df.limit(1), "half")).count()
        == 4
    )


def test_bloom_filter_skips_pages_for_absent_keys(session, tmp_path):
    wide_df = session.range(0, 200_000, 2, 1).selectExpr(
        "id", *(f"md5(string(id * {n})) AS c{n}" for n in range(1, 6))
    )
    with OutputFolder(session, str(tmp_path)).update() as update:
        update.replace("wide", wide_df, Sorted(["id"]))
    present_df, absent_df = (
        update.read("wide", session.range(start, 200_000, 8000)) for start in (0, 1)
    )
    assert measure_bytes_read(session, absent_df.collect) < 0.15 * measure_bytes_read(
        session, present_df.collect
    )
    assert (present_df.count(), absent_df.count()) == (25, 0)


def test_merging_new_and_resent_admissions_skips_most_counted_ids(session, tmp_path):
    fields = dict(
        admission_id="id * 1000000 + pmod(xxhash64(id), 1000000)",
        admission_date=DATE_EXPR,
        diag_01="'A1'",
    )
    history_df = records(session.range(600_000), "admission_records", **fields)
    tables = running_counts.merge_admissions(history_df, str(tmp_path), "earlier")
    new_and_resent_ids_df = session.range(600_000, 603_000).union(
        session.range(0, 600_000, 200_000)
    )
    batch_df = records(new_and_resent_ids_df, "admission_records", **fields)
    bytes_read = measure_bytes_read(
        session,
        lambda: running_counts.merge_admissions(batch_df, str(tmp_path), "later"),
    )
    assert bytes_read < 0.2 * get_stored_bytes(
        tables, running_counts.COUNTED_ADMISSIONS
    )
    report_df = OutputFolder(session, str(tmp_path)).read(
        running_counts.YEARLY_CODE_REPORT
    )
    assert tuples(report_df, "code", "occurrences") == [("A1", 603_000)]


@pytest.mark.parametrize(
    ("job", "table", "history", "arrival"),
    [
        (
            maternity.birth_interval_alerts,
            "maternity_episodes",
            BIRTH_EXPRS,
            dict(source_row="-1 - id"),
        ),
        (
            maternity.corrected_episodes,
            "maternity_corrections",
            CORRECTION_EXPRS,
            dict(corrected_at="timestamp_seconds(1)"),
        ),
    ],
    ids=["alerts", "corrections"],
)
def test_bytes_read_per_batch_do_not_grow_with_history_size(
    session, tmp_path, job, table, history, arrival
):
    def measure_batch_bytes_read(size):
        source_path = f"{tmp_path}/{size}/{table}.parquet"
        records(session.range(size), table, **history).write.parquet(source_path)
        batch_df = records(
            session.range(0, size, size // 1000, 1), table, **history | arrival
        )
        stream = job(read_table_stream(session, f"{tmp_path}/{size}", table)).start(
            f"{tmp_path}/{size}/out", every="0 seconds"
        )

        def append_and_process_batch():
            batch_df.write.parquet(source_path, "append")
            stream.processAllAvailable()

        try:
            stream.processAllAvailable()
            file_bytes_read = measure_bytes_read(session, append_and_process_batch)
        finally:
            stream.stop()
        (state,) = [
            progress for progress in stream.recentProgress if progress.numInputRows
        ][-1].stateOperators
        assert (
            state.numRowsUpdated == 1000
            and state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
        )
        return file_bytes_read + state.customMetrics["rocksdbTotalBytesRead"]

    assert measure_batch_bytes_read(100_000) == pytest.approx(
        measure_batch_bytes_read(10_000), rel=0.1
    )


def test_keyed_state_round_trips_rows_up_to_capacity(spark):
    timestamp = datetime(1899, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    edge_rows = [
        (None, 1, None, None, None),
        (None, 2, '"\n𝔸', date(1582, 10, 10), timestamp),
    ]
    edge_rows += [("a", 2**63 - 1, "", date.max, None)]
    rows_per_key = {"full": 5, "over": 500}
    bulk_rows = [
        (key, i, "", date.min, timestamp)
        for key, num_rows in rows_per_key.items()
        for i in range(num_rows)
    ]
    duplicates = [("equal", 1, None, None, None)] * 2
    df = create_df(
        spark,
        "key string, number long, note string, day date, at timestamp",
        edge_rows + bulk_rows + duplicates,
    )
    state = KeyedState(df.repartition(3), ["key"], capacity=5)
    updates_df = state.updates()
    assert tuples(state.recalled(updates_df)) == tuples(
        df.where("key IS NULL OR key IN ('a', 'full')")
    )
    assert tuples(updates_df.where(IS_OVERFLOW), "key") == [("equal",), ("over",)]
    assert tuples(updates_df.where(IS_NEW_ROW), *df.columns) == tuples(df)
