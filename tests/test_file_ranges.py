"""Tests for file pruning in lookups on sorted, multi-file tables. All records are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from episift.operators.joins import join_on
from episift.sources.file_ranges import MIN_FILES_TO_INDEX, prune_files
from episift.sources.output import OutputFolder
from episift.sources.table_layouts import Sorted
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import create_df, create_metered_session, records, tuples


def create_session_with_file_limit(spark, max_records_per_file):
    session = create_metered_session(spark)
    session.conf.set("spark.sql.files.maxRecordsPerFile", max_records_per_file)
    return session


def find_expected_files(folder, lookup_values):
    """Scan every file and yield those that contain a lookup value or whose min/max range covers one."""
    for file in Path(folder).glob("*.parquet"):
        file_values = set(pq.read_table(file)["the value"].to_pylist())
        non_null = file_values - {None}
        if (
            file_values & lookup_values
            or non_null
            and any(
                min(non_null) < value < max(non_null)
                for value in lookup_values - {None}
            )
        ):
            yield str(file)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [*EDGE_CASE_STRINGS, "a\x00", "\uffff", "𝔸", *map(str, range(200))]),
        ("bigint", [-(2**63), 2**63 - 1, *range(-100, 100)]),
        (
            "date",
            [
                date(1900, 1, 1),
                date.max,
                *map(date.fromordinal, range(730_000, 730_200)),
            ],
        ),
    ],
)
def test_pruning_selects_exactly_the_files_covering_lookup_values(
    spark, tmp_path, kind, values
):
    session = create_session_with_file_limit(spark, 5)
    folder = f"{tmp_path}/a table"
    schema = f"`the value` {kind}"
    stored_values = [*values[:20], *values[20::2], *[values[50]] * 60, *[None] * 13]
    Sorted(["the value"]).write(
        create_df(session, schema, [(value,) for value in stored_values]), folder
    )
    assert session.read.parquet(folder).count() == len(stored_values)
    for lookup_values in ({*values[:2], values[50], None}, set(values[1::12]), set()):
        lookup_df = create_df(
            session, schema, [(value,) for value in [*lookup_values, *lookup_values]]
        )
        assert sorted(prune_files(lookup_df, "the value", [folder])[folder]) == sorted(
            find_expected_files(folder, lookup_values)
        )


def test_pruning_returns_whole_folder_below_index_threshold(spark, tmp_path):
    folder = f"{tmp_path}/table"
    Sorted(["id"]).write(spark.range(MIN_FILES_TO_INDEX - 1), folder)
    assert prune_files(spark.range(1), "id", [folder]) == {folder: [folder]}


def test_lookup_too_large_for_predicate_prunes_files_and_reflects_upserts_and_deletes(
    spark, tmp_path
):
    session = create_session_with_file_limit(spark, 1000)
    output = OutputFolder(session, str(tmp_path))

    def build_versioned_df(ids_df, version):
        return ids_df.selectExpr(
            "lpad(string(id), 48, '0') AS key", f"{version} AS version"
        )

    with output.update() as update:
        update.upsert(
            "table",
            build_versioned_df(session.range(100_000), 1),
            ["key"],
            layout=Sorted(["key"]),
        )
    with output.update() as update:
        update.upsert(
            "table",
            build_versioned_df(session.range(0, 100_000, 4), 2),
            ["key"],
            build_versioned_df(session.range(1, 100_000, 4), 2),
        )
    lookup_df = build_versioned_df(
        session.range(3000).union(session.range(97_000, 100_000)), 0
    ).select("key")
    pruned_df = output.tables().read("table", lookup_df)
    assert len(pruned_df.inputFiles()) < 0.12 * len(output.read("table").inputFiles())
    assert tuples(
        join_on(pruned_df, lookup_df, ["key"], "left_semi").groupBy("version").count()
    ) == [(1, 3000), (2, 1500)]
    assert output.tables().read("table", lookup_df.limit(0)).inputFiles() == []
