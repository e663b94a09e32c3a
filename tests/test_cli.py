"""Test the CLI using the shared test Spark session."""

from pathlib import Path

import pytest

from episift import cli
from episift.sources.output import OutputFolder
from tests.support import tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_queries_command_lists_registered_queries(capsys):
    cli.main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.get_query_registry())


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name for name in cli.get_query_registry() if f"- `{name}`: " not in readme
    ] == []


def test_query_command_writes_result_to_printed_path(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(["query", awkward_dir, str(tmp_path), "--name", "verify_keep_strategies"])
    name, path = capsys.readouterr().out.strip().split("\t")
    assert name == "verify_keep_strategies"
    assert tuples(spark.read.parquet(path), "strategy") == [
        ("all",),
        ("first",),
        ("most_filled",),
    ]


def test_dedup_supports_arbitrary_table_with_custom_key(spark, tmp_path):
    spark.range(4).selectExpr(
        "id", "id DIV 3 AS `visit no`", "nullif(id, 0) AS note"
    ).write.parquet(f"{tmp_path}/in")
    dedup_args = [
        "--key",
        "visit no",
        "--fields",
        "note",
        "--row-id",
        "id",
        "--ties",
        "first",
    ]
    cli.main(["dedup", f"{tmp_path}/in", f"{tmp_path}/out", *dedup_args])
    assert tuples(
        OutputFolder(spark, f"{tmp_path}/out").read("kept_most_filled"), "id"
    ) == [(1,), (3,)]


def test_records_without_an_id_are_numbered_in_file_order(spark, tmp_path):
    spark.range(0, 4, 1, 2).selectExpr(
        "id DIV 3 AS visit", "9 - id AS note"
    ).write.parquet(f"{tmp_path}/in")
    cli.main(
        [
            "dedup",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--key",
            "visit",
            "--fields",
            "note",
        ]
    )
    assert tuples(
        OutputFolder(spark, f"{tmp_path}/out").read("kept_first"), "record_id", "note"
    ) == [(1, 9), (4, 6)]


def test_duplicate_group_ids_follow_collation_order(spark, tmp_path):
    spark.sql("VALUES (1, 'Bo'), (2, 'al') AS people(id, name)").write.parquet(
        f"{tmp_path}/in"
    )
    dedup_args = [
        "--key",
        "name",
        "--fields",
        "name",
        "--row-id",
        "id",
        "--collation",
        "en",
    ]
    cli.main(["dedup", f"{tmp_path}/in", f"{tmp_path}/out", *dedup_args])
    ranked_df = OutputFolder(spark, f"{tmp_path}/out").read("ranked_health_records")
    assert tuples(ranked_df, "record_family_id", "name") == [(1, "al"), (2, "Bo")]


def test_rejected_input_exits_with_readable_error(tmp_path):
    (tmp_path / "sent.csv").write_text("header\ntoo,short\n")
    with pytest.raises(SystemExit, match="sent.csv, line 2: field_count"):
        cli.main(
            [
                "load",
                f"{tmp_path}/sent.csv",
                f"{tmp_path}/out",
                "--layout",
                "patient",
                "--strict",
            ]
        )
