"""Tests that deleting unreferenced files leaves one copy of each table and preserves all other needed files."""

import shutil
from pathlib import Path

from episift import cli
from episift.sources.output import OutputFolder
from episift.sources.retention import find_unreferenced_files
from episift.sources.table_layouts import Bucketed, Partitioned, TableLayout
from tests.support import tuples


def get_runs_and_tables(output_dir, files):
    """Return the distinct (run number, table name) pairs for the given files."""
    path_parts = (Path(file).relative_to(output_dir).parts for file in files)
    return {(int(run.split("-")[1]), table) for run, table, *_ in path_parts}


def test_lists_replaced_tables_in_runs_that_also_hold_current_tables(spark, tmp_path):
    for num_rows, layout in enumerate(
        [Partitioned(["odd"]), Bucketed(["id"], 2), TableLayout()], start=2
    ):
        with OutputFolder(spark, tmp_path).update() as update:
            update.replace(
                "visits",
                spark.range(num_rows).selectExpr("id", "id % 2 AS odd"),
                layout,
            )
            update.append_by(
                "route",
                {"accept": "accepted"},
                spark.range(1).selectExpr("id", "'accept' AS route"),
            )
    (first_visits_dir,) = tmp_path.glob("run-0000000001-*/visits")
    user_files = [
        first_visits_dir / "notes.txt",
        first_visits_dir / "part-of-my-study.parquet",
    ]
    for file in user_files:
        file.write_text("mine")

    assert get_runs_and_tables(
        tmp_path, dict(find_unreferenced_files(spark, tmp_path))
    ) == {(1, "visits")}
    assert OutputFolder(spark, tmp_path).tables(2).read("visits").count() == 3
    unreferenced = dict(find_unreferenced_files(spark, tmp_path, keep=1))
    assert unreferenced == dict(
        find_unreferenced_files(spark, tmp_path, keep=0)
    ) and not dict(find_unreferenced_files(spark, tmp_path, keep=9))
    for file, size in unreferenced.items():
        assert Path(file).stat().st_size == size
        Path(file).unlink()

    assert get_runs_and_tables(tmp_path, tmp_path.glob("run-*/visits/**/part-0*")) == {
        (3, "visits")
    }
    assert all(file.exists() for file in user_files)
    assert [
        OutputFolder(spark, tmp_path).read(name).count()
        for name in ("visits", "accepted")
    ] == [4, 3]


def test_lists_interrupted_run_only_once_it_can_no_longer_commit(
    spark, tmp_path, monkeypatch, capsys
):
    output = OutputFolder(spark, tmp_path)
    assert list(find_unreferenced_files(spark, tmp_path / "absent")) == []
    with output.update() as update:
        update.replace("visits", spark.range(3))
    shutil.copytree(
        output.tables().paths("visits")[0],
        tmp_path / f"run-0000000002-{'0' * 32}/cut/_temporary/0",
    )
    assert list(find_unreferenced_files(spark, tmp_path)) == []
    with output.update() as update:
        update.upsert("visits", spark.range(3, 4), ["id"])

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["unused", str(tmp_path), "--keep", "1"])
    unreferenced = [
        line.split("\t")[1] for line in capsys.readouterr().out.splitlines()
    ]
    assert get_runs_and_tables(tmp_path, unreferenced) == {(2, "cut")}
    assert tuples(output.read("visits")) == [(0,), (1,), (2,), (3,)]
