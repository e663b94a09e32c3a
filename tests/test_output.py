"""Tests for atomic output folder commits, and for shared scratch storage and its cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from episift.plans.concurrency import in_background
from episift.sources import output as output_module
from episift.sources.folders import (
    materialize,
    release_scratch_tables,
    scratch_scope,
    get_shared_root,
)
from episift.sources.output import OutputFolder
from episift.sources.table_layouts import (
    Bucketed,
    Partitioned,
    Sharded,
    Sorted,
    TableLayout,
)
from tests.support import create_df, tuples

KEY_VALUE_SCHEMA = "key string, value int"
LAYOUTS = [
    TableLayout(),
    Sharded("coalesce(ascii(key) % 2, -1)"),
    Sorted(["key"]),
    Bucketed(["key"], 2),
]


def test_rerun_replaces_tables_and_keeps_previous_snapshot_readable(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.update() as update:
        update.replace("ids", spark.range(1))
    previous_snapshot = output.tables()
    with output.update() as update:
        update.replace("ids", spark.range(5, 6))
        assert tuples(output.read("ids")) == [(0,)]

    assert tuples(output.read("ids")) == [(5,)]
    previous_snapshot.create_views()
    assert tuples(spark.sql("SELECT * FROM ids")) == [(0,)]
    assert output.unused_runs() == [str(Path(previous_snapshot.paths("ids")[0]).parent)]


def test_published_view_reflects_latest_run(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for rows in ([("a", 1)], [], [("b", 2)]):
        with output.update() as update:
            update.replace(
                "latest",
                create_df(spark, KEY_VALUE_SCHEMA, rows),
                Partitioned(["value"]),
            )
        output.tables().publish_views("results")
        assert tuples(spark.newSession().table("results.latest")) == rows


def test_cleanup_preserves_other_writers_runs_and_user_files(spark, tmp_path):
    user_file = tmp_path / "run-0000000000-mine" / "notes.txt"
    user_file.parent.mkdir()
    user_file.write_text("mine")
    previous_writer = OutputFolder(spark, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    for num_rows, writer in enumerate([previous_writer, output, output]):
        with writer.update() as update:
            update.replace("ids", spark.range(num_rows))
    output.remove_own_unused_runs()
    assert sorted(int(path.name.split("-")[1]) for path in tmp_path.glob("run-*")) == [
        0,
        1,
        3,
    ]
    assert user_file.exists() and output.read("ids").count() == 2


def test_failed_run_is_rolled_back(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.update() as update:
        update.replace("ids", spark.range(1))
    paths_before = sorted(tmp_path.rglob("*"))

    with pytest.raises(ZeroDivisionError), output.update() as update, in_background(
        spark
    ) as submit:
        submit(divmod, 1, 0)
        submit(update.replace, "ids", spark.range(9))
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert tuples(output.read("ids")) == [(0,)]


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.update() as slow_update, output.update() as fast_update:
        slow_update.replace("ids", spark.range(2))
        fast_update.replace("ids", spark.range(1))
    assert tuples(output.read("ids")) == [(0,)]


@pytest.mark.parametrize(
    ("fold_at_share", "table_is_rewritten"), [(0, True), (1000, False)]
)
@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: type(layout).__name__)
def test_upserts_apply_in_order_regardless_of_layout_and_compaction(
    spark, tmp_path, monkeypatch, fold_at_share, table_is_rewritten, layout
):
    monkeypatch.setattr(output_module, "FOLD_AT_SHARE", fold_at_share)
    monkeypatch.setattr(output_module, "MAX_CHANGE_SETS", 3)
    output, expected = OutputFolder(spark, str(tmp_path)), {}
    steps = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({None: 2}, ["a"]),
        ({"a": 3}, [None]),
        ({"c": 4}, []),
        ({"b": 5}, ["z"]),
    ]
    for upserts, deletes in steps:
        with output.update() as update:
            deletes_df = create_df(spark, "key string", [(key,) for key in deletes])
            update.upsert(
                "pairs",
                create_df(spark, KEY_VALUE_SCHEMA, list(upserts.items())),
                ["key"],
                deletes_df,
                layout,
            )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        rows = tuples(output.read("pairs"))
        assert (dict(rows), len(rows)) == (expected, len(expected))
    output.tables().publish_views("results")
    assert tuples(spark.newSession().table("results.pairs")) == rows
    base_path, *change_sets = output.tables().paths("pairs")
    assert ("run-0000000001" not in base_path) == table_is_rewritten
    assert len(change_sets) == (1 if table_is_rewritten else 2)


def test_large_change_set_is_not_compacted_with_small_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output_module, "FOLD_AT_SHARE", 1000)
    monkeypatch.setattr(output_module, "MAX_CHANGE_SETS", 3)
    output = OutputFolder(spark, str(tmp_path))
    for version, num_rows in enumerate([9000, 5000, 2, 1]):
        with output.update() as update:
            update.upsert(
                "ids",
                spark.range(0, num_rows, 1, 1).selectExpr(
                    "id", f"{version} AS version"
                ),
                ["id"],
            )
    assert [
        int(Path(path).parent.name.split("-")[1])
        for path in output.tables().paths("ids")
    ] == [1, 2, 4]
    assert tuples(output.read("ids").groupBy("version").count()) == [
        (0, 4000),
        (1, 4998),
        (2, 1),
        (3, 1),
    ]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_PARTS", 4)
    output = OutputFolder(spark, str(tmp_path))
    for i in range(6):
        with output.update() as update:
            update.append("ids", spark.range(i, i + 1))
    assert tuples(output.read("ids")) == [(i,) for i in range(6)]
    assert len(output.tables().paths("ids")) == 3


def test_append_by_routes_rows_and_handles_empty_targets(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for rows, expected_odd in [
        ([("even", 2)], []),
        ([("even", 4), ("odd", 1)], [("odd", 1)]),
    ]:
        with output.update() as update:
            update.append_by(
                "key",
                {"even": "evens", "odd": "odds"},
                create_df(spark, KEY_VALUE_SCHEMA, rows),
            )
        assert tuples(output.read("odds")) == expected_odd
    assert tuples(output.read("evens")) == [("even", 2), ("even", 4)]
    assert output.unused_runs() == []


def test_append_rejects_schema_mismatch(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with output.update() as update:
        update.append("pairs", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="columns"), output.update() as update:
        update.append(
            "pairs", create_df(spark, "key string, value string", [("a", "1")])
        )


def test_scratch_tables_stay_under_shared_root_until_scope_exits(spark):
    with scratch_scope(), in_background(spark) as submit:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in submit(materialize, spark.range(3)).result().inputFiles()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(get_shared_root(spark).removeprefix("file:"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_scratch_table_can_be_released_early(spark):
    released_df = materialize(spark.range(3))
    retained_df = materialize(spark.range(4))
    files = [Path(uri.removeprefix("file://")) for uri in released_df.inputFiles()]
    release_scratch_tables(released_df)
    assert retained_df.count() == 4 and not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_root_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert (
        Path(get_shared_root(SimpleNamespace(conf={}, sparkContext=context))).parent
        == tmp_path
    )
