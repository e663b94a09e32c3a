"""Tests that streams and merges produce the same tables regardless of batch boundaries or failure points."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from episift.plans import queries as job_queries
from episift.plans.loading import QUARANTINE
from episift.plans.sql import LOADED_PATIENTS, REJECTED_LINES
from episift.sources.folders import SharedPath
from episift.sources.output import OutputFolder
from episift.sources.tables import read_table_stream, read_table
from episift.streaming import health_records
from episift.streaming import queries as stream_queries
from tests.stated_results import REFERENCE_SQL_BY_QUERY
from tests.support import assert_same_rows, run_sql, tuples


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stop_at_next_commit(monkeypatch):
    """Return a function that injects a one-time failure just before or just after the next commit."""
    original_publish = SharedPath.publish

    def inject_failure(after_commit):
        def failing_publish(*args):
            monkeypatch.setattr(SharedPath, "publish", original_publish)
            if after_commit:
                original_publish(*args)
            raise SimulatedFailure

        monkeypatch.setattr(SharedPath, "publish", failing_publish)

    return inject_failure


def deliver_in_halves(table, source_dir, target_dir):
    """Write half of the table's shuffled rows to a new Parquet file on each iteration and yield its path."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    if table == "maternity_corrections":
        (target_dir / "maternity_episodes.parquet").symlink_to(
            Path(source_dir) / "maternity_episodes.parquet"
        )
    for i, half in enumerate(
        [rows.slice(0, rows.num_rows // 2), rows.slice(rows.num_rows // 2)]
    ):
        pq.write_table(half, target_dir / "in transit")
        yield (target_dir / "in transit").rename(
            target_dir / f"{table}.parquet" / f"{i}.parquet"
        )


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    deliveries = deliver_in_halves("health_records", awkward_dir, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    next(deliveries)
    job = health_records.build_duplicate_groups_job(
        read_table_stream(spark, str(tmp_path / "feed"), "health_records")
    )
    stream = job.start(output_dir, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        next(deliveries)
        stream.processAllAvailable()
    finally:
        stream.stop()
    expected = run_sql(
        awkward_dir, REFERENCE_SQL_BY_QUERY[stream_queries.stream_duplicate_families]
    )
    duplicate_groups_df = OutputFolder(spark, output_dir).read(
        health_records.DUPLICATE_GROUPS
    )
    assert_same_rows(duplicate_groups_df.select(expected.schema.names), expected)


def test_stream_restart_fails_without_checkpoint(spark, awkward_dir, tmp_path):
    stream_queries.stream_duplicate_families(
        spark, awkward_dir, str(tmp_path / "whole")
    )
    assert list((tmp_path / "whole" / "_stream" / "state").rglob("*.changelog"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(FileNotFoundError, match="_stream"):
        stream_queries.stream_duplicate_families(
            spark, awkward_dir, str(tmp_path / "copy")
        )


@pytest.mark.parametrize("query", [job_queries.code_reports_incremental_merge])
def test_merge_is_idempotent_after_failure_and_rejects_changed_input(
    spark, awkward_dir, empty_dir, tmp_path, stop_at_next_commit, query
):
    for after_commit in (True, False):
        stop_at_next_commit(after_commit)
        with pytest.raises(SimulatedFailure):
            query(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            query(spark, awkward_dir, str(tmp_path)),
            run_sql(awkward_dir, REFERENCE_SQL_BY_QUERY[query]),
        )
    for data_dir, offset_days in [(empty_dir, 0), (awkward_dir, 400)]:
        with pytest.raises(ValueError, match="holds other rows"):
            query(
                spark,
                data_dir,
                str(tmp_path),
                job_queries.DELIVERY_CUTOFF + timedelta(offset_days),
            )
