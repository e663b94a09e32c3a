"""Find the files in an output folder that retained commits no longer reference.

Every rerun, merge and batch replaces some tables, so a run folder can hold both obsolete and current ones.
The commit files distinguish them. A process deletes only what it wrote itself, so files left by earlier
processes are listed here for the folder's owner to clean up.
"""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from episift.sources.folders import SharedPath
from episift.sources.output import OutputFolder

_RUN_DIR_PATTERN = re.compile(r"run-(\d{10})-[0-9a-f]{32}")
# Matches the names of Parquet part files written by Spark.
_TABLE_FILE_PATTERN = re.compile(
    r"part-\d{5,}-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-_.][\w.-]*\.parquet"
)


def find_unreferenced_files(
    spark: SparkSession, location: str, keep: int = 2
) -> Iterator[tuple[str, int]]:
    """Yield the path and size in bytes of each table file not referenced by the latest ``keep`` commits.

    Includes files from aborted runs once a later run has committed. Excludes files of the current
    tables, files of runs that may still be in progress, and files added externally.
    """
    output = OutputFolder(spark, location)
    latest_commit = output.tables().commit_number
    root = SharedPath(spark, location)
    retained_snapshots = (
        output.tables(number)
        for number in range(latest_commit, max(0, latest_commit - max(1, keep)), -1)
    )
    referenced_paths = {
        path
        for snapshot in retained_snapshots
        for name in snapshot.names()
        for path in snapshot.paths(name)
    }
    for name in root.names():
        if (run_match := _RUN_DIR_PATTERN.fullmatch(name)) and int(
            run_match[1]
        ) <= latest_commit:
            yield from _list_table_files(root / name, referenced_paths)


def _list_table_files(
    folder: SharedPath, referenced_paths: set[str]
) -> Iterator[tuple[str, int]]:
    """List table files recursively, skipping referenced folders so the cost scales with the reclaimable data."""
    for name, size in folder.entries().items():
        location = f"{folder.location}/{name}"
        if size is None and location not in referenced_paths:
            yield from _list_table_files(folder / name, referenced_paths)
        elif size is not None and _TABLE_FILE_PATTERN.fullmatch(name):
            yield location, size
