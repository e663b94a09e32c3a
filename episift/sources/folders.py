"""Paths on the cluster's shared file system and the scratch tables stored there.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their
lineage, survives executor loss, and enables column pruning in later passes.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.location}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI of this path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def entries(self) -> dict[str, int | None]:
        """Map this folder's sorted entry names to their sizes in bytes (``None`` for subfolders)."""
        statuses = {
            status.getPath().getName(): status
            for status in self._files.listStatus(self._path)
        }
        return {
            name: statuses[name].getLen() if statuses[name].isFile() else None
            for name in sorted(statuses)
        }

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Never overwrites."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, target: "SharedPath") -> None:
        """Move the completed file or subfolder ``name`` to ``target``. Never overwrites."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename((self / name)._path, target._path):
            raise FileExistsError(target.location)


class ManagedFolder(SharedPath):
    """A folder with a unique random name. Only this run writes to it, so unlike other paths it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="episift-"))
    return context.getCheckpointDir()


def resolve_output_location(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a new path under the shared root. It is never cleaned up."""
    return location or f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"


_process_scratch_folders: list[ManagedFolder] = []
_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "scratch_tables", default=_process_scratch_folders
)
_folder_by_df: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


@atexit.register
def _remove_remaining_scratch() -> None:
    with suppress(Py4JError, ConnectionError):
        for folder in _process_scratch_folders:
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written inside the block when it exits, rather than at process exit."""
    folders: list[ManagedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_location(spark: SparkSession) -> str:
    """Return a new path under the shared root that is deleted when the scratch scope or process exits."""
    return _create_scratch_folder(spark).location


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_root(spark), "scratch")
    _scratch_folders.get().append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    folder = _create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.location)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        folder.location
    )
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by :func:`materialize`. Call after their last read."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


def materialize_with_metric(rows: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the value of an SQL aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(metric_expr).alias("measure"))
    )
    return materialized_df, observation.get["measure"]
