"""An output folder of Parquet tables with atomic multi-table commits.

Each run writes to its own folder and then adds a small commit file that records the current location
of every table. Readers follow the latest commit, so an interrupted run changes nothing,
and a rerun replaces the tables without overwriting files that concurrent readers may be using::

    output/_commits/0000000002.json
    output/run-0000000002-<random>/<table>/part-*.parquet

A table keeps the layout (:mod:`.table_layouts`) it was created with, which determines how much data
a merge can skip.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episift.functions.sql_text import format_identifiers, quoted
from episift.operators.joins import join_on
from episift.operators.windows import top_n_per_group
from episift.sources.folders import ManagedFolder, SharedPath, scratch_scope
from episift.sources.table_layouts import FILE_COLUMN, Partitioned, Scan, TableLayout

_DELETED = "_deleted"

# Upserts are stored as change sets and merged on read. At this count, the newer change sets are compacted,
# or all are merged into the base table if their total size has reached this fraction of its size.
MAX_CHANGE_SETS = 16
FOLD_AT_SHARE = 0.25
# When appends bring a table to this many folders, the smaller half of them is compacted into one.
MAX_PARTS = 64


class Tables:
    """The tables of an output folder as of one commit."""

    def __init__(self, spark: SparkSession, location: str, commit: dict):
        self._spark = spark
        self._location = location
        self._tables: dict[str, dict] = commit["tables"]
        self.commit_number: int = commit["number"]
        self.progress: dict[str, int] = commit["progress"]
        """The last merged position of each change source. Committed atomically with the tables."""

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the Parquet folders that make up a table. A table written in full has just one."""
        return self._located(
            self._tables[name]["parts"] + self._tables[name]["changes"]
        )

    def read(self, name: str, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. Its layout may prune rows that cannot match ``lookup_df``."""
        if name not in self:
            raise KeyError(f"{self._location} holds no table {name!r}")
        table = self._tables[name]
        scan = (
            self._whole(table)
            if lookup_df is None
            else _get_layout(table).scan_for(lookup_df, self.paths(name))
        )
        base_df = scan(_get_schema(table), self._located(table["parts"])).selectExpr(
            *map(quoted, _get_schema(table).names)
        )
        if not table["changes"]:
            return base_df
        changed_keys_df = scan(
            _get_schema(table, of_changes=True), self._located(table["changes"])
        ).select(*table["key"])
        upserts_df = (
            self._latest_changes(table, table["changes"], scan)
            .where(f"NOT {_DELETED}")
            .drop(_DELETED)
        )
        return join_on(base_df, changed_keys_df, table["key"], "left_anti").unionByName(
            upserts_df
        )

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def publish_views(self, database: str) -> None:
        """Create or replace a permanent view of every table, so any user of the Spark catalog can query it by name."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in self.names():
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {self._as_sql(name)}"
            )

    def _as_sql(self, name: str) -> str:
        table = self._tables[name]
        schema = _get_schema(table)
        typed_nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
        version_queries = [
            f"SELECT {typed_nulls}, false AS {_DELETED}, 0 AS _version WHERE false"
        ]
        for version, path in enumerate(self.paths(name)):
            is_change_set = version >= len(table["parts"])
            if any(
                not entry.startswith("_")
                for entry in SharedPath(self._spark, path).names()
            ):
                source = _get_layout(table).sql_source(
                    self._spark, _get_schema(table, is_change_set), path
                )
                deleted_expr = _DELETED if is_change_set else "false"
                version_queries.append(
                    f"SELECT {format_identifiers(schema.names)}, {deleted_expr}, {version} FROM {source}"
                )
        latest_version_expr = (
            f"max(_version) OVER (PARTITION BY {format_identifiers(table['key'])})"
            if table["changes"]
            else "_version"
        )
        union_query = f"SELECT *, {latest_version_expr} AS _newest FROM ({' UNION ALL '.join(version_queries)})"
        return f"SELECT {format_identifiers(schema.names)} FROM ({union_query}) WHERE _version = _newest AND NOT {_DELETED}"

    def _latest_changes(
        self, table: dict, parts: Sequence[str], scan: Scan
    ) -> DataFrame:
        """Return the latest change for each key. Relies on file paths sorting in run order."""
        changes_df = scan(_get_schema(table, of_changes=True), self._located(parts))
        if len(parts) > 1:
            changes_df = top_n_per_group(
                changes_df, table["key"], [F.desc(FILE_COLUMN)], 1, "_place"
            )
        return changes_df.drop(FILE_COLUMN, "_place")

    def _whole(self, table: dict) -> Scan:
        return partial(_get_layout(table).scan, self._spark)

    def _located(self, parts: Sequence[str]) -> list[str]:
        return [f"{self._location}/{part}" for part in parts]


class Transaction(Tables):
    """Uncommitted table changes. Each table may be modified once; reads include the pending changes."""

    def __init__(self, spark: SparkSession, location: str, commit: dict, run_name: str):
        super().__init__(spark, location, commit)
        self._run_name = run_name

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Replace the table with ``df`` and return a DataFrame that reads it back."""
        part = self._write(name, df, layout)
        self.forget(name)
        self._table_for(name, df, layout)["parts"].append(part)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Append ``df`` to an unpartitioned table without a key, creating the table with ``layout`` if needed."""
        table = self._table_for(name, df, layout)
        table["parts"].append(self._write(name, df, _get_layout(table)))
        self._combine_small_parts(name)

    def append_by(
        self, column: str, table_names: Mapping[str, str], df: DataFrame
    ) -> None:
        """In one pass, append each row to the table that ``table_names`` maps its ``column`` value to."""
        table_by_partition = {
            f"by_{column}={value}": self._table_for(name, df)
            for value, name in table_names.items()
        }
        part = self._write(
            column,
            df.withColumn(f"by_{column}", F.col(column)),
            Partitioned([f"by_{column}"]),
        )
        for partition in (
            table_by_partition.keys()
            & SharedPath(self._spark, f"{self._location}/{part}").names()
        ):
            table_by_partition[partition]["parts"].append(f"{part}/{partition}")
        for name in table_names.values():
            self._combine_small_parts(name)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deleted_keys_df: DataFrame | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted_keys_df``. Keys must be unique across both inputs.

        Only the changes are written, so the cost scales with their size rather than the table's. A new
        table is created with ``layout``, which must depend only on the key columns.
        """
        if name not in self:
            self.append(name, df, layout)
            return
        table = self._table_for(name, df)
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if deleted_keys_df is not None:
            tombstones_df = deleted_keys_df.select(*key).withColumn(
                _DELETED, F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        table["key"] = list(key)
        table["changes"].append(
            self._write(f"{name}.changes", changes_df, _get_layout(table))
        )
        self._combine_changes(name)

    def forget(self, name: str) -> None:
        """Drop a table from the commit if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def _table_for(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> dict:
        """Get or create the table's commit entry, and validate that its schema matches that of ``df``."""
        new_entry = {
            "schema": df.schema.jsonValue(),
            "parts": [],
            "changes": [],
            "layout": layout.as_json(),
        }
        table = self._tables.setdefault(name, new_entry)
        stored_dtypes = {
            field.name: field.dataType.simpleString() for field in _get_schema(table)
        }
        if dict(df.dtypes) != stored_dtypes:
            raise ValueError(
                f"Table {name!r} has the columns {stored_dtypes}, but the new rows have {dict(df.dtypes)}"
            )
        return table

    def _combine_changes(self, name: str) -> None:
        """Compact change sets. To limit write amplification, skip older sets larger than all newer ones combined."""
        table = self._tables[name]
        if len(table["changes"]) < MAX_CHANGE_SETS:
            return
        sizes = list(map(self._size, table["changes"]))
        if sum(sizes) >= FOLD_AT_SHARE * sum(map(self._size, table["parts"])):
            table |= {
                "parts": [self._write(name, self.read(name), _get_layout(table))],
                "changes": [],
            }
            return
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        compacted_df = self._latest_changes(
            table, table["changes"][start_index:], self._whole(table)
        )
        table["changes"][start_index:] = [
            self._write(f"{name}.combined_changes", compacted_df, _get_layout(table))
        ]

    def _combine_small_parts(self, name: str) -> None:
        table = self._tables[name]
        if len(table["parts"]) >= MAX_PARTS:
            parts_by_size = sorted(table["parts"], key=self._size)
            small_parts_df = self._whole(table)(
                _get_schema(table), self._located(parts_by_size[: MAX_PARTS // 2])
            ).drop(FILE_COLUMN)
            table["parts"] = [
                *parts_by_size[MAX_PARTS // 2 :],
                self._write(f"{name}.combined", small_parts_df, _get_layout(table)),
            ]

    def _size(self, part: str) -> int:
        return SharedPath(self._spark, f"{self._location}/{part}").size()

    def _write(self, name: str, df: DataFrame, layout: TableLayout) -> str:
        part = f"{self._run_name}/{name}"
        layout.write(df, f"{self._location}/{part}")
        return part


class OutputFolder:
    """A folder of tables with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._commits = self._root / "_commits"
        self._last_seen = 0
        self._own_runs: dict[str, ManagedFolder] = {}
        self.location = self._root.location

    def tables(self, number: int | None = None) -> Tables:
        """Return a snapshot as of commit ``number``, defaulting to the latest commit."""
        commit = (
            self._newest_commit()
            if number is None
            else json.loads(self._commit_file(number).read_text())
        )
        return Tables(self._spark, self.location, commit)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.tables().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block succeeds and rolls back if it fails."""
        commit = self._newest_commit()
        commit["number"] += 1
        run_folder = ManagedFolder(
            self._spark, self.location, f"run-{commit['number']:010d}"
        )
        try:
            with scratch_scope():
                yield Transaction(self._spark, self.location, commit, run_folder.name)
        except BaseException:
            run_folder.remove()
            raise
        (run_folder / "commit.json").write_text(json.dumps(commit))
        run_folder.publish("commit.json", self._commit_file(commit["number"]))
        self._own_runs[run_folder.location] = run_folder

    def remove_own_unused_runs(self) -> None:
        """Delete the :meth:`unused_runs` written by this instance. Readers of older commits lose their files."""
        for location in self._own_runs.keys() & self.unused_runs():
            self._own_runs.pop(location).remove()

    def unused_runs(self) -> list[str]:
        """List run folders that no current table references. The folder's owner must delete those of earlier processes."""
        snapshot = self.tables()
        paths = (path for name in snapshot.names() for path in snapshot.paths(name))
        referenced_runs = {
            path.removeprefix(f"{self.location}/").split("/")[0] for path in paths
        }
        # A run numbered above the latest commit may still be in progress.
        finished_runs = (
            name
            for name in self._root.names()
            if "run-" < name < f"run-{snapshot.commit_number + 1:010d}"
        )
        return [
            f"{self.location}/{name}"
            for name in finished_runs
            if name not in referenced_runs
        ]

    def _commit_file(self, number: int) -> SharedPath:
        return self._commits / f"{number:010d}.json"

    def _newest_commit(self) -> dict:
        """Load the latest commit. Streams create many, so list them only once and then probe for the next number."""
        if not self._last_seen:
            numbers = (name.removesuffix(".json") for name in self._commits.names())
            self._last_seen = max(
                (int(number) for number in numbers if number.isdigit()), default=0
            )
        while self._commit_file(self._last_seen + 1).exists():
            self._last_seen += 1
        if not self._last_seen:
            return {"number": 0, "tables": {}, "progress": {}}
        return json.loads(self._commit_file(self._last_seen).read_text())


def _get_layout(table: dict) -> TableLayout:
    return (
        TableLayout.from_json(table["layout"]) if "layout" in table else TableLayout()
    )


def _get_schema(table: dict, of_changes: bool = False) -> StructType:
    """Return the table's schema, with an added tombstone column for change sets."""
    schema = StructType.fromJson(table["schema"])
    return schema.add(_DELETED, "boolean") if of_changes else schema
