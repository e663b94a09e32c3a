"""Physical layouts for a table's Parquet files, each optimised for one access pattern."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episift.functions.sql_text import format_identifiers, literal, quoted
from episift.sources.file_ranges import prune_files, write_file_ranges
from episift.sources.folders import SharedPath
from episift.sources.skipping import MAX_RANGES, build_skipping_filter

FILE_COLUMN = "_file"
STAGE_DATABASE = "episift_stages"

Scan = Callable[[StructType, Sequence[str]], DataFrame]

_SHARD_COLUMN = "shard_no"
# A point lookup reads one Bloom filter and, on a hit, one page and one dictionary per column.
_SMALL_PAGE_OPTIONS = {
    "parquet.block.row.count.limit": 2**15,
    "parquet.page.row.count.limit": 2**10,
    "parquet.dictionary.page.size": 2**16,
    "parquet.bloom.filter.max.bytes": 2**16,
    "parquet.bloom.filter.adaptive.enabled": True,
}
# A Bloom filter is probed for every lookup value, and a single false positive forces a read of its row group.
_BLOOM_FILTER_FPP = 1e-4
_MIN_COLUMNS_FOR_BLOOM_FILTER = 5
_MIN_BYTES_PER_RANGE = 2**17


@dataclass(frozen=True)
class TableLayout:
    """The default layout, with no partitioning, sorting or bucketing."""

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to a new folder."""
        df.write.parquet(location)

    def scan(
        self, spark: SparkSession, schema: StructType, locations: Sequence[str]
    ) -> DataFrame:
        """Read ``locations``, adding each row's source file path as ``_file``."""
        return _with_file(spark.read.schema(schema).parquet(*locations))

    def scan_for(self, lookup_df: DataFrame, locations: Sequence[str]) -> Scan:
        """Return a scan of the table at ``locations`` that may prune rows that cannot match ``lookup_df``."""
        return partial(self.scan, lookup_df.sparkSession)

    def sql_source(self, spark: SparkSession, schema: StructType, location: str) -> str:
        """Return the SQL table reference for reading one folder."""
        return f"parquet.{quoted(location)}"

    def as_json(self) -> dict:
        """Serialize the layout to a JSON-compatible dict."""
        return {"kind": type(self).__name__, "options": asdict(self)}

    @classmethod
    def from_json(cls, data: dict) -> "TableLayout":
        """Deserialize a layout from the output of :meth:`as_json`."""
        return {
            layout_cls.__name__: layout_cls
            for layout_cls in (cls, *cls.__subclasses__())
        }[data["kind"]](**data["options"])


@dataclass(frozen=True)
class Partitioned(TableLayout):
    """Partitioned by ``columns``, so that filters on them benefit from partition pruning."""

    columns: Sequence[str]

    def write(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location, partitionBy=list(self.columns))


@dataclass(frozen=True)
class Sharded(TableLayout):
    """Partitioned by an SQL ``expression`` that yields a small integer, for merges that touch few shards."""

    expression: str

    def write(self, df: DataFrame, location: str) -> None:
        sharded_df = df.withColumn(_SHARD_COLUMN, F.expr(self.expression)).hint(
            "rebalance", _SHARD_COLUMN
        )
        sharded_df.write.parquet(location, partitionBy=_SHARD_COLUMN)

    def scan(
        self, spark: SparkSession, schema: StructType, locations: Sequence[str]
    ) -> DataFrame:
        return _with_file(
            spark.read.schema(schema).parquet(*locations, recursiveFileLookup=True)
        )

    def scan_for(self, lookup_df: DataFrame, locations: Sequence[str]) -> Scan:
        spark = lookup_df.sparkSession
        shard_ids = lookup_df.selectExpr(self.expression).distinct().collect()

        def scan_shards(schema: StructType, folders: Sequence[str]) -> DataFrame:
            shard_paths = (
                f"{folder}/{_SHARD_COLUMN}={shard_id}"
                for folder in folders
                for (shard_id,) in shard_ids
            )
            return self.scan(
                spark,
                schema,
                [path for path in shard_paths if SharedPath(spark, path).exists()],
            )

        return scan_shards


@dataclass(frozen=True)
class Sorted(TableLayout):
    """Sorted by ``columns`` and written in small pages, for point lookups on the first column.

    A lookup prunes files (:mod:`.file_ranges`) and then pages within them (:mod:`.skipping`).
    Secondary sort columns spread a hot key across many files. A Bloom filter avoids page reads for absent
    values. It is disabled for narrow tables, where it would take longer to read than those pages.
    """

    columns: Sequence[str]

    def write(self, df: DataFrame, location: str) -> None:
        lookup_column = self.columns[0]
        sort_columns = list(map(quoted, self.columns))
        options = _SMALL_PAGE_OPTIONS | {
            f"parquet.enable.dictionary#{lookup_column}": False,
            f"parquet.bloom.filter.enabled#{lookup_column}": len(df.columns)
            >= _MIN_COLUMNS_FOR_BLOOM_FILTER,
            f"parquet.bloom.filter.fpp#{lookup_column}": _BLOOM_FILTER_FPP,
        }
        df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        ).write.options(**options).parquet(location)
        write_file_ranges(df.sparkSession, df.schema, location, lookup_column)

    def scan_for(self, lookup_df: DataFrame, locations: Sequence[str]) -> Scan:
        spark = lookup_df.sparkSession
        range_budget = (
            sum(SharedPath(spark, location).size() for location in locations)
            // _MIN_BYTES_PER_RANGE
        )
        skipping_filter = build_skipping_filter(
            lookup_df, self.columns[0], min(MAX_RANGES, range_budget)
        )
        paths_by_folder = prune_files(lookup_df, self.columns[0], locations)

        def scan_pages(schema: StructType, folders: Sequence[str]) -> DataFrame:
            return self.scan(
                spark,
                schema,
                [path for folder in folders for path in paths_by_folder[folder]],
            ).where(skipping_filter)

        return scan_pages


@dataclass(frozen=True)
class Bucketed(TableLayout):
    """Hashed into ``buckets`` buckets by ``columns``, so that joins and aggregations on them avoid a shuffle.

    Spark reads bucketing metadata only from its catalog, so each folder is an external table in the
    ``episift_stages`` database, re-registered by any session that does not find it. No metastore is needed.
    """

    columns: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, location: str) -> None:
        table_name, uri = _resolve_catalog_entry(df.sparkSession, location)
        writer = df.repartition(self.buckets, *self.columns).write.bucketBy(
            self.buckets, *self.columns
        )
        writer.sortBy(*self.columns).saveAsTable(table_name, format="parquet", path=uri)

    def scan(
        self, spark: SparkSession, schema: StructType, locations: Sequence[str]
    ) -> DataFrame:
        dfs = (
            spark.table(self.sql_source(spark, schema, location))
            for location in locations
        )
        return reduce(DataFrame.union, map(_with_file, dfs))

    def sql_source(self, spark: SparkSession, schema: StructType, location: str) -> str:
        table_name, uri = _resolve_catalog_entry(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({format_identifiers(self.columns)}) SORTED BY ({format_identifiers(self.columns)}) INTO {self.buckets} BUCKETS"
            f" LOCATION {literal(uri)}"
        )
        return table_name


def _with_file(scan: DataFrame) -> DataFrame:
    return scan.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def _resolve_catalog_entry(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return a folder's catalog table name and fully qualified URI, creating the database if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGE_DATABASE}")
    uri = SharedPath(spark, location).address()
    return (
        f"{STAGE_DATABASE}.stage_{hashlib.sha256(uri.encode()).hexdigest()[:32]}",
        uri,
    )
