"""Prune the files of a sorted directory with a min/max index, for any number of lookup values.

A pushdown predicate (:mod:`.skipping`) is limited to a few thousand values and applies only once a file is open.
A directory with many files therefore also stores an index of each file's min and max value. The lookup values
are sorted together with these bounds, and a prefix sum gives the number of values within each file's range.
Only the names of matching files are collected to the driver, which would otherwise list every file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episift.functions.sql_text import quoted
from episift.operators.slices import with_exclusive_prefix_sum
from episift.sources.folders import SharedPath, materialize, scratch_scope

# Below this threshold, opening every file is faster than pruning.
MIN_FILES_TO_INDEX = 32

# Spark ignores paths that start with an underscore when reading the data directory.
_RANGE_INDEX_PATH = "_index/file_ranges"
_LOW, _WANTED, _HIGH = -1, 0, 1


def write_file_ranges(
    spark: SparkSession, schema: StructType, directory: str, column: str
) -> None:
    """Index the per-file min/max of ``column`` in a new directory, if it has enough files. Nulls get their own range."""
    df = spark.read.schema(schema).parquet(directory)
    if len(df.inputFiles()) >= MIN_FILES_TO_INDEX:
        values_df = df.selectExpr(
            "_metadata.file_name AS file", f"{quoted(column)} AS value"
        )
        bound_exprs = F.min("value").alias("low"), F.max("value").alias("high")
        ranges_df = (
            values_df.groupBy("file", F.isnull("value"))
            .agg(*bound_exprs)
            .select("file", "low", "high")
        )
        ranges_df.write.parquet(f"{directory}/{_RANGE_INDEX_PATH}")


def prune_files(
    lookup_df: DataFrame, column: str, directories: Sequence[str]
) -> dict[str, list[str]]:
    """Return, per directory, the files whose range contains a value of ``column`` in ``lookup_df``, including null.

    A directory without a range index needs a full scan, so its own path is returned instead.
    """
    spark = lookup_df.sparkSession
    indexed_dirs = [
        directory
        for directory in directories
        if SharedPath(spark, f"{directory}/{_RANGE_INDEX_PATH}").exists()
    ]
    paths = {
        directory: [] if directory in indexed_dirs else [directory]
        for directory in directories
    }
    if indexed_dirs:
        index_dfs = (
            spark.read.parquet(f"{directory}/{_RANGE_INDEX_PATH}")
            for directory in indexed_dirs
        )
        ranges_df = reduce(
            DataFrame.union,
            (
                index_df.withColumn("folder", F.lit(dir_id))
                for dir_id, index_df in enumerate(index_dfs)
            ),
        )
        with scratch_scope():
            for dir_id, file_name in _find_matching_files(
                ranges_df, lookup_df.selectExpr(f"{quoted(column)} AS value")
            ).collect():
                paths[indexed_dirs[dir_id]].append(
                    f"{indexed_dirs[dir_id]}/{file_name}"
                )
    return paths


def _find_matching_files(ranges_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the ``folder`` and ``file`` of the ranges that contain a lookup ``value``. Bounds are inclusive."""
    bounds_df = ranges_df.selectExpr(
        f"stack(2, low, {_LOW}, high, {_HIGH}) AS (value, side)",
        "folder",
        "file",
        "0 AS wanted",
    )
    lookup_df = values_df.distinct().selectExpr(
        "value", f"{_WANTED} AS side", "1 AS wanted"
    )
    combined_df = materialize(
        bounds_df.unionByName(lookup_df, allowMissingColumns=True)
    )
    prefix_sum_df = with_exclusive_prefix_sum(
        combined_df, ["value", "side", "folder", "file"], "wanted", "wanted_before"
    )
    bounds_by_file = prefix_sum_df.where(f"side != {_WANTED}").groupBy("folder", "file")
    return (
        bounds_by_file.agg(F.expr("sum(side * wanted_before) AS inside"))
        .where("inside > 0")
        .drop("inside")
    )
