"""Data skew detection: find hot keys that have too many rows for a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from episift import settings
from episift.functions.sql_text import format_identifiers
from episift.sources.folders import materialize

_TINY_GROUP_ROWS = 5000
_SMALL_BYTES_PER_CORE = 2 * 2**20
# Spark's limit on the number of items tracked by a frequent-items sketch.
_MAX_SKETCH_SIZE = 1_000_000
_FULLY_OBSERVED_PARTITIONS = 8

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Column | None]] = (
    WeakKeyDictionary()
)


def hot_key_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count above which a key is hot: half the size of an average shuffle partition.

    Splitting has a fixed overhead, so a small group is not split unless it dominates a small table.
    """
    min_rows_to_split = min(
        settings.get_skewed_group_min_rows(spark), max(_TINY_GROUP_ROWS, total_rows / 8)
    )
    return max(
        1, min_rows_to_split, total_rows / (2 * settings.get_shuffle_partitions(spark))
    )


def salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets for each row's key, or None if there are no hot keys.

    The result is already cached for a DataFrame returned by :func:`write_and_detect_hot_keys`. Otherwise rows
    are counted per hash bucket of their key. The number of buckets is fixed, so partial aggregation leaves very
    little to shuffle and the result is small regardless of key cardinality. The few other keys that share
    a bucket with a hot key are also treated as hot, which affects performance but not correctness.
    """
    if tuple(keys) in _hot_key_cache.get(df, {}):
        return _hot_key_cache[df][tuple(keys)]
    bucket_expr = (
        f"pmod(xxhash64({format_identifiers(keys)}), {_sketch_size(df.sparkSession)})"
    )
    row_counts = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    return _salt_bucket_count_expr(
        df.sparkSession, bucket_expr, row_counts, sum(row_counts.values())
    )


def write_and_detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    write_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Write ``df`` with ``write_fn`` and return the stored table, detecting and caching hot keys during the write.

    A frequent-items sketch of the key hashes is collected as an observed metric. Its error is at most a third
    of the hot key threshold. Every task sends its sketch to the driver, so the sampling rate decreases
    as the session's number of shuffle partitions grows.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({format_identifiers(keys)})"
    observation = Observation()
    num_partitions = settings.get_shuffle_partitions(spark)
    sketch_size = min(_MAX_SKETCH_SIZE, _sketch_size(spark))
    downsample_factor = max(1, num_partitions // _FULLY_OBSERVED_PARTITIONS)
    with_sampled_keys = df.withColumn(
        "_drawn", F.expr(f"if(rand(0) * {downsample_factor} < 1, {key_hash}, NULL)")
    )
    top_k = F.expr(
        f"approx_top_k(_drawn, {sketch_size // 4}, {sketch_size}) AS heaviest"
    )
    stored_df = write_fn(
        with_sampled_keys.observe(observation, top_k, F.expr("count(*) AS rows")).drop(
            "_drawn"
        )
    )
    row_counts = {
        item: count * downsample_factor
        for item, count in observation.get.get("heaviest") or ()
        if item is not None
    }
    _hot_key_cache[stored_df] = {
        tuple(keys): _salt_bucket_count_expr(
            spark, key_hash, row_counts, observation.get.get("rows", 0)
        )
    }
    return stored_df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Spark reads a small input in only one or two tasks. A larger input already has a split per core
    and is returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def _sketch_size(spark: SparkSession) -> int:
    return max(1024, 16 * settings.get_shuffle_partitions(spark))


def _salt_bucket_count_expr(
    spark: SparkSession, group_expr: str, row_counts: Mapping[int, int], total_rows: int
) -> Column | None:
    """Build the :func:`salt_buckets_per_key` expression from the row count for each value of the SQL ``group_expr``."""
    threshold = hot_key_threshold(spark, total_rows)
    hot_entries = [
        f"{group_id}L, {math.ceil(count / threshold)}"
        for group_id, count in row_counts.items()
        if count > threshold
    ]
    return (
        F.expr(
            f"coalesce(try_element_at(map({', '.join(hot_entries)}), {group_expr}), 1)"
        )
        if hot_entries
        else None
    )
