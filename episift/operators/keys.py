"""Primary key validation: a key must be unique and none of its columns may be null."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.functions.fields import any_null
from episift.operators.joins import Lookup

# Longer runs of rows are split, so a task buffers at most this many rows plus one batch.
_LONGEST_RUN = 2**20


class KeyViolationError(ValueError):
    """Raised when a primary key has duplicate or null values."""


def key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key value that is duplicated or contains a null, including any ``extra_aggs``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("records"), *extra_aggs)
        .withColumns({"is_repeated": F.expr("records > 1"), "has_null": any_null(keys)})
        .where("is_repeated OR has_null")
    )


def find_key_violations_by_hash(
    tables: Sequence[tuple[DataFrame, Sequence[str]]], adjacent: Sequence[str] = ()
) -> list[DataFrame]:
    """Return the :func:`key_violations` for each pair of a materialized table and its expected primary key.

    The key hashes of all tables share one shuffle. Only rows with a null key column or a duplicate hash
    are then grouped by the actual key, so hash collisions affect performance but not correctness.

    If a key includes all the ``adjacent`` columns, rows with the same values in those columns, in any order,
    are expected to be contiguous. Each such run is checked map-side, and only one hash of those values is
    shuffled per run. Values that reappear in another run produce a duplicate hash, so the result is still correct.
    """
    hashed_dfs, shuffle_inputs = [], []
    for table_number, (df, keys) in enumerate(tables):
        key_hash = _key_hash(table_number, keys)
        if adjacent and set(adjacent) <= set(keys):
            run_hash = reduce(
                lambda acc, x: acc.bitwiseXOR(x),
                (_key_hash(table_number, [name]) for name in adjacent),
            )
            hashed_dfs.append(
                df.select(*keys, F.when(~any_null(keys), run_hash).alias("_hash"))
            )
            shuffle_inputs.append(
                _hash_per_run(
                    hashed_dfs[-1]
                    .where(~any_null(keys))
                    .select("_hash", key_hash.alias("_key"))
                )
            )
        else:
            hashed_dfs.append(df.select(*keys, key_hash.alias("_hash")))
            shuffle_inputs.append(hashed_dfs[-1].select("_hash"))
    hashes = reduce(DataFrame.union, shuffle_inputs)
    duplicate_hashes = Lookup.stored(
        hashes.groupBy("_hash")
        .count()
        .where("count > 1 AND _hash IS NOT NULL")
        .drop("count")
    )
    candidates = [df.where(any_null(keys)) for df, (_, keys) in zip(hashed_dfs, tables)]
    if not duplicate_hashes.table.isEmpty():
        candidates = [
            nulls.union(duplicate_hashes.join(df, ["_hash"], "left_semi"))
            for nulls, df in zip(candidates, hashed_dfs)
        ]
    return [key_violations(df, keys) for df, (_, keys) in zip(candidates, tables)]


def assert_no_violations(violations: DataFrame, table_name: str) -> None:
    """Raise :class:`KeyViolationError` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise KeyViolationError(
            f"The key of {table_name} is violated, as in {[row.asDict() for row in examples]}"
        )


def assert_unique_key(
    df: DataFrame, keys: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` if ``keys`` is a valid primary key, otherwise raise :class:`KeyViolationError`."""
    assert_no_violations(key_violations(df, keys), table_name)
    return df


def _key_hash(table_number: int, keys: Sequence[str]) -> Column:
    """Hash the table number and key. The hash is null if any key column is null, which is already a violation."""
    return F.when(~any_null(keys), F.xxhash64(F.lit(table_number), *keys))


def _hash_per_run(df: DataFrame) -> DataFrame:
    """Emit ``_hash`` once per run of consecutive rows sharing it, and again for rows with a duplicate ``_key``."""
    max_run_length = _LONGEST_RUN

    def collapse_runs(run_hashes: np.ndarray, key_hashes: np.ndarray) -> pa.RecordBatch:
        sorted_keys = np.sort(key_hashes)
        is_duplicate = np.isin(
            key_hashes, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        )
        return pa.record_batch(
            {
                "_hash": np.concatenate(
                    [
                        run_hashes[:1],
                        run_hashes[1:][run_hashes[1:] != run_hashes[:-1]],
                        run_hashes[is_duplicate],
                    ]
                )
            }
        )

    def collapse_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run_hashes = key_hashes = np.empty(0, np.int64)
        for batch in batches:
            run_hashes = np.append(run_hashes, batch["_hash"].to_numpy())
            key_hashes = np.append(key_hashes, batch["_key"].to_numpy())
            last_run_start = (
                np.flatnonzero(run_hashes[1:] != run_hashes[:-1]).max(initial=-1) + 1
            )
            end = (
                last_run_start
                if len(run_hashes) - last_run_start <= max_run_length
                else len(run_hashes)
            )
            yield collapse_runs(run_hashes[:end], key_hashes[:end])
            run_hashes = run_hashes[end:]
            key_hashes = key_hashes[end:]
        yield collapse_runs(run_hashes, key_hashes)

    return df.mapInArrow(collapse_partition_runs, "_hash long")
