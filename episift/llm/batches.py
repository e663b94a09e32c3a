"""Helpers for code that runs on Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

# Texts are processed in chunks of about this size to bound memory use per task.
CHUNK_SIZE = 3 * 2**20
_ROW_OVERHEAD = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_SIZE`` bytes, unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap, which uses too much memory at Spark's default.
    Spark reads the limit at execution time, so it stays set for the rest of the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(CHUNK_SIZE))


def iter_chunks[T](
    items: Iterable[T], size_fn: Callable[[T], int] = len, limit: int = CHUNK_SIZE
) -> Iterator[list[T]]:
    """Group items into chunks, yielding each chunk once its total size reaches or exceeds ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item) + _ROW_OVERHEAD
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_values(columns: Iterable[pa.Array]) -> Iterator:
    """Lazily convert the values of a batched Arrow column to Python objects."""
    return (value.as_py() for column in columns for value in column)


def build_arrow_table(schema: pa.Schema, **columns) -> pa.Table:
    """Build a table from the given columns, filling the schema's remaining columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in UTF-8 text. Lowercasing and whitespace splitting are ASCII-only."""
    return np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram. Input shorter than ``n`` gives one hash; empty input gives none."""
    n = min(n, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - n + 1]
    for offset in range(1, n):
        hashes = splitmix64(hashes) + word_hashes[offset : offset + len(hashes)]
    return hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
