"""Generate candidate shingle sets for comparison using a pigeonhole join on parity sketches.

This is prefix filtering with segments globally ordered by ascending frequency. If two sets differ in at most
d segments, their rarest shared segment is among the first d + 1 of each. A set therefore needs only this
prefix, and is pruned if the whole prefix is unique to it, as for most documents even when they quote others.

Each shared segment is identified by its *hub*, the lowest ID of the sets that contain it. Sets with a prefix
segment of the same hub form a *neighbourhood*, and every matching pair shares at least one neighbourhood.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from episift.llm.batches import (
    iter_chunks,
    build_arrow_table,
    configure_arrow_batch_size,
)
from episift.llm.frames import uniform
from episift.llm.parity_sketch import ParitySketcher
from episift.sources.folders import materialize, materialize_with_metric

# A document sample is used to size the shuffle and find hot keys: segments too common to send to one task.
# It only affects load balancing: any sample yields the same matches. The hot-key list takes 24 bytes per segment.
MAX_COMMON_SEGMENTS = 2**20
_FEWEST_DRAWN = 2000
_LEAST_DRAWN_SHARE = 1e-4
_COMMON_FROM_DRAWN = 4
_ENTRIES_PER_BUCKET = 2**19

# Common segments sort after all exactly counted segments, and empty segments sort last.
_COMMON, _EMPTY = 2**48, 2**62
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("band", "u1"), ("set_id", "<i8")])
# Three row types share one shuffle so that each text is sketched only once.
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "row_key": pa.binary(), "digest": pa.binary()}
_DOCUMENT_FIELDS |= {"n_shingles": pa.int64(), "n_bytes": pa.int64()}
_COUNT_FIELDS = {
    name: pa.int64()
    for name in (
        "set_id",
        "band",
        "holders",
        "hub",
        "segments",
        "must_agree",
        "visitor",
    )
}
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "entries": pa.binary(), "counted": pa.bool_()}
    | _DOCUMENT_FIELDS
    | _COUNT_FIELDS
)


class Candidates(NamedTuple):
    """``documents`` holds each input row with its text's ``n_bytes`` and its set's ``n_shingles`` and ``digest``, if any.

    ``members`` maps each ``set_id`` to the ``band`` and ``hub`` of its neighbourhoods. ``visitor`` is 1
    if the band is not the set's primary band.
    """

    documents: DataFrame
    members: DataFrame


def find_candidates(texts: DataFrame, sketcher: ParitySketcher) -> Candidates:
    """Sketch rows of ``doc_id``, ``row_key`` and binary ``text``, and group their shingle sets into neighbourhoods."""
    configure_arrow_batch_size(texts.sparkSession)
    common_segments, estimated_entries = _estimate_common_segments(texts, sketcher)
    sc = texts.sparkSession.sparkContext
    common_broadcast = sc.broadcast(common_segments)
    buckets = max(sc.defaultParallelism, estimated_entries // _ENTRIES_PER_BUCKET)

    def sketch_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _sketch_batches(batches, sketcher):
            for table in _assign_to_buckets(
                chunk, common_broadcast.value, buckets, TaskContext.get().partitionId()
            ):
                yield from table.to_batches()

    schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    rows = materialize(
        texts.mapInArrow(sketch_and_bucket, schema)
        .groupBy("bucket")
        .applyInArrow(_count_holders, schema)
    )
    # Duplicate texts emit identical rows for common and empty segments. Counted rows are already deduplicated.
    segment_counts = (
        rows.where("counted")
        .select(*_COUNT_FIELDS)
        .union(rows.where("NOT counted").select(*_COUNT_FIELDS).distinct())
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("holders"), F.desc("hub")
    )
    memberships = segment_counts.select(
        "band",
        "hub",
        "set_id",
        F.min("visitor").over(frequency_window).alias("visitor"),
        (
            F.sum("segments").over(frequency_window)
            >= F.min("must_agree").over(frequency_window)
        ).alias("is_needed"),
    )
    documents = rows.where("row_key IS NOT NULL").select(*_DOCUMENT_FIELDS, "set_id")
    return Candidates(
        documents, memberships.where("is_needed").drop("is_needed").distinct()
    )


class _SketchChunk(NamedTuple):
    """A chunk of documents, their sketches (one per band), the segment keys, and each key's sketch index (``owners``)."""

    documents: dict[str, list]
    sketches: dict[str, np.ndarray]
    keys: np.ndarray
    owners: np.ndarray


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], sketcher: ParitySketcher
) -> Iterator[_SketchChunk]:
    arrow_rows = (
        row
        for batch in batches
        for row in zip(batch["doc_id"], batch["row_key"], batch["text"])
    )
    for chunk in iter_chunks(
        ([value.as_py() for value in row] for row in arrow_rows),
        lambda row: len(row[2]),
    ):
        documents = []
        sketches = []
        keys = [np.empty(0, np.uint64)]
        for doc_index, (doc_id, row_key, text) in enumerate(chunk):
            shingles = sketcher.shingles(text)
            digest = xxh3_128_digest(shingles) if len(shingles) else None
            set_id = int.from_bytes(digest[:8], signed=True) if digest else None
            documents.append(
                (doc_id, row_key, digest, len(shingles), len(text), set_id)
            )
            for band_rank, (band, max_differences) in enumerate(
                sketcher.bands_of(len(shingles)) if digest else ()
            ):
                n_segments = sketcher.segments_in(band)
                keys.append(sketcher.segment_keys(shingles, band))
                sketches.append(
                    (
                        doc_index,
                        set_id,
                        band,
                        n_segments - len(keys[-1]),
                        n_segments - max_differences,
                        band_rank,
                    )
                )
        sketch_fields = ("document", "set_id", "band", "empty", "must_agree", "visitor")
        yield _SketchChunk(
            dict(zip((*_DOCUMENT_FIELDS, "set_id"), map(list, zip(*documents)))),
            dict(
                zip(
                    sketch_fields,
                    np.array(sketches, np.int64).reshape(-1, len(sketch_fields)).T,
                )
            ),
            np.concatenate(keys),
            np.repeat(np.arange(len(sketches)), list(map(len, keys[1:]))),
        )


def _estimate_common_segments(
    texts: DataFrame, sketcher: ParitySketcher
) -> tuple[dict[str, np.ndarray], int]:
    """Return ``key``, ``holders`` and ``hub`` of a sample's most frequent segments, and the estimated total key count."""
    sample_fraction = min(
        1.0, max(_LEAST_DRAWN_SHARE, _FEWEST_DRAWN / max(1, texts.count()))
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _sketch_batches(batches, sketcher):
            yield pa.record_batch(
                {
                    "key": chunk.keys.view(np.int64),
                    "set_id": chunk.sketches["set_id"][chunk.owners],
                }
            )

    keys = texts.where(uniform("doc_id", "text") < sample_fraction).mapInArrow(
        extract_keys, "key long, set_id long"
    )
    counts = keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("hub")
    )
    counts, n_sampled_keys = materialize_with_metric(
        counts, "coalesce(sum(holders), 0)"
    )
    common_segments = counts.where(
        F.col("holders")
        >= max(_COMMON_FROM_DRAWN, n_sampled_keys / MAX_COMMON_SEGMENTS)
    )
    common_segments = common_segments.toArrow().sort_by("key")
    return {
        name: common_segments[name].to_numpy() for name in common_segments.column_names
    }, int(n_sampled_keys / sample_fraction)


def _assign_to_buckets(
    chunk: _SketchChunk,
    common_segments: dict[str, np.ndarray],
    buckets: int,
    partition_id: int,
) -> Iterator[pa.Table]:
    """Yield document rows, count rows for empty and common segments, and the remaining keys packed by bucket.

    Documents can go to any bucket. Salting with ``partition_id`` keeps duplicate rows from all landing in one.
    """
    documents, sketches, keys, sketch_indices = chunk
    doc_buckets = np.array(
        [
            (int.from_bytes(row_key) + partition_id) % buckets
            for row_key in documents["row_key"]
        ]
    )
    yield build_arrow_table(_SHUFFLE_SCHEMA, bucket=doc_buckets, **documents)

    def build_count_rows(indices: np.ndarray, **columns) -> pa.Table:
        columns |= {
            name: sketches[name][indices]
            for name in ("set_id", "band", "must_agree", "visitor")
        }
        columns |= {
            "bucket": doc_buckets[sketches["document"][indices]],
            "counted": False,
        }
        return build_arrow_table(
            _SHUFFLE_SCHEMA,
            **{name: np.full(len(indices), value) for name, value in columns.items()}
        )

    yield build_count_rows(
        np.arange(len(sketches["band"])),
        holders=_EMPTY,
        hub=0,
        segments=sketches["empty"],
    )
    matches = pc.index_in(keys.view(np.int64), pa.array(common_segments["key"]))
    is_common = np.asarray(matches.is_valid())
    positions = matches.drop_null().to_numpy()
    common_rows = {
        "owner": sketch_indices[is_common],
        "holders": _COMMON + common_segments["holders"][positions],
        "hub": common_segments["hub"][positions],
    }
    grouped = (
        pa.table(common_rows)
        .group_by(list(common_rows), use_threads=False)
        .aggregate([([], "count_all")])
    )
    yield build_count_rows(
        grouped["owner"].to_numpy(),
        holders=grouped["holders"],
        hub=grouped["hub"],
        segments=grouped["count_all"],
    )

    keys = keys[~is_common]
    sketch_indices = sketch_indices[~is_common]
    bucket = ((keys >> 32) % buckets).astype(np.int64)
    order = np.argsort(bucket)
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["key"] = keys[order]
    for name in ("band", "set_id"):
        entries[name] = sketches[name][sketch_indices[order]]
    bucket_starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    packed_entries = [group.tobytes() for group in np.split(entries, bucket_starts)[1:]]
    yield build_arrow_table(
        _SHUFFLE_SCHEMA, bucket=bucket[order[bucket_starts]], entries=packed_entries
    )


def _count_holders(bucket: pa.Table) -> pa.Table:
    """Replace a bucket's packed keys with one count row per key and set, for keys shared by multiple sets."""
    entries = np.frombuffer(
        b"".join(bucket["entries"].drop_null().to_pylist()), _ENTRY_DTYPE
    )
    keys = entries["key"].astype(np.int64) << 8 | entries["band"]
    order = np.argsort(keys)
    duplicate_indices = order[_run_lengths(keys[order]) > 1]
    keys = keys[duplicate_indices]
    set_ids = entries["set_id"][duplicate_indices]
    order = np.lexsort((set_ids, keys))
    keys, set_ids = keys[order], set_ids[order]
    is_first_occurrence = (np.diff(keys, prepend=-1) != 0) | (
        np.diff(set_ids, prepend=0) != 0
    )
    keys = keys[is_first_occurrence]
    set_ids = set_ids[is_first_occurrence]
    set_counts = _run_lengths(keys)
    ones = np.ones(len(keys), np.int64)
    columns = {
        "set_id": set_ids,
        "band": keys & 0xFF,
        "holders": set_counts,
        "hub": set_ids[np.searchsorted(keys, keys)],
    }
    count_rows = build_arrow_table(
        _SHUFFLE_SCHEMA, **columns, segments=ones, counted=ones > 0
    ).filter(set_counts > 1)
    return pa.concat_tables(
        [bucket.filter(bucket["entries"].is_null()).cast(_SHUFFLE_SCHEMA), count_rows]
    )


def _run_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each element in a sorted array of non-negative integers."""
    lengths = np.diff(np.flatnonzero(np.diff(keys, prepend=-1)), append=len(keys))
    return np.repeat(lengths, lengths)
