"""Group near-duplicate texts with an exact Jaccard similarity join on word shingles, using parity sketches.

Texts with the same shingle set form one node. :mod:`.sketch_candidates` assigns the nodes to candidate
neighbourhoods. Within each, most pairs are pruned by the Hamming distance of their sketches, the rest
are verified on their shingles, and pairs that are already connected are skipped. A group of n near
duplicates therefore costs about n comparisons and produces n - 1 links, and no task materializes its pairs.

A large neighbourhood is first linked within blocks that share a few members. Components that remain
separate are then compared across blocks, so no link is missed. Two kinds of pair can be skipped: those within
the largest component, and those without an *anchor*. A set is an anchor if enough of its shingles occur in other
components for it to match a set of at least its own size; the smaller set of any new link must be one. Texts
that only share a template have too many unique shingles to be anchors, so they take linear time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import text_or_empty
from episift.llm.frames import fingerprint, pack_columns, unpack_columns
from episift.llm.link_counts import count_links_per_set
from episift.llm.parity_sketch import ParitySketcher
from episift.llm.sketch_candidates import Candidates, find_candidates
from episift.operators.graph import connected_components
from episift.operators.groups import with_group_stats
from episift.operators.joins import Lookup
from episift.operators.skew import write_and_detect_hot_keys
from episift.sources.folders import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

_NEIGHBOURHOOD_KEY = ["band", "hub"]
_BLOCK_BYTES, _FEWEST_BLOCK_ROWS = 2**22, 8
_SHARED_MEMBER_COUNT_EXPR = "3 + block_rows DIV 32"
# A member's kind is a bitmask with one flag per reason to skip a pair. Members are compared only if they share no flag.
_NO_ANCHOR = 1
_IN_LARGEST_GROUP = 2
_KINDS = range(4)


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_rows: int = 1024,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each ``text`` is tokenized on ASCII whitespace, with A-Z lowercased, and represented as a set of
    ``width``-word shingles hashed to 64 bits. A text with fewer words has a single shingle.
    Two texts are linked if their Jaccard similarity is at least ``threshold``. Blocks are limited to about
    ``block_rows`` texts, or fewer if the texts are long; block size does not affect the result.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Counting cannot
    skip pairs, so n distinct near duplicates then cost n^2 comparisons, distributed across tiles.

    Null texts and texts with no words have no links, and long texts are never truncated.
    Duplicate rows and ids are all returned. A row with a null id is linked as usual. Other columns are
    ignored, and empty input gives an empty result. Calls :func:`.batches.configure_arrow_batch_size`.
    """
    grouped = _assign_duplicate_groups(
        docs, ParitySketcher(width, threshold), block_rows, count_links
    )
    count_columns = ["n_links"] if count_links else []
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, block_rows: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, preserving all its columns."""
    grouped = _assign_duplicate_groups(
        docs, ParitySketcher(width, threshold), block_rows
    )
    keep_flags = grouped.groupBy("row_key").agg(
        F.expr("any(row_key = first.row_key) AS stays"), F.count("*").alias("rows")
    )
    duplicate_keys = Lookup.stored(
        keep_flags.where("NOT stays OR rows > 1").drop("rows")
    )
    keyed = pack_columns(docs, row_key=fingerprint("doc_id", "text"))
    flagged = duplicate_keys.join(keyed, ["row_key"], like=grouped, salt_by=["row_key"])
    deduplicated = flagged.where("stays IS NULL")
    if not duplicate_keys.table.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(["row_key"])
        )
    return unpack_columns(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame,
    sketcher: ParitySketcher,
    block_rows: int,
    count_links: bool = False,
) -> DataFrame:
    """Return every row with its ``row_key`` and, in ``first``, the id and key of its group's representative row."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        fingerprint("doc_id", "text").alias("row_key"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    candidates = find_candidates(texts, sketcher)
    members = _select_members(candidates, block_rows)
    texts = _get_member_texts(members, texts)
    labelled = _find_components(members, texts, sketcher).join(
        candidates.documents, ["digest"], salt_by=["row_key"]
    )
    if count_links:
        link_counts = Lookup.stored(
            count_links_per_set(candidates.documents, members, texts, sketcher)
        )
        labelled = link_counts.join(
            labelled, ["digest"], like=candidates.documents, salt_by=["row_key"]
        )
        labelled = labelled.fillna({"n_links": 0})
    labelled = labelled.withColumn(
        "group", F.coalesce("component", "digest", "row_key")
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))
    return with_group_stats(labelled, ["group"], {"first": representative})


def _select_members(candidates: Candidates, block_rows: int) -> DataFrame:
    """Return the members of neighbourhoods that could contain a link, each with a representative ``row_key``.

    ``size`` is the neighbourhood's member count, and ``block_rows`` is the number of members per block.
    """
    shingle_sets = candidates.documents.where("digest IS NOT NULL").groupBy(
        "set_id", "digest"
    )
    shingle_sets = shingle_sets.agg(
        F.min(F.struct("n_bytes", "row_key")).alias("shortest")
    ).select("set_id", "digest", "shortest.*")
    members = write_and_detect_hot_keys(
        candidates.members.join(shingle_sets, "set_id"), _NEIGHBOURHOOD_KEY
    )
    stats = {
        "size": F.count("*"),
        "all_visit": F.min("visitor"),
        "mean_bytes": F.avg("n_bytes"),
    }
    members = with_group_stats(members, _NEIGHBOURHOOD_KEY, stats).where(
        "size > 1 AND all_visit = 0"
    )
    block_rows_expr = f"least({block_rows}, greatest({_FEWEST_BLOCK_ROWS}, ceil({_BLOCK_BYTES} / mean_bytes)))"
    return materialize(
        members.selectExpr(
            *_NEIGHBOURHOOD_KEY,
            "digest",
            "row_key",
            "size",
            f"{block_rows_expr} AS block_rows",
        )
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``text`` for each distinct ``digest`` in ``members``."""
    member_keys = Lookup.stored(members.select("row_key", "digest").distinct())
    texts = member_keys.join(
        texts, ["row_key"], "inner", member_keys.table, ["row_key"]
    ).select("digest", "text")
    return materialize(texts.dropDuplicates(["digest"]))


def _find_components(
    members: DataFrame, texts: DataFrame, sketcher: ParitySketcher
) -> Lookup:
    """Return a lookup from each linked ``digest`` to its connected ``component``."""

    def find_links(tiles: DataFrame) -> DataFrame:
        with_texts = tiles.select(
            *_NEIGHBOURHOOD_KEY, "low", "high", "block", "digest", "component"
        ).join(texts, "digest")
        by_tile = with_texts.groupBy(*_NEIGHBOURHOOD_KEY, "low", "high")
        return by_tile.applyInArrow(
            lambda tile: _link_tile(tile, sketcher), "a binary, b binary"
        )

    def build_component_lookup(links: DataFrame) -> Lookup:
        return Lookup.stored(connected_components(links).toDF("digest", "component"))

    components = build_component_lookup(find_links(_assign_blocks(members)))
    multi_block_members = members.where("size > block_rows")
    if multi_block_members.isEmpty():
        return components
    unresolved, num_unresolved = materialize_with_metric(
        _find_unresolved_members(components.join(multi_block_members, ["digest"])),
        "count(*)",
    )
    if not num_unresolved:
        return components
    tiles = _tiles_across(_with_kind(unresolved, texts, sketcher))
    cross_block_links, num_links = materialize_with_metric(
        find_links(tiles), "count(*)"
    )
    return (
        build_component_lookup(cross_block_links.union(components.table))
        if num_links
        else components
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to a block of its neighbourhood, replicating a few to all blocks to connect large groups."""
    num_blocks = "ceil(size / block_rows)"
    is_shared = f"pmod(xxhash64(digest, hub), size) < {_SHARED_MEMBER_COUNT_EXPR}"
    block_ids = f"if({is_shared}, sequence(0, {num_blocks} - 1), array(pmod(xxhash64(hub, digest), {num_blocks})))"
    with_blocks = members.selectExpr("*", f"explode({block_ids}) AS block")
    return with_blocks.selectExpr(
        "*", "block AS low", "block AS high", "digest AS component"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods with multiple components, adding each one's ``largest`` component."""
    members = members.withColumn("component", F.coalesce("component", "digest"))
    component_sizes = (
        members.groupBy(*_NEIGHBOURHOOD_KEY, "component")
        .count()
        .groupBy(*_NEIGHBOURHOOD_KEY)
    )
    largest = component_sizes.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.max("count").alias("inside"),
    )
    return (
        Lookup.stored(largest)
        .join(members, _NEIGHBOURHOOD_KEY, salt_by=["digest"])
        .where("inside < size")
    )


def _with_kind(
    members: DataFrame, texts: DataFrame, sketcher: ParitySketcher
) -> DataFrame:
    """Add each member's ``kind`` bitmask. With map-side aggregation, template shingles are shuffled once per task."""

    @F.arrow_udf("shingles array<long>, needed long")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            sketcher.shingles(text.as_py()).view(np.int64) for text in batch
        ]
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        min_overlap = sizes - sketcher.most_differences(2 * sizes) // 2
        return pa.StructArray.from_arrays(
            [pa.array(shingle_sets, pa.list_(pa.int64())), min_overlap],
            ["shingles", "needed"],
        )

    shingle_sets = (
        members.selectExpr("digest", "xxhash64(component) AS holder")
        .distinct()
        .join(texts, "digest")
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("set", compute_shingles("text")).select(
            "digest", "holder", "set.*"
        )
    )
    exploded = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.expr("min(holder) < max(holder) AS are_several")
    )
    shared_shingles = Lookup.stored(
        shingle_stats.where("are_several").select("shingle")
    )
    shared_counts = (
        shared_shingles.join(exploded, ["shingle"], "left_semi", salt_by=["digest"])
        .groupBy("digest", "needed")
        .count()
    )
    kind_expr = f"if(count >= needed, 0, {_NO_ANCHOR}) + if(component = largest, {_IN_LARGEST_GROUP}, 0) AS kind"
    with_counts = members.join(shared_counts, "digest", "left")
    classified = materialize(
        with_counts.selectExpr(
            *_NEIGHBOURHOOD_KEY, "digest", "component", "block_rows", kind_expr
        )
    )
    release_scratch_tables(shingle_sets, shared_shingles.table)
    return classified


def _tiles_across(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members whose kinds share no flag. Each kind gets separate blocks."""
    by_neighbourhood = members.groupBy(*_NEIGHBOURHOOD_KEY, "block_rows")
    block_counts = F.array(
        *(F.expr(f"ceil(count_if(kind = {kind}) / block_rows)") for kind in _KINDS)
    ).alias("blocks")
    members = Lookup.stored(by_neighbourhood.agg(block_counts).drop("block_rows")).join(
        members, _NEIGHBOURHOOD_KEY, salt_by=["digest"]
    )

    def candidate_blocks_expr(kind: int) -> str:
        block_ids = (
            f"sequence({kind}L, {len(_KINDS)} * blocks[{kind}] - 1, {len(_KINDS)})"
        )
        return f"if(kind & {kind} = 0 AND blocks[{kind}] > 0, {block_ids}, array())"

    members = members.selectExpr(
        "*",
        f"kind + {len(_KINDS)} * pmod(hash(digest), blocks[kind]) AS block",
        f"explode(concat({', '.join(map(candidate_blocks_expr, _KINDS))})) AS other",
    )
    return members.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _link_tile(tile: pa.Table, sketcher: ParitySketcher) -> pa.Table:
    """Return a spanning forest of the links between blocks ``low`` and ``high``, skipping already connected pairs."""
    tile = tile.sort_by([("block", "ascending"), ("digest", "ascending")])
    band = tile["band"][0].as_py()
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingle_sets = [sketcher.shingles(text.as_py()) for text in tile["text"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.array([sketcher.folded(shingles, band) for shingles in shingle_sets])
    root = np.array(tile["component"].combine_chunks().dictionary_encode().indices)
    links = []
    for i in left:
        unconnected = right[(right > i) & (root[right] != root[i])]
        distances = np.bitwise_count(sketches[unconnected] ^ sketches[i]).sum(axis=1)
        for j in unconnected[
            distances <= sketcher.most_differences(sizes[unconnected] + sizes[i])
        ]:
            if root[j] != root[i] and sketcher.link(shingle_sets[i], shingle_sets[j]):
                root[root == root[j]] = root[i]
                links.append((i, j))
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": tile["digest"].take(endpoints[:, 0]),
            "b": tile["digest"].take(endpoints[:, 1]),
        }
    )
