"""Count each document's direct links in the Jaccard similarity join without materializing the pairs.

Each pair of blocks in a neighbourhood forms a tile, which returns one count per shingle set. Two sets may
share several neighbourhoods, so to avoid double counting a pair is counted only in the smaller set's home
band, under their lowest common hub. Exact duplicates are represented by one set, weighted by their count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episift.llm.parity_sketch import ParitySketcher


def count_links_per_set(
    documents: DataFrame, members: DataFrame, texts: DataFrame, sketcher: ParitySketcher
) -> DataFrame:
    """Return ``n_links`` for each ``digest`` whose documents have at least one link.

    ``members`` maps digests to neighbourhoods, with their ``size`` and ``block_rows``. ``texts`` has one text per digest.
    """
    copy_counts = (
        documents.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_hubs = F.collect_list("hub").over(
        Window.partitionBy("digest", "band").orderBy("hub")
    )
    enriched = (
        members.withColumn("hubs", cumulative_hubs)
        .join(copy_counts, "digest")
        .join(texts, "digest")
    )
    num_blocks_expr = "ceil(size / block_rows)"
    tiled = enriched.selectExpr(
        "*",
        f"pmod(xxhash64(hub, digest), {num_blocks_expr}) AS block",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS other",
    ).selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    tile_links = tiled.groupBy("band", "hub", "low", "high").applyInArrow(
        lambda tile: _count_tile_links(tile, sketcher), "digest binary, links long"
    )
    duplicate_links = copy_counts.where("copies > 1").selectExpr("digest", "copies - 1")
    return (
        tile_links.union(duplicate_links)
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )


class _PackedSets:
    """Non-empty sets stored in a flat array, so that one set can be intersected with all others in a single pass."""

    def __init__(self, sets: list[np.ndarray]):
        self._items = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self._starts = np.cumsum([0, *map(len, sets)])

    def shared_with(self, one: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at index ``one``."""
        is_member = np.zeros(len(self._items), bool)
        is_member[self._items[self._starts[one] : self._starts[one + 1]]] = True
        return np.add.reduceat(
            is_member[self._items], self._starts[:-1], dtype=np.int64
        )


def _count_tile_links(tile: pa.Table, sketcher: ParitySketcher) -> pa.Table:
    tile = tile.sort_by("block")
    band = tile["band"][0].as_py()
    block_ids = tile["block"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    sets = [sketcher.shingles(text.as_py()) for text in tile["text"]]
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([sketcher.folded(s, band) for s in sets])
    shingles = _PackedSets(sets)
    hubs = _PackedSets([hub_list.values.to_numpy() for hub_list in tile["hubs"]])
    in_home_band = sizes <= sketcher.largest_in(band)
    link_counts = np.zeros(len(tile), np.int64)
    for i in left:
        max_diffs = sketcher.most_differences(sizes + sizes[i])
        candidates = right[
            (right > i)
            & (in_home_band[i] | in_home_band[right])
            & (hubs.shared_with(i)[right] == 1)
        ]
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_diffs[candidates]
        ]
        if len(candidates):
            diffs = sizes + sizes[i] - 2 * shingles.shared_with(i)
            linked = candidates[diffs[candidates] <= max_diffs[candidates]]
            link_counts[i] += copy_counts[linked].sum()
            link_counts[linked] += copy_counts[i]
    return pa.table({"digest": tile["digest"], "links": link_counts}).filter(
        link_counts > 0
    )
