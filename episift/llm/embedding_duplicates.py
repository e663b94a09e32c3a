"""Find near-duplicate vectors by cosine similarity, using a binary code prefilter and exact verification.

1. Identical vectors are deduplicated into one *node* with a binary code, correction factor and row count.
2. Nodes are compared in tiles of bounded size, without their vectors. Each tile keeps the nodes of pairs
   that pass the :mod:`.code_screen` prefilter. Small labels are compared all-pairs; large ones are bucketed
   by LSH, a few hash tables per pass. The same pairs pass either way, so label size affects only the cost.
3. Only these candidate nodes are joined to their vectors. Corrected codes give an unbiased estimate of each
   cosine, and pairs whose upper confidence bound reaches the threshold are verified exactly.
4. Instead of emitting pairs, a tile returns one row per linked node: its link count and a single edge that
   preserves its connected component.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.llm.binary_codes import (
    ROUNDING_TOLERANCE,
    BinaryQuantizer,
    as_vector,
    split_by_dimension,
    codes_to_words,
    is_valid_vector,
    to_matrix,
    split_norm_and_direction,
    codes_to_signs,
    with_binary_codes,
)
from episift.llm.code_screen import BinaryCodePrefilter
from episift.llm.frames import fingerprint
from episift.operators.graph import connected_components
from episift.operators.groups import with_group_stats
from episift.operators.joins import Lookup, salted_join
from episift.operators.skew import write_and_detect_hot_keys
from episift.sources.folders import materialize, release_scratch_tables

_BLOCKING_KEY = ["label", "dimension"]
_BUCKET_KEY = [*_BLOCKING_KEY, "cut", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
# Shuffling a node costs about as much as this many comparisons, so hash keys with fewer rows share a bucket.
_BUCKET_ROWS = 1024
_HASH_TABLES_PER_PASS = 16


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold, recall and tiling settings for the cosine search.

    A pair exactly at ``threshold`` is missed with probability at most ``miss_rate``, regardless of label size;
    more similar pairs are missed less often. A rate of 0 makes the search exact: it uses only deterministic
    bounds, but compares all pairs within a label. Codes have at least ``code_bits`` bits. ``cut_chance`` is the
    approximate collision probability per hash table for a pair at the threshold; lower values give fewer rows
    per hash key but need more tables. A tile has two blocks of nodes, each limited to about ``block_values``
    vector elements.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-8
    code_bits: int = 256
    cut_chance: float = 0.1
    block_values: int = 2**21
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.cut_chance < 1
            and 0 <= self.miss_rate < 1
        ):
            raise ValueError(
                "Threshold and cut chance must lie between 0 and 1, and the miss rate from 0 to below 1"
            )

    @property
    def coder(self) -> BinaryQuantizer:
        """The quantizer that encodes vectors as binary codes."""
        return BinaryQuantizer(self.seed, self.code_bits)

    def screen(self, dimension: int) -> BinaryCodePrefilter:
        """Build the prefilter for the given vector dimension, using two thirds of the miss rate budget."""
        bits = self.coder.bits(dimension)
        return BinaryCodePrefilter(
            bits, self.threshold, self.miss_rate * 2 / 3, self.cut_chance, self.seed
        )

    def standard_errors(self, dimension: int) -> float:
        """Return the z-score for the remaining third of the miss rate budget, capped at the worst-case error."""
        max_z_score = math.sqrt(self.coder.bits(dimension) - 1)
        return (
            min(max_z_score, -NormalDist().inv_cdf(self.miss_rate / 3))
            if self.miss_rate
            else max_z_score
        )


def find_embedding_duplicates(
    df: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Group near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision, is at least the
    threshold. ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    Rows with a null label, or a vector that is null, zero or has null or non-finite elements, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are all returned and are linked to
    each other. A row with a null id is linked as usual but is never kept. Other columns are
    ignored, and empty input gives an empty result.
    """
    input_df = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("string").alias("label"),
        as_vector(df, vector_column).alias("vector"),
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector(F.col("vector"))
    valid_df = input_df.where(is_valid).withColumns(
        {"node": fingerprint("label", "vector"), "dimension": F.size("vector")}
    )
    members = write_and_detect_hot_keys(
        with_binary_codes(valid_df, config.coder).drop("vector", "radius"), ["node"]
    )
    deduplicated = members.groupBy("node", *_BLOCKING_KEY).agg(
        F.expr("count(*) AS copies"), F.expr("min((code, alignment)) AS one")
    )
    nodes = materialize(deduplicated.select("node", *_BLOCKING_KEY, "copies", "one.*"))
    links_per_pass = [
        _find_links(bucketed, valid_df.select("node", "vector"), members, config)
        for bucketed in _iter_bucket_passes(nodes, config)
    ]
    links = reduce(DataFrame.union, links_per_pass)

    link_counts = links.select("node", "links").union(
        nodes.where("copies > 1").selectExpr("node", "copies - 1")
    )
    node_stats = link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    node_stats = node_stats.join(
        connected_components(links.select("node", "reaches")), "node", "left"
    )
    grouped = salted_join(
        members.select("vec_id", "node"), node_stats, ["node"], "left", like=members
    )
    grouped = grouped.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    grouped = write_and_detect_hot_keys(grouped, ["component"])
    release_scratch_tables(members, nodes, *links_per_pass)
    valid_results = with_group_stats(
        grouped, ["component"], {"component_id": F.min("vec_id")}
    ).drop("component")
    invalid_results = input_df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def _iter_bucket_passes(
    nodes: DataFrame, config: CosineSearchConfig
) -> Iterator[DataFrame]:
    """Yield the nodes for each pass, with their hash table index (``cut``) and ``bucket``.

    The first pass covers labels that are cheaper to compare all-pairs. Later passes bucket the rest by LSH.
    """
    num_buckets = F.expr(
        f"ceil(count(*) / least({_BUCKET_ROWS}, {_block_rows_expr(config)})) AS buckets"
    )
    max_tables = len(config.screen(1).cuts) if config.miss_rate else math.inf
    large_labels = Lookup.stored(
        nodes.groupBy(*_BLOCKING_KEY)
        .agg(num_buckets)
        .where(F.col("buckets") > 2 * max_tables)
    )
    yield large_labels.join(
        nodes, _BLOCKING_KEY, "left_anti", salt_by=["node"]
    ).selectExpr("*", "int(NULL) AS cut", "0L AS bucket")
    if min_dimension := large_labels.table.agg(F.min("dimension")).first()[0]:
        large_label_nodes = large_labels.join(
            nodes, _BLOCKING_KEY, "inner", salt_by=["node"]
        )
        schema = (
            large_label_nodes.schema.toNullable()
            .add("cut", "integer")
            .add("bucket", "long")
        )
        for table_indices in itertools.batched(
            range(len(config.screen(min_dimension).cuts)), _HASH_TABLES_PER_PASS
        ):
            yield large_label_nodes.mapInArrow(
                partial(_EmbeddingWorker(config).in_buckets, table_indices), schema
            )


def _find_links(
    bucketed: DataFrame,
    vectors: DataFrame,
    members: DataFrame,
    config: CosineSearchConfig,
) -> DataFrame:
    """Split each bucket into blocks and find the links in each block pair (tile) independently."""
    worker = _EmbeddingWorker(config)
    block_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        F.expr(f"ceil(count(*) / {_block_rows_expr(config)}) AS blocks")
    )
    with_block_counts = (
        Lookup.stored(block_counts.where("blocks > 1"))
        .join(bucketed, _BUCKET_KEY, salt_by=["node"])
        .fillna({"blocks": 1})
    )
    tiled = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled = tiled.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    tiled = tiled.drop("buckets", "blocks", "other")
    if config.miss_rate:
        tiled = tiled.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: worker.screened(tile), tiled.schema.toNullable()
        )
    candidates = Lookup.stored(tiled)
    with_vectors = candidates.join(
        vectors, ["node"], "inner", like=members, salt_by=["node"]
    )
    by_tile = (
        with_vectors.where("copies = 1")
        .union(with_vectors.where("copies > 1").distinct())
        .groupBy(*_TILE_KEY)
    )
    links = materialize(
        by_tile.applyInArrow(
            lambda tile: worker.linked(tile), "node binary, links long, reaches binary"
        )
    )
    release_scratch_tables(candidates.table)
    return links


def _block_rows_expr(config: CosineSearchConfig) -> str:
    return f"greatest(1, {config.block_values} DIV greatest(32, dimension))"


class _EmbeddingWorker:
    """Executor-side bucketing, prefiltering and verification of nodes. Caches its rotations and prefilters."""

    def __init__(self, config: CosineSearchConfig):
        self._search, self._coder = config, config.coder
        self._screens: dict[int, BinaryCodePrefilter] = {}

    def in_buckets(
        self, table_indices: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each node once per hash table in ``table_indices``, with the bucket that its hash key maps to."""
        for dimension, batch in split_by_dimension(batches):
            prefilter, codes, num_buckets = (
                self._screen(dimension),
                codes_to_words(batch),
                batch["buckets"].to_numpy(),
            )
            for table_index in (i for i in table_indices if i < len(prefilter.cuts)):
                indexed = batch.append_column(
                    "cut", pa.array(np.full(len(batch), table_index, np.int32))
                )
                yield indexed.append_column(
                    "bucket",
                    pa.array(
                        prefilter.cells(codes, table_index).view(np.int64) % num_buckets
                    ),
                )

    def screened(self, tile: pa.Table) -> pa.Table:
        """Return the nodes that belong to at least one pair that passes the prefilter.

        The dot product of two sign vectors is the number of matching bits minus the number of differing bits.
        """
        signs = codes_to_signs(tile)
        is_candidate = np.zeros(len(tile), bool)
        min_dot_product = (
            signs.shape[1]
            - 2 * self._screen(tile["dimension"][0].as_py()).most_differences
        )
        for pairs in self._passing(
            tile, lambda left, right: signs[left] @ signs[right].T >= min_dot_product
        ):
            is_candidate[pairs] = True
        return tile.filter(is_candidate)

    def linked(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` in a tile, its linked row count (``links``) and component root (``reaches``)."""
        threshold = self._search.threshold
        copies = tile["copies"].to_numpy()
        unit_vectors = split_norm_and_direction(to_matrix(tile["vector"], np.float64))[
            1
        ]
        probes, (estimators, errors) = self._coder.probes(
            unit_vectors
        ), self._coder.estimators(tile)
        margins = (
            self._search.standard_errors(unit_vectors.shape[1])
            * math.sqrt(1 - threshold**2)
            * errors
            + ROUNDING_TOLERANCE
        )
        min_estimates = (threshold - margins).astype(np.float32)

        def may_reach_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Test the estimated cosines, summing both directions so that the result is symmetric."""
            estimates = (
                probes[left] @ estimators[right].T + estimators[left] @ probes[right].T
            )
            return estimates >= min_estimates[left, None] + min_estimates[right]

        link_counts = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        for pairs in self._passing(tile, may_reach_threshold):
            (left, row), (right, column) = (
                np.unique(endpoints, return_inverse=True) for endpoints in pairs
            )
            pairs = pairs[
                :,
                (unit_vectors[left] @ unit_vectors[right].T)[row, column] >= threshold,
            ]
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
        return pa.table(
            {
                "node": tile["node"],
                "links": link_counts,
                "reaches": tile["node"].take(root),
            }
        ).filter(link_counts > 0)

    def _screen(self, dimension: int) -> BinaryCodePrefilter:
        if dimension not in self._screens:
            self._screens[dimension] = self._search.screen(dimension)
        return self._screens[dimension]

    def _passing(
        self, tile: pa.Table, predicate: Callable[..., np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield chunks of pairs between a tile's blocks that pass ``predicate`` and its hash table's prefilter."""
        dimension, table_index, low, high = (
            tile[name][0].as_py() for name in ("dimension", "cut", "low", "high")
        )
        codes = codes_to_words(tile)
        block_ids = tile["block"].to_numpy()
        sides = [np.flatnonzero(block_ids == block_id) for block_id in (low, high)]
        left_chunks, right_chunks = (
            np.split(side, range(_BUCKET_ROWS, len(side), _BUCKET_ROWS))
            for side in sides
        )
        chunk_pairs = (
            itertools.combinations_with_replacement(left_chunks, 2)
            if low == high
            else itertools.product(left_chunks, right_chunks)
        )
        for left, right in chunk_pairs:
            rows, columns = np.divmod(
                np.flatnonzero(predicate(left, right)), max(1, len(right))
            )
            pairs = np.stack([left[rows], right[columns]])[
                :, (left is not right) | (rows < columns)
            ]
            if pairs.size:
                yield pairs[
                    :,
                    self._screen(dimension).passing(
                        codes[pairs[0]] ^ codes[pairs[1]], table_index
                    ),
                ]
