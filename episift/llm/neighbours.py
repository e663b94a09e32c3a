"""Approximate nearest neighbours by Euclidean distance, from one-bit codes and their error bounds.

The index sorts the vectors into cells (:mod:`.cells`) and encodes each as seen from its cell's centre. A
query goes to its nearest cells, where a task meets a block of queries with a block of codes. No indexed
vector is there: the task names candidates, and only these are joined with their vectors and reranked.

That happens twice. The best estimates in a query's own cell give it a *reach*, the exact distance within
which it has k neighbours. Then all its cells name the vectors whose lower confidence bound is within reach.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episift.llm.batches import expand_counts
from episift.llm.binary_codes import (
    ROUNDING_TOLERANCE,
    BinaryQuantizer,
    as_vector,
    split_by_dimension,
    is_valid_vector,
    to_matrix,
    split_norm_and_direction,
    with_binary_codes,
)
from episift.llm.cells import Cells, find_nearest_indices
from episift.llm.frames import uniform
from episift.operators.joins import Lookup
from episift.operators.windows import top_n_per_group
from episift.sources.folders import materialize

_CELL_KEY = ["dimension", "cell"]
# Names a row by its id and its vector. Should two rows share one, that only adds a candidate.
_ROW_KEY_EXPR = "id ^ vector_hash"
_DISTANCE_EXPR = """sqrt(aggregate(zip_with(query, vector, (one, other) -> double(one) - double(other)),
    0D, (total, gap) -> total + gap * gap))"""
_CANDIDATE_SCHEMA = pa.schema({"query_key": pa.int64(), "row_key": pa.int64()})
_QUERIES_AT_ONCE, _MOST_BLOCK_ROWS = 128, 2**14
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 3
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """A stored table of vectors with their codes, and for each dimension its cells and the rows in each of them."""

    table: DataFrame
    coder: BinaryQuantizer
    cells: dict[int, Cells]
    sizes: dict[int, np.ndarray]


def build_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
    code_bits: int = 512,
    cell_rows: int = 2048,
    cell_recall: float = 0.99,
    sample_values: int = 2**22,
) -> VectorIndex:
    """Encode every row's vector in at least ``code_bits`` bits, in cells of about ``cell_rows`` rows.

    The cells are fitted to a sample of about ``sample_values`` vector components at most, chosen by
    hash, which also bounds their number. Searches visit as many as held a share ``cell_recall`` of the
    neighbours within that sample: few if the vectors form clusters, and most if they are uniform.

    Rows without an id, and vectors that are null, zero or hold null or non-finite components, take
    no part. Repeated rows are indexed once, and vectors of different dimensions apart. Other
    columns are ignored.
    """
    vectors = _select_valid_vectors(rows, id_column, vector)
    counts = dict(vectors.groupBy("dimension").count().collect())
    share = sample_values / max(
        1, sum(dimension * count for dimension, count in counts.items())
    )
    drawn = vectors.select(
        "dimension", "vector", uniform(F.lit(seed), "id", "vector_hash").alias("draw")
    )
    sample = drawn.where(F.col("draw") < share).distinct().toArrow().sort_by("draw")
    cells = {}
    for dimension, count in counts.items():
        components = pc.list_flatten(
            sample.filter(pc.field("dimension") == dimension)["vector"]
        )
        examples = np.asarray(components, np.float64).reshape(-1, dimension)
        cells[dimension] = Cells.fitted(examples, count // cell_rows, cell_recall)

    coder = BinaryQuantizer(seed, code_bits)
    centres = {dimension: each.centres for dimension, each in cells.items()}
    table = materialize(with_binary_codes(vectors.distinct(), coder, centres))
    sizes = {
        dimension: np.zeros(len(each), np.int64) for dimension, each in centres.items()
    }
    for dimension, cell, size in table.groupBy(*_CELL_KEY).count().collect():
        sizes[dimension][cell] = size
    return VectorIndex(table, coder, cells, sizes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    standard_errors: float = 3.0,
    block_values: int = 2**20,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and the exact distance, ``score``, of each query's ``k`` nearest found.

    A vector in a visited cell is passed over only if its estimate is ``standard_errors`` too far to be
    among them, so at 3 about one true neighbour in a thousand is missed that way at worst. A block
    stands for ``block_values`` vector components.

    A query finds neither rows with its own id nor vectors of another dimension, and gets all its
    candidates if there are fewer than ``k``. Ties go to the smaller id. Queries that could not be
    indexed get no rows. Rows that repeat an id count as one, at their smallest distance. Either
    side being empty gives an empty result.
    """
    asked = Lookup.stored(
        _select_valid_vectors(queries, id_column, vector)
        .distinct()
        .withColumn("query_key", F.expr(_ROW_KEY_EXPR))
    )
    originals = index.table.selectExpr(
        f"{_ROW_KEY_EXPR} AS row_key", "id AS vec_id", "vector"
    )

    def reranked(candidates: DataFrame) -> DataFrame:
        fetched = Lookup.stored(candidates).join(
            originals, ["row_key"], "inner", salt_by=["row_key"]
        )
        pairs = asked.renamed({"id": "query_id", "vector": "query"}).join(
            fetched, ["query_key"], "inner"
        )
        return pairs.where("query_id <> vec_id").selectExpr(
            "query_id", "vec_id", f"{_DISTANCE_EXPR} AS score"
        )

    def best(scored: DataFrame) -> DataFrame:
        once = scored.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return top_n_per_group(
            once, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank"
        )

    at_home = _assign_query_cells(
        asked.table.withColumn("reach", F.lit(math.inf)), index, k, everywhere=False
    )
    guesses = _find_candidates(
        at_home, index, k * _INITIAL_CANDIDATES_PER_NEIGHBOUR, 0, block_values
    )
    guessed = materialize(best(reranked(guesses)))
    reaches = guessed.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS reach"
    )
    visits = _assign_query_cells(
        asked.table.join(reaches, "id", "left").fillna({"reach": math.inf}),
        index,
        k,
        everywhere=True,
    )
    within_reach = reranked(
        _find_candidates(visits, index, k, standard_errors, block_values)
    )
    return best(within_reach.union(guessed.drop("rank"))).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    own = rows.select(
        F.col(id_column).cast("long").alias("id"),
        as_vector(rows, vector).alias("vector"),
    )
    usable = own.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return usable.withColumns(
        {"dimension": F.size("vector"), "vector_hash": F.xxhash64("vector")}
    )


def _assign_query_cells(
    asked: DataFrame, index: VectorIndex, k: int, everywhere: bool
) -> DataFrame:
    """Each query in its own ``cell``, or in all that it visits; either way in enough to hold more than ``k`` rows."""
    cells, sizes = index.cells, index.sizes

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strips = (
            strip
            for batch in batches
            for strip in pa.table(batch).to_batches(_QUERIES_AT_ONCE)
        )
        for dimension, alike in split_by_dimension(strips):
            if dimension in cells:
                centres, probes = cells[dimension]
                in_order = find_nearest_indices(
                    to_matrix(alike["vector"], np.float64), centres, len(centres)
                )
                enough = 1 + (np.cumsum(sizes[dimension][in_order], axis=1) <= k).sum(
                    axis=1
                )
                visited = [
                    each[: max(count, probes * everywhere)]
                    for each, count in zip(in_order, enough)
                ]
                yield alike.append_column(
                    "cells", pa.array(visited, pa.list_(pa.int64()))
                )

    routed = asked.mapInArrow(
        route,
        StructType(
            [*asked.schema.toNullable(), *StructType.fromDDL("cells array<long>")]
        ),
    )
    return materialize(routed).selectExpr(
        "id", "query_key", "vector", "reach", "dimension", "explode(cells) AS cell"
    )


def _find_candidates(
    visits: DataFrame,
    index: VectorIndex,
    k: int,
    standard_errors: float,
    block_values: int,
) -> DataFrame:
    """``query_key`` and ``row_key`` of what each query should rerank. Crowded cells are cut into blocks by hash."""
    codes = index.table.select(
        *_CELL_KEY, "id", "vector_hash", "code", "radius", "alignment"
    )
    blocks = F.expr(
        f"ceil(count(*) / least({_MOST_BLOCK_ROWS}, ceil({block_values} / dimension)))"
    )
    query_blocks = visits.groupBy(*_CELL_KEY).agg(blocks.alias("query_blocks"))
    shapes = Lookup.stored(
        query_blocks.join(
            codes.groupBy(*_CELL_KEY).agg(blocks.alias("code_blocks")), _CELL_KEY
        )
    )
    coder, cells = index.coder, index.cells

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, repeated for every block of the other side."""
        shaped = shapes.join(rows, _CELL_KEY, "inner").withColumn(
            own, F.expr(f"pmod(xxhash64({key}), {own}s)")
        )
        return shaped.withColumn(
            other, F.expr(f"explode(sequence(0, {other}s - 1))")
        ).drop(f"{own}s", f"{other}s")

    def scan(key: tuple, questions: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(questions) and len(block)):
            return _CANDIDATE_SCHEMA.empty_table()
        centre = cells[key[0].as_py()].centres[key[1].as_py()]
        return _nearest_in_block(questions, block, coder, centre, k, standard_errors)

    tile = [*_CELL_KEY, "query_block", "code_block"]
    by_tile = dealt(visits, "query_key", "query_block", "code_block").groupBy(*tile)
    by_tile = by_tile.cogroup(
        dealt(codes, _ROW_KEY_EXPR, "code_block", "query_block").groupBy(*tile)
    )
    return by_tile.applyInArrow(scan, "query_key long, row_key long")


def _nearest_in_block(
    questions: pa.Table,
    block: pa.Table,
    coder: BinaryQuantizer,
    centre: np.ndarray,
    k: int,
    standard_errors: float,
) -> pa.Table:
    """The rows whose lower bound is within a query's reach, and within the upper bounds of ``k`` ids of the block."""
    # Of many copies of one vector, only those with the lowest ids can be anyone's neighbours.
    block = block.sort_by([("vector_hash", "ascending"), ("id", "ascending")])
    block = block.filter(
        expand_counts(np.unique(block["vector_hash"], return_counts=True)[1])[1] <= k
    ).sort_by("id")
    ids = block["id"].to_numpy()
    radii = block["radius"].to_numpy()
    row_keys = ids ^ block["vector_hash"].to_numpy()
    first_of_id = np.unique(ids, return_index=True)[1]
    estimators, errors = coder.estimators(block)

    found = []
    for strip in questions.to_batches(_QUERIES_AT_ONCE):
        lengths, units = split_norm_and_direction(
            to_matrix(strip["vector"], np.float64) - centre
        )
        spans = 2 * lengths[:, None] * radii
        is_own = strip["id"].to_numpy()[:, None] == ids
        squared = (
            lengths[:, None] ** 2
            + radii**2
            - spans * (coder.probes(units) @ estimators.T)
        )
        margins = spans * (standard_errors * errors + ROUNDING_TOLERANCE)
        bounds = strip["reach"].to_numpy() ** 2
        if len(first_of_id) > k:
            highest = np.where(is_own, np.inf, squared + margins)
            highest = (
                np.minimum.reduceat(highest, first_of_id, axis=1)
                if len(first_of_id) < len(ids)
                else highest
            )
            bounds = np.fmin(bounds, np.partition(highest, k - 1)[:, k - 1])
        is_beyond = (
            squared - margins > (bounds + _TIE_TOLERANCE * np.abs(bounds))[:, None]
        )
        asking, near = np.nonzero(~(is_own | is_beyond))
        found.append((strip["query_key"].to_numpy()[asking], row_keys[near]))
    return pa.table(
        [np.concatenate(column) for column in zip(*found)], schema=_CANDIDATE_SCHEMA
    )
