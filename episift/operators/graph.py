"""Compute connected components and ancestor chains in a logarithmic number of iterations."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.operators.groups import with_group_stats
from episift.operators.joins import Lookup
from episift.sources.folders import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

# Limit the Arrow batches of edges a task processes at once to bound its memory use.
_BATCHES_PER_CHUNK = 100
# Local contraction is more effective on larger partitions, so use fewer tasks as the graph shrinks.
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list and its ``component``, labelled by the minimum node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the lowest hash among itself and its neighbours. Every iteration uses a new hash and removes a constant
    fraction of the nodes, so long chains need no more iterations than other topologies. Nodes with only
    self-loops are omitted.
    """
    edges, edge_count = materialize_with_metric(
        edges.toDF("a", "b").where("a <> b").distinct(), "count(*)"
    )
    contractions = []
    for iteration in itertools.count():
        star_edges = materialize(
            _build_local_stars(
                edges.coalesce(1 + edge_count // _EDGES_PER_TASK), iteration
            )
        )
        endpoints = star_edges.selectExpr("explode(array(a, b)) AS node", "b AS hub")
        leaders = Lookup.stored(
            endpoints.groupBy("node").agg(
                F.expr(f"min_by(hub, xxhash64({iteration}, hub)) AS leader")
            )
        )
        contractions.append(leaders)
        scratch_tables = (edges, star_edges)
        for endpoint in ("a", "b"):
            star_edges = leaders.renamed(
                {"node": endpoint, "leader": f"leader_{endpoint}"}
            ).join(star_edges, [endpoint])
        contracted_edges = (
            star_edges.selectExpr("leader_a AS a", "leader_b AS b")
            .where("a <> b")
            .distinct()
        )
        edges, edge_count = materialize_with_metric(contracted_edges, "count(*)")
        release_scratch_tables(*scratch_tables)
        if not edge_count:
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined_df = labels.renamed({"leader": "final_leader", "node": "leader"}).join(
            contraction.table, ["leader"]
        )
        labels = Lookup.stored(
            joined_df.selectExpr("node", "coalesce(final_leader, leader) AS leader")
        )
    return with_group_stats(
        labels.table, ["leader"], {"component": F.min("node")}
    ).drop("leader")


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each task-local component with a star centred on its lowest-hash node, ``b``, preserving connectivity."""
    batches_per_chunk = _BATCHES_PER_CHUNK

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices.to_numpy()] = np.concatenate(
                [table["hash_a"], table["hash_b"]]
            )
            hash_order = np.argsort(hashes)
            left, right = np.split(
                np.argsort(hash_order)[endpoints.indices.to_numpy()], 2
            )
            parent = np.arange(len(hashes))
            while (parent[left] != parent[right]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[left], parent[right]),
                    np.minimum(parent[left], parent[right]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            leaves = np.flatnonzero(parent != np.arange(len(parent)))
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {"a": nodes.take(leaves), "b": nodes.take(parent[leaves])}
            )

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    return hashed_edges.mapInArrow(link_to_roots, edges.schema.toNullable())


def ancestor_chains(parents: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``chain`` (itself and all its ancestors) from (node, parent) pairs.

    A chain ends at a null or unlisted parent, and each node in a cycle appears once. Pointer jumping
    doubles the resolved chain length in every iteration.
    """
    chains = parents.toDF("node", "next").selectExpr(
        "node", "array(node) AS chain", "next"
    )
    while True:
        next_chains = chains.selectExpr(
            "node AS next", "chain AS more", "next AS beyond"
        )
        extended_chains = (
            chains.where("next IS NOT NULL")
            .join(next_chains, "next", "left")
            .selectExpr(
                "node", "coalesce(array_union(chain, more), chain) AS chain", "beyond"
            )
            .selectExpr(
                "node",
                "chain",
                "if(array_contains(chain, beyond), NULL, beyond) AS next",
            )
            .union(chains.where("next IS NULL"))
        )
        chains, unresolved_count = materialize_with_metric(
            extended_chains, "count(next)"
        )
        if not unresolved_count:
            return chains.drop("next")
