"""Community detection in weighted graphs by modularity optimisation.

Implements the Louvain method (Blondel et al., 2008) with synchronous updates. Each sweep moves nodes
to the neighbouring community with the highest modularity gain. After a few sweeps, communities are
contracted into nodes, and the process repeats until the gain falls below ``MIN_MODULARITY_GAIN``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.operators.joins import Lookup
from episift.sources.folders import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

MIN_MODULARITY_GAIN = 0.005


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``community``.

    ``edges`` must have three columns, two integer node ids and a positive weight, with one row per pair.
    """
    arcs, total_weight = materialize_with_metric(
        edges.toDF("a", "b", "weight").selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
        ),
        "sum(weight)",
    )
    levels, modularity = [], -1.0
    while True:
        membership, new_modularity = _sweep_until_converged(arcs, total_weight or 1)
        levels.append(Lookup.of(membership))
        if new_modularity < modularity + MIN_MODULARITY_GAIN:
            break
        modularity = new_modularity
        previous_arcs = arcs
        arcs = materialize(_contract_graph(arcs, levels[-1]))
        release_scratch_tables(previous_arcs)

    membership = levels[0].table
    for level in levels[1:]:
        parent_lookup = level.renamed({"community": "coarser", "node": "community"})
        membership = parent_lookup.join(membership, ["community"]).selectExpr(
            "node", "coarser AS community"
        )
    return membership


def _sweep_until_converged(
    arcs: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Sweep from singleton communities until convergence. Return the best membership and its modularity."""
    singletons = (
        arcs.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )
    state = Lookup.stored(singletons)
    best_membership = state.table
    best_modularity = -1.0
    while True:
        next_membership, modularity = materialize_with_metric(
            _sweep(arcs, state, total_weight), "coalesce(sum(modularity), 0)"
        )
        gain = modularity - best_modularity
        if gain > 0:
            best_membership = state.table
            best_modularity = modularity
        if gain < MIN_MODULARITY_GAIN:
            return best_membership.select("node", "community"), best_modularity
        # Every sweep has the same nodes and fixed-width columns, so reuse the initial size check.
        state = Lookup(next_membership.drop("modularity"), state.is_small)


def _sweep(arcs: DataFrame, state: Lookup, total_weight: float) -> DataFrame:
    """Return each node's next ``community`` and its contribution to the ``modularity`` before the move."""
    volumes = state.table.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("members")
    )
    neighbour_communities = state.renamed({"node": "neighbour"}).join(
        arcs, ["neighbour"]
    )
    node_community_weights = (
        neighbour_communities.selectExpr(
            "node", "community", "if(node = neighbour, 0, weight) AS pull", "weight"
        )
        .union(state.table.selectExpr("node", "community", "0", "0"))
        .groupBy("node", "community")
        .agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight"))
    )
    # Communities never outnumber nodes, so the volumes can be broadcast whenever the state can.
    candidates = Lookup(volumes, state.is_small).join(
        node_community_weights, ["community"]
    )
    candidates = state.renamed({"community": "own"}).join(candidates, ["node"])
    gain_expr = (
        f"pull - degree / {total_weight} * (volume - if(community = own, degree, 0))"
    )
    # Two singletons that select each other would just swap communities, so allow only one to move.
    swap_condition = "own_members = 1 AND best.members = 1 AND best.community > own"
    return (
        candidates.groupBy("node", "degree", "own")
        .agg(
            F.expr(
                f"max(struct({gain_expr}, community = own, community, members)) AS best"
            ),
            F.expr("max(if(community = own, members, NULL)) AS own_members"),
            F.expr(
                f"sum(if(community = own, (weight - degree / {total_weight} * volume) / {total_weight}, 0)) AS modularity"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            f"if({swap_condition}, own, best.community) AS community",
            "double(modularity)",
        )
    )


def _contract_graph(arcs: DataFrame, membership: Lookup) -> DataFrame:
    """Contract each community into a single node. Its internal edges become a weighted self-loop."""
    for endpoint in ("node", "neighbour"):
        arcs = (
            membership.renamed({"node": endpoint})
            .join(arcs, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return arcs.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
