"""Cluster episodes into case-mix groups by their codes, treating the codes as opaque labels.

This k-means implementation stores both points and centroids as DataFrames, so every code gets its own
dimension regardless of cardinality. Only cluster sizes and squared centroid norms are collected.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from episift.functions.codes import distinct_codes
from episift.operators.joins import Lookup
from episift.operators.skew import repartition_if_small
from episift.sources.folders import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

# Squared distances within this tolerance are ties, so rounding cannot make a point oscillate between clusters.
_EPSILON = 1e-12


def cluster_case_mix(
    episodes: DataFrame,
    fields: Sequence[str],
    num_clusters: int = 20,
    seed: int = 1,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the k-means cluster and distinct code count of each episode with at least one code.

    Each episode is a sparse unit vector with equal weight per code, so long and short records
    contribute equally. Episodes with the same codes are fitted as one weighted point.
    The fit converges when the fraction of episodes closer to another centroid than to their own is at
    most ``tolerance``. No cluster is empty unless there are fewer distinct code sets than clusters.
    """
    code_sets = repartition_if_small(episodes).select(
        "episode_id", distinct_codes(fields).alias("codes")
    )
    coded_episodes = materialize(code_sets).where("size(codes) > 0")
    code_set_counts = coded_episodes.groupBy("codes").agg(
        F.count("*").alias("episodes")
    )
    points, metrics = _materialize_points(
        code_set_counts.selectExpr(
            "*", "-1 AS group_id", "1D AS distance", "false AS moved"
        ),
        num_clusters,
    )
    if points.isEmpty():
        return coded_episodes.selectExpr(
            "episode_id", "0 AS code_count", "0 AS group_id"
        )
    is_small = None
    for iteration in itertools.count():
        empty_clusters = [
            cluster for cluster, size in enumerate(metrics.sizes) if not size
        ]
        if empty_clusters and (
            reseeded_points := _reseed_empty_clusters(
                points, empty_clusters, f"xxhash64({seed}, {iteration}, codes)"
            )
        ):
            next_points, metrics = _materialize_points(reseeded_points, num_clusters)
        else:
            (centroids, squared_norms), assigned_count = _compute_centroids(
                points, metrics.sizes
            ), sum(metrics.sizes)
            # Every iteration has the same codes, so the centroid table's size only needs checking once.
            is_small = Lookup.of(centroids).is_small if is_small is None else is_small
            next_points, metrics = _materialize_points(
                _assign_clusters(points, Lookup(centroids, is_small), squared_norms),
                num_clusters,
            )
            release_scratch_tables(centroids)
            if (
                assigned_count == sum(metrics.sizes)
                and metrics.moved <= tolerance * assigned_count
            ):
                break
        release_scratch_tables(points)
        points = next_points
    clustered_df = Lookup.of(points.select("codes", "group_id")).join(
        coded_episodes, ["codes"]
    )
    return clustered_df.selectExpr(
        "episode_id", "size(codes) AS code_count", "group_id"
    )


def _materialize_points(points: DataFrame, num_clusters: int) -> tuple[DataFrame, Row]:
    """Write the points to a scratch table and return it with the cluster ``sizes`` and ``moved`` episode count."""
    sizes_sql = ", ".join(
        f"coalesce(sum(if(group_id = {cluster}, episodes, 0)), 0) AS of{cluster}"
        for cluster in range(num_clusters)
    )
    moved_sql = "coalesce(sum(if(moved, episodes, 0)), 0)"
    return materialize_with_metric(
        points, f"struct(struct({sizes_sql}) AS sizes, {moved_sql} AS moved)"
    )


def _reseed_empty_clusters(
    points: DataFrame, empty: Sequence[int], hash_sql: str
) -> DataFrame | None:
    """Sample one point per empty cluster, weighted by squared distance. Return None if all lie on centroids."""
    sampling_key = F.expr(
        f"-ln((shiftrightunsigned({hash_sql}, 11) + 1) / {2**53}) / (episodes * distance)"
    )
    sampled_hashes = (
        points.where(f"distance > {_EPSILON}")
        .orderBy(sampling_key)
        .selectExpr(hash_sql)
        .take(len(empty))
    )
    if not sampled_hashes:
        return None
    when_clauses = " ".join(
        f"WHEN {point_hash} THEN {cluster}"
        for (point_hash,), cluster in zip(sampled_hashes, empty)
    )
    seeded_cluster = F.expr(f"CASE {hash_sql} {when_clauses} END")
    distance = F.when(seeded_cluster.isNull(), F.col("distance")).otherwise(0)
    return points.withColumns(
        {"group_id": F.coalesce(seeded_cluster, "group_id"), "distance": distance}
    )


def _compute_centroids(
    points: DataFrame, cluster_sizes: Sequence[int]
) -> tuple[DataFrame, dict[int, float]]:
    """Return the centroids of non-empty clusters as per-code ``at<cluster>`` columns, and their squared norms."""
    non_empty_clusters = [cluster for cluster, size in enumerate(cluster_sizes) if size]
    weight_sql = f"episodes / sqrt(size(codes)) / get(array({', '.join(f'{size}L' for size in cluster_sizes)}), group_id)"
    exploded_df = points.selectExpr(
        "explode(codes) AS code", "group_id", f"{weight_sql} AS mass"
    )
    coordinates = (
        F.expr(f"sum(if(group_id = {cluster}, mass, 0)) AS at{cluster}")
        for cluster in non_empty_clusters
    )
    squared_norms_sql = ", ".join(
        f"sum(at{cluster} * at{cluster}) AS of{cluster}"
        for cluster in non_empty_clusters
    )
    centroids, squared_norms = materialize_with_metric(
        exploded_df.groupBy("code").agg(*coordinates), f"struct({squared_norms_sql})"
    )
    return centroids, dict(zip(non_empty_clusters, squared_norms))


def _assign_clusters(
    points: DataFrame, centroids: Lookup, squared_norms: dict[int, float]
) -> DataFrame:
    """Assign each point to its nearest centroid and add the squared ``distance`` to it."""
    point_cols = ["codes", "episodes", "group_id"]
    joined_df = centroids.join(
        points.select(*point_cols, F.explode("codes").alias("code")), ["code"]
    )
    candidates_sql = ", ".join(
        f"struct({1 + squared_norm}D - 2 * sum(at{cluster}) / sqrt(size(codes)) - if(group_id = {cluster}, {_EPSILON}, 0)"
        f" AS distance, {cluster} AS group_id)"
        for cluster, squared_norm in squared_norms.items()
    )
    nearest_df = joined_df.groupBy(*point_cols).agg(
        F.expr(f"array_min(array({candidates_sql})) AS nearest")
    )
    return nearest_df.selectExpr(
        "codes", "episodes", "nearest.*", "nearest.group_id <> group_id AS moved"
    )
