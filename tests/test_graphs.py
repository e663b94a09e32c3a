"""Tests for graph, itemset and similarity operators against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from episift.codes import queries as code_queries
from episift.codes.sql import coded
from episift.duplicates.near import near_pairs
from episift.operators.communities import find_communities
from episift.operators.graph import ancestor_chains, connected_components
from episift.operators.itemsets import find_frequent_itemsets
from episift.operators.similarity import cosine_similarity
from tests.support import create_df, run_sql, tuples


def test_connected_components_resolve_long_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("episift.operators.graph._EDGES_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    chain_edges = list(pairwise(range(1000)))
    star_edges = [(5000, leaf) for leaf in range(2000, 2500)]
    edges_df = create_df(
        session,
        "a bigint, b bigint",
        [*chain_edges, *star_edges, (7000, 7001), (7001, 7000), (9000, 9000)],
    )
    expected = dict.fromkeys(range(1000), 0) | dict.fromkeys(
        [5000, *range(2000, 2500)], 2000
    )
    expected |= {7000: 7000, 7001: 7000}
    assert tuples(connected_components(edges_df)) == sorted(expected.items())


def test_ancestor_chains_stop_at_missing_parents_and_cycles(spark):
    parents = [
        ("a", None),
        ("b", "a"),
        ("c", "b"),
        ("d", "gone"),
        ("x", "y"),
        ("y", "z"),
        ("z", "y"),
        ("s", "s"),
    ]
    chains_df = ancestor_chains(create_df(spark, "node string, parent string", parents))
    chain_by_node = dict(tuples(chains_df, "node", "array_join(chain, '')"))
    assert chain_by_node == dict(
        a="a", b="ba", c="cba", d="d", x="xyz", y="yz", z="zy", s="s"
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = [
        sorted(set(rng.choices("aaabbbccdefghij", k=rng.randrange(8))))
        for _ in range(200)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3)
        for subset in combinations(basket, size)
    )
    actual = tuples(
        find_frequent_itemsets(
            create_df(spark, "items array<string>", [(basket,) for basket in baskets]),
            12,
            3,
        )
    )
    assert {row[: row[3]]: row[4] for row in actual} == {
        items: count for items, count in counts.items() if count >= 12
    }


def test_cosine_similarity_is_exact_across_blocks(spark):
    rng = random.Random(3)
    vectors = {
        f"P{owner}": {rng.randrange(40): rng.randint(1, 9) for _ in range(4)}
        for owner in range(30)
    }
    entries = [
        (owner, feature, weight)
        for owner, vector in vectors.items()
        for feature, weight in vector.items()
    ]
    expected = []
    for (a, vector_a), (b, vector_b) in combinations(sorted(vectors.items()), 2):
        if shared_features := vector_a.keys() & vector_b.keys():
            norm_product = math.hypot(*vector_a.values()) * math.hypot(
                *vector_b.values()
            )
            expected.append(
                (
                    a,
                    b,
                    len(shared_features),
                    pytest.approx(
                        sum(vector_a[key] * vector_b[key] for key in shared_features)
                        / norm_product
                    ),
                )
            )
    similarity_df = cosine_similarity(
        create_df(spark, "owner string, feature int, weight bigint", entries),
        block_side=12,
    )
    assert tuples(similarity_df) == expected


def test_large_near_duplicate_block_yields_each_pair_once(spark):
    day = date(2020, 1, 1)
    records = [
        (record_id, "P", day - timedelta(record_id), day, day)
        for record_id in range(600)
    ]
    schema = "record_id bigint, patient_id string, dob date, epistart date, epiend date"
    pairs_df = near_pairs(create_df(spark, schema, records))
    assert tuples(pairs_df) == [(*pair, "dob") for pair in combinations(range(600), 2)]


def test_community_detection_recovers_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    clique_edges = [
        (*pair, 3) for clique in cliques for pair in combinations(clique, 2)
    ]
    ring_edges = [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    nodes_by_community = defaultdict(list)
    edges_df = create_df(
        spark, "a bigint, b bigint, weight bigint", clique_edges + ring_edges
    )
    for node, community in tuples(find_communities(edges_df)):
        nodes_by_community[community].append(node)
    assert sorted(nodes_by_community.values()) == [list(clique) for clique in cliques]


def test_noisy_graph_communities_are_independent_of_partition_count(spark):
    rng = random.Random(3)
    pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if rng.random() < (0.6 if a // 15 == b // 15 else 0.03)
    ]
    edges = [(*pair, rng.randint(1, 4)) for pair in pairs]
    assignments = []
    for num_partitions in (1, 3):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assignments.append(
            dict(
                tuples(
                    find_communities(
                        create_df(session, "a long, b long, w long", edges)
                    )
                )
            )
        )
    assert assignments[0] == assignments[1]
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes.update([assignments[0][a], assignments[0][b]] * weight)
    internal_weight = sum(
        weight for a, b, weight in edges if assignments[0][a] == assignments[0][b]
    )
    assert (
        internal_weight / total_weight
        - sum((volume / 2 / total_weight) ** 2 for volume in volumes.values())
        > 0.55
    )


def test_code_communities_cover_all_codes_and_have_high_modularity(spark, awkward_dir):
    communities = code_queries.code_network_communities(spark, awkward_dir).toArrow()
    sql = f"""{coded("coded_episodes", 20, 24)},
        shares AS (
            SELECT coalesce(sum(t.episodes) FILTER (a.community = b.community), 0) / sum(sum(t.episodes)) OVER ()
                    AS inside,
                sum(t.episodes) / sum(sum(t.episodes)) OVER () AS volume
            FROM together t JOIN found a USING (code) JOIN found b ON b.code = other_code GROUP BY a.community)
        SELECT sum(inside - volume ** 2) AS modularity, (SELECT list(code) FROM holders) AS codes FROM shares"""
    [evaluation] = run_sql(awkward_dir, sql, found=communities).to_pylist()
    assert sorted(communities["code"].to_pylist()) == sorted(evaluation["codes"])
    assert evaluation["modularity"] > 0.6
    community_sizes = Counter(communities["community"].to_pylist())
    assert all(
        row["community_size"] == community_sizes[row["community"]]
        for row in communities.to_pylist()
    )
