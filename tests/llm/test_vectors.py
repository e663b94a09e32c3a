"""Test nearest-neighbour search and near-duplicate detection on vectors against brute force."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from episift.llm import neighbours, queries
from episift.llm.binary_codes import BinaryQuantizer, split_norm_and_direction
from episift.llm.code_screen import BinaryCodePrefilter
from episift.llm.embedding_duplicates import (
    CosineSearchConfig,
    find_embedding_duplicates,
)
from episift.llm.neighbours import build_index, search
from tests.llm.support import find_connected_components, with_extra_columns
from tests.support import create_df, tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def generate_pairs_with_cosine(cosine, count, dimension):
    """Generate consecutive pairs of unit vectors, each pair with exactly the given cosine similarity."""
    base, noise = np.random.default_rng(count).standard_normal((2, count, dimension))
    base = split_norm_and_direction(base)[1]
    orthogonal = split_norm_and_direction(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )[1]
    return np.stack(
        [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal], axis=1
    ).reshape(-1, dimension)


def brute_force_clusters(vectors, labels):
    unit_vectors = split_norm_and_direction(vectors.astype(np.float64))[1]
    nodes = range(len(vectors))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(nodes), dtype=bool)
    )
    component_ids = find_connected_components(nodes, np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), component_ids[node], component_ids[node] == node)
        for node in nodes
    ]


def test_cosine_estimates_are_unbiased_and_match_reported_standard_error():
    vector, query = split_norm_and_direction(
        np.random.default_rng(1).standard_normal((2, 40)) + 0.9
    )[1]
    cosine, z_scores = vector @ query, []
    for seed in range(500):
        quantizer = BinaryQuantizer(seed)
        codes, alignment = quantizer.encode(vector[None])
        estimators, errors = quantizer.estimators(
            pa.table({"code": [bytes(codes[0])], "alignment": alignment})
        )
        estimate = (quantizer.probes(query[None]) @ estimators.T).item()
        z_scores.append((estimate - cosine) / (errors[0] * math.sqrt(1 - cosine**2)))
    assert abs(np.mean(z_scores)) < 0.15
    assert np.std(z_scores) == pytest.approx(1, abs=0.12)


def test_nearest_neighbours_query_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    actual = tuples(queries.nearest_neighbours(spark, f"{data_root}/sf0.1"))
    distances = {
        query_id: dict(zip(ids, np.linalg.norm(vectors - vector, axis=1)))
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
    }
    nearest = {
        (query_id, vec_id)
        for query_id, dists in distances.items()
        for vec_id in sorted(dists, key=dists.get)[1:11]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(distances) for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(distances[query_id][vec_id], rel=1e-14)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        nearest & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.98 * len(nearest)


def test_search_finds_neighbours_across_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.2, 3, (1500, 1)) + 40
    vectors[1000:] = vectors[0]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    actual = tuples(
        search(build_index(df), df.where("vec_id % 3 = 0"), k=3, block_values=9000)
    )
    expected = []
    for query_id in range(0, 1500, 3):
        order = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        expected += [
            (query_id, rank + 1, vec_id)
            for rank, vec_id in enumerate(order[order != query_id][:3])
        ]
    assert len(actual) == len(expected)
    assert len({row[:3] for row in actual} & set(expected)) >= 0.99 * len(expected)


@pytest.mark.parametrize(
    ("spread", "most_probes"), [(4, 6), (0, 60)], ids=["clustered", "uniform"]
)
def test_probe_count_adapts_to_meet_recall_target(crowded_spark, spread, most_probes):
    rng = np.random.default_rng(4)
    vectors = spread * rng.standard_normal((40, 16))[
        rng.integers(0, 40, 6000)
    ] + rng.standard_normal((6000, 16))
    df = create_df(
        crowded_spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    index = build_index(df, cell_rows=100, sample_values=3000 * 16)
    assert len(index.cells[16].centres) > 50 and index.cells[16].probes <= most_probes
    actual = set(
        tuples(search(index, df.where("vec_id % 20 = 0")), "query_id", "vec_id")
    )
    ranked_ids = {
        query_id: np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))
        for query_id in range(0, 6000, 20)
    }
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in ranked_ids.items()
        for vec_id in vec_ids[1:11]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_block_size_stays_bounded_with_duplicate_ids_and_rows(spark, monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((600, 4), np.float32).tolist()
    rows = [(max(0, i - 300), vector) for i, vector in enumerate(vectors)] + [
        (299, vectors[-1])
    ] * 300
    df = create_df(spark, "vec_id long, embedding array<float>", rows)
    original_search_block = neighbours._nearest_in_block

    def search_block_with_size_limit(query_batch, block, *args):
        if max(len(query_batch), len(block)) > 150 or "vector" in block.column_names:
            raise MemoryError(
                "A block is far above its 100 rows, or holds more than codes"
            )
        return original_search_block(query_batch, block, *args)

    monkeypatch.setattr(neighbours, "_nearest_in_block", search_block_with_size_limit)
    actual = tuples(
        search(build_index(df), df.where("vec_id = 299"), block_values=400),
        "score",
        "vec_id",
    )
    farthest_first = sorted(
        ((math.dist(vector, vectors[-1]), vec_id) for vec_id, vector in rows[:599]),
        reverse=True,
    )
    min_distances = {vec_id: distance for distance, vec_id in farthest_first}
    expected = sorted(min_distances, key=min_distances.get)[:10]
    assert actual == [
        (pytest.approx(min_distances[vec_id], rel=1e-14), vec_id) for vec_id in expected
    ]


def test_search_handles_edge_cases(spark):
    valid_vectors = [
        (3, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (None, [1.0, 0.1]),
        (4, [5.0] * 3),
    ]
    df = create_df(
        spark,
        "vec_id long, embedding array<double>",
        [*valid_vectors, *enumerate(INVALID_VECTORS, 10)],
    )
    df = with_extra_columns(df, "id", "vector", "rank", "score", "code")
    index = build_index(df)
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 2, 4.0),
        (2, 1, 3, 2.0),
        (2, 2, 1, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 2.0),
    ]
    assert tuples(search(index, df)) == expected
    assert (
        tuples(search(index, df.limit(0)))
        == tuples(search(build_index(df.limit(0)), df))
        == []
    )


def test_duplicates_match_brute_force_across_cells_and_tiles(crowded_spark):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((300, 32))
    vectors = centroids[
        np.minimum(rng.integers(0, 360, 1200), 299)
    ] + 0.26 * rng.standard_normal((1200, 32))
    vectors[-100:] = vectors[0]
    labels = (np.arange(1200) % 10 == 9).astype(int)
    df = create_df(
        crowded_spark,
        VECTORS_SCHEMA,
        list(zip(range(1200), vectors.tolist(), labels.tolist())),
    )
    small_tile_config = CosineSearchConfig(cut_chance=0.7, block_values=24 * 32)
    assert 2 * len(small_tile_config.screen(32).cuts) < 990 / 24
    assert tuples(
        find_embedding_duplicates(df, small_tile_config)
    ) == brute_force_clusters(vectors, labels)


def test_embedding_duplicates_query_matches_brute_force(spark, tmp_path):
    vectors = np.concatenate(
        [
            generate_pairs_with_cosine(0.9301, 1000, 64),
            generate_pairs_with_cosine(0.9299, 200, 64),
        ]
    ).astype(np.float32)
    vectors[-60:] = vectors[0] + 0.03 * np.random.default_rng(1).standard_normal(
        (60, 64)
    )
    labels = (np.arange(len(vectors)) % 100 == 99).astype(int)
    df = create_df(
        spark,
        VECTORS_SCHEMA.replace("double", "float"),
        zip(range(2400), vectors.tolist(), labels.tolist()),
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert tuples(
        queries.embedding_duplicates(spark, str(tmp_path))
    ) == brute_force_clusters(vectors, labels)


def test_missed_pairs_are_independent_of_partitioning_and_zero_miss_rate_is_exact(
    spark,
):
    vectors = generate_pairs_with_cosine(0.9301, 500, 32)
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    low_recall_config = CosineSearchConfig(miss_rate=0.6, cut_chance=0.3)
    assert 2 * len(low_recall_config.screen(32).cuts) < 1000 / 50
    single_block_result = tuples(find_embedding_duplicates(df, low_recall_config))
    assert 400 < sum(n_links for _, n_links, *_ in single_block_result) < 950
    assert (
        tuples(
            find_embedding_duplicates(
                df, replace(low_recall_config, block_values=50 * 32)
            )
        )
        == single_block_result
    )
    exact_config = CosineSearchConfig(miss_rate=0, code_bits=64, block_values=300 * 32)
    assert tuples(find_embedding_duplicates(df, exact_config)) == brute_force_clusters(
        vectors, np.zeros(1000)
    )


@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.999])
def test_prefilter_stays_within_configured_miss_rate(cosine):
    codes = (
        BinaryQuantizer(min_bits=256)
        .encode(generate_pairs_with_cosine(cosine, 20_000, 64))[0]
        .view(np.uint64)
    )
    prefilter = BinaryCodePrefilter(256, cosine, miss_rate=0.01, cut_chance=0.1)
    differences = codes[::2] ^ codes[1::2]
    candidates = prefilter.passing(differences, None)
    assert 0.99 <= len(candidates) / len(differences) < 1
    per_cut_candidates = np.concatenate(
        [prefilter.passing(differences, cut) for cut in range(len(prefilter.cuts))]
    )
    assert sorted(per_cut_candidates) == list(candidates)


def test_cost_per_vector_is_sublinear_in_label_group_size():
    for config, max_cuts in {
        CosineSearchConfig(): 1000,
        CosineSearchConfig(miss_rate=1e-4, code_bits=1024): 200,
    }.items():
        cuts = config.screen(64).cuts
        assert (
            len(cuts) < max_cuts
            and 10**9 / 2 ** int(np.bitwise_count(cuts[0]).sum()) < 4096
        )


def test_duplicate_detection_handles_edge_cases(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    valid_vectors = [
        (1, unit_x, 0),
        (1, unit_x, 0),
        (2, [9e200, 1e200], 0),
        (3, unit_x, 1),
        (4, unit_x, None),
        (5, unit_x, None),
    ]
    valid_vectors += [(6, [1.0, 0.0, 0.0], 0), (7, unit_y, 0), (None, unit_y, 0)]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        valid_vectors
        + [
            (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)
        ],
    )
    df = with_extra_columns(df, "node", "kept", "n_links", "copies")
    singletons = [(node, 0, node, True) for node in (3, 4, 5, 6, *range(10, 22))]
    duplicates = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (7, 1, 7, True)]
    assert tuples(find_embedding_duplicates(df)) == [
        *sorted(singletons + duplicates),
        (None, 1, 7, False),
    ]
    assert tuples(find_embedding_duplicates(df.limit(0))) == []


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    y = float(np.float32(0.39))
    vectors = [
        [1.0, 0.0],
        [1.0, y],
        [1.0, -float(np.nextafter(np.float32(y), np.float32(1)))],
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA.replace("double", "float"),
        [(*row, 0) for row in enumerate(vectors)],
    )
    boundary_config = CosineSearchConfig(threshold=1 / math.hypot(1, y) - 1e-12)
    assert tuples(
        find_embedding_duplicates(df, boundary_config), "vec_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]
