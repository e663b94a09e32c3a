"""Test the Jaccard join against a brute-force pairwise comparison of synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from episift.llm import jaccard_join, queries, sketch_candidates
from episift.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from episift.llm.parity_sketch import ParitySketcher
from episift.llm.sketch_candidates import find_candidates
from tests.llm.support import (
    generate_words,
    numbered,
    find_connected_components,
    with_extra_columns,
)
from tests.support import create_df, tuples


def brute_force_similar_pairs(
    texts, shingle_size=5, threshold_percent=75, count_links=False
):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a
        and (100 + threshold_percent) * len(a & b)
        >= threshold_percent * (len(a) + len(b))
    ]
    component_ids = find_connected_components(shingle_sets, links)
    n_links = Counter(node for link in links for node in link)
    rows = sorted(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )
    return [(*row, n_links[row[0]]) for row in rows] if count_links else rows


def generate_near_duplicates():
    """Generate edited and truncated texts on both sides of the similarity threshold, sized near band boundaries."""
    rng, texts = random.Random(1), []
    for seed, (length, n_variants) in enumerate(
        [(7, 9), (12, 9), (66, 20), (80, 25), (150, 150), (300, 15), (2100, 5)]
    ):
        for _ in range(n_variants):
            words = generate_words(seed, length)[: rng.randint(length * 3 // 4, length)]
            for _ in range(rng.randint(0, length // 25)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    chain_words = generate_words(50, 900)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 800, 12)
    ] + texts[100:101] * 120
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1])
def test_sets_at_the_threshold_pass_every_filter(threshold):
    sketcher = ParitySketcher(5, threshold)
    rng = np.random.default_rng(1)
    for size in [*range(1, 400), 2000, 2700]:
        union = rng.integers(0, 2**64, size, np.uint64)
        n_differences = size - int(np.ceil(size * threshold))
        n_trimmed = rng.choice([0, n_differences // 2])
        small, large = np.sort(union[n_differences - n_trimmed :]), np.sort(
            union[: size - n_trimmed]
        )
        (band, max_distance), *_ = sketcher.bands_of(len(small))
        max_distance = min(max_distance, dict(sketcher.bands_of(len(large)))[band])
        keys = [set(sketcher.segment_keys(hashes, band)) for hashes in (small, large)]
        distance = np.bitwise_count(
            sketcher.folded(small, band) ^ sketcher.folded(large, band)
        ).sum()
        assert sketcher.link(small, large)
        assert (
            max(len(keys[0] - keys[1]), len(keys[1] - keys[0]), distance)
            <= n_differences
            <= max_distance
        )
        assert max_distance < sketcher.segments_in(band)


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicates()
    assert tuples(
        group_near_duplicates(numbered(spark, texts))
    ) == brute_force_similar_pairs(dict(enumerate(texts)))


def test_groups_match_brute_force_with_small_blocks_and_sample(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr("episift.llm.sketch_candidates._FEWEST_DRAWN", 40)
    texts = generate_near_duplicates()
    groups_df = group_near_duplicates(
        numbered(crowded_spark, texts), width=3, threshold=0.85, block_rows=12
    )
    assert tuples(groups_df) == brute_force_similar_pairs(dict(enumerate(texts)), 3, 85)


@pytest.mark.parametrize(
    "session, width, percent", [("spark", 5, 75), ("crowded_spark", 2, 85)]
)
def test_every_link_is_counted_once(session, width, percent, request):
    texts = [*generate_near_duplicates(), None, "", "", "a b", "A  b", "alone"]
    docs = with_extra_columns(
        numbered(request.getfixturevalue(session), texts), "n_links", "copies", "hubs"
    )
    groups_df = group_near_duplicates(
        docs, width, percent / 100, block_rows=40, count_links=True
    )
    assert tuples(groups_df) == brute_force_similar_pairs(
        dict(enumerate(texts)), width, percent, count_links=True
    )


def test_count_links_handles_empty_input(spark):
    assert (
        tuples(group_near_duplicates(numbered(spark, []), count_links=True), "n_links")
        == []
    )


def test_shared_passages_and_exact_duplicates_produce_no_candidates(spark):
    passage = generate_words(0, 60)
    texts = [" ".join(generate_words(seed, 100) + passage) for seed in range(1, 600)]
    docs = numbered(spark, texts * 2).selectExpr(
        "doc_id", "binary(string(doc_id)) AS row_key", "binary(text) AS text"
    )
    assert find_candidates(docs, ParitySketcher(5, 0.75)).members.count() == 0


def test_prunes_candidate_pairs_for_templated_texts(spark, monkeypatch):
    original_tiles_across = jaccard_join._tiles_across
    row_counts = []

    def spy_tiles_across(members):
        row_counts.extend([members.count(), original_tiles_across(members).count()])
        return original_tiles_across(members)

    monkeypatch.setattr(jaccard_join, "_tiles_across", spy_tiles_across)
    template = generate_words(0, 160)
    variants = [
        template + [f"own{index}x{position}" for position in range(36 + index % 20)]
        for index in range(800)
    ]
    near_duplicates = [words + ["again"] for words in variants[:200]]
    texts = list(
        map(
            " ".join,
            [
                *variants,
                *near_duplicates,
                template + generate_words(1, 12),
                template[:150],
            ],
        )
    )
    expected = brute_force_similar_pairs(dict(enumerate(texts)))
    assert (
        tuples(group_near_duplicates(numbered(spark, texts), block_rows=20)) == expected
    )
    n_members, n_tiled_rows = row_counts
    assert (
        500 < len({component for *_, component in expected}) < 700
        and n_tiled_rows < 2.5 * n_members
    )


def test_duplicate_rows_are_spread_across_buckets(spark, monkeypatch):
    original_count_holders = sketch_candidates._count_holders

    def count_with_size_limit(bucket):
        if len(bucket["row_key"].drop_null()) == 1600:
            raise MemoryError("One bucket holds every row")
        return original_count_holders(bucket)

    monkeypatch.setattr(sketch_candidates, "_count_holders", count_with_size_limit)
    monkeypatch.setattr(sketch_candidates, "_ENTRIES_PER_BUCKET", 200)
    docs = spark.range(1600, numPartitions=16).selectExpr(
        "7L AS doc_id", "X'07' AS row_key", "binary('same') AS text"
    )
    assert find_candidates(docs, ParitySketcher(5, 0.75)).documents.count() == 1600


def test_deduplication_handles_edge_cases(spark):
    long_text = " ".join(generate_words(1, 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "A b"),
        (5, "a\x0bB "),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
        (9, "b a"),
    ]
    rows += [
        (10, "1 2 3 4 5 6 7"),
        (11, "1 2 3 4 5 6 7 8"),
        (12, "1 2 3 4 5 6"),
        (13, long_text),
        (14, long_text + " end"),
    ]
    duplicates = [(4, "A b"), (5, "other"), (None, "a b"), (1, None)]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows + duplicates),
        "row_key",
        "row",
        "stays",
        "digest",
    )
    expected = sorted(
        [*brute_force_similar_pairs(dict(rows)), (4, 1, 4), (5, 1, 5), (1, 0, 1)]
    )
    assert tuples(group_near_duplicates(docs)) == [*expected, (None, 1, 4)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert tuples(deduplicated_df, "doc_id", "text") == sorted(
        [(5, "other"), *(row for row in rows if row[0] not in (5, 11, 14))]
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_report_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert tuples(
        queries.near_duplicate_texts(spark, f"{data_root}/sf0.001")
    ) == brute_force_similar_pairs(texts)
