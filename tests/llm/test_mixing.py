"""Test source mixing against hand-calculated targets and a Python reference implementation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from episift.llm import queries
from episift.llm.frames import fingerprint
from episift.llm.mixing import (
    MixConfig,
    cycling_weights,
    fixed_weights,
    mix_sources,
    pair_off,
    plan_mix,
)
from tests.llm.support import with_extra_columns
from tests.support import create_df, tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    word_counts = [50, 20, 20, 7, 3, 1, 9]
    probabilities = [0.3, 0.9, 0.1, 0.5, 0.25, 0.6, 0.0]
    outcomes = []
    for draws in np.random.default_rng(1).random((4000, 7)):
        group = pa.table(
            {
                "key": range(7),
                "words": word_counts,
                "chance": probabilities,
                "draw": draws,
            }
        )
        outcomes.append(pair_off(group).sort_by("key")["chance"].to_numpy())
    outcomes = np.array(outcomes)
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(
        outcomes @ word_counts, np.dot(probabilities, word_counts)
    )
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.03)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, crowded_spark
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randint(1, 40))
        for doc_id in range(1200)
    ]
    config = MixConfig(cycling_weights(1, 2, 3), fan_in=9)
    plan = tuples(plan_mix(create_df(spark, DOCUMENTS_SCHEMA, rows), config))
    total_words = sum(len(text.split()) for _, _, text in rows)
    for source, weight in {"a": 1, "b": 2, "c": 3, None: 1}.items():
        _, _, sizes, totals, targets, copies = zip(
            *(row for row in plan if row[1] == source)
        )
        assert set(totals) == {sum(sizes)} and targets[0] == pytest.approx(
            total_words * weight / 7
        )
        assert abs(np.dot(sizes, copies) - targets[0]) <= max(sizes) / 2
        assert all(abs(n_copies - targets[0] / totals[0]) < 1 for n_copies in copies)
    assert (
        tuples(
            plan_mix(
                create_df(crowded_spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5),
                config,
            )
        )
        == plan
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tmp_path):
    sizes = {"B": 500, "a": 10, "b": 135, "é": 0, None: 355}
    rows = [
        (doc_id, source, "w\x0b" * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    # Weights are 1, 2, 3, 1, 2. Capping "a" and "é" raises "b" from 333 to 485, above its cap of 405; 565 words remain.
    report = tuples(queries.source_mix(spark, str(tmp_path)))
    assert [row[3] for row in report] == pytest.approx(
        [565 / 3, 30, 405, 0, 565 * 2 / 3]
    )
    assert [row[4] for row in report] == [0, 30, 405, 0, 355]


def test_report_sizes_and_targets_match_python_reference(spark, data_root):
    rows = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    sizes = {
        row["doc_id"]: (row["source"], len(row["text"].encode().split()))
        for row in rows
    }
    totals = sum(
        (Counter(dict([source_and_size])) for source_and_size in sizes.values()),
        Counter(),
    )
    weights, capped_targets = {
        source: 1 + index % 3 for index, source in enumerate(sorted(totals))
    }, {}
    while True:
        words_per_weight = (totals.total() - sum(capped_targets.values())) / sum(
            weights[name] for name in weights.keys() - capped_targets
        )
        targets = {
            source: weight * words_per_weight for source, weight in weights.items()
        } | capped_targets
        if all(targets[source] <= 3 * size for source, size in totals.items()):
            break
        capped_targets |= {
            source: 3 * size
            for source, size in totals.items()
            if targets[source] > 3 * size
        }

    report = tuples(queries.source_mix(spark, f"{data_root}/sf0.01"))
    sampled_words = Counter()
    for (doc_id, (source, size)), row in zip(
        sorted(sizes.items()), report, strict=True
    ):
        assert row[:5] == (
            doc_id,
            size,
            totals[source],
            pytest.approx(targets[source]),
            size * min(3, row[5]),
        )
        sampled_words[source] += row[4]
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(size for doc_source, size in sizes.values() if doc_source == source)
            / 2
        )


def test_fingerprint_distinguishes_nulls_in_different_columns(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None, "a"), (1, "a", None), (1, "a", ""), (None, None, None)],
    )
    assert docs.select(fingerprint(*docs.columns)).distinct().count() == 4


def test_upsampling_keeps_edge_case_rows_intact(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, None, "z"),
        (5, "b", "w " * 50_000),
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "key", "copies", "size", "row"
    )
    config = MixConfig(fixed_weights({"a": 1, None: 1}))
    mixed_df = mix_sources(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(tuples(mixed_df, "doc_id", "source", "text")) == {
        rows[2]: 6,
        rows[4]: 3,
    }
    assert tuples(plan_mix(docs, config), "doc_id", "copies") == [
        (1, 0),
        (2, 0),
        (3, 3),
        (3, 3),
        (5, 0),
        (None, 3),
    ]
    assert mix_sources(docs.limit(0), queries.SOURCE_MIX).count() == 0


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_source_of_identical_rows_meets_its_target(session, request):
    rows = [(1, "a", "x y")] * 100 + [(2, "b", "z")] * 100
    docs = with_extra_columns(
        create_df(request.getfixturevalue(session), DOCUMENTS_SCHEMA, rows),
        "serial",
        "place",
        "split",
        "rows",
    )
    config = MixConfig(fixed_weights({"a": 1, "b": 1}), fan_in=7)
    assert Counter(tuples(plan_mix(docs, config), "doc_id", "copies")) == {
        (1, 0): 25,
        (1, 1): 75,
        (2, 1): 50,
        (2, 2): 50,
    }
    assert Counter(tuples(mix_sources(docs, config), "doc_id", "source", "text")) == {
        rows[0]: 75,
        rows[-1]: 150,
    }
