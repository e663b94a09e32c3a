"""Test the quality classifier on held-out labels and against a reference k-NN implementation."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from episift.llm import queries
from episift.llm.quality import (
    QualityModel,
    drop_poor_documents,
    fit_quality,
    score_quality,
    terms_of,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    numbered,
    get_executed_plan,
    generate_prose,
    with_extra_columns,
)
from tests.support import create_df, tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    report = tuples(queries.quality_scores(spark, str(data_dir)))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in report if is_held_out
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in held_out.items()
                    if labels.get(doc_id) == label
                ]
            )
            > 0.97
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    create_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    repartitioned_df = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .repartition(3)
    )
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert tuples(queries.quality_scores(spark, str(tmp_path))) == report


def test_knn_weights_votes_by_cosine_similarity_and_includes_ties():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1], [-1, 0]])
    model = QualityModel(np.eye(2), vectors, np.array([1.0, 0, 1, 0, 0]), neighbours=2)
    assert model.scores(np.array([[3.0, 0], [0, 2], [0, 0]])) == pytest.approx(
        [1.6 / 2.2, 0, 0.4]
    )


def test_scores_match_reference_knn(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    model = queries.train_quality_model(docs, data_dir)

    def compute_knn_score(text):
        latent = terms_of(text.encode()) @ model.projection
        similarities = [
            vector @ latent / np.linalg.norm(latent) for vector in model.vectors
        ]
        cutoff = sorted(similarities)[-model.neighbours]
        neighbours = [
            (similarity, label)
            for similarity, label in zip(similarities, model.labels)
            if similarity >= cutoff - 1e-9
        ]
        return sum(similarity * label for similarity, label in neighbours) / sum(
            similarity for similarity, _ in neighbours
        )

    expected = {
        doc_id: compute_knn_score(text)
        for doc_id, text in tuples(docs, "doc_id", "text")
    }
    assert dict(
        tuples(queries.quality_scores(spark, data_dir), "doc_id", "score")
    ) == pytest.approx(expected, abs=1e-8)


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents.
    spam_texts = [f"BUY{seed}!! " * 40 for seed in range(30)]
    docs = numbered(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_prose(seed, 80) for seed in range(30)),
            *spam_texts,
        ],
    )
    docs = with_extra_columns(docs.union(docs), "score", "quality", "terms")
    labels = [(doc_id, int(doc_id < 36)) for doc_id in range(6, 66, 2)] * 2
    labels = create_df(
        spark, LABELS_SCHEMA, [*labels, (7, None), (None, 1), (9, 0), (9, 1), (999, 0)]
    )
    model = fit_quality(docs, labels, neighbours=3)
    assert (
        len(model.labels) == 30
        and len(fit_quality(docs, labels, max_examples=7).labels) == 7
    )
    scored_df = score_quality(docs, model)
    scores = tuples(scored_df, "doc_id", "score")
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for _, score in scores)
    assert [score for _, score in scores[::2]][:2] == [0.5, 0.5]
    assert "Exchange" not in get_executed_plan(scored_df)
    filtered_df = drop_poor_documents(docs, model, 0.3)
    assert filtered_df.schema == docs.schema
    assert tuples(filtered_df.where("doc_id >= 6"), "doc_id")[::2] == [
        (doc_id,) for doc_id in range(6, 36)
    ]

    empty_model = fit_quality(docs.limit(0), labels)
    assert set(tuples(score_quality(docs, empty_model), "score")) == {(0.5,)}
    assert score_quality(docs.limit(0), model).count() == 0
