"""Test language identification: network gradients and accuracy on held-out texts, some in synthetic languages."""

import random
import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from episift.llm import language_id, queries
from episift.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from episift.llm.language_passages import split_by_language, smooth_language_spans
from episift.llm.recurrent_network import PADDING, Network
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    numbered,
    get_executed_plan,
    with_extra_columns,
)
from tests.support import create_df, tuples

LABELLED_SCHEMA = "lang string, text string"
FAST_TRAINING = TrainingConfig(units=8, window=32, steps=120)
# The first two languages have identical character frequencies, so only character order distinguishes them.
SYLLABLES = {
    "up": ["abc", "bcd", "cda"],
    "down": ["cba", "dcb", "adc"],
    "wide": ["äö", "中a", "é"],
}


def generate_sentence(language, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def generate_examples():
    sizes = {"up": 300, "down": 20, "wide": 20}
    return [
        (language, generate_sentence(language, seed))
        for language, size in sizes.items()
        for seed in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, generate_examples()), FAST_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(0, 0.6, weights.shape) for weights in Network.untrained(3, 4, rng))
    )
    windows = rng.choice([0, 7, 255, PADDING], (6, 5))
    labels = rng.integers(0, 4, (6, 5))

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        likelihoods = np.take_along_axis(
            perturbed.probabilities(windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(likelihoods[windows != PADDING]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        for delta in rng.normal(0, 1e-6, (5, *gradient.shape)):
            assert (
                compute_loss(name, delta) - compute_loss(name, -delta)
            ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_network_is_bidirectional_and_windows_are_independent():
    network = Network.untrained(4, 2, np.random.default_rng(1))
    windows = np.full((5, 2), 97)
    perturbed = windows + (np.arange(10).reshape(5, 2) == 4)
    differs = (network.probabilities(windows) != network.probabilities(perturbed)).any(
        axis=1
    )
    assert differs.tolist() == [[True, False]] * 5


def test_classifies_held_out_texts_by_character_order(spark, model):
    held_out = [
        (language, generate_sentence(language, seed, 5))
        for language in SYLLABLES
        for seed in range(1000, 1100)
    ]
    predictions_df = identify_languages(
        create_df(spark, LABELLED_SCHEMA, held_out), model
    )
    for language, predicted, score, scores in tuples(
        predictions_df, "lang", "lang_pred", "score", "lang_scores"
    ):
        assert predicted == language and score == dict(scores)[language]
        assert sum(dict(scores).values()) == pytest.approx(1, abs=1e-5)
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_labels_every_position_and_pools_scores_over_full_text(spark, model):
    prefix = generate_sentence("wide", 1, 3000)
    suffix = generate_sentence("down", 2, 9000)
    predictions_df = identify_languages(
        numbered(spark, [f"{prefix} {suffix}"]), model, with_spans=True
    )
    ((predicted, score, spans),) = tuples(
        predictions_df, "lang_pred", "score", "lang_spans"
    )
    assert predicted == "down" and score == pytest.approx(
        len(suffix) / len(f"{prefix} {suffix}".encode()), abs=0.05
    )
    labels = [span["lang"] for span in spans for _ in range(span["start"], span["end"])]
    assert (
        np.mean(
            np.array(labels) == ["wide"] * len(prefix) + ["down"] * (1 + len(suffix))
        )
        > 0.98
    )


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_rows(
    spark, model, monkeypatch
):
    invalid_rows = [(None, "abc"), ("other", None), ("other", "12 34")]
    docs = with_extra_columns(
        create_df(
            spark, LABELLED_SCHEMA, generate_examples()[::-1] * 2 + invalid_rows
        ).repartition(5),
        "window",
        "start",
    )
    retrained_model = fit_language_model(docs, FAST_TRAINING)
    assert retrained_model.languages == ("down", "up", "wide")
    assert all(map(np.array_equal, retrained_model.network, model.network))

    sample_sizes = []
    monkeypatch.setattr(
        language_id,
        "_batches",
        lambda _, labels, *args: sample_sizes.extend(np.bincount(labels)),
    )
    fit_language_model(
        docs, TrainingConfig(window=32, windows_per_language=50, steps=0)
    )
    assert sample_sizes == [50] * 3
    with pytest.raises(ValueError, match="at most 256"):
        fit_language_model(spark.range(257).selectExpr("id AS lang", "'a' AS text"))


def test_handles_edge_cases_and_empty_training_set(spark, model):
    docs = with_extra_columns(
        numbered(spark, [*EDGE_CASE_TEXTS, "12 + 3 😀", "中"]),
        "score",
        "lang_pred",
        "lang",
    )
    predictions_df = identify_languages(docs.union(docs), model, with_spans=True)
    actual = tuples(
        predictions_df,
        "doc_id",
        "lang_pred = 'und'",
        "score = 0",
        "size(lang_spans) = 0",
    )
    assert actual == sorted(
        [(doc_id, *[doc_id in (0, 1, 2, 6)] * 3) for doc_id in range(8)] * 2
    )
    assert tuples(identify_languages(docs.limit(0), model), "score") == []
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert set(tuples(identify_languages(docs, empty_model), "lang_pred", "score")) == {
        ("und", 0.0)
    }


def test_reloaded_model_streaming_predictions_match_batch(spark, model, tmp_path):
    language_id.save_language_model(spark, model, f"{tmp_path}/model")
    loaded_model = language_id.load_language_model(spark, f"{tmp_path}/model")
    assert (loaded_model.window, loaded_model.languages) == (
        model.window,
        model.languages,
    )
    assert all(map(np.array_equal, loaded_model.network, model.network))

    docs = numbered(
        spark, [None, "", *(generate_sentence(language, 7) for language in SYLLABLES)]
    ).coalesce(1)
    docs.write.parquet(f"{tmp_path}/feed")
    predictions_df = identify_languages(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/feed"), loaded_model
    )
    writer = predictions_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/judged", "parquet").awaitTermination()
    assert tuples(spark.read.parquet(f"{tmp_path}/judged")) == tuples(
        identify_languages(docs, model)
    )


def test_save_supports_empty_model_and_rejects_overwrite(spark, tmp_path):
    empty_model = language_id.LanguageModel(
        Network.untrained(2, 0, np.random.default_rng(1)), 8, ()
    )
    language_id.save_language_model(spark, empty_model, f"{tmp_path}/model")
    loaded_model = language_id.load_language_model(spark, f"{tmp_path}/model")
    assert tuples(
        identify_languages(numbered(spark, ["abc"]), loaded_model), "lang_pred"
    ) == [("und",)]
    with pytest.raises(AnalysisException, match="already exists"):
        language_id.save_language_model(spark, empty_model, f"{tmp_path}/model")


def test_ties_resolve_to_first_language_in_sort_order(spark):
    zero_network = Network(
        *map(np.zeros_like, Network.untrained(2, 2, np.random.default_rng(1)))
    )
    predictions_df = identify_languages(
        numbered(spark, ["abc"]),
        language_id.LanguageModel(zero_network, 8, ("de", "en")),
    )
    assert tuples(predictions_df, "lang_pred", "score") == [("de", 0.5)]


def test_report_predicts_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = pq.read_table(
        data_root / "sf0.01/documents.parquet", columns=["doc_id", "lang", "text"]
    ).to_pylist()
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    create_df(spark, f"doc_id long, {LABELLED_SCHEMA}", masked_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = tuples(queries.document_languages(spark, str(tmp_path)))
    predicted = {
        doc_id: language for doc_id, is_held_out, language, _ in report if is_held_out
    }
    assert len(report) == len(rows) and predicted.keys() == held_out.keys()
    assert all(
        0 <= score <= 1 and language != "hidden" for *_, language, score in report
    )
    assert (
        np.mean(
            [predicted[doc_id] == language for doc_id, language in held_out.items()]
        )
        >= 0.97
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 9)), max_size=6),
    st.integers(0, 6),
)
def test_span_smoothing_minimizes_labelling_cost(segments, change_cost):
    labels = [language for language, _ in segments]
    lengths = [length for _, length in segments]

    def expand_labels(languages):
        return [
            language
            for language, length in zip(languages, lengths)
            for _ in range(length)
        ]

    def compute_cost(labelling):
        n_mismatches = sum(
            assigned != original
            for assigned, original in zip(labelling, expand_labels(labels), strict=True)
        )
        return n_mismatches + change_cost * sum(
            left != right for left, right in pairwise(labelling)
        )

    bounds = pairwise(accumulate(lengths, initial=0))
    spans = [
        {"lang": language, "start": start, "end": end}
        for language, (start, end) in zip(labels, bounds)
    ]
    smoothed = [
        language
        for language, start, end in smooth_language_spans(spans, change_cost)
        for _ in range(start, end)
    ]
    assert compute_cost(smoothed) == min(
        compute_cost(expand_labels(languages))
        for languages in product("abc", repeat=len(labels))
    )


def test_splits_long_multilingual_text_at_language_boundaries(spark, model):
    languages = list(SYLLABLES) * 100
    segments = [
        f"{generate_sentence(language, seed, 60)} "
        for seed, language in enumerate(languages, start=2000)
    ]
    passages = split_by_language(numbered(spark, ["".join(segments)]), model)
    ends, predicted, texts = zip(*tuples(passages, "end", "lang_pred", "text"))
    assert list(predicted) == languages and "".join(texts) == "".join(segments)
    assert (
        list(ends)
        == list(accumulate(map(len, texts)))
        == pytest.approx(list(accumulate(map(len, segments))), abs=10)
    )
    assert (
        "Exchange" not in get_executed_plan(passages)
        and get_executed_plan(passages).count("judge(") == 1
    )


def test_edge_case_texts_produce_one_passage_each(spark, model):
    docs = with_extra_columns(numbered(spark, EDGE_CASE_TEXTS), "row", "spans", "start")
    passages = split_by_language(docs.union(docs), model, change_cost=100_000)
    expected = [
        (doc_id, text, doc_id < 3, 0, len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert tuples(
        passages, "doc_id", "text", "lang_pred = 'und'", "start", "end"
    ) == sorted(expected * 2)
    assert tuples(split_by_language(docs.limit(0), model), "text") == []
