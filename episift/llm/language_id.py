"""Byte-level language identification for whole texts and spans within them (after Kocmi and Bojar, 2017).

Each text is split into fixed-length windows, and a bidirectional recurrent network (:mod:`.recurrent_network`)
predicts language probabilities for every byte. Averaging them gives the scores for the whole text.
Windowing keeps the cost per byte and task memory independent of text length. The network is trained
on a bounded sample of windows and shipped in the task closure, so inference needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from episift.llm.batches import (
    iter_chunks,
    expand_counts,
    configure_arrow_batch_size,
    iter_values,
)
from episift.llm.expressions import text_or_empty
from episift.llm.frames import uniform
from episift.llm.recurrent_network import PADDING, Network, train
from episift.sources.folders import materialize_with_metric, release_scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_INFERENCE_BATCH_SIZE = 384
_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()})
_PREDICTION_FIELDS = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "lang_scores": pa.map_(pa.string(), pa.float64()),
}
_WEIGHTS_TYPE = pa.struct(
    {"shape": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_NETWORK_FIELDS = dict.fromkeys(Network._fields, _WEIGHTS_TYPE)
_MODEL_SCHEMA = pa.schema(
    {"window": pa.int32(), "languages": pa.list_(pa.string())} | _NETWORK_FIELDS
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a network with ``units`` hidden units per direction and inputs of ``window`` bytes.

    Training runs ``steps`` steps of ``batch`` windows, using at most ``windows_per_language`` windows per language.
    """

    units: int = 16
    window: int = 96
    windows_per_language: int = 2048
    steps: int = 300
    batch: int = 48
    rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification network with its window length and the language for each label index."""

    network: Network
    window: int
    languages: tuple[str, ...]

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's mean language probabilities and the predicted label for each of its bytes."""
        text_indices, windows = _extract_windows(texts, self.window)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        labels = np.zeros(windows.shape, np.uint8)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            time_major = np.ascontiguousarray(windows[batch].T)
            probabilities = self.network.probabilities(time_major)
            labels[batch] = probabilities.argmax(axis=1).T
            np.add.at(
                prob_sums,
                text_indices[batch],
                (probabilities * (time_major != PADDING)[:, None]).sum(axis=0).T,
            )
        lengths = np.fromiter(map(len, texts), np.int64)
        mean_probs = np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1)
        return mean_probs, np.split(labels[windows != PADDING], np.cumsum(lengths)[:-1])


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a network on windows sampled from anywhere in the labelled texts, weighting all languages equally.

    Windows are sampled by a hash of their bytes, so row order and other columns do not affect the result,
    and duplicate rows count once. Rows with a null ``lang``, or a text that is null or has no letters, are
    ignored; if no rows remain, the model has no languages. Raises ``ValueError`` for more than 256 languages.
    """
    sample = _sample_training_windows(
        docs.select(
            F.col(lang).cast("string").alias("lang"),
            _encode_if_has_letters(text).alias("text"),
        ),
        config,
    )
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    rng = np.random.default_rng(config.seed)
    network = Network.untrained(config.units, len(encoded_langs.dictionary), rng)
    if len(sample):
        _, windows = _extract_windows(sample["window"].to_pylist(), config.window)
        train(
            network,
            _batches(windows, encoded_langs.indices.to_numpy(), config.batch, rng),
            config.steps,
            config.rate,
        )
    return LanguageModel(
        network, config.window, tuple(encoded_langs.dictionary.to_pylist())
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", with_spans: bool = False
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its probability (``score``) and all probabilities (``lang_scores``).

    ``with_spans`` adds ``lang_spans``: the ``lang``, ``start`` and ``end`` of each run of code points
    with the same predicted language. Ties go to the language name that sorts first by code point.

    Null texts and texts with no letters are labelled ``und``, with a score of 0 and empty scores and spans, as is
    every text if the model has no languages. Long texts are never truncated. Each row, including duplicates,
    is scored on its text alone. Other columns are preserved unless an added column has the same name,
    and empty input gives an empty result. Calls :func:`.batches.configure_arrow_batch_size`.
    """
    configure_arrow_batch_size(docs.sparkSession)
    prediction_type = pa.struct(
        _PREDICTION_FIELDS
        | ({"lang_spans": pa.list_(_SPAN_TYPE)} if with_spans else {})
    )

    @F.arrow_udf(from_arrow_type(prediction_type))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(iter_values(batches)):
            yield pa.array(_iter_predictions(texts, model, with_spans), prediction_type)

    prediction = predict(
        _encode_if_has_letters(text) if model.languages else F.lit(b"")
    )
    return docs.withColumns({name: prediction[name] for name in prediction_type.names})


def save_language_model(
    spark: SparkSession, model: LanguageModel, location: str
) -> None:
    """Write a model to a new directory as one Parquet row, so later jobs and streams need no training data."""
    weights = {
        name: {"shape": array.shape, "values": array.ravel()}
        for name, array in model.network._asdict().items()
    }
    row = {"window": model.window, "languages": model.languages} | weights
    spark.createDataFrame(pa.Table.from_pylist([row], _MODEL_SCHEMA)).write.parquet(
        location
    )


def load_language_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. It reproduces the original's scores exactly."""
    (row,) = spark.read.parquet(location).select(*_MODEL_SCHEMA.names).take(2)
    weights = (
        np.array(row[name]["values"], np.float32).reshape(row[name]["shape"])
        for name in Network._fields
    )
    return LanguageModel(Network(*weights), row["window"], tuple(row["languages"]))


def _encode_if_has_letters(text: str) -> Column:
    """Encode the text column as UTF-8, returning empty bytes for texts with no letters."""
    text_column = text_or_empty(text)
    return (
        F.when(text_column.rlike(r"\p{L}"), F.make_valid_utf8(text_column))
        .otherwise("")
        .cast("binary")
    )


def _sample_training_windows(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample the distinct windows with the lowest hashes per ``lang``, shuffling only about that many windows."""
    max_windows = config.windows_per_language
    valid_df = labelled.where("lang IS NOT NULL AND length(text) > 0")
    starts = valid_df.selectExpr(
        "*", f"explode_outer(sequence(1, length(text), {config.window})) AS start"
    )
    windows = starts.selectExpr(
        "lang", f"substring(text, start, {config.window}) AS window"
    )
    window_counts = windows.groupBy("lang").agg(
        F.approx_count_distinct("window").alias("different")
    )
    window_counts, num_languages = materialize_with_metric(window_counts, "count(*)")
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"A model can learn at most {MAX_LANGUAGES} languages, not {num_languages}"
        )
    hashed = windows.join(F.broadcast(window_counts), "lang").withColumn(
        "draw", uniform(F.lit(config.seed), "window")
    )
    downsampled = (
        hashed.where(f"draw * different < {1.25 * max_windows + 50}")
        .select("lang", "draw", "window")
        .distinct()
    )
    sample = downsampled.toArrow().sort_by(
        [(name, "ascending") for name in downsampled.columns]
    )
    release_scratch_tables(window_counts)
    _, ranks = expand_counts(sample["lang"].value_counts().field("counts").to_numpy())
    return sample.filter(ranks < max_windows)


def _extract_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return each window's text index and a matrix with one window per row."""
    lengths = np.fromiter(map(len, texts), np.int64)
    text_indices, window_indices = expand_counts(-(-lengths // window))
    windows = np.full((len(text_indices), window), PADDING, np.int16)
    windows[
        np.arange(window) < (lengths[text_indices] - window_indices * window)[:, None]
    ] = np.frombuffer(b"".join(texts), np.uint8)
    return text_indices, windows


def _batches(
    windows: np.ndarray, labels: np.ndarray, size: int, draw: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced training batches indefinitely.

    About half of the examples are spliced from two windows so that the network learns language boundaries.
    """
    sample_weights = 1 / np.bincount(labels)[labels]
    positions = np.arange(windows.shape[1])[:, None]
    lengths = (windows != PADDING).sum(axis=1)
    while True:
        first, second = draw.choice(
            len(windows), (2, size), p=sample_weights / sample_weights.sum()
        )
        splice_points = np.where(
            draw.random(size) < 0.5,
            draw.integers(1, lengths[first] + 1),
            len(positions),
        )
        source_indices = np.where(positions < splice_points, first, second)
        yield windows[source_indices, positions], labels[source_indices]


def _iter_predictions(
    texts: list[bytes], model: LanguageModel, with_spans: bool
) -> Iterator[dict]:
    for text, mean_probs, labels in zip(texts, *model.read(texts)):
        if not text:
            yield {
                "lang_pred": UNDETERMINED,
                "score": 0.0,
                "lang_scores": [],
                "lang_spans": [],
            }
            continue
        scores = list(zip(model.languages, mean_probs.tolist()))
        language, score = scores[mean_probs.argmax()]
        spans = _labels_to_spans(text, labels, model.languages) if with_spans else None
        yield {
            "lang_pred": language,
            "score": score,
            "lang_scores": scores,
            "lang_spans": spans,
        }


def _labels_to_spans(
    text: bytes, labels: np.ndarray, languages: tuple[str, ...]
) -> list[tuple[str, int, int]]:
    """Convert per-byte labels to code point spans. Each code point takes the label of its first byte."""
    labels = labels[np.frombuffer(text, np.uint8) >> 6 != 0b10].astype(np.int16)
    boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)).tolist()
    return [
        (languages[labels[start]], start, end)
        for start, end in zip(boundaries, boundaries[1:])
    ]
