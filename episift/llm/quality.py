"""A k-nearest-neighbours (k-NN) document quality classifier in a latent semantic space.

The features (terms) of a text are its hashed words, character shape trigrams, and the distances between
repeated words and word trigrams. A truncated SVD of the labelled documents' IDF-weighted terms defines
the latent space. The labelled vectors are broadcast, and each task multiplies blocks of its own
documents by all of them, so scoring is exact and needs no shuffle.
"""

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.llm.batches import (
    hash_ngrams,
    configure_arrow_batch_size,
    iter_values,
    hash_words,
)
from episift.llm.binary_codes import split_norm_and_direction
from episift.llm.expressions import text_or_empty
from episift.llm.frames import bounded_sample, uniform

# Non-ASCII bytes count as lowercase letters. All unlisted bytes share one extra shape class.
_SEPARATOR_CLASSES = (" \t", "\r\n", ".,;:", "!?", "'\"()-", "<>{}|")
_SHAPE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_SEPARATOR_CLASSES,
)
_BYTE_TO_SHAPE = bytes(
    next(
        (
            shape
            for shape, chars in enumerate(_SHAPE_CLASSES)
            if byte > 127 or chr(byte) in chars
        ),
        len(_SHAPE_CLASSES),
    )
    for byte in range(256)
)
_WORD_TERMS = 1024
_SHAPE_TERMS = (len(_SHAPE_CLASSES) + 1) ** 3
_DISTANCE_TERMS = 12
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _DISTANCE_TERMS
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 4
# Decimal precision of similarities and scores, so that results do not depend on a row's position in its block.
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: the projection from terms to the latent space and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        similarities = (
            split_norm_and_direction(terms @ self.projection)[1] @ self.vectors.T
        )
        k = min(self.neighbours, len(self.labels))
        threshold = np.maximum(
            np.partition(similarities, -k, axis=1)[:, [-k]] - 10**-_DECIMALS,
            10**-_DECIMALS,
        )
        rows, neighbour_idx = np.nonzero(similarities >= threshold)
        weights = similarities[rows, neighbour_idx]
        positive, total = (
            np.bincount(rows, votes, len(terms))
            for votes in (weights * self.labels[neighbour_idx], weights)
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(terms), self.labels.mean()),
            where=total > 0,
        ).round(_DECIMALS)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id`` and a 0/1 ``quality``) and the full ``text`` of the matching ``docs``.

    At most ``max_examples`` labelled documents are sampled, by a hash of their id. This bounds both the
    training cost and the broadcast size, which is 5 MB at the defaults. Null labels, conflicting labels and
    labels with no matching document are ignored. If an id has several texts, the one that sorts first is used.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels_by_doc = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
    )
    valid_labels = labels_by_doc.agg(F.avg("quality").alias("quality")).where(
        "quality IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        uniform("doc_id"),
    )
    examples = docs.select("doc_id", _to_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    @F.arrow_udf("binary")
    def serialize_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [terms_of(text.as_py()).astype(np.float16).tobytes() for text in texts],
            pa.binary(),
        )

    sample = (
        examples.select("doc_id", "quality", serialize_terms("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = np.zeros((len(sample), _NUM_TERMS), np.float32)
    for row, serialized in zip(terms, iter_values(sample["terms"].chunks)):
        row[:] = np.frombuffer(serialized, np.float16)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    terms *= idf
    basis = _compute_top_singular_vectors(terms, dimensions)
    vectors = split_norm_and_direction((terms @ basis).astype(np.float64))[1]
    return QualityModel(
        idf[:, None] * basis, vectors, sample["quality"].to_numpy(), neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a quality ``score`` column between 0 and 1, computed only from each row's full text.

    All labelled documents tied with the k-th nearest neighbour are included. A null or empty text has no
    neighbours and scores the fraction of positive labels; a model with no labels scores every row 0.5.
    Duplicate rows and other columns are preserved, but an existing ``score`` column is overwritten.
    Empty input returns an empty DataFrame.
    Calls :func:`.batches.configure_arrow_batch_size`, as :func:`fit_quality` does.
    """
    return docs.withColumn("score", _score(docs, model, text))


def drop_poor_documents(
    docs: DataFrame, model: QualityModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` scores at least ``min_score``, leaving them unchanged."""
    return docs.where(_score(docs, model, text) >= min_score)


def terms_of(text: bytes) -> np.ndarray:
    """Return the square root of each term's relative frequency within its feature group.

    This normalizes for text length and gives all feature groups equal weight.
    """
    word_hashes = hash_words(text)
    shapes = np.frombuffer(
        (b" %b " % text if text else b"").translate(_BYTE_TO_SHAPE), np.uint8
    ).astype(np.int16)
    num_shapes = len(_SHAPE_CLASSES) + 1
    feature_groups = (
        np.bincount(
            (word_hashes % _WORD_TERMS).astype(np.int64), minlength=_WORD_TERMS
        ),
        np.bincount(
            (shapes[:-2] * num_shapes + shapes[1:-1]) * num_shapes + shapes[2:],
            minlength=_SHAPE_TERMS,
        ),
        _repeat_distance_histogram(word_hashes),
        _repeat_distance_histogram(hash_ngrams(word_hashes, 3)),
    )
    return np.sqrt(
        np.concatenate([counts / max(1, counts.sum()) for counts in feature_groups])
    )


def _repeat_distance_histogram(hashes: np.ndarray) -> np.ndarray:
    """Count first occurrences in bin 0, and bin repeats by distance to the previous occurrence: 1, 2-3, 4-7, etc."""
    index_bits = max(1, len(hashes)).bit_length()
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    distances = np.diff(sorted_keys)[np.diff(sorted_keys >> index_bits) == 0]
    counts = np.bincount(
        np.minimum(np.frexp(distances)[1], _DISTANCE_TERMS - 1),
        minlength=_DISTANCE_TERMS,
    )
    counts[0] = len(hashes) - len(distances)
    return counts


def _compute_top_singular_vectors(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute an orthonormal basis of the leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, max(1, min(dimensions, len(terms)))), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return basis


def _to_utf8(text: str) -> Column:
    return text_or_empty(text).cast("binary")


def _score(docs: DataFrame, model: QualityModel, text: str) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for block in itertools.batched(
            map(terms_of, iter_values(batches)), _BLOCK_ROWS
        ):
            yield pa.array(local_model.scores(np.array(block)))

    return score_batches(_to_utf8(text))
