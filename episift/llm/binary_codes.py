"""Binary quantization of randomly rotated vectors (RaBitQ; Gao and Long, 2024).

A unit vector is randomly rotated and only the sign of each coordinate is kept. The packed bits are
stored with the *alignment*, the cosine similarity between the vector and its code. The code's inner
product with another unit vector, divided by the alignment, is an unbiased estimate of the two vectors'
cosine similarity. The alignment also determines the standard error of that estimate.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episift.llm.cells import find_nearest_indices

_CODE_SCHEMA = "code binary, radius double, alignment double"
# Estimates are computed in float32, so bounds are widened by a margin larger than the rounding error.
ROUNDING_TOLERANCE = 1e-4


class BinaryQuantizer:
    """Encodes unit vectors of any dimension and estimates cosine similarity from the codes.

    ``seed`` determines the rotation. Vectors are zero-padded to ``min_bits`` dimensions before rotation.
    Estimation error is inversely proportional to the square root of the number of bits.
    """

    def __init__(self, seed: int = 0, min_bits: int = 64):
        self.seed = seed
        self.min_bits = min_bits
        self._rotations: dict[int, np.ndarray] = {}

    def bits(self, dimension: int) -> int:
        """Return the code length, rounded up to a multiple of 64 bits. This also keeps bounds valid in low dimensions."""
        return -(-max(dimension, self.min_bits) // 64) * 64

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the alignment of each row."""
        rotated = self._rotated(unit_vectors)
        alignment = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), np.where(
            alignment > 0, np.minimum(alignment, 1), 1
        )

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit query vectors so that ``probes @ estimators.T`` gives the estimated cosine similarities."""
        return self._rotated(unit_vectors.astype(np.float32))

    @staticmethod
    def estimators(encoded: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bias-corrected code and the standard error of its estimates at zero cosine similarity.

        At cosine similarity c, the error is scaled by sqrt(1 - c^2).
        """
        signs = codes_to_signs(encoded)
        alignment = encoded["alignment"].to_numpy()
        num_bits = signs.shape[1]
        signs /= (alignment * np.sqrt(num_bits))[:, None]
        return signs, np.sqrt((1 - alignment**2) / (num_bits - 1)) / alignment

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimension = unit_vectors.shape[1]
        if dimension not in self._rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal(
                (self.bits(dimension), dimension)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimension] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dimension].astype(unit_vectors.dtype)


def codes_to_words(encoded: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return each row's ``code`` as 64-bit words."""
    return np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint64).reshape(
        len(encoded), -1
    )


def codes_to_signs(encoded: pa.Table) -> np.ndarray:
    """Unpack each row's ``code`` into +1 and -1 values."""
    return (
        np.unpackbits(codes_to_words(encoded).view(np.uint8), axis=1).view(np.int8) * 2
        - 1
    ).astype(np.float32)


def as_vector(df: DataFrame, column: str) -> Column:
    """Cast a column to a floating-point array. Float32 input is upcast only inside tasks, halving data transfer."""
    is_float32 = df.select(column).dtypes[0][1] == "array<float>"
    return F.col(column).cast("array<float>" if is_float32 else "array<double>")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(
    lists: pa.ChunkedArray | pa.Array, dtype: type | None = None
) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def split_norm_and_direction(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit vector of each row. All-zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    scaled_norm = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (max_abs * scaled_norm)[:, 0], scaled / np.where(
        scaled_norm > 0, scaled_norm, 1
    )


def split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by ``dimension``, yielding each dimension with its rows."""
    for batch in batches:
        for dimension in batch["dimension"].unique().to_pylist():
            yield dimension, batch.filter(pc.equal(batch["dimension"], dimension))


def with_binary_codes(
    df: DataFrame,
    quantizer: BinaryQuantizer,
    centroids: Mapping[int, np.ndarray] | None = None,
) -> DataFrame:
    """Quantize each ``vector``, adding ``code``, ``radius`` and ``alignment`` columns.

    If ``centroids`` are given for each ``dimension``, encode the residual from the nearest centroid
    and add that centroid's index as ``cell``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in split_by_dimension(batches):
            vectors = to_matrix(batch["vector"], np.float64)
            columns = dict(zip(batch.schema.names, batch.columns))
            if centroids is not None:
                columns["cell"] = find_nearest_indices(vectors, centroids[dimension])[
                    :, 0
                ]
                vectors = vectors - centroids[dimension][columns["cell"]]
            radius, unit_vectors = split_norm_and_direction(vectors)
            codes, alignment = quantizer.encode(unit_vectors)
            new_columns = {
                "code": pa.array(map(bytes, codes), pa.binary()),
                "radius": radius,
                "alignment": alignment,
            }
            yield pa.record_batch(columns | new_columns)

    fields = _CODE_SCHEMA if centroids is None else f"cell long, {_CODE_SCHEMA}"
    return df.mapInArrow(
        encode, StructType([*df.schema.toNullable(), *StructType.fromDDL(fields)])
    )
