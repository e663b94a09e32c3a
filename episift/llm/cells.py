"""Fit inverted file (IVF) cells to a sample of vectors and estimate how many a search needs to probe."""

from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 8
_MIN_ROWS_PER_CENTROID = 8
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 256, 10
_DISTANCE_BATCH_SIZE = 2**21
_MAX_COMPONENT_VALUE = 1e100


class Cells(NamedTuple):
    """IVF cells. Each vector is assigned to its nearest centroid, and a query searches the ``probes`` nearest cells."""

    centres: np.ndarray
    probes: int

    @classmethod
    def fitted(cls, sample: np.ndarray, num_cells: int, recall: float) -> "Cells":
        """Fit up to ``num_cells`` centroids with k-means on half of ``sample``, which must be in random order.

        The other half is used to tune ``probes``: the fewest cells that reach ``recall`` for a vector's ten nearest
        neighbours. The estimate is conservative because neighbours are closer in the full table than in the sample.
        """
        sample = sample[np.abs(sample).max(axis=1) < _MAX_COMPONENT_VALUE]
        train, validation = sample[::2], sample[1::2]
        num_cells = max(1, min(num_cells, len(train) // _MIN_ROWS_PER_CENTROID))
        centroids = train[:num_cells] if len(train) else np.zeros((1, sample.shape[1]))
        for _ in range(_KMEANS_ITERATIONS if len(train) else 0):
            _, cells, sizes = np.unique(
                find_nearest_indices(train, centroids)[:, 0],
                return_inverse=True,
                return_counts=True,
            )
            centroids = np.zeros((len(sizes), sample.shape[1]))
            np.add.at(centroids, cells, train / sizes[cells, None])
        if len(centroids) == 1:
            return cls(centroids, 1)
        queries = validation[:_TRIAL_QUERIES]
        neighbour_cells = find_nearest_indices(validation, centroids)[
            find_nearest_indices(queries, validation, 1 + _TRIAL_NEIGHBOURS)[:, 1:], 0
        ]
        probe_ranks = np.take_along_axis(
            np.argsort(find_nearest_indices(queries, centroids, len(centroids))),
            neighbour_cells,
            axis=1,
        )
        return cls(
            centroids, 1 + int(np.quantile(probe_ranks, recall, method="higher"))
        )


def find_nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the ``k`` nearest rows of ``candidates`` for each vector, nearest first."""
    origin = candidates.mean(axis=0)
    centred = candidates - origin
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(candidates))
    results = []
    squared_norms = np.square(centred).sum(axis=1)
    for start in range(0, len(vectors), batch_size):
        distances = (
            squared_norms
            - 2 * (vectors[start : start + batch_size] - origin) @ centred.T
        )
        results.append(
            distances.argmin(axis=1)[:, None]
            if k == 1
            else np.argsort(distances)[:, :k].copy()
        )
    return np.concatenate(results)
