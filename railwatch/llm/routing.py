"""Spherical k-means clustering of vectors into index cells, and query routing to those cells, in NumPy."""

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10

# Approximate number of point-centroid inner products computed per batch.
_PAIRS_PER_BATCH = 2**22


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale nonzero vectors to unit length as float32, avoiding overflow and underflow at extreme magnitudes."""
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_into_batches(points: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return np.array_split(points, math.ceil(len(points) * n_cells / _PAIRS_PER_BATCH))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by inner product."""
    return np.concatenate(
        [
            (x @ centroids.T).argmax(axis=1)
            for x in _split_into_batches(points, len(centroids))
        ]
    )


def fit_centroids(sample: np.ndarray, n_cells: int, seed: int) -> np.ndarray:
    """Fit up to ``n_cells`` centroids with spherical k-means, deduplicating points so repeats add no centroids."""
    points = np.unique(l2_normalise(sample), axis=0)
    centroids = np.random.default_rng(seed).permutation(points)[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cell_sums = np.zeros_like(centroids)
        np.add.at(cell_sums, nearest_centroids(points, centroids), points)
        is_nonzero = cell_sums.any(axis=1)
        centroids[is_nonzero] = l2_normalise(cell_sums[is_nonzero])
    return centroids


@dataclass(frozen=True)
class Router:
    """Query router over the ``cells`` holding vectors of the given ``dimensions``, with ``centres`` and ``sizes``.

    ``along`` is the mean projection of a cell's vectors onto its centroid, and ``across`` is their maximum residual.
    """

    dimensions: int
    cells: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    along: np.ndarray
    across: np.ndarray

    def visits(
        self, queries: np.ndarray, n_cells: int, n_vectors: int = 0
    ) -> list[np.ndarray]:
        """Return the cells to probe per query: the top ``n_cells``, plus any needed to cover ``n_vectors`` vectors.

        Cells are ranked by expected maximum inner product. The estimate grows with a cell's residual, so a cell
        containing a vector with a very large norm is probed regardless of the query's direction.
        """
        bonus = self.across * np.sqrt(2 * np.log1p(self.sizes) / self.dimensions)
        probes = []
        for batch in _split_into_batches(l2_normalise(queries), len(self.cells)):
            rankings = np.argsort(
                -(batch @ self.centres.T * self.along + bonus), axis=1, kind="stable"
            )
            counts = np.maximum(
                (np.cumsum(self.sizes[rankings], axis=1) < n_vectors).sum(axis=1) + 1,
                n_cells,
            )
            probes += [
                self.cells[ranking[:count]]
                for ranking, count in zip(rankings, counts, strict=True)
            ]
        return probes
