"""Product quantizer with coarse inverted lists (IVF-PQ), for vectors with norm at most 1.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import getitem

import numpy as np

_CODEBOOK_SIZE = 256
_POINTS_PER_CENTROID = 16
_LLOYD_ITERATIONS = 6
_POINT_BATCH_SIZE = 1024

# Added to every distance bound so that floating-point error cannot prune a true neighbor.
DISTANCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse centroids for the inverted lists, and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        """Train the coarse centroids and codebooks on ``sample``, which must be shuffled."""
        centroids = _fit_centroids(sample, lists)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        subvectors = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        max_samples = _CODEBOOK_SIZE * _POINTS_PER_CENTROID
        return cls(
            centroids,
            [
                _fit_centroids(subvector[:max_samples], _CODEBOOK_SIZE)
                for subvector in subvectors
            ],
        )

    def probe(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned list and a points-by-lists mask of the lists to probe.

        Two points within ``radius`` that belong to different lists lie on opposite sides of the
        hyperplane bisecting their centroids, so one of them is within half the radius of it.
        Probing every list whose hyperplane is within that distance is therefore sufficient.
        """
        distances = _squared_distances(points, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids).clip(0)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= radius * centroid_distances + DISTANCE_TOLERANCE,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and L2 reconstruction error."""
        codes, squared_errors = [], np.zeros(len(points))
        for subvector, codebook in zip(
            self._parts(points - self.centroids[list_ids]), self.codebooks
        ):
            codes.append(_find_nearest_centroids(subvector, codebook))
            squared_errors += ((subvector - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, codes: np.ndarray, list_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from encoded points to exact queries using lookup tables."""
        decoded = self.centroids[list_ids] + np.hstack(
            list(map(getitem, self.codebooks, codes.T))
        )
        unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
        distances = _squared_distances(self.centroids[unique_list_ids], queries).astype(
            np.float32
        )[inverse]
        distances += (decoded**2 - self.centroids[list_ids] ** 2).sum(
            axis=1, keepdims=True
        )
        for subspace_codes, subvector, codebook in zip(
            codes.T, self._parts(queries), self.codebooks
        ):
            distances += (codebook @ (-2 * subvector.T)).astype(np.float32)[
                subspace_codes
            ]
        return distances

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.codebooks), axis=1)


def _fit_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` approximate k-means centroids. Quality affects cost, not correctness."""
    centroids = np.unique(points[:k], axis=0)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    distances = x @ (-2 * y.T)
    distances += (x**2).sum(axis=1)[:, None]
    distances += (y**2).sum(axis=1)
    return distances
