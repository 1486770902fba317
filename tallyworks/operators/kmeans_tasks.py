"""NumPy routines that k-means runs on partitions and on its small set of candidate centroids.

This module is pickled by value with the tasks, so it imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CANDIDATE_SCHEMA = "wait double, point array<double>"
CLUSTER_STATS_SCHEMA = (
    "trial bigint, cluster bigint, size double, cost double, totals array<double>, "
    "reach double, outlier array<double>"
)

_GREEDY_LOCAL_TRIALS = 4

# Squared distances below this fraction of a point's squared norm are floating-point error.
_FLOAT_TOLERANCE = 1e-13


def sample_candidates(
    candidates: np.ndarray, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` points of each batch with the smallest sampling key (``wait``).

    Each point's uniform random value (``luck``) is converted to an exponential variate whose rate
    is the squared distance to the nearest of the ``candidates``. Taking the smallest keys overall
    gives a random sample weighted by that squared distance.
    """
    for batch in filter(len, batches):
        points = _to_matrix(batch.drop_columns("luck"))
        squared_norms = (points**2).sum(axis=1)
        distances = (
            _partial_squared_distances(points, candidates).min(axis=0) + squared_norms
        )
        is_distinct = distances > _FLOAT_TOLERANCE * squared_norms
        sampling_keys = (
            -np.log(batch["luck"].to_numpy()[is_distinct]) / distances[is_distinct]
        )
        if len(selected := np.argsort(sampling_keys)[:count]):
            yield pa.record_batch(
                {
                    "wait": sampling_keys[selected],
                    "point": points[is_distinct][selected].tolist(),
                }
            )


def reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: Sequence[int]
) -> np.ndarray:
    """Cluster the weighted candidates into k initial centroids for one trial."""
    rng = np.random.default_rng(seed)
    # K-means++ suits well-separated clusters; starting near the mean suits evenly spread data.
    plus_plus_init = _init_kmeans_plus_plus(candidates, weights, k, rng)
    near_mean_init = rng.normal(scale=0.1, size=plus_plus_init.shape)
    refined = (
        _refine_centroids(candidates, weights, init)
        for init in (plus_plus_init, near_mean_init)
    )
    return min(
        refined,
        key=lambda centroids: _assign_nearest_centroids(candidates, centroids)[1]
        @ weights,
    )


def compute_cluster_stats(
    trials: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's points to each trial's nearest centroids and aggregate per cluster.

    ``cost`` is the sum of squared distances to the centroid. ``outlier`` is the trial's farthest
    point from its assigned centroid, and ``reach`` is that point's squared distance.
    """
    sums = [np.zeros((len(centroids), centroids.shape[1] + 2)) for centroids in trials]
    farthest = [(0.0, centroids[0].tolist()) for centroids in trials]
    for batch in filter(len, batches):
        points = _to_matrix(batch)
        squared_norms = (points**2).sum(axis=1)
        point_stats = np.column_stack([np.ones(len(points)), squared_norms, points])
        for trial, centroids in enumerate(trials):
            membership, scores = _assign_nearest_centroids(points, centroids)
            distances = scores + squared_norms
            distances[distances <= _FLOAT_TOLERANCE * squared_norms] = 0.0
            point_stats[:, 1] = distances
            sums[trial] += membership @ point_stats
            max_index = distances.argmax()
            farthest[trial] = max(
                farthest[trial],
                (float(distances[max_index]), points[max_index].tolist()),
            )
    yield pa.RecordBatch.from_pylist(
        [
            {
                "trial": trial,
                "cluster": cluster,
                "size": size,
                "cost": cost,
                "totals": totals,
                "reach": max_distance,
                "outlier": outlier,
            }
            for trial, (max_distance, outlier) in enumerate(farthest)
            for cluster, (size, cost, *totals) in enumerate(sums[trial].tolist())
        ]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose k centroids by greedy k-means++, each the best of a few distance-weighted samples."""
    centroids = [points[rng.choice(len(points), p=weights / weights.sum())]]
    distances = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < k:
        sample_weights = weights * distances if distances.any() else weights
        samples = points[
            rng.choice(
                len(points),
                _GREEDY_LOCAL_TRIALS,
                p=sample_weights / sample_weights.sum(),
            )
        ]
        new_distances = np.minimum(
            distances, [((points - point) ** 2).sum(axis=1) for point in samples]
        )
        best_index = (new_distances @ weights).argmin()
        centroids.append(samples[best_index])
        distances = new_distances[best_index]
    return np.array(centroids)


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations until the cost stops decreasing."""
    point_stats = np.column_stack([weights, points * weights[:, None]])
    cost = np.inf
    while True:
        membership, scores = _assign_nearest_centroids(points, centroids)
        if not scores @ weights < cost:
            return centroids
        sums = membership @ point_stats
        cost = scores @ weights
        centroids = np.divide(
            sums[:, 1:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a (centroids, points) matrix of squared distances minus each point's squared norm."""
    scores = (-2 * centroids) @ points.T
    scores += (centroids**2).sum(axis=1)[:, None]
    return scores


def _assign_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot (centroids, points) assignment matrix and each point's minimum score.

    Scores are partial squared distances. Ties go to the first centroid.
    """
    scores = _partial_squared_distances(points, centroids)
    min_scores = scores.min(axis=0)
    is_nearest = scores == min_scores
    if np.count_nonzero(is_nearest) > len(points):
        is_nearest &= is_nearest.cumsum(axis=0) == 1
    return is_nearest.astype(float), min_scores


def _to_matrix(columns: pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in columns.columns]).T
