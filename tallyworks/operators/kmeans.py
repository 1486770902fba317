"""K-means on standardized features, with all restarts and all values of k sharing each pass.

Ten restarts for each k from 2 to 8 would take seventy separate MLlib fits, each scanning the data
dozens of times. Here the whole sweep takes as many passes as its slowest trial:

1. A few rounds over all rows sample candidate centroids, favouring points far from the existing
   candidates, and one more pass computes their weights. Each trial reduces them to its own k
   initial centroids (Bahmani et al., "Scalable K-Means++", 2012).
2. Lloyd's algorithm then runs over all rows until every trial has converged. Each pass is one Spark
   job that aggregates the clusters of the active trials and returns one row per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    struct,
    xxhash64,
)

from tallyworks.operators import kmeans_tasks
from tallyworks.operators.scaling import FeatureScaler

cloudpickle.register_pickle_by_value(kmeans_tasks)

# Each seeding round samples _OVERSAMPLING_FACTOR candidates per centroid and restart.
_SEEDING_ROUNDS = 3
_OVERSAMPLING_FACTOR = 4

_MOST_PASSES = 300

# While the means keep moving in one direction, extrapolate centroids by this fraction of the last
# step. This roughly halves the passes; convergence is still tested on the step without momentum.
_MOMENTUM = 0.7


@dataclass(frozen=True)
class KMeansResult:
    """Centroids in standardized units, and the inertia (within-cluster sum of squared distances).

    Centroids are sorted, so cluster ids do not depend on which restart was best. There are fewer
    than k centroids only if the input has fewer than k distinct points.
    """

    scaler: FeatureScaler
    centres: Sequence[Sequence[float]]
    inertia: float

    def cluster(self) -> Column:
        """Return the index of the nearest centroid, computed from the unscaled feature columns."""
        if not self.centres:
            return lit(None).cast("bigint")
        point = self.scaler.z_scores()
        # Squared distance minus the point's squared norm, which is the same for every centroid.
        scores = array(
            *(
                sum(
                    (z * (-2 * x) for z, x in zip(point, centroid)),
                    sum(x * x for x in centroid),
                )
                for centroid in self.centres
            )
        )
        return array_position(scores, array_min(scores)) - 1


class _KMeansTrial:
    """The iteration state of one restart for one value of k."""

    def __init__(self, centroids: Sequence[Sequence[float]]):
        self.k = len(centroids)
        self.proposed = np.array(centroids)
        self.means = self.proposed
        self.centres: list[list[float]] = []
        self.inertia = math.inf
        self.gain = math.inf

    def advance(self, clusters: Sequence[Row]) -> None:
        """Update the state from this pass's cluster statistics and propose the next centroids."""
        sizes = np.array([cluster.size for cluster in clusters])
        non_empty = sizes > 0
        means = self.proposed.copy()
        totals = np.array([cluster.totals for cluster in clusters])
        means[non_empty] = totals[non_empty] / sizes[non_empty, None]
        cost = sum(cluster.cost for cluster in clusters)
        self.centres = sorted(self.proposed[non_empty].tolist())
        self.gain = min(float(sizes @ ((means - self.proposed) ** 2).sum(axis=1)), cost)
        step = means - self.means
        is_progressing = (
            cost - self.gain < self.inertia
            and (step * (means - self.proposed)).sum() > 0
        )
        momentum = (
            _MOMENTUM
            if is_progressing and non_empty.all() and self.inertia < math.inf
            else 0.0
        )
        self.inertia = cost - self.gain
        if not non_empty.all() and clusters[0].reach > 0:
            means[non_empty.argmin()] = clusters[0].outlier
            self.gain = math.inf
        self.means, self.proposed = means, means + momentum * step


def fit_kmeans(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    ks: Iterable[int],
    *,
    seed: int = 42,
    starts: int = 10,
    tolerance: float = 1e-5,
) -> dict[int, KMeansResult]:
    """Fit k-means for each k, keeping the lowest inertia among ``starts`` independent restarts.

    Every row must have all ``features`` and a unique ``key``, which seeds its random sampling.
    Each restart runs until the relative decrease in inertia per pass is at most ``tolerance``.
    Raises ``RuntimeError`` if any restart has not converged after 300 passes.
    Each pass rereads ``df``, so materialize it first if it is more than a filtered scan.
    """
    ks = sorted(set(ks))
    if not ks or ks[0] < 1 or starts < 1:
        raise ValueError("K-means needs at least one k, one cluster and one start.")
    scaler = FeatureScaler.fit(df, features)
    if scaler.row_count == 0:
        return {k: KMeansResult(scaler, [], 0.0) for k in ks}

    keyed = df.select(key, *scaler.z_scores())
    points = keyed.drop(key)
    best_by_k = _run_lloyd_iterations(
        points, _seed_trials(keyed, key, ks, seed, starts), tolerance
    )
    for prev_k, k in zip(ks, ks[1:]):
        if best_by_k[k].inertia > best_by_k[prev_k].inertia:
            # Optimal inertia never increases with k, so warm-start from the smaller k's centroids.
            centroids = best_by_k[prev_k].centres
            best_by_k |= _run_lloyd_iterations(
                points,
                [_KMeansTrial(centroids + centroids[:1] * (k - len(centroids)))],
                tolerance,
            )
    return {
        k: KMeansResult(scaler, best_by_k[k].centres, best_by_k[k].inertia) for k in ks
    }


def _seed_trials(
    keyed: DataFrame, key: str, ks: Sequence[int], seed: int, starts: int
) -> list[_KMeansTrial]:
    """Initialize one trial per k and restart.

    The first candidate is the data mean, which is zero after standardization.
    """
    points = keyed.drop(key)
    samples_per_round = _OVERSAMPLING_FACTOR * max(ks) * starts
    candidates = np.zeros((1, len(points.columns)))
    for round_index in range(_SEEDING_ROUNDS):
        uniform_draw = xxhash64(key, lit(round_index), lit(seed)) / 2.0**64 + 0.5
        sampled_df = keyed.select(
            uniform_draw.alias("luck"), *points.columns
        ).mapInArrow(
            partial(kmeans_tasks.sample_candidates, candidates, samples_per_round),
            kmeans_tasks.CANDIDATE_SCHEMA,
        )
        selected_rows = sampled_df.orderBy("wait", "point").take(samples_per_round)
        candidates = np.unique(
            [*candidates, *(row.point for row in selected_rows)], axis=0
        )

    clusters = [
        cluster
        for cluster in _collect_cluster_stats(points, [candidates])[0]
        if cluster.size
    ]
    weights = np.array([cluster.size for cluster in clusters])
    means = np.array([cluster.totals for cluster in clusters]) / weights[:, None]
    return [
        _KMeansTrial(
            kmeans_tasks.reduce_candidates(
                means, weights, k, [seed % 2**64, restart, k]
            )
        )
        for k in ks
        for restart in range(starts)
    ]


def _run_lloyd_iterations(
    points: DataFrame, trials: Sequence[_KMeansTrial], tolerance: float
) -> dict[int, _KMeansTrial]:
    """Run Lloyd's algorithm until all trials have converged, and return the best for each k."""
    active_trials = list(trials)
    for _ in range(_MOST_PASSES):
        for trial, clusters in zip(
            active_trials,
            _collect_cluster_stats(points, [trial.proposed for trial in active_trials]),
        ):
            trial.advance(clusters)
        active_trials = [
            trial for trial in active_trials if trial.gain > tolerance * trial.inertia
        ]
        if not active_trials:
            by_inertia_desc = sorted(
                trials, key=lambda trial: trial.inertia, reverse=True
            )
            return {trial.k: trial for trial in by_inertia_desc}
    raise RuntimeError(
        f"K-means has not converged in {_MOST_PASSES} passes; raise the tolerance."
    )


def _collect_cluster_stats(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[list[Row]]:
    """Collect per-cluster statistics for every set of centroids in a single pass."""
    dimensions = range(len(points.columns))
    stats_df = (
        points.mapInArrow(
            partial(kmeans_tasks.compute_cluster_stats, centroid_sets),
            kmeans_tasks.CLUSTER_STATS_SCHEMA,
        )
        .groupBy("trial", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("cost").alias("cost"),
            array(*(F.sum(col("totals")[dim]) for dim in dimensions)).alias("totals"),
            F.max("reach").alias("reach"),
            F.max(struct("reach", "outlier"))["outlier"].alias("outlier"),
        )
    )
    clusters = sorted(stats_df.collect())
    return [
        [row for row in clusters if row.trial == trial]
        for trial in range(len(centroid_sets))
    ]
