import numpy as np
import pytest
from pyspark.sql.functions import col, randn, when

from tallyworks.operators import kmeans
from tallyworks.operators.kmeans import fit_kmeans
from tallyworks.operators.scaling import FeatureScaler
from tests.support import frame, collect_tuples, values

FEATURES = ["x", "y"]


def make_points_df(spark, points):
    rows = [(n, float(x), float(y)) for n, (x, y) in enumerate(points)]
    return frame(spark, "id bigint, x double, y double", rows)


def test_z_scores_use_population_stddev_and_are_zero_for_constant_feature(spark):
    df = make_points_df(spark, [(1, 3.7), (3, 3.7)] * 50).repartition(7)
    scaled_df = df.select(*FeatureScaler.fit(df, FEATURES).z_scores())
    assert np.allclose(sorted(set(collect_tuples(scaled_df))), [(-1, 0), (1, 0)])


def test_recovers_true_clusters_regardless_of_partitioning(spark):
    true_labels = np.repeat(np.arange(4), [600, 250, 100, 50])
    true_centres = np.array([(0, 0), (10, 40), (30, 0), (40, 40)])
    df = make_points_df(
        spark,
        true_centres[true_labels] + np.random.default_rng(0).normal(size=(1000, 2)),
    )
    models = [fit_kmeans(df.repartition(n), "id", FEATURES, [4])[4] for n in (1, 5)]
    assert values(df, models[0].cluster()) == true_labels.tolist()
    assert np.allclose(models[0].centres, models[1].centres)


def test_inertia_matches_cluster_assignments(spark):
    points = np.random.default_rng(1).normal(size=(500, 2)) * [1, 1000]
    df = make_points_df(spark, points)
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    for k, model in fit_kmeans(df, "id", FEATURES, [1, 3, 6]).items():
        labels = np.array(values(df, model.cluster()))
        clusters = [scaled[labels == cluster] for cluster in range(k)]
        assert model.inertia == pytest.approx(
            sum(len(c) * c.var(axis=0).sum() for c in clusters)
        )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    df = make_points_df(spark, [(1, 1)] * 20 + [(2, 5)] * 3 + [(7, 0)])
    models = fit_kmeans(df, "id", FEATURES, [3, 4, 5])
    assert [(len(model.centres), model.inertia) for model in models.values()] == [
        (3, 0.0)
    ] * 3
    assert values(df, models[5].cluster()) == [0] * 20 + [1] * 3 + [2]


def test_no_empty_clusters_when_seeding_misses_points(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_SEEDING_ROUNDS", 0)
    df = make_points_df(spark, [(0, 0)] * 2000 + [(10, 10)] * 2000 + [(4, 5), (7, 6)])
    model = fit_kmeans(df, "id", FEATURES, [4], starts=1)[4]
    assert sorted(values(df.groupBy(model.cluster()).count(), "count")) == [
        1,
        1,
        2000,
        2000,
    ]


def test_finds_small_outlier_cluster_in_large_dataset(spark):
    x = when(col("id") < 2, 1e6).otherwise(randn(1))
    df = spark.range(100_000).select("id", x.alias("x"), randn(2).alias("y"))
    model = fit_kmeans(df, "id", FEATURES, [2])[2]
    assert sorted(values(df.groupBy(model.cluster()).count(), "count")) == [2, 99_998]


def test_inertia_decreases_with_k_despite_poor_initialization(spark, monkeypatch):
    points = [(x, y) for x in (0, 1, 2, 1000, 1001, 2000, 2001) for y in (5,)]
    df = make_points_df(spark, points)
    z_scores = np.array(
        collect_tuples(df.select(*FeatureScaler.fit(df, FEATURES).z_scores()))
    )
    good_centres_k3 = z_scores[[1, 3, 5]]
    poor_centres_k4 = z_scores[[0, 1, 2, 4]]
    trials = [
        kmeans._KMeansTrial(good_centres_k3),
        kmeans._KMeansTrial(poor_centres_k4),
    ]
    monkeypatch.setattr(kmeans, "_seed_trials", lambda *_: trials)
    models = fit_kmeans(df, "id", FEATURES, [3, 4])
    assert len(models[4].centres) == 4
    assert models[4].inertia < models[3].inertia


def test_every_trial_runs_to_convergence(spark, monkeypatch):
    df = make_points_df(spark, np.random.default_rng(2).normal(size=(3000, 2)))
    original_seed_trials = kmeans._seed_trials
    trials = []
    monkeypatch.setattr(
        kmeans,
        "_seed_trials",
        lambda *args: trials.extend(original_seed_trials(*args)) or trials,
    )
    fit_kmeans(df, "id", FEATURES, [3, 5], starts=4, tolerance=1e-4)
    assert len(trials) == 8
    assert all(trial.gain <= 1e-4 * trial.inertia for trial in trials)


def test_raises_when_max_iterations_reached(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MOST_PASSES", 1)
    df = make_points_df(spark, np.random.default_rng(2).normal(size=(3000, 2)))
    with pytest.raises(RuntimeError, match="has not converged"):
        fit_kmeans(df, "id", FEATURES, [5], starts=1)


def test_empty_input_returns_no_clusters(spark):
    df = make_points_df(spark, [])
    model = fit_kmeans(df, "id", FEATURES, [2])[2]
    assert model.centres == []
    assert df.select(model.cluster().alias("cluster")).dtypes == [("cluster", "bigint")]


@pytest.mark.parametrize(("ks", "starts"), [([], 1), ([0, 2], 1), ([2], 0)])
def test_rejects_invalid_parameters(spark, ks, starts):
    with pytest.raises(ValueError):
        fit_kmeans(make_points_df(spark, [(0, 0)]), "id", FEATURES, ks, starts=starts)
