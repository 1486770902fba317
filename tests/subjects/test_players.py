import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.functions.text import SPACE_CHARS
from tallyworks.players import analyses, archetypes, queries, valuation
from tallyworks.players.tables import PLAYERS, SKILLS
from tests.support import (
    assert_same_rows,
    make_records,
    read_stored_rows,
    make_table_df,
    collect_tuples,
    values,
)


def make_players_df(spark, columns, *rows):
    return make_table_df(spark, PLAYERS, make_records(columns, *rows))


def test_correlations_exclude_goalkeepers(spark):
    rows = [(50, 30, 70, 0), (60, 20, 70, 100), (70, None, 70, 200), (None, 99, 1, 999)]
    wide_df = analyses.attribute_value_correlations(
        make_players_df(spark, "pace age overall value_eur", *rows)
    )
    ranking = collect_tuples(analyses.correlation_ranking(wide_df))
    assert ranking[:2] == [("pace", 1.0), ("age", -1.0)]
    assert [correlation for _, correlation in ranking[2:]] == [None] * 7


def test_value_per_point_is_mean_of_ratios_and_pay_per_point_is_ratio_of_means(spark):
    rows = [
        ("ST, LW", "L", 10, 1000, 1000),
        ("ST", "L", 90, 900, 900),
        ("ST", None, 0, 5, 5),
    ]
    players = make_players_df(
        spark, "player_positions league_name overall value_eur wage_eur", *rows
    )
    assert collect_tuples(analyses.roi_by_position(players, min_players=2)) == [
        ("ST", 2, 55.0)
    ]
    leagues = analyses.league_pay_vs_performance(players, min_players=1)
    assert collect_tuples(leagues) == [("L", 2, 50.0, 950.0, 19.0)]


def test_age_curve_bounds_are_inclusive(spark):
    players = make_players_df(spark, "age", (15,), (16,), (40,), (41,), (None,))
    assert values(analyses.age_curve(players), "age") == [16, 40]


def test_null_position_filter_matches_no_rows_in_ranking_and_all_rows_in_explorer(
    spark,
):
    rows = [("ST", 80, None), ("ST", 80, 0), ("", 80, 5), (None, 90, 7)]
    players = make_players_df(spark, "team_position potential value_eur", *rows)
    assert (
        collect_tuples(analyses.top_valuable_by_position(players, position=None)) == []
    )
    assert values(analyses.filtered_scouting(players), "value_eur") == [7, 0, 5, None]
    assert values(analyses.filtered_scouting(players, max_value=0), "value_eur") == [0]
    assert values(analyses.position_options(players), "position") == ["ST"]


def standardize(skills):
    skills = np.array(skills, dtype=float)
    return (skills - skills.mean(axis=0)) / skills.std(axis=0)


def inertia(points, labels):
    return sum(
        np.sum(labels == c) * points[labels == c].var(axis=0).sum() for c in set(labels)
    )


def assign_nearest_centroid(points, labels):
    centroids = np.array([points[labels == c].mean(axis=0) for c in np.unique(labels)])
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def best_reference_inertia(points, k):
    """Return the lowest inertia of ten randomly initialized k-means runs, each run to convergence."""
    inertias = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        while not np.array_equal(
            labels, labels := assign_nearest_centroid(points, labels)
        ):
            pass
        inertias.append(inertia(points, labels))
    return min(inertias)


def read_outfield_players(warehouse):
    return [
        row
        for row in read_stored_rows(warehouse, PLAYERS)
        if None not in map(row.get, SKILLS)
    ]


def test_cluster_inertia_is_close_to_reference_kmeans(spark, any_warehouse):
    assignments = queries.cluster_assign(spark, any_warehouse)
    rows = assignments.collect()
    input_columns = assignments.columns[:-1]
    expected_rows = [
        [row[name] for name in input_columns]
        for row in read_outfield_players(any_warehouse)
    ]
    assert_same_rows([row[:-1] for row in rows], expected_rows)

    points = standardize([[row[skill] for skill in SKILLS] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert (assign_nearest_centroid(points, labels) == labels).mean() >= 0.995
    assert inertia(points, labels) <= 1.01 * best_reference_inertia(points, 4)

    for profile in archetypes.cluster_profile(assignments).collect():
        paces = [row.pace for row in rows if row.cluster == profile.cluster]
        assert profile.player_count == len(paces)
        assert profile.pace == pytest.approx(np.mean(paces), abs=0.05)


def test_clustering_is_optimal_on_uniform_low_cardinality_features(spark):
    """On hypercube vertices, the optimal four clusters split on two of the six skills."""
    vertices = list(itertools.product([40, 80], repeat=6)) * 10
    rows = [(n, *skills) for n, skills in enumerate(vertices)]
    clustered = archetypes.with_clusters(
        make_players_df(spark, " ".join(["player_id", *SKILLS]), *rows)
    )
    labels = np.array(values(clustered, "cluster"))
    assert inertia(standardize(vertices), labels) == pytest.approx(4 * len(vertices))


def test_elbow_curve_matches_reference_kmeans(spark, warehouse):
    points = standardize(
        [list(map(row.get, SKILLS)) for row in read_outfield_players(warehouse)]
    )
    curve = collect_tuples(queries.cluster_elbow(spark, warehouse))
    assert curve == [
        (k, pytest.approx(best_reference_inertia(points, k), rel=0.01))
        for k in range(2, 9)
    ]


def test_elbow_curve_caps_k_at_player_count(spark):
    rows = [(n, n * n, 1, 1, 1, 1, 1) for n in range(3)] + [(9, 50, None, 1, 1, 1, 1)]
    curve = archetypes.cluster_elbow(
        make_players_df(spark, " ".join(["player_id", *SKILLS]), *rows)
    )
    assert collect_tuples(curve) == [
        (2, pytest.approx(0.5 / np.var([0, 1, 4]))),
        (3, 0.0),
    ]


def test_position_counts_match_written_cluster_assignments(
    spark, odd_warehouse, tmp_path
):
    actual = collect_tuples(
        queries.archetype_positions(spark, odd_warehouse, output=str(tmp_path))
    )
    written_df = spark.read.parquet(str(tmp_path / "player_clusters"))
    cluster_by_player = dict(collect_tuples(written_df, "player_id", "cluster"))
    pair_counts = Counter(
        (token.strip(SPACE_CHARS), cluster_by_player[row["player_id"]])
        for row in read_outfield_players(odd_warehouse)
        if row["player_positions"] is not None
        for token in row["player_positions"].split(",")
    )
    expected = {
        (
            position,
            cluster,
            pair_counts[position, cluster],
            sum(pair_counts[position, c] for c in range(4)),
        )
        for position, _ in pair_counts
        for cluster in range(4)
    }
    assert_same_rows(actual, expected)


def test_underpriced_player_ranks_first_in_undervalued_list_and_shortlist(spark):
    def make_player_row(n, name, value_factor=1.0):
        overall = 50 + n % 37
        potential = 70 + n % 23
        age = 17 + n % 19
        value = round(
            value_factor * math.exp(5 + 0.15 * overall + 0.02 * potential - 0.05 * age)
        )
        return n, name, "ST", "Club", overall, potential, age, value

    rows = [make_player_row(n, "Fair") for n in range(3000)]
    rows += [
        make_player_row(3000, "Bargain", 0.9),
        make_player_row(3001, None, 0.01),
        make_player_row(3002, "Free", 0),
    ]
    columns = (
        "player_id short_name team_position club_name overall potential age value_eur"
    )
    players = make_players_df(spark, columns, *rows)
    model = valuation.value_model(players)
    assert collect_tuples(valuation.value_regression(model)) == [
        (3001, 5.0, 0.15, 0.02, -0.05, 1.0)
    ]

    residuals = valuation.value_residuals(players, model)
    most_mispriced = collect_tuples(
        valuation.mispriced(residuals, limit=1), "direction", "place", "short_name"
    )
    assert sorted(most_mispriced) == [
        ("overvalued", 1, "Fair"),
        ("undervalued", 1, "Bargain"),
    ]
    assert values(valuation.scouting_shortlist(residuals, limit=1), "short_name") == [
        "Bargain"
    ]
    assert collect_tuples(valuation.scouting_shortlist(residuals, max_value=0)) == []


def test_residuals_are_invariant_to_value_scaling(spark, warehouse):
    players = PLAYERS.read(spark, warehouse)
    baseline, doubled = (
        collect_tuples(
            valuation.value_residuals(df, valuation.value_model(df)),
            "player_id",
            "residual",
        )
        for df in (players, players.withColumn("value_eur", col("value_eur") * 2))
    )
    assert_same_rows(doubled, baseline)


def test_cross_validation_holds_out_each_player_once_and_matches_in_sample_fit(
    spark, warehouse
):
    folds = queries.value_cross_validation(spark, warehouse).collect()
    in_sample = queries.value_regression(spark, warehouse).first()
    assert [fold.fold for fold in folds] == [0, 1, 2, 3, 4]
    assert sum(fold.player_count for fold in folds) == in_sample.player_count
    assert np.mean([fold.r2 for fold in folds]) == pytest.approx(in_sample.r2, abs=0.01)

    relative_errors = np.expm1(
        -np.array(values(queries.value_residuals(spark, warehouse), "residual"))
    )
    fold_errors, fold_sizes = zip(
        *((fold.mean_error_pct, fold.player_count) for fold in folds)
    )
    assert np.average(fold_errors, weights=fold_sizes) == pytest.approx(
        100 * np.abs(relative_errors).mean(), rel=0.1
    )


def test_value_by_position_explodes_positions_and_excludes_null_values(spark):
    rows = [
        ("ST, ST,", 70, 0, 1),
        ("ST", 71, 100, None),
        ("ST", 99, None, 9),
        (None, 1, 1, 1),
    ]
    players = make_players_df(
        spark, "player_positions overall value_eur wage_eur", *rows, ("", None, 1, 2)
    )
    expected = [("ST", 3, 70.3, 33.0, 1.0), ("", 2, 70.0, 1.0, 2.0)]
    assert collect_tuples(analyses.value_by_position(players)) == expected


def test_top_valuable_breaks_ties_by_name_and_sorts_nulls_last(spark):
    rows = [
        ("ST", "b", 5),
        ("ST", "a", None),
        ("ST", "C", 5),
        ("st", "d", 9),
        ("ST", "e", 6),
    ]
    players = make_players_df(spark, "team_position short_name value_eur", *rows)
    for limit, expected_names in ((20, "eCba"), (2, "eC")):
        top_players = analyses.top_valuable_by_position(
            players, position="ST", limit=limit
        )
        assert values(top_players, "short_name") == list(expected_names)


def test_league_premiums_are_symmetric_on_log_scale(spark):
    profiles = [(60, 70, 20), (70, 70, 25), (60, 80, 30), (80, 85, 22), (75, 90, 19)]
    rows = [
        ("name", "ST", "club", league, *profile, factor * 2 ** (profile[0] // 5))
        for league, factor in (("Dear", 4), ("Cheap", 1), (None, 2))
        for profile in profiles
    ]
    columns = (
        "short_name team_position club_name league_name overall potential age value_eur"
    )
    players = make_players_df(spark, columns, *rows)
    model = valuation.value_model(players)
    premiums = valuation.league_value_premium(players, model, min_players=5)
    assert collect_tuples(premiums) == [("Dear", 5, 100.0), ("Cheap", 5, -50.0)]
    assert (
        collect_tuples(valuation.league_value_premium(players, model, min_players=6))
        == []
    )
