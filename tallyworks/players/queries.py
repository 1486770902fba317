"""Entry points that run the scouting analyses on the Parquet tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.players import analyses, archetypes, valuation
from tallyworks.players.archetypes import NUM_ARCHETYPES, SEED, NUM_STARTS
from tallyworks.players.tables import PLAYERS
from tallyworks.sources.results import default_output_dir, write_result


def attribute_value_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row with the correlation of each of the nine attributes with market value."""
    return analyses.attribute_value_correlations(PLAYERS.read(spark, warehouse))


def correlation_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the nine attributes by their correlation with market value."""
    return analyses.correlation_ranking(attribute_value_correlations(spark, warehouse))


def value_by_position(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return mean rating, value and wage per listed position."""
    return analyses.value_by_position(PLAYERS.read(spark, warehouse))


def roi_by_position(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return market value per rating point for each listed position."""
    return analyses.roi_by_position(PLAYERS.read(spark, warehouse))


def league_pay_vs_performance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 20 leagues by wage per rating point."""
    return analyses.league_pay_vs_performance(PLAYERS.read(spark, warehouse))


def age_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return mean rating, potential and value for each age from 16 to 40."""
    return analyses.age_curve(PLAYERS.read(spark, warehouse))


def top_valuable_by_position(
    spark: SparkSession, warehouse: str, *, position: str | None = "ST"
) -> DataFrame:
    """Return the 20 most valuable players in a team position. ``None`` matches no rows."""
    return analyses.top_valuable_by_position(
        PLAYERS.read(spark, warehouse), position=position
    )


def position_options(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the team positions that the explorer can filter by."""
    return analyses.position_options(PLAYERS.read(spark, warehouse))


def filtered_scouting(
    spark: SparkSession,
    warehouse: str,
    *,
    position: str | None = "ST",
    min_potential: int | None = 70,
    max_value: int | None = 2_000_000,
) -> DataFrame:
    """Return the top 200 players by potential for the explorer. ``None`` disables a filter."""
    players = PLAYERS.read(spark, warehouse)
    return analyses.filtered_scouting(
        players, position=position, min_potential=min_potential, max_value=max_value
    )


def standardize(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the six skills of every outfield player as z-scores."""
    return archetypes.standardize(PLAYERS.read(spark, warehouse))


def cluster_assign(
    spark: SparkSession,
    warehouse: str,
    *,
    k: int = NUM_ARCHETYPES,
    seed: int = SEED,
    starts: int = NUM_STARTS,
) -> DataFrame:
    """Assign every outfield player to an archetype cluster."""
    players = PLAYERS.read(spark, warehouse)
    clustered_df = archetypes.with_clusters(players, k=k, seed=seed, starts=starts)
    return archetypes.cluster_assign(clustered_df)


def cluster_profile(
    spark: SparkSession, warehouse: str, *, k: int = NUM_ARCHETYPES
) -> DataFrame:
    """Return the mean skills, rating and value of each archetype."""
    return archetypes.cluster_profile(cluster_assign(spark, warehouse, k=k))


def cluster_elbow(
    spark: SparkSession,
    warehouse: str,
    *,
    min_k: int = 2,
    max_k: int = 8,
    seed: int = SEED,
    starts: int = NUM_STARTS,
) -> DataFrame:
    """Return the lowest inertia for each k, for choosing the number of archetypes."""
    players = PLAYERS.read(spark, warehouse)
    return archetypes.cluster_elbow(
        players, min_k=min_k, max_k=max_k, seed=seed, starts=starts
    )


def archetype_positions(
    spark: SparkSession,
    warehouse: str,
    *,
    k: int = NUM_ARCHETYPES,
    output: str | None = None,
) -> DataFrame:
    """Write the cluster assignments, then use them to count players by position and archetype.

    Assignments are written to ``player_clusters`` under ``output``, which defaults to
    ``results.default_output_dir``.
    """
    clustered_df = archetypes.with_clusters(PLAYERS.read(spark, warehouse), k=k)
    assignments_df = write_result(
        clustered_df.select("player_id", "player_positions", "cluster"),
        output or default_output_dir(spark, warehouse),
        "player_clusters",
    )
    return archetypes.archetype_positions(assignments_df, k=k)


def value_regression(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the value model's coefficients and goodness of fit."""
    return valuation.value_regression(
        valuation.value_model(PLAYERS.read(spark, warehouse))
    )


def value_residuals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the predicted value and residual for every eligible player."""
    players = PLAYERS.read(spark, warehouse)
    return valuation.value_residuals(players, valuation.value_model(players))


def mispriced(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten most undervalued and the ten most overvalued players."""
    return valuation.mispriced(value_residuals(spark, warehouse))


def scouting_shortlist(
    spark: SparkSession,
    warehouse: str,
    *,
    min_potential: int | None = 70,
    max_value: int | None = 2_000_000,
) -> DataFrame:
    """Return the ten most undervalued players per team position. ``None`` disables a filter."""
    return valuation.scouting_shortlist(
        value_residuals(spark, warehouse),
        min_potential=min_potential,
        max_value=max_value,
    )


def value_cross_validation(
    spark: SparkSession, warehouse: str, *, folds: int = 5
) -> DataFrame:
    """Evaluate the value model with k-fold cross-validation, holding out each player once."""
    return valuation.value_cross_validation(PLAYERS.read(spark, warehouse), folds=folds)


def league_value_premium(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each league's premium or discount relative to the value model's predictions."""
    players = PLAYERS.read(spark, warehouse)
    return valuation.league_value_premium(players, valuation.value_model(players))
