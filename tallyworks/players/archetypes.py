"""Player archetypes: k-means clusters of the six standardized skills.

Only players with all six skills are included. Positions, ratings and values are not clustering
features, so they can be used to evaluate the clusters.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, bround, col, count, count_if, posexplode

from tallyworks.operators.kmeans import fit_kmeans
from tallyworks.operators.reshape import explode_comma_separated
from tallyworks.operators.scaling import FeatureScaler
from tallyworks.players.tables import SKILLS

NUM_ARCHETYPES = 4
SEED = 42
NUM_STARTS = 10


def standardize(players: DataFrame) -> DataFrame:
    """Return each player's skills as z-scores, using the population standard deviation."""
    complete_df = _filter_complete_skills(players)
    return complete_df.select(
        "player_id", *FeatureScaler.fit(complete_df, SKILLS).z_scores()
    )


def with_clusters(
    players: DataFrame,
    *,
    k: int = NUM_ARCHETYPES,
    seed: int = SEED,
    starts: int = NUM_STARTS,
) -> DataFrame:
    """Assign a ``cluster`` to players with all skills, using the best of ``starts`` runs."""
    complete_df = _filter_complete_skills(players)
    model = fit_kmeans(complete_df, "player_id", SKILLS, [k], seed=seed, starts=starts)[
        k
    ]
    return complete_df.withColumn("cluster", model.cluster())


def cluster_assign(clustered: DataFrame) -> DataFrame:
    """Select each player's details, unscaled skills and cluster from :func:`with_clusters`."""
    return clustered.select(
        "player_id",
        "short_name",
        "team_position",
        "overall",
        "value_eur",
        *SKILLS,
        "cluster",
    )


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its mean unscaled skills, rating and value."""
    mean_exprs = (
        bround(avg(name), 1).alias(name) for name in (*SKILLS, "overall", "value_eur")
    )
    profiles_df = clustered.groupBy("cluster").agg(
        count("*").alias("player_count"), *mean_exprs
    )
    return profiles_df.orderBy("cluster")


def cluster_elbow(
    players: DataFrame,
    *,
    min_k: int = 2,
    max_k: int = 8,
    seed: int = SEED,
    starts: int = NUM_STARTS,
) -> DataFrame:
    """Return the lowest inertia found for each k, for choosing k with the elbow method.

    Values of k greater than the number of players are omitted.
    """
    models = fit_kmeans(
        _filter_complete_skills(players),
        "player_id",
        SKILLS,
        range(min_k, max_k + 1),
        seed=seed,
        starts=starts,
    )
    k_values = [k for k, model in models.items() if k <= model.scaler.row_count]
    elbow_table = pa.table(
        {"k": k_values, "inertia": [models[k].inertia for k in k_values]}
    )
    return players.sparkSession.createDataFrame(elbow_table, "k bigint, inertia double")


def archetype_positions(clustered: DataFrame, *, k: int = NUM_ARCHETYPES) -> DataFrame:
    """Count players by listed position and cluster, including pairs with a count of zero.

    If the archetypes are meaningful, most positions are concentrated in a single cluster.
    """
    cluster_counts = array(
        *(count_if(col("cluster") == cluster) for cluster in range(k))
    )
    return (
        explode_comma_separated(clustered, "player_positions", "position")
        .groupBy("position")
        .agg(cluster_counts.alias("counts"), count("*").alias("position_total"))
        .select(
            "position",
            posexplode("counts").alias("cluster", "player_count"),
            "position_total",
        )
        .withColumn("cluster", col("cluster").cast("bigint"))
    )


def _filter_complete_skills(players: DataFrame) -> DataFrame:
    return players.dropna(subset=SKILLS)
