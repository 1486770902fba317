"""Market value regression model and detection of undervalued and overvalued players.

The model is a linear regression of log value on rating, potential and age. It has no features for
club, league or reputation, so a large residual is a scouting lead, not proof of mispricing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, expm1, ln, row_number

from tallyworks.functions.numeric import round_half_away, spread
from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.ranking import sort_rows, top_n_per_group
from tallyworks.operators.regression import (
    LinearModel,
    fit_least_squares,
    with_out_of_fold_prediction,
)
from tallyworks.operators.reshape import union_with_label

FEATURE_COLUMNS = ("overall", "potential", "age")

# Players with a null in any of these columns are excluded from the training data.
_PROFILE_COLUMNS = (
    "short_name",
    "team_position",
    "club_name",
    *FEATURE_COLUMNS,
    "value_eur",
)


def prepare_training_data(players: DataFrame) -> DataFrame:
    """Keep players with a complete profile and a positive value, and add ``log_value``."""
    valid_players = players.filter(col("value_eur") > 0).dropna(subset=_PROFILE_COLUMNS)
    return valid_players.withColumn("log_value", ln("value_eur"))


def value_model(players: DataFrame) -> DataFrame:
    """Fit the model and return it as a single unrounded row that can be persisted and reused."""
    model = fit_least_squares(
        prepare_training_data(players), FEATURE_COLUMNS, "log_value"
    )
    return model.to_frame(players.sparkSession)


def value_regression(model: DataFrame) -> DataFrame:
    """Summarize a :func:`value_model`: player count, plus coefficients and fit to 3 decimals."""
    stat_columns = [name for name in model.columns if name != "row_count"]
    return model.select(
        col("row_count").alias("player_count"),
        *(round_half_away(name, 3).alias(name) for name in stat_columns),
    )


def with_valuation(players: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_log_value`` and ``residual``, which is negative for undervalued players.

    The residual is null unless the player's value is positive. ``players`` may be a streaming
    DataFrame.
    """
    predicted = LinearModel.from_frame(model).prediction()
    return players.withColumns(
        {"predicted_log_value": predicted, "residual": ln("value_eur") - predicted}
    )


def value_residuals(players: DataFrame, model: DataFrame) -> DataFrame:
    """Return the prediction and residual for every player in the training data."""
    return with_valuation(
        prepare_training_data(players).select("player_id", *_PROFILE_COLUMNS), model
    )


def mispriced(residuals: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the most undervalued and most overvalued players from :func:`value_residuals`."""
    sort_orders = {"undervalued": asc("residual"), "overvalued": desc("residual")}
    rankings = {
        direction: residuals.orderBy(order, "player_id")
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(order, "player_id")))
        .select(col("place").cast("bigint"), *_PROFILE_COLUMNS)
        for direction, order in sort_orders.items()
    }
    return union_with_label(rankings, "direction")


def scouting_shortlist(
    residuals: DataFrame,
    *,
    min_potential: int | None = None,
    max_value: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the most undervalued players per team position, with optional filters.

    The filters apply to the output of :func:`value_residuals`, so they do not affect the model.
    """
    undervalued = apply_optional_filters(
        residuals.filter((col("residual") < 0) & (col("team_position") != "")),
        at_least={"potential": min_potential},
        at_most={"value_eur": max_value},
    )
    ranked = top_n_per_group(
        undervalued, "team_position", limit, asc("residual"), asc("player_id")
    )
    output_columns = (
        "player_id",
        "short_name",
        "club_name",
        "potential",
        "value_eur",
        "residual",
    )
    return ranked.select("team_position", "place", *output_columns)


def value_cross_validation(players: DataFrame, *, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return one row of metrics per held-out fold.

    ``r2`` is comparable with the model's in-sample R-squared. ``mean_error_pct`` is the mean
    absolute percentage error (MAPE) of the value in euros.
    """
    predictions = with_out_of_fold_prediction(
        prepare_training_data(players), "player_id", FEATURE_COLUMNS, "log_value", folds
    )
    error = col("prediction") - col("log_value")
    return sort_rows(
        predictions.groupBy("fold").agg(
            count("*").alias("player_count"),
            round_half_away(1 - avg(error * error) / spread("log_value") ** 2, 3).alias(
                "r2"
            ),
            round_half_away(avg(F.abs(expm1(error))) * 100, 1).alias("mean_error_pct"),
        )
    )


def league_value_premium(
    players: DataFrame, model: DataFrame, *, min_players: int = 100
) -> DataFrame:
    """Return each league's typical premium or discount to the predicted value, highest first.

    League is not a model feature, so this shows how much undervaluation is just a league effect.
    """
    league_stats = (
        with_valuation(prepare_training_data(players), model)
        .filter(col("league_name").isNotNull())
        .groupBy("league_name")
        .agg(
            count("*").alias("player_count"),
            round_half_away(expm1(avg("residual")) * 100, 1).alias("premium_pct"),
        )
        .filter(col("player_count") >= min_players)
    )
    return sort_rows(league_stats, desc("premium_pct"))
