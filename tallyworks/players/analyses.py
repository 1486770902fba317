"""Market value and wage analyses by skill, position, league and age.

``player_positions`` lists every position a player can play, and ``team_position`` is their position
at their club. A market value of 0 is valid data, for example for a free agent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from tallyworks.functions.numeric import correlation, exact_mean, round_half_away
from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.ranking import sort_rows, top_n_rows
from tallyworks.operators.reshape import explode_comma_separated
from tallyworks.players.tables import SKILLS

ATTRIBUTES = (*SKILLS, "overall", "potential", "age")

_IDENTITY_COLUMNS = ("short_name", "age", "club_name", "league_name")
_VALUE_COLUMNS = ("overall", "potential", "value_eur", "wage_eur")


def attribute_value_correlations(players: DataFrame) -> DataFrame:
    """Return one row with each attribute's correlation with market value for outfield players."""
    outfield_df = players.filter(~_is_goalkeeper())
    corr_df = outfield_df.agg(
        *(correlation(name, "value_eur").alias(name) for name in ATTRIBUTES)
    )
    return corr_df.select(
        [round_half_away(name, 3).alias(f"{name}_corr") for name in ATTRIBUTES]
    )


def correlation_ranking(correlations: DataFrame) -> DataFrame:
    """Unpivot :func:`attribute_value_correlations` to one row per attribute, sorted descending."""
    attributes = [name.removesuffix("_corr") for name in correlations.columns]
    unpivoted_df = correlations.toDF(*attributes).unpivot(
        [], attributes, "attribute", "correlation"
    )
    return top_n_rows(unpivoted_df, len(attributes), desc("correlation"))


def value_by_position(players: DataFrame) -> DataFrame:
    """Return mean rating, value and wage per listed position, highest mean value first.

    Players with a null market value are excluded.
    """
    positions_df = _aggregate_by_position(
        players,
        _rounded_avg("overall", 1),
        _rounded_avg("value_eur", 0),
        _rounded_avg("wage_eur", 0),
    )
    return sort_rows(positions_df, desc("avg_value_eur"))


def roi_by_position(players: DataFrame, *, min_players: int = 30) -> DataFrame:
    """Return value per rating point for each listed position, as the mean of per-player ratios."""
    value_per_point = round_half_away(exact_mean(col("value_eur") / col("overall")), 0)
    positions_df = _aggregate_by_position(
        players.filter(col("overall") > 0),
        value_per_point.alias("avg_value_per_overall_point"),
    ).filter(col("player_count") >= min_players)
    return sort_rows(positions_df, desc("avg_value_per_overall_point"))


def league_pay_vs_performance(
    players: DataFrame, *, min_players: int = 100, limit: int = 20
) -> DataFrame:
    """Return the top leagues by wage per rating point (mean wage divided by mean rating)."""
    wage_per_point = try_divide(avg("wage_eur"), avg("overall"))
    leagues_df = (
        players.filter(col("league_name").isNotNull() & col("wage_eur").isNotNull())
        .groupBy("league_name")
        .agg(
            _player_count_expr(),
            _rounded_avg("overall", 1),
            _rounded_avg("wage_eur", 0),
            round_half_away(wage_per_point, 0).alias("wage_per_overall_point"),
        )
        .filter(col("player_count") >= min_players)
    )
    return top_n_rows(leagues_df, limit, desc("wage_per_overall_point"))


def age_curve(players: DataFrame, *, min_age: int = 16, max_age: int = 40) -> DataFrame:
    """Return mean rating, potential and value by age."""
    return sort_rows(
        players.filter(col("age").between(min_age, max_age))
        .groupBy("age")
        .agg(
            _player_count_expr(),
            _rounded_avg("overall", 1),
            _rounded_avg("potential", 1),
            _rounded_avg("value_eur", 0),
        )
    )


def top_valuable_by_position(
    players: DataFrame, *, position: str | None, limit: int = 20
) -> DataFrame:
    """Return the most valuable players in a team position. ``None`` matches no rows."""
    filtered_df = players.filter(col("team_position") == lit(position))
    return top_n_rows(
        filtered_df.select(*_IDENTITY_COLUMNS, *_VALUE_COLUMNS),
        limit,
        desc("value_eur"),
    )


def position_options(players: DataFrame) -> DataFrame:
    """Return the sorted, distinct team positions that :func:`filtered_scouting` can filter by."""
    positions_df = players.select(col("team_position").alias("position"))
    return sort_rows(positions_df.filter(col("position") != "").distinct())


def filtered_scouting(
    players: DataFrame,
    *,
    position: str | None = None,
    min_potential: int | None = None,
    max_value: int | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the top players by potential after optional filters, breaking ties by lowest value."""
    filtered_df = apply_optional_filters(
        players,
        equal={"team_position": position},
        at_least={"potential": min_potential},
        at_most={"value_eur": max_value},
    )
    projected_df = filtered_df.select(
        *_IDENTITY_COLUMNS, "team_position", *_VALUE_COLUMNS
    )
    return top_n_rows(
        projected_df, limit, desc("potential"), asc_nulls_last("value_eur")
    )


def headline(
    players: DataFrame, correlations: DataFrame, regression: DataFrame
) -> DataFrame:
    """Return one summary row: player counts, rating-value correlations and model R-squared."""
    counts_df = players.agg(
        _player_count_expr(), count_if(_is_goalkeeper()).alias("goalkeeper_count")
    )
    metric_dfs = {
        "overall_corr": correlations,
        "potential_corr": correlations,
        "r2": regression,
    }
    return counts_df.withColumns(
        {name: df.select(name).scalar() for name, df in metric_dfs.items()}
    )


def _is_goalkeeper() -> Column:
    return col("pace").isNull()


def _player_count_expr() -> Column:
    return count("*").alias("player_count")


def _rounded_avg(column: str, scale: int) -> Column:
    return round_half_away(avg(column), scale).alias(f"avg_{column}")


def _aggregate_by_position(players: DataFrame, *agg_exprs: Column) -> DataFrame:
    with_value_df = players.filter(col("value_eur").isNotNull())
    exploded_df = explode_comma_separated(with_value_df, "player_positions", "position")
    return exploded_df.groupBy("position").agg(_player_count_expr(), *agg_exprs)
