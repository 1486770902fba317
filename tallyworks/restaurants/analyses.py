"""Restaurant analyses by location and cuisine, and factors correlated with rating.

A rating of 0 is a sentinel for an unrated restaurant. These count towards restaurant totals but
are excluded from mean ratings and correlations. Costs are in local currency and are not converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, try_divide, when, zeroifnull

from tallyworks.functions.numeric import (
    correlation,
    exact_mean,
    exact_sum,
    round_half_away,
)
from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.ranking import sort_rows, top_n_rows
from tallyworks.operators.reshape import explode_comma_separated

UNRATED = 0


def per_country(restaurants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return the restaurant count, mean rating and mean cost per country name, largest first.

    Restaurants are pre-aggregated by country code, so only the aggregates are joined to the lookup
    table. Codes missing from the lookup are dropped.
    """

    def mean_from_totals(measure: str) -> Column:
        total = exact_sum(f"{measure}_total")
        count = F.sum(f"{measure}_count")
        return round_half_away(try_divide(total, count), 2)

    totals_by_code = restaurants.groupBy("country_code").agg(
        F.count("*").alias("restaurant_count"),
        F.count(_rating()).alias("rating_count"),
        exact_sum(_rating()).alias("rating_total"),
        F.count("average_cost_for_two").alias("cost_count"),
        exact_sum("average_cost_for_two").alias("cost_total"),
    )
    country_stats = (
        totals_by_code.join(country_codes, "country_code")
        .groupBy("country")
        .agg(
            F.sum("restaurant_count").alias("restaurant_count"),
            mean_from_totals("rating").alias("avg_rating"),
            mean_from_totals("cost").alias("avg_cost_for_two"),
        )
    )
    return sort_rows(country_stats, desc("restaurant_count"))


def top_cities_by_count(restaurants: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the cities with the most restaurants, with their mean rating and cost."""
    city_stats = _rating_summary(restaurants, "city", _avg_cost_for_two())
    return top_n_rows(city_stats, limit, desc("restaurant_count"))


def top_cuisines_by_count(restaurants: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the most common cuisines. A restaurant is counted under each cuisine it serves."""
    cuisine_counts = (
        explode_comma_separated(restaurants, "cuisines", "cuisine")
        .groupBy("cuisine")
        .agg(F.count("*").alias("restaurant_count"))
    )
    return top_n_rows(cuisine_counts, limit, desc("restaurant_count"))


def top_cuisines_by_rating(
    restaurants: DataFrame, *, min_restaurants: int = 20, limit: int = 20
) -> DataFrame:
    """Return the top-rated cuisines that have at least ``min_restaurants`` rated restaurants."""
    exploded = explode_comma_separated(
        restaurants.filter(_is_rated()), "cuisines", "cuisine"
    )
    cuisine_stats = _rating_summary(exploded, "cuisine").filter(
        col("restaurant_count") >= min_restaurants
    )
    return top_n_rows(cuisine_stats, limit, desc("avg_rating"))


def cost_rating_correlation(restaurants: DataFrame) -> DataFrame:
    """Return one row with the correlations of rating with cost for two and with price tier."""
    return restaurants.filter(_is_rated()).agg(*_rating_correlations())


def cost_rating_by_currency(
    restaurants: DataFrame, *, min_restaurants: int = 20
) -> DataFrame:
    """Compute :func:`cost_rating_correlation` per currency, so that costs are comparable.

    Across currencies, a high cost mostly reflects a low-value currency unit, which masks any real
    correlation.
    """
    rated = restaurants.filter(_is_rated() & col("currency").isNotNull())
    currency_stats = _rating_summary(
        rated, "currency", _avg_cost_for_two(), *_rating_correlations()
    )
    eligible_currencies = currency_stats.filter(
        col("restaurant_count") >= min_restaurants
    )
    return sort_rows(eligible_currencies, desc("restaurant_count"))


def rating_by_price_range(restaurants: DataFrame) -> DataFrame:
    """Return the restaurant count, mean rating and mean cost per price tier, cheapest first."""
    return sort_rows(_rating_summary(restaurants, "price_range", _avg_cost_for_two()))


def rating_distribution(restaurants: DataFrame) -> DataFrame:
    """Return the distribution of rated restaurants by rating label, highest mean rating first."""
    label_stats = _rating_summary(restaurants.filter(_is_rated()), "rating_text")
    return sort_rows(label_stats, desc("avg_rating"))


def best_value(
    restaurants: DataFrame, *, good_rating: float = 4.0, limit: int = 20
) -> DataFrame:
    """Return the top restaurants rated at least ``good_rating``, by rating per 1,000 cost units."""
    rating = col("aggregate_rating")
    cost = col("average_cost_for_two")
    scored = restaurants.filter((rating >= good_rating) & (cost > 0)).select(
        "restaurant_name",
        "city",
        "cuisines",
        cost.alias("cost_for_two"),
        rating.alias("rating"),
        round_half_away(rating * 1000 / cost, 3).alias("value_score"),
    )
    return top_n_rows(scored, limit, desc("value_score"))


def online_delivery_impact(restaurants: DataFrame) -> DataFrame:
    """Return the restaurant count, mean rating and mean votes with and without online delivery."""
    mean_votes = round_half_away(avg("votes"), 1).alias("avg_votes")
    return _rating_summary(restaurants, "has_online_delivery", mean_votes)


def table_booking_impact(restaurants: DataFrame) -> DataFrame:
    """Return the restaurant count, mean rating and mean cost with and without table booking."""
    return _rating_summary(restaurants, "has_table_booking", _avg_cost_for_two())


def city_options(restaurants: DataFrame) -> DataFrame:
    """Return the distinct cities available to :func:`filtered`, sorted with nulls last."""
    return sort_rows(restaurants.select("city").distinct())


def filtered(
    restaurants: DataFrame,
    *,
    city: str | None = None,
    min_rating: float | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the top-rated restaurants, with optional filters. Ties are broken by most votes.

    Unrated restaurants are included unless ``min_rating`` excludes them.
    """
    matching = apply_optional_filters(
        restaurants, equal={"city": city}, at_least={"aggregate_rating": min_rating}
    )
    projected = matching.select(
        "restaurant_name",
        "city",
        "cuisines",
        col("average_cost_for_two").alias("cost_for_two"),
        "price_range",
        col("aggregate_rating").alias("rating"),
        "votes",
    )
    return top_n_rows(projected, limit, desc("rating"), desc("votes"))


def headline(restaurants: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one summary row: total, unrated and matched counts, and the rating correlations.

    ``matched_count`` is the number of restaurants included in :func:`per_country`.
    """
    matched_count = countries.agg(zeroifnull(F.sum("restaurant_count"))).scalar()
    summary = restaurants.agg(
        F.count("*").alias("restaurant_count"),
        count_if(col("aggregate_rating") == UNRATED).alias("unrated_count"),
        *_rating_correlations(),
    )
    count_columns = (
        "restaurant_count",
        "unrated_count",
        matched_count.alias("matched_count"),
    )
    return summary.select(*count_columns, "cost_vs_rating", "price_range_vs_rating")


def _is_rated() -> Column:
    return col("aggregate_rating") > UNRATED


def _rating() -> Column:
    """Return the rating, or null for an unrated restaurant."""
    return when(_is_rated(), col("aggregate_rating"))


def _avg_cost_for_two() -> Column:
    return round_half_away(avg("average_cost_for_two"), 2).alias("avg_cost_for_two")


def _rating_correlations() -> list[Column]:
    measures = {
        "cost_vs_rating": "average_cost_for_two",
        "price_range_vs_rating": "price_range",
    }
    return [
        round_half_away(correlation(measure, _rating()), 3).alias(name)
        for name, measure in measures.items()
    ]


def _rating_summary(
    restaurants: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the restaurant count, mean rating (excluding unrated) and ``extra_aggs`` per group."""
    return restaurants.groupBy(group_key).agg(
        F.count("*").alias("restaurant_count"),
        round_half_away(exact_mean(_rating()), 2).alias("avg_rating"),
        *extra_aggs,
    )
