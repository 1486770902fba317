"""Entry points that run the restaurant analyses on the Parquet tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.restaurants import analyses
from tallyworks.restaurants.tables import COUNTRY_CODES, RESTAURANTS


def per_country(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the restaurant count, mean rating and mean cost per country."""
    return analyses.per_country(
        RESTAURANTS.read(spark, warehouse), COUNTRY_CODES.read(spark, warehouse)
    )


def top_cities_by_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 20 cities with the most restaurants."""
    return analyses.top_cities_by_count(RESTAURANTS.read(spark, warehouse))


def top_cuisines_by_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 20 most common cuisines."""
    return analyses.top_cuisines_by_count(RESTAURANTS.read(spark, warehouse))


def top_cuisines_by_rating(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 20 top-rated cuisines that have at least 20 rated restaurants."""
    return analyses.top_cuisines_by_rating(RESTAURANTS.read(spark, warehouse))


def cost_rating_correlation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the correlations of rating with cost and with price tier."""
    return analyses.cost_rating_correlation(RESTAURANTS.read(spark, warehouse))


def cost_rating_by_currency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the correlations of rating with cost and with price tier, per currency."""
    return analyses.cost_rating_by_currency(RESTAURANTS.read(spark, warehouse))


def rating_by_price_range(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mean rating and cost per price tier."""
    return analyses.rating_by_price_range(RESTAURANTS.read(spark, warehouse))


def rating_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count rated restaurants per rating label."""
    return analyses.rating_distribution(RESTAURANTS.read(spark, warehouse))


def best_value(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 20 restaurants by rating-to-cost ratio, among those rated 4 or higher."""
    return analyses.best_value(RESTAURANTS.read(spark, warehouse))


def online_delivery_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare mean rating and votes with and without online delivery."""
    return analyses.online_delivery_impact(RESTAURANTS.read(spark, warehouse))


def table_booking_impact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare mean rating and cost with and without table booking."""
    return analyses.table_booking_impact(RESTAURANTS.read(spark, warehouse))


def city_options(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the explorer's city filter options."""
    return analyses.city_options(RESTAURANTS.read(spark, warehouse))


def filtered(
    spark: SparkSession,
    warehouse: str,
    *,
    city: str | None = "Quelmora",
    min_rating: float | None = 3.5,
) -> DataFrame:
    """Return the 200 top-rated restaurants for the explorer. ``None`` disables a filter."""
    return analyses.filtered(
        RESTAURANTS.read(spark, warehouse), city=city, min_rating=min_rating
    )
