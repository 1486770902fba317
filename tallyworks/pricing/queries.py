"""Entry points that run the pricing analyses on the Parquet tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.pricing import analyses, spread
from tallyworks.pricing.tables import LISTINGS
from tallyworks.sources.results import default_output_dir, write_result


def category_overview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return mean prices and discounts for the 20 largest categories."""
    return analyses.category_overview(LISTINGS.read(spark, warehouse))


def category_price_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return exact price quartiles and the price range for the 15 largest categories."""
    prices = spread.price_distribution(LISTINGS.read(spark, warehouse))
    return spread.category_price_percentiles(prices)


def price_quartiles_long(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return price quartiles for the 15 largest categories in long format, for charting."""
    return spread.price_quartiles_long(category_price_percentiles(spark, warehouse))


def approx_price_percentiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return approximate price quartiles for every category with at least 50 listings."""
    return spread.approx_price_percentiles(LISTINGS.read(spark, warehouse))


def price_tier_binning(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bin the listings into four price tiers and summarize each tier."""
    return analyses.price_tier_binning(LISTINGS.read(spark, warehouse))


def top_discounted_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 3 listings by discount in each category, including ties."""
    return analyses.top_discounted_products(LISTINGS.read(spark, warehouse))


def brand_pricing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return mean list and selling prices for the 20 largest brands."""
    return analyses.brand_pricing(LISTINGS.read(spark, warehouse))


def discount_vs_rating_correlation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the correlation between discount and rating."""
    return analyses.discount_vs_rating_correlation(LISTINGS.read(spark, warehouse))


def price_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 20 most extreme listings priced above 10 times their category median."""
    listings = LISTINGS.read(spark, warehouse)
    medians = spread.category_medians(spread.price_distribution(listings))
    return spread.price_outliers(spread.outlier_listings(listings, medians))


def outlier_review(
    spark: SparkSession, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Write all outliers for review and return their impact on each category's mean price.

    Outliers are written to ``outlier_listings`` under ``output``, which defaults to
    ``results.default_output_dir``.
    """
    listings = LISTINGS.read(spark, warehouse)
    prices = spread.price_distribution(listings)
    medians = spread.category_medians(prices)
    output = output or default_output_dir(spark, warehouse)
    write_result(spread.outlier_listings(listings, medians), output, "outlier_listings")
    return spread.outlier_impact(prices, medians)


def category_options(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the explorer's category filter options, with listing counts."""
    return analyses.category_options(LISTINGS.read(spark, warehouse))


def filtered_products(
    spark: SparkSession,
    warehouse: str,
    *,
    category: str | None = "Apparel",
    max_price: float | None = 1000,
) -> DataFrame:
    """Return the 200 most discounted listings for the explorer. ``None`` disables a filter."""
    listings = LISTINGS.read(spark, warehouse)
    return analyses.filtered_products(listings, category=category, max_price=max_price)
