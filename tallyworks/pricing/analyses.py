"""Price and discount analyses for a product catalogue.

A listing's category is the first level of its category path. Its discount is the reduction from
the list price (``retail_price``) to the selling price, as a percentage of the list price, and is
null unless the list price is positive. Listings are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, try_divide, when

from tallyworks.functions.bins import bin_label
from tallyworks.functions.numeric import (
    correlation,
    exact_mean,
    percent,
    round_half_away,
)
from tallyworks.functions.text import parse_number, top_category
from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.ranking import (
    sort_rows,
    top_n_per_group_with_ties,
    top_n_rows,
)

# Bin edges (on list price) and labels for the price tiers.
TIER_EDGES = (500, 2000, 10000)
TIER_LABELS = (
    "1. Budget (<500)",
    "2. Mid (500-2000)",
    "3. Premium (2000-10000)",
    "4. Luxury (10000+)",
)


def with_category(listings: DataFrame) -> DataFrame:
    """Add each listing's ``category``."""
    return listings.withColumn("category", top_category("product_category_tree"))


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with a positive list price and add their ``category``."""
    return with_category(listings.filter(_has_list_price()))


def category_overview(listings: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return mean prices and discount for the largest categories, using listings with both prices.

    Discounts are rounded to one decimal place before averaging, to match what shoppers see.
    """
    category_stats = (
        with_category(_filter_complete_prices(listings))
        .withColumn("discount_pct", _rounded_discount_pct())
        .groupBy("category")
        .agg(
            _product_count(),
            *_rounded_means("retail_price", "discounted_price", "discount_pct"),
        )
    )
    return top_n_rows(category_stats, limit, desc("product_count"))


def price_tier_binning(
    listings: DataFrame,
    *,
    edges: Sequence[float] = TIER_EDGES,
    labels: Sequence[str] = TIER_LABELS,
) -> DataFrame:
    """Return the listing count, mean list price and mean unrounded discount per price tier."""
    tier_stats = (
        _filter_complete_prices(listings)
        .withColumn("discount_pct", _discount_pct())
        .groupBy(bin_label("retail_price", edges, labels).alias("price_tier"))
        .agg(_product_count(), *_rounded_means("retail_price", "discount_pct"))
    )
    return sort_rows(tier_stats)


def top_discounted_products(listings: DataFrame, *, places: int = 3) -> DataFrame:
    """Return the most discounted listings per category, keeping ties at one decimal place."""
    discounts = filter_priced_listings(_filter_complete_prices(listings)).select(
        "category",
        "product_name",
        "brand",
        "retail_price",
        "discounted_price",
        _rounded_discount_pct().alias("discount_pct"),
    )
    return top_n_per_group_with_ties(discounts, "category", "discount_pct", places)


def brand_pricing(
    listings: DataFrame, *, min_listings: int = 30, limit: int = 20
) -> DataFrame:
    """Return mean list and selling prices for the brands with the most non-null list prices."""
    brand_stats = (
        listings.filter(col("brand").isNotNull() & col("retail_price").isNotNull())
        .groupBy("brand")
        .agg(_product_count(), *_rounded_means("retail_price", "discounted_price"))
        .filter(col("product_count") >= min_listings)
    )
    return top_n_rows(brand_stats, limit, desc("product_count"))


def discount_vs_rating_correlation(listings: DataFrame) -> DataFrame:
    """Return one row with the discount-rating correlation and the rated listing count.

    Ratings are free text, and non-numeric values are ignored. Rated listings without a selling
    price are included in the count but excluded from the correlation.
    """
    return _with_rating(listings.filter(_has_list_price())).agg(
        _discount_rating_correlation(), count("rating").alias("rated_product_count")
    )


def category_options(listings: DataFrame, *, min_listings: int = 20) -> DataFrame:
    """List named categories large enough to offer in :func:`filtered_products`, largest first."""
    # A standalone non-empty filter would be pushed down to the scan and parse each path twice.
    category_counts = (
        with_category(listings)
        .groupBy("category")
        .agg(_product_count())
        .filter(when(col("category") != "", col("product_count")) >= min_listings)
    )
    return sort_rows(category_counts, desc("product_count"))


def filtered_products(
    listings: DataFrame,
    *,
    category: str | None = None,
    max_price: float | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the most discounted listings, with optional filters. Null discounts sort last."""
    if category:
        # This predicate is pushed down to the scan, so most non-matching paths are never parsed.
        listings = listings.filter(col("product_category_tree").contains(category))
    matching = apply_optional_filters(
        with_category(listings.filter(col("retail_price").isNotNull())),
        equal={"category": category},
        at_most={"retail_price": max_price},
    )
    projected = matching.select(
        "product_name",
        "brand",
        "category",
        "retail_price",
        "discounted_price",
        _rounded_discount_pct().alias("discount_pct"),
    )
    return top_n_rows(projected, limit, desc("discount_pct"))


def headline(listings: DataFrame) -> DataFrame:
    """Return one summary row: listing count, rating coverage and discount-rating correlation."""
    return _with_rating(listings).agg(
        _product_count(),
        try_divide(count("rating"), count("*")).alias("rated_share"),
        count(when(_has_list_price(), col("rating"))).alias("rated_product_count"),
        _discount_rating_correlation(),
    )


def _has_list_price() -> Column:
    return col("retail_price") > 0


def _filter_complete_prices(listings: DataFrame) -> DataFrame:
    return listings.filter(
        col("retail_price").isNotNull() & col("discounted_price").isNotNull()
    )


def _with_rating(listings: DataFrame) -> DataFrame:
    return listings.withColumn("rating", parse_number("product_rating"))


def _discount_pct() -> Column:
    discount_amount = col("retail_price") - col("discounted_price")
    return when(_has_list_price(), percent(discount_amount, "retail_price"))


def _rounded_discount_pct() -> Column:
    return round_half_away(_discount_pct(), 1)


def _discount_rating_correlation() -> Column:
    return round_half_away(correlation(_discount_pct(), "rating"), 3).alias(
        "discount_vs_rating_corr"
    )


def _product_count() -> Column:
    return count("*").alias("product_count")


def _rounded_means(*columns: str) -> list[Column]:
    return [
        round_half_away(exact_mean(name), 2).alias(f"avg_{name}") for name in columns
    ]
