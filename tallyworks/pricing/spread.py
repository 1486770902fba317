"""Per-category list price distributions and outlier detection.

All exact statistics are derived from :func:`price_distribution`, which scans the listings once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, try_divide, when

from tallyworks.functions.numeric import exact_sum, round_half_away
from tallyworks.operators.joins import join_group_stats
from tallyworks.operators.quantiles import ValueDistribution
from tallyworks.operators.ranking import top_n_rows
from tallyworks.pricing.analyses import filter_priced_listings
from tallyworks.session import materialize

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}

# A listing priced strictly above this multiple of its category median is an outlier.
OUTLIER_FACTOR = 10

# In floating point, 10 * 0.07 is slightly above 0.7 and 10 * 0.09 is slightly below 0.9. This
# tolerance prevents a price exactly at the threshold from being flagged as an outlier.
_THRESHOLD_TOLERANCE = 1 + 1e-14


def price_distribution(listings: DataFrame) -> ValueDistribution:
    """Build the frequency distribution of positive list prices per category."""
    return ValueDistribution(
        filter_priced_listings(listings), "category", "retail_price"
    )


def category_price_percentiles(
    prices: ValueDistribution, *, min_listings: int = 50, limit: int = 15
) -> DataFrame:
    """Return the mean, exact quartiles and range of list prices for the largest categories."""
    quantiles = {**QUARTILES, "minimum": 0, "maximum": 1}
    category_stats = prices.describe(quantiles, min_listings, largest=limit).select(
        "category",
        col("group_size").alias("product_count"),
        round_half_away("mean", 2).alias("avg_price"),
        *(
            round_half_away(name, 2).alias(name)
            for name in ("median_price", "q1", "q3")
        ),
        round_half_away(col("maximum") - col("minimum"), 2).alias("price_range"),
    )
    return top_n_rows(category_stats, limit, desc("product_count"))


def price_quartiles_long(percentiles: DataFrame) -> DataFrame:
    """Unpivot :func:`category_price_percentiles` to one row per category and quartile."""
    return percentiles.unpivot("category", list(QUARTILES), "stat", "price")


def approx_price_percentiles(
    listings: DataFrame, *, min_listings: int = 50, accuracy: int = 2000
) -> DataFrame:
    """Return approximate quartiles for categories with at least ``min_listings`` listings.

    Requires one scan and one shuffle of quantile sketches. Each estimate is an observed price with
    a relative rank error of at most 1/``accuracy``.
    """
    approx_quartiles = percentile_approx(
        "retail_price", list(QUARTILES.values()), accuracy
    )
    return (
        filter_priced_listings(listings)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
        .filter(col("product_count") >= min_listings)
    )


def category_medians(prices: ValueDistribution, *, min_listings: int = 20) -> DataFrame:
    """Return exact median list prices of non-null categories large enough for outlier detection."""
    medians = prices.describe({"median_price": 0.5}, min_listings).select(
        "category", col("group_size").alias("product_count"), "median_price"
    )
    return materialize(medians.filter(col("category").isNotNull()))


def outlier_listings(
    listings: DataFrame, medians: DataFrame, *, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return all outlier listings with their category median and price-to-median ratio.

    An outlier may be a data error or a premium product, so it needs manual review. ``listings``
    may be a streaming DataFrame.
    """
    # Most listings are too cheap to be an outlier in any category, so filter them out at the scan.
    (min_median,) = medians.agg(F.min("median_price")).first()
    candidates = listings.filter(col("retail_price") > factor * (min_median or 0))
    return (
        join_group_stats(
            filter_priced_listings(candidates), medians, "category", "product_count"
        )
        .filter(_is_outlier(factor))
        .select(
            "listing_id",
            "category",
            "product_name",
            "brand",
            "retail_price",
            "median_price",
            round_half_away(col("retail_price") / col("median_price"), 1).alias(
                "x_median"
            ),
        )
    )


def price_outliers(outliers: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the top rows of :func:`outlier_listings` by price-to-median ratio."""
    return top_n_rows(outliers.drop("listing_id"), limit, desc("x_median"))


def outlier_impact(
    prices: ValueDistribution, medians: DataFrame, *, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return outlier count and mean price with and without outliers per category in ``medians``."""

    def weighted_mean_price(weight: Column) -> Column:
        mean = try_divide(exact_sum("retail_price", weight), F.sum(weight))
        return round_half_away(mean, 2)

    listing_count = col("occurrences")
    inlier_count = when(_is_outlier(factor), 0).otherwise(listing_count)
    return (
        join_group_stats(prices.counts(), medians, "category", "product_count")
        .groupBy("category", "product_count", "median_price")
        .agg(
            F.sum(listing_count - inlier_count).alias("outlier_count"),
            weighted_mean_price(listing_count).alias("avg_price"),
            weighted_mean_price(inlier_count).alias("avg_price_without_outliers"),
        )
    )


def _is_outlier(factor: float) -> Column:
    return col("retail_price") > col("median_price") * (factor * _THRESHOLD_TOLERANCE)
