"""Product and category sales. Revenue here is the sum of item prices, regardless of order status.

Units and revenue are both weighted by the order's review count, or by 1 if it has no reviews.
Reviews are pre-aggregated to one weight per order, which avoids a many-to-many join with items.
``audit.revenue_reconciliation`` shows how much this weighting inflates the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide

from tallyworks.functions.numeric import exact_sum, round_half_away
from tallyworks.operators.joins import hot_keys_of, salted_join
from tallyworks.operators.ranking import sort_rows, top_n_rows

UNKNOWN_CATEGORY = "unknown"


def hot_items(items: DataFrame) -> dict[str, list]:
    """Sample ``items`` to find hot product and order IDs. Analyses can reuse the result as ``hot``."""
    return hot_keys_of(items, ["product_id", "order_id"])


def join_item_reviews(
    items: DataFrame, reviews: DataFrame, hot: dict[str, list]
) -> DataFrame:
    """Join items to per-order review totals. Analyses can reuse the result as ``reviewed``."""
    item_prices = items.select("order_id", "product_id", "price")
    return salted_join(
        item_prices,
        _aggregate_reviews_by_order(reviews),
        "order_id",
        hot["order_id"],
        "left",
    )


def top_categories(
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    reviews: DataFrame,
    hot: dict[str, list] | None = None,
    reviewed: DataFrame | None = None,
    *,
    limit: int = 20,
) -> DataFrame:
    """Return the top categories by revenue, with orders, units sold, average price and rating."""
    product_categories = _get_product_categories(products, translations).fillna(
        {"category": UNKNOWN_CATEGORY}
    )
    line_items = items if reviewed is None else reviewed
    hot = hot or hot_items(items)
    line_items = salted_join(
        line_items, product_categories, "product_id", hot["product_id"]
    )
    if reviewed is None:
        # No salting needed: after aggregation, each order has at most one row per category.
        order_category_totals = _aggregate_items_by_order(line_items, "category").join(
            _aggregate_reviews_by_order(reviews), "order_id", "left"
        )
    else:
        order_category_totals = _aggregate_items_by_order(
            line_items, "category", "reviews", "scores", "score_total"
        )
    avg_price = try_divide(_revenue_expr(), F.sum(col("priced_units") * _weight()))
    category_metrics = order_category_totals.groupBy("category").agg(
        count("*").alias("orders"),
        _items_sold_expr(),
        round_half_away(_revenue_expr(), 2).alias("revenue"),
        round_half_away(avg_price, 2).alias("avg_item_price"),
        _avg_rating_expr(),
    )
    return top_n_rows(category_metrics, limit, desc("revenue"))


def filtered_products(
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    reviews: DataFrame,
    hot: dict[str, list] | None = None,
    reviewed: DataFrame | None = None,
    *,
    category: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the top products by revenue, optionally filtered to one category.

    Uncategorized products are included when no filter is given.
    """
    line_items = items if reviewed is None else reviewed
    hot = hot or hot_items(items)
    product_categories = _get_product_categories(products, translations)
    if category is not None:
        product_categories = product_categories.filter(col("category") == category)
        line_items = salted_join(
            line_items, product_categories, "product_id", hot["product_id"], "semi"
        )
    if reviewed is None:
        order_product_totals = _aggregate_items_by_order(line_items, "product_id")
        review_totals = _aggregate_reviews_by_order(reviews)
        line_items = salted_join(
            order_product_totals,
            review_totals,
            "order_id",
            hot["order_id"],
            "left",
            spread_by="product_id",
        )
    else:
        line_items = line_items.withColumns(
            {"units": lit(1), "price_total": col("price")}
        )
    product_metrics = line_items.groupBy("product_id").agg(
        _items_sold_expr(),
        round_half_away(_revenue_expr(), 2).alias("revenue"),
        _avg_rating_expr(),
    )
    return top_n_rows(
        product_categories.join(product_metrics, "product_id"), limit, desc("revenue")
    )


def category_options(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the sorted, distinct categories that :func:`filtered_products` can filter by."""
    distinct_categories = products.select("product_category_name").dropna().distinct()
    return sort_rows(
        _with_category(distinct_categories, translations).select("category").distinct()
    )


def _aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return the review count, non-null score count and score sum for each reviewed order."""
    return (
        reviews.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            count("review_score").alias("scores"),
            F.sum("review_score").alias("score_total"),
        )
    )


def _with_category(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``category``: the English name, falling back to the original if untranslated."""
    return df.join(translations, "product_category_name", "left").withColumn(
        "category", coalesce("product_category_name_english", "product_category_name")
    )


def _get_product_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    return _with_category(products, translations).select("product_id", "category")


def _aggregate_items_by_order(items: DataFrame, *group: str) -> DataFrame:
    """Aggregate unit counts and prices by ``order_id`` and the ``group`` columns."""
    return items.groupBy("order_id", *group).agg(
        count("*").alias("units"),
        count("price").alias("priced_units"),
        exact_sum("price").alias("price_total"),
    )


def _weight() -> Column:
    return coalesce("reviews", lit(1))


def _items_sold_expr() -> Column:
    return F.sum(col("units") * _weight()).alias("items_sold")


def _revenue_expr() -> Column:
    return exact_sum("price_total", times=_weight())


def _avg_rating_expr() -> Column:
    units = col("units")
    weighted_avg = try_divide(
        F.sum(units * col("score_total")), F.sum(units * col("scores"))
    )
    return round_half_away(weighted_avg, 2).alias("avg_rating")
