"""Data quality checks for the commerce tables: join coverage and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, isnull, lit, zeroifnull

from tallyworks.commerce.orders import (
    IN_ORDERS_COL,
    IS_DUPLICATE_COL,
    with_order_totals,
)
from tallyworks.functions.numeric import exact_sum, round_half_away
from tallyworks.operators.joins import compute_key_coverage
from tallyworks.operators.reshape import union_with_label


def join_coverage(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    totalled: DataFrame | None = None,
) -> DataFrame:
    """Report unmatched rows and fan-out for each join used by the analyses.

    Pass ``totalled``, from ``orders.with_order_totals``, to reuse its per-order row counts.
    """
    payment_counts = review_counts = None
    if totalled is not None:
        payment_counts = totalled.filter(col(IN_ORDERS_COL)).select(
            "order_id",
            lit(1).alias("left_rows"),
            zeroifnull("payments").alias("partners"),
        )
        review_counts = totalled.filter(
            isnull(IS_DUPLICATE_COL) | ~col(IS_DUPLICATE_COL)
        ).select(
            "order_id",
            col("items").alias("left_rows"),
            col("reviews").alias("partners"),
        )
    coverage_by_join = {
        "orders_customers": compute_key_coverage(orders, customers, "customer_id"),
        "orders_payments": compute_key_coverage(
            orders, payments, "order_id", payment_counts
        ),
        "items_products": compute_key_coverage(items, products, "product_id"),
        "items_reviews": compute_key_coverage(
            items, reviews, "order_id", review_counts
        ),
        "products_translation": compute_key_coverage(
            products, translations, "product_category_name"
        ),
    }
    return union_with_label(coverage_by_join, "link")


def revenue_reconciliation(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    totalled: DataFrame | None = None,
) -> DataFrame:
    """Compare the three revenue definitions by order status.

    These are payments, item prices, and item prices weighted by review count. Orphaned items and
    payments (those with no matching order) get a separate row, so totals match the source tables.
    Pass ``totalled``, from ``orders.with_order_totals``, to reuse its aggregation and join.
    """
    if totalled is None:
        totalled = with_order_totals(
            orders.select("order_id", "order_status"), items, payments, reviews
        )
    review_weight = greatest("reviews", lit(1))
    return (
        totalled.filter(col(IN_ORDERS_COL) | (col("payments") > 0) | (col("items") > 0))
        .groupBy(col(IN_ORDERS_COL).isNotNull().alias("order_known"), "order_status")
        .agg(
            count("*").alias("order_count"),
            _total("payment_total").alias("payment_total"),
            _total("item_total").alias("item_total"),
            _total("item_total", times=review_weight).alias(
                "review_weighted_item_total"
            ),
        )
    )


def _total(amount_col: str, times: Column | None = None) -> Column:
    return round_half_away(zeroifnull(exact_sum(amount_col, times)), 2)
