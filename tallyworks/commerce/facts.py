"""The canonical order fact table: one row per order, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tallyworks.commerce.orders import (
    UNIQUE_CUSTOMER_KEY,
    hot_customers,
    aggregate_order_totals,
    with_customers,
)
from tallyworks.functions.dates import calendar_days_between, month_start


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    book: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order with its customer and its payment, item, review and delivery metrics.

    Counts are 0 when an order has no matching rows. Totals and the average rating are unrounded,
    and null when there are no values. ``is_late`` is null for orders with no delivery date, and
    false for delivered orders with no estimate.
    The three detail tables are pre-aggregated in a single shuffle, so their joins cannot fan out.
    Pass ``book``, from ``orders.build_order_facts``, to reuse its aggregation and joins.
    """
    if book is None:
        order_totals = aggregate_order_totals(items, payments, reviews)
        orders_with_customers = with_customers(orders, customers, hot_customers(orders))
        book = orders_with_customers.join(order_totals, "order_id", "left")
    delivered_at = col("order_delivered_customer_date")
    is_late = coalesce(delivered_at > col("order_estimated_delivery_date"), lit(False))
    return book.select(
        "order_id",
        "order_status",
        UNIQUE_CUSTOMER_KEY,
        "customer_state",
        month_start("order_purchase_timestamp").alias("month"),
        zeroifnull("payments").alias("payment_count"),
        "payment_total",
        zeroifnull("items").alias("item_count"),
        "item_total",
        zeroifnull("reviews").alias("review_count"),
        "avg_rating",
        calendar_days_between("order_purchase_timestamp", delivered_at).alias(
            "delivery_days"
        ),
        when(delivered_at.isNotNull(), is_late).alias("is_late"),
    )
