"""Orders enriched with customers and totals, and the sales DataFrame shared by most analyses.

A sale is a delivered order. Payments are aggregated per order before the join, which keeps one row
per sale, avoids fan-out and prevents skew from orders with many payments. All joins are outer
joins; Spark optimizes them to inner joins when an analysis filters to matched rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, row_number, when

from tallyworks.functions.columns import quoted
from tallyworks.functions.dates import month_start
from tallyworks.functions.numeric import exact_sum
from tallyworks.operators.joins import find_hot_keys, salted_join

DELIVERED_STATUS = "delivered"
UNIQUE_CUSTOMER_KEY = "customer_unique_id"

# Flag columns added by :func:`with_order_totals`. Both are null for IDs not in the orders table.
IN_ORDERS_COL = "_listed"
IS_DUPLICATE_COL = "_repeated"


def aggregate_order_totals(
    items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate items, payments and reviews by ``order_id`` in a single shuffle."""
    detail_dfs = [
        payments.select("order_id", "payment_value", lit(True).alias("is_payment")),
        items.select("order_id", "price", lit(True).alias("is_item")),
        reviews.select("order_id", "review_score", lit(True).alias("is_review")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), detail_dfs)
        .groupBy("order_id")
        .agg(
            count("is_payment").alias("payments"),
            exact_sum("payment_value").alias("payment_total"),
            count("is_item").alias("items"),
            exact_sum("price").alias("item_total"),
            count("is_review").alias("reviews"),
            avg("review_score").alias("avg_rating"),
        )
    )


def with_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Full outer join orders to their totals from :func:`aggregate_order_totals`.

    Totals with no matching order have a null ``IN_ORDERS_COL``. If an order ID is duplicated, each
    row gets the totals and all but one are flagged in ``IS_DUPLICATE_COL``.
    """
    row_num = row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    flagged_orders = orders.withColumns(
        {IN_ORDERS_COL: lit(True), IS_DUPLICATE_COL: row_num > 1}
    )
    return flagged_orders.join(
        aggregate_order_totals(items, payments, reviews), "order_id", "full"
    )


def hot_customers(orders: DataFrame) -> list:
    """Sample ``orders`` to find hot ``customer_id`` keys."""
    return find_hot_keys(orders, "customer_id")


def with_customers(orders: DataFrame, customers: DataFrame, hot: list) -> DataFrame:
    """Left join the customer columns and add ``has_customer`` (true if matched, otherwise null)."""
    flagged_customers = customers.withColumn("has_customer", lit(True))
    return salted_join(
        orders, flagged_customers, "customer_id", hot, "left", spread_by="order_id"
    )


def build_order_facts(
    totalled: DataFrame, customers: DataFrame, hot: list
) -> DataFrame:
    """Drop orphaned totals from the output of :func:`with_order_totals` and join customers."""
    return with_customers(
        totalled.filter(col(IN_ORDERS_COL)).drop(IN_ORDERS_COL, IS_DUPLICATE_COL),
        customers,
        hot,
    )


def sales(
    orders: DataFrame,
    customers: DataFrame | None = None,
    payments: DataFrame | None = None,
    book: DataFrame | None = None,
) -> DataFrame:
    """Return one row per delivered order, with ``month`` set to the start of the purchase month.

    Passing ``customers`` adds the customer columns and ``has_customer``. Passing ``payments`` adds
    ``paid`` (the sum of the order's payments) and ``has_payment``. Each flag is true or null. Hot
    customer IDs are detected by sampling ``orders``.

    Pass all three tables plus ``book``, from :func:`build_order_facts`, to skip sampling and joins.
    """
    sales_df = _filter_delivered(orders)
    if book is not None:
        return _filter_delivered(book).select(
            "customer_id",
            "order_id",
            *map(quoted, sales_df.drop("customer_id", "order_id").columns),
            col("payment_total").alias("paid"),
            when(col("payments") > 0, True).alias("has_payment"),
            *map(quoted, customers.drop("customer_id", "has_customer").columns),
            "has_customer",
        )
    if payments is not None:
        payment_totals = payments.groupBy("order_id").agg(
            exact_sum("payment_value").alias("paid")
        )
        sales_df = sales_df.join(
            payment_totals.withColumn("has_payment", lit(True)), "order_id", "left"
        )
    if customers is not None:
        sales_df = with_customers(sales_df, customers, hot_customers(orders))
    return sales_df


def filter_dated_sales(sales_df: DataFrame) -> DataFrame:
    """Keep sales, or monthly sales aggregates, with a non-null purchase month."""
    return sales_df.filter(col("month").isNotNull())


def filter_known_customers(sales_df: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``customer_unique_id``."""
    return sales_df.filter(col(UNIQUE_CUSTOMER_KEY).isNotNull())


def _filter_delivered(orders: DataFrame) -> DataFrame:
    delivered_orders = orders.filter(col("order_status") == DELIVERED_STATUS).drop(
        "order_status"
    )
    return delivered_orders.withColumn("month", month_start("order_purchase_timestamp"))
