"""Entry points that run the commerce analyses on the Parquet tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.commerce import audit, buyers, catalogue, facts, fulfillment, revenue
from tallyworks.commerce.orders import sales
from tallyworks.commerce.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    TRANSLATIONS,
)
from tallyworks.sources.results import default_output_dir, write_result
from tallyworks.sources.tables import Table


def kpi_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return delivered order count, customer count, revenue and average order value."""
    return revenue.kpi_summary(_read_sales(spark, warehouse, CUSTOMERS, PAYMENTS))


def monthly_revenue_growth(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return monthly revenue and revenue growth for delivered orders."""
    return revenue.monthly_revenue_growth(_read_sales(spark, warehouse, PAYMENTS))


def revenue_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split monthly revenue into low-volume early months and the revenue and growth chart series."""
    return revenue.revenue_trend(monthly_revenue_growth(spark, warehouse))


def payment_type_breakdown(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return orders, revenue and instalments by payment type."""
    return revenue.payment_type_breakdown(PAYMENTS.read(spark, warehouse))


def order_fulfillment_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return average delivery time, average days ahead of estimate and late rate."""
    return fulfillment.order_fulfillment_summary(_read_sales(spark, warehouse))


def regional_fulfillment(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return average delivery time and late rate by customer state."""
    return fulfillment.regional_fulfillment(_read_sales(spark, warehouse, CUSTOMERS))


def repeat_purchase_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the percentage of customers with more than one delivered order."""
    return buyers.repeat_purchase_rate(_read_sales(spark, warehouse, CUSTOMERS))


def monthly_cohort_retention(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count active customers by cohort month and months since their first order."""
    return buyers.monthly_cohort_retention(_read_sales(spark, warehouse, CUSTOMERS))


def cohort_retention_matrix(
    spark: SparkSession, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Write the retention percentage matrix in wide format and return it in long format.

    Writes to ``cohort_retention_matrix`` under ``output`` (default: ``results.default_output_dir``).
    """
    matrix_df = buyers.cohort_retention_matrix(
        monthly_cohort_retention(spark, warehouse)
    )
    output = output or default_output_dir(spark, warehouse)
    return buyers.unpivot_cohort_retention(
        write_result(matrix_df, output, "cohort_retention_matrix")
    )


def new_vs_returning_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split monthly customer counts and revenue between new and returning customers."""
    return buyers.new_vs_returning_revenue(
        _read_sales(spark, warehouse, CUSTOMERS, PAYMENTS)
    )


def top_customers_by_ltv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 20 customers by lifetime value."""
    return buyers.top_customers_by_ltv(
        _read_sales(spark, warehouse, CUSTOMERS, PAYMENTS)
    )


def customer_value(
    spark: SparkSession, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the customer value table and return it.

    Writes to ``customer_value`` under ``output`` (default: ``results.default_output_dir``).
    """
    customer_value_df = buyers.customer_value(
        _read_sales(spark, warehouse, CUSTOMERS, PAYMENTS)
    )
    return write_result(
        customer_value_df,
        output or default_output_dir(spark, warehouse),
        "customer_value",
    )


def order_facts(
    spark: SparkSession, warehouse: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the order fact table and return it.

    Writes to ``order_facts`` under ``output`` (default: ``results.default_output_dir``).
    """
    tables = _read_tables(spark, warehouse, ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)
    order_facts_df = facts.order_facts(*tables)
    return write_result(
        order_facts_df, output or default_output_dir(spark, warehouse), "order_facts"
    )


def approx_monthly_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    return buyers.approx_monthly_customers(_read_sales(spark, warehouse, CUSTOMERS))


def top_categories(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 20 categories by item revenue."""
    tables = _read_tables(spark, warehouse, ITEMS, PRODUCTS, TRANSLATIONS, REVIEWS)
    return catalogue.top_categories(*tables)


def category_options(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the translated categories that the product explorer can filter by."""
    return catalogue.category_options(
        *_read_tables(spark, warehouse, PRODUCTS, TRANSLATIONS)
    )


def filtered_products(
    spark: SparkSession, warehouse: str, *, category: str | None = "linens"
) -> DataFrame:
    """Return the explorer's top 200 products by revenue. ``category=None`` disables the filter."""
    tables = _read_tables(spark, warehouse, ITEMS, PRODUCTS, TRANSLATIONS, REVIEWS)
    return catalogue.filtered_products(*tables, category=category)


def revenue_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare payment, item price and review-weighted item price totals by order status."""
    return audit.revenue_reconciliation(
        *_read_tables(spark, warehouse, ORDERS, ITEMS, PAYMENTS, REVIEWS)
    )


def join_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report unmatched rows and fan-out for each join used by the analyses."""
    return audit.join_coverage(*_read_tables(spark, warehouse, *SHOP_TABLES))


def _read_tables(
    spark: SparkSession, warehouse: str, *tables: Table
) -> list[DataFrame]:
    return [table.read(spark, warehouse) for table in tables]


def _read_sales(spark: SparkSession, warehouse: str, *join_tables: Table) -> DataFrame:
    """Read sales, joining customers and payments only if they are in ``join_tables``."""
    customers, payments = (
        table.read(spark, warehouse) if table in join_tables else None
        for table in (CUSTOMERS, PAYMENTS)
    )
    return sales(ORDERS.read(spark, warehouse), customers, payments)
