"""Revenue metrics. Unless noted, revenue is the sum of payments on delivered orders.

``sales`` is the result of :func:`tallyworks.commerce.orders.sales`, including payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    try_divide,
    when,
)

from tallyworks.commerce.orders import UNIQUE_CUSTOMER_KEY
from tallyworks.functions.numeric import exact_sum, percent, round_half_away
from tallyworks.operators.cohorts import month_window
from tallyworks.operators.ranking import sort_rows


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return one row with total orders, customers, revenue and average order value.

    Only sales that have both a customer and a payment are included.
    """
    revenue = exact_sum("paid")
    return sales.filter(col("has_customer") & col("has_payment")).agg(
        count("*").alias("total_orders"),
        count_distinct(UNIQUE_CUSTOMER_KEY).alias("total_customers"),
        round_half_away(revenue, 2).alias("total_revenue"),
        round_half_away(try_divide(revenue, count("*")), 2).alias("avg_order_value"),
    )


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Return revenue and month-over-month growth by purchase month.

    Months without orders have no row, so growth is relative to the last month that had orders.
    Orders without a purchase timestamp are grouped under a null month, sorted last.
    ``unique_customers`` counts the per-order ``customer_id``, not ``customer_unique_id``.
    """
    revenue = col("revenue")
    prev_revenue = col("prev_month_revenue")
    return (
        sales.filter(col("has_payment"))
        .groupBy("month")
        .agg(
            exact_sum("paid").alias("revenue"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("prev_month_revenue", lag(revenue).over(month_window()))
        .withColumn(
            "mom_growth_pct",
            round_half_away(percent(revenue - prev_revenue, prev_revenue), 1),
        )
        .orderBy(asc_nulls_last("month"))
    )


def revenue_trend(
    monthly: DataFrame, *, first_full_month: str = "2017-01-01"
) -> DataFrame:
    """Split :func:`monthly_revenue_growth` into chart series, labelled in the ``series`` column.

    ``early`` holds the low-volume months before ``first_full_month``, and ``revenue`` the rest.
    ``growth`` starts one month later, because growth from a low-volume month would dominate the
    chart. Growth is computed before the split, so no values change.
    """
    month = col("month")
    start_month = lit(first_full_month).cast("date")
    series_labels = array(
        when(month < start_month, "early"),
        when(month >= start_month, "revenue"),
        when(month >= add_months(start_month, 1), "growth"),
    )
    return monthly.select(explode(array_compact(series_labels)).alias("series"), "*")


def payment_type_breakdown(payments: DataFrame) -> DataFrame:
    """Return order count, revenue and mean instalments per payment type, for all order statuses.

    An order with several payment types is counted under each of them.
    """
    breakdown_df = payments.groupBy("payment_type").agg(
        count_distinct("order_id").alias("order_count"),
        round_half_away(exact_sum("payment_value"), 2).alias("total_revenue"),
        round_half_away(avg("payment_installments"), 2).alias("avg_installments"),
    )
    return sort_rows(breakdown_df, desc("total_revenue"))
