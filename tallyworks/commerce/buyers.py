"""Customer retention and lifetime value analyses.

``sales`` is the output of :func:`tallyworks.commerce.orders.sales`, joined to customers. The source
generates a new ``customer_id`` per order, so customers are identified by ``customer_unique_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    bround,
    col,
    concat,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    zeroifnull,
)

from tallyworks.commerce.orders import (
    UNIQUE_CUSTOMER_KEY,
    filter_dated_sales,
    filter_known_customers,
)
from tallyworks.functions.numeric import exact_sum, percent, round_half_away
from tallyworks.operators.cohorts import month_window, with_cohort
from tallyworks.operators.ranking import sort_rows, top_n_rows
from tallyworks.operators.reshape import pivot_to_matrix


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Return one row with total customers, repeat customers and the repeat purchase rate.

    Customers with a null ``customer_unique_id`` count as a single customer.
    """
    order_counts = (
        sales.filter(col("has_customer")).groupBy(UNIQUE_CUSTOMER_KEY).count()
    )
    repeat_customers = F.sum((col("count") > 1).cast("bigint"))
    return order_counts.agg(
        count("*").alias("total_customers"),
        repeat_customers.alias("repeat_customers"),
        round_half_away(percent(repeat_customers, count("*")), 2).alias(
            "repeat_purchase_rate_pct"
        ),
    )


def buyer_months(sales: DataFrame) -> DataFrame:
    """Return the cohort and amount paid per known customer and month, including null months."""
    monthly_spend = (
        filter_known_customers(sales)
        .groupBy(UNIQUE_CUSTOMER_KEY, "month")
        .agg(exact_sum("paid").alias("paid"))
    )
    return with_cohort(monthly_spend, UNIQUE_CUSTOMER_KEY, "month").drop(
        UNIQUE_CUSTOMER_KEY
    )


def monthly_cohort_retention(
    sales: DataFrame, months: DataFrame | None = None
) -> DataFrame:
    """Count active customers by cohort month and months since their first order.

    Combinations with no customers are omitted. Orders without a purchase timestamp have a null
    month index. Pass ``months``, from :func:`buyer_months`, to avoid recomputing the cohorts.
    """
    if months is None:
        active_months = (
            filter_known_customers(sales)
            .select(UNIQUE_CUSTOMER_KEY, "month")
            .distinct()
        )
        months = with_cohort(active_months, UNIQUE_CUSTOMER_KEY, "month")
    return sort_rows(
        months.groupBy("cohort_month", "month_index").agg(
            count("*").alias("active_customers")
        )
    )


def cohort_retention_matrix(cohorts: DataFrame) -> DataFrame:
    """Pivot :func:`monthly_cohort_retention` into retention percentages by cohort and month index.

    Each cohort is a row and each month index is a column. Cells with no customers are null, and
    undated orders are excluded.
    """
    initial_customers = when(col("month_index") == 0, col("active_customers"))
    cohort_size = F.max(initial_customers).over(Window.partitionBy("cohort_month"))
    retention_df = cohorts.filter(col("month_index").isNotNull()).select(
        col("cohort_month").cast("string"),
        "month_index",
        bround(percent("active_customers", cohort_size), 1).alias("retention_pct"),
    )
    return pivot_to_matrix(retention_df, "cohort_month", "month_index", "retention_pct")


def unpivot_cohort_retention(matrix_df: DataFrame) -> DataFrame:
    """Unpivot a :func:`cohort_retention_matrix` to one row per cell, including null cells."""
    month_index_cols = matrix_df.columns[1:]
    cells = arrays_zip(
        lit(month_index_cols).cast("array<bigint>").alias("month_index"),
        array(*month_index_cols).cast("array<double>").alias("retention_pct"),
    )
    return matrix_df.select("cohort_month", inline(cells))


def new_vs_returning_revenue(
    sales: DataFrame, months: DataFrame | None = None
) -> DataFrame:
    """Split monthly customer counts and revenue between new and returning customers.

    This shows whether growth comes from acquisition or retention. Undated orders and unknown
    customers are excluded. Pass ``months``, from :func:`buyer_months`, to avoid recomputing the
    cohorts.
    """
    months = (
        buyer_months(filter_dated_sales(sales))
        if months is None
        else filter_dated_sales(months)
    )
    is_new = col("month_index") == 0
    paid = col("paid")
    new_revenue, returning_revenue = (
        zeroifnull(exact_sum(when(condition, paid))) for condition in (is_new, ~is_new)
    )
    return sort_rows(
        months.groupBy("month").agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            round_half_away(new_revenue, 2).alias("new_revenue"),
            round_half_away(returning_revenue, 2).alias("returning_revenue"),
            round_half_away(
                percent(returning_revenue, new_revenue + returning_revenue), 1
            ).alias("returning_revenue_pct"),
        )
    )


def top_customers_by_ltv(sales: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the top customers by lifetime value, with one row per customer and state."""
    customer_totals = (
        sales.filter(col("has_customer") & col("has_payment"))
        .groupBy(UNIQUE_CUSTOMER_KEY, "customer_state")
        .agg(count("*").alias("order_count"), _lifetime_value_expr())
    )
    return top_n_rows(customer_totals, limit, desc("lifetime_value"))


def customer_value(sales: DataFrame) -> DataFrame:
    """Return each known customer's order count, cohort, last order date and lifetime value.

    The order count includes unpaid orders.
    """
    return (
        filter_known_customers(sales)
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            count("*").alias("order_count"),
            (count("*") > 1).alias("is_repeat"),
            F.min("month").alias("cohort_month"),
            F.max("order_purchase_timestamp").cast("date").alias("last_order_date"),
            _lifetime_value_expr(),
        )
    )


def approx_monthly_customers(sales: DataFrame, *, precision: int = 15) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts.

    Each month is aggregated into a HyperLogLog sketch with 2**``precision`` registers, and the
    cumulative count merges the sketches, so customer IDs are never shuffled. The default precision
    gives a relative error of about 0.6%.
    """
    # HLL sketches ignore empty strings, which are valid IDs here. Add a prefix so they are counted.
    customer_sketch = hll_sketch_agg(concat(lit("#"), UNIQUE_CUSTOMER_KEY), precision)
    return (
        filter_dated_sales(sales.filter(col("has_customer")))
        .groupBy("month")
        .agg(count("*").alias("order_count"), customer_sketch.alias("buyers"))
        .withColumn("buyers_to_date", hll_union_agg("buyers").over(month_window()))
        .select(
            "month",
            "order_count",
            hll_sketch_estimate("buyers").alias("approx_customers"),
            hll_sketch_estimate("buyers_to_date").alias("approx_customers_to_date"),
        )
        .orderBy(asc_nulls_last("month"))
    )


def _lifetime_value_expr() -> Column:
    return round_half_away(exact_sum("paid"), 2).alias("lifetime_value")
