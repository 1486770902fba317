"""Streaming jobs that incrementally update monthly revenue and cohort retention as files arrive.

Both jobs keep per-order or per-customer state in Spark's state store. Each micro-batch computes
deltas for only the affected orders or customers and merges them into the stored summary.
Previously processed input rows are never rescanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallyworks.commerce.orders import (
    UNIQUE_CUSTOMER_KEY,
    filter_dated_sales,
    sales,
    filter_known_customers,
)
from tallyworks.commerce.tables import CUSTOMERS, ORDERS, PAYMENTS
from tallyworks.functions.dates import calendar_months_between
from tallyworks.functions.numeric import exact_sum
from tallyworks.sources import files
from tallyworks.sources.csv_export import CsvExport
from tallyworks.streaming.jobs import IngestOptions, StreamingJob
from tallyworks.streaming.novelty import is_new_group, with_batch_time


def start_monthly_revenue(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    shop_orders: str,
    order_payments: str,
) -> StreamingJob:
    """Start a job that maintains revenue and paid order counts per purchase month.

    Orders and payments arrive independently in two directories. An order is counted once it is
    both delivered and has a payment, in either arrival order. The streams are unioned and
    aggregated per order, because a stream-stream join would keep every payment in state
    indefinitely and shuffle all of an order's payments to a single task.
    """
    job = StreamingJob(spark, location, intake)
    orders = sales(job.arrivals(CsvExport(ORDERS), shop_orders))
    payments = job.arrivals(CsvExport(PAYMENTS), order_payments)
    events = orders.select(
        "order_id", "month", lit(True).alias("is_order")
    ).unionByName(
        payments.select("order_id", "payment_value", lit(True).alias("is_payment")),
        allowMissingColumns=True,
    )
    matched_orders = (
        events.groupBy("order_id")
        .agg(F.max("month").alias("month"), *_order_total_exprs("all"))
        .filter((col("all_orders") > 0) & (col("all_payments") > 0))
    )
    # Each micro-batch contains its own events plus the running totals of the affected orders.
    updates = matched_orders.unionByName(events, allowMissingColumns=True)
    schema = "month date, revenue double, order_count bigint"
    return job.fold(updates, _merge_monthly_revenue, schema)


def _order_total_exprs(prefix: str) -> list[Column]:
    return [
        count("is_order").alias(f"{prefix}_orders"),
        count("is_payment").alias(f"{prefix}_payments"),
        exact_sum("payment_value").alias(f"{prefix}_paid"),
    ]


def _merge_monthly_revenue(monthly: DataFrame, batch: DataFrame) -> DataFrame:
    updated_orders = batch.groupBy("order_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("month", "all_orders", "all_payments", "all_paid")
        ),
        *_order_total_exprs("new"),
    )
    # An order is newly matched if all its order events or all its payments arrived in this batch.
    is_newly_matched = (col("all_orders") == col("new_orders")) | (
        col("all_payments") == col("new_payments")
    )
    deltas = updated_orders.filter(col("all_orders").isNotNull()).select(
        "month",
        when(is_newly_matched, col("all_paid"))
        .otherwise(col("new_paid"))
        .alias("revenue"),
        is_newly_matched.cast("bigint").alias("order_count"),
    )
    return (
        monthly.unionByName(deltas)
        .groupBy("month")
        .agg(
            exact_sum("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
        )
    )


def start_cohort_retention(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    shop_orders: str,
    shop_customers: str,
) -> StreamingJob:
    """Start a job that maintains active customer counts per cohort and month index.

    If a late-arriving order predates a customer's cohort, all of their activity moves to the
    earlier cohort, and cells whose count drops to zero are removed. Undated orders are excluded,
    and an order is counted once its customer is in the Parquet file or directory
    ``shop_customers``.

    Customers are read once into state keyed by ``customer_id``. Each batch of orders is
    pre-aggregated to distinct months per id and looks up only those ids, so frequent customers do
    not become hot keys.
    """
    job = StreamingJob(spark, location, intake)
    orders = filter_dated_sales(sales(job.arrivals(CsvExport(ORDERS), shop_orders)))
    customers = job.parquet_arrivals(CUSTOMERS.schema, files.as_glob(shop_customers))
    customer_months = (
        orders.select("customer_id", "month")
        .unionByName(
            customers.select("customer_id", UNIQUE_CUSTOMER_KEY),
            allowMissingColumns=True,
        )
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(UNIQUE_CUSTOMER_KEY).alias(UNIQUE_CUSTOMER_KEY),
            collect_set("month").alias("months"),
        )
    )
    active_months = job.relay(
        "active_buyers",
        customer_months,
        _explode_active_months,
        f"{UNIQUE_CUSTOMER_KEY} string, month date",
    )
    # The first grouping set flags a customer's new months. The second (null month) collects all
    # their months, so its size is bounded by the date range rather than the number of orders.
    updates = (
        with_batch_time(active_months)
        .groupingSets(
            [[UNIQUE_CUSTOMER_KEY, "month"], [UNIQUE_CUSTOMER_KEY]],
            UNIQUE_CUSTOMER_KEY,
            "month",
        )
        .agg(is_new_group().alias("is_new"), collect_set("month").alias("months"))
    )
    schema = "cohort_month date, month_index bigint, active_customers bigint"
    return job.fold(updates, _merge_cohort_counts, schema)


def _explode_active_months(customers: DataFrame) -> DataFrame:
    return filter_known_customers(customers).select(
        UNIQUE_CUSTOMER_KEY, explode("months").alias("month")
    )


def _merge_cohort_counts(cells: DataFrame, batch: DataFrame) -> DataFrame:
    month, months = col("month"), col("months")
    changed_customers = (
        batch.groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            F.max(when(month.isNull(), months)).alias("months"),
            collect_set(when(col("is_new"), month)).alias("new_months"),
        )
        .filter(size("new_months") > 0)
    )
    # Retract each customer's previous contribution (-1), then add the updated one (+1).
    retract_and_add = array(
        struct(
            lit(-1).alias("step"), array_except(months, "new_months").alias("months")
        ),
        struct(lit(1).alias("step"), months),
    )
    deltas = (
        changed_customers.select(inline(retract_and_add))
        .select(
            "step",
            array_min(months).alias("cohort_month"),
            explode(months).alias("month"),
        )
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", month).alias("month_index"),
            col("step").alias("active_customers"),
        )
    )
    return (
        cells.unionByName(deltas)
        .groupBy("cohort_month", "month_index")
        .agg(F.sum("active_customers").alias("active_customers"))
        .filter(col("active_customers") > 0)
    )
