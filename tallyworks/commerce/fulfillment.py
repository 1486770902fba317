"""Delivery time and late delivery rate analyses.

``sales`` is the output of :func:`tallyworks.commerce.orders.sales`. Rows without a delivery
timestamp are excluded. Durations are in calendar days, but lateness compares full timestamps: a
noon delivery is late if the estimate is 00:00 that day. An order without an estimate is not late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc

from tallyworks.functions.dates import calendar_days_between
from tallyworks.functions.numeric import percent, round_half_away
from tallyworks.operators.ranking import sort_rows


def order_fulfillment_summary(sales: DataFrame) -> DataFrame:
    """Return one row with average delivery days, average days ahead of estimate and late rate."""
    return _with_delivery_metrics(sales).agg(
        _rounded_avg("delivery_days"),
        _rounded_avg("days_before_estimate"),
        _late_pct_expr(),
    )


def regional_fulfillment(sales: DataFrame, *, min_orders: int = 30) -> DataFrame:
    """Return average delivery days and late rate by state, highest late rate first.

    States with fewer than ``min_orders`` orders are excluded.
    """
    state_metrics = (
        _with_delivery_metrics(sales.filter(col("has_customer")))
        .groupBy(col("customer_state").alias("state"))
        .agg(
            count("*").alias("order_count"),
            _rounded_avg("delivery_days"),
            _late_pct_expr(),
        )
        .filter(col("order_count") >= min_orders)
    )
    return sort_rows(state_metrics, desc("late_pct"))


def _with_delivery_metrics(sales: DataFrame) -> DataFrame:
    delivered_at = col("order_delivered_customer_date")
    estimated_delivery_at = col("order_estimated_delivery_date")
    metrics = {
        "delivery_days": calendar_days_between(
            "order_purchase_timestamp", delivered_at
        ),
        "days_before_estimate": calendar_days_between(
            delivered_at, estimated_delivery_at
        ),
        "is_late": delivered_at > estimated_delivery_at,
    }
    return sales.filter(delivered_at.isNotNull()).withColumns(metrics)


def _rounded_avg(column: str) -> Column:
    return round_half_away(avg(column), 2).alias(f"avg_{column}")


def _late_pct_expr() -> Column:
    return round_half_away(percent(count_if("is_late"), count("*")), 2).alias(
        "late_pct"
    )
