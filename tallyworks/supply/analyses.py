"""Delivery reliability and product reorder risk analyses over order lines.

A line is late if the source's late flag is set; a null flag counts as not late. ``total_orders``
and ``order_count`` count order lines, including duplicates.

Analyses that accept ``tallies`` (from :func:`delivery_aggregates`) or ``products`` (from
:func:`product_averages`) reuse those precomputed aggregates instead of rescanning the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import (
    calendar_months_between,
    month_start,
    parse_month_first_date,
)
from tallyworks.functions.numeric import exact_mean, exact_sum, percent, round_half_away
from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.ranking import sort_rows, top_n_rows
from tallyworks.operators.reshape import pivot_to_matrix
from tallyworks.operators.tiles import top_n_rows_with_ntile
from tallyworks.session import materialize

LATE = 1


def is_late() -> Column:
    """Return whether a line is flagged as late, or null if the flag is null."""
    return col("late_delivery_risk") == LATE


def late_order_aggregates(*, tallied: bool = False) -> list[Column]:
    """Build ``total_orders``, ``late_orders`` and ``late_pct`` over raw or pre-aggregated lines."""
    total, late = _line_counts(tallied)
    return [
        total.alias("total_orders"),
        late.alias("late_orders"),
        round_half_away(_late_pct(tallied), 1).alias("late_pct"),
    ]


def delivery_aggregates(lines: DataFrame) -> DataFrame:
    """Pre-aggregate additive measures by shipping mode, region and market for later rollups."""
    return lines.groupBy("shipping_mode", "order_region", "market").agg(
        *(F.sum(measure).alias(name) for name, measure in _delivery_measures().items()),
        exact_sum("order_item_profit_ratio").alias("order_item_profit_ratio"),
    )


def product_averages(lines: DataFrame) -> DataFrame:
    """Return the line count and unrounded mean quantity and lead time per product and category."""
    return lines.groupBy("product_name", "category_name").agg(
        count("*").alias("order_count"),
        avg("order_item_quantity").alias("quantity"),
        avg("days_for_shipping_real").alias("lead_time"),
    )


def late_shipment_by_mode(
    lines: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Return the late rate and mean delay per shipping mode, highest late rate first.

    The delay is averaged over all lines, so early deliveries reduce it.
    """
    tallies = _resolve_aggregates(lines, tallies, "delay", "checked")
    avg_delay = try_divide(F.sum("delay"), F.sum("checked"))
    by_mode = tallies.groupBy("shipping_mode").agg(
        *late_order_aggregates(tallied=True),
        round_half_away(avg_delay, 2).alias("avg_delay_days"),
    )
    return sort_rows(by_mode, desc("late_pct"))


def overall_late_rate(by_mode: DataFrame) -> DataFrame:
    """Roll up :func:`late_shipment_by_mode` to one row with the late rate and number of modes."""
    return by_mode.agg(
        bround(percent(F.sum("late_orders"), F.sum("total_orders")), 1).alias(
            "late_pct"
        ),
        count("*").alias("shipping_modes"),
    )


def late_shipment_by_region(
    lines: DataFrame, tallies: DataFrame | None = None, *, min_lines: int = 50
) -> DataFrame:
    """Return the late rate per region and mode with at least ``min_lines`` lines, highest first."""
    by_region = (
        _resolve_aggregates(lines, tallies)
        .groupBy(col("order_region").alias("region"), "shipping_mode")
        .agg(*late_order_aggregates(tallied=True))
        .filter(col("total_orders") >= min_lines)
    )
    return sort_rows(by_region.drop("late_orders"), desc("late_pct"))


def late_rate_matrix(
    by_region: DataFrame, *, modes: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`late_shipment_by_region` for a heat map: a row per region, a column per mode.

    ``modes`` defaults to every mode in the input. Missing combinations are null, not 0.
    """
    return pivot_to_matrix(by_region, "region", "shipping_mode", "late_pct", modes)


def reorder_risk_by_product(
    lines: DataFrame,
    products: DataFrame | None = None,
    *,
    min_lines: int = 30,
    limit: int = 25,
) -> DataFrame:
    """Return the top products by replenishment burden (mean quantity times mean lead time).

    The dataset has no stock levels, so the burden is a proxy for stockout risk. Risk quartiles
    (1 is the highest) are computed over all products with at least ``min_lines`` lines.
    """
    products = product_averages(lines) if products is None else products
    quantity = col("quantity")
    lead_time = col("lead_time")
    products = products.filter(col("order_count") >= min_lines).select(
        "product_name",
        "category_name",
        "order_count",
        round_half_away(quantity, 2).alias("avg_order_quantity"),
        round_half_away(lead_time, 2).alias("avg_lead_time_days"),
        round_half_away(quantity * lead_time, 2).alias("replenishment_burden"),
    )
    return top_n_rows_with_ntile(
        products, "risk_quartile", limit, desc("replenishment_burden")
    )


def market_reliability(lines: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Return on-time rate, mean profit ratio and region count per market, most reliable first."""
    tallies = _resolve_aggregates(lines, tallies, "with_profit_ratio")
    profit_ratio = exact_mean("order_item_profit_ratio", counts="with_profit_ratio")
    by_market = tallies.groupBy("market").agg(
        F.sum("lines").alias("total_orders"),
        round_half_away(100 - _late_pct(tallied=True), 1).alias("on_time_pct"),
        round_half_away(profit_ratio, 3).alias("avg_profit_ratio"),
        count_distinct("order_region").alias("regions_served"),
    )
    return sort_rows(by_market, desc("on_time_pct"))


def market_volume_consistency(lines: DataFrame) -> DataFrame:
    """Return the variability of each market's monthly order volume, lowest first.

    ``variation_pct`` is the coefficient of variation (standard deviation over mean) of the monthly
    line counts. Every month in the dataset's date range is included, so months without orders
    count as 0, even before a market's first order or after its last.
    """
    monthly_counts = materialize(
        lines.withColumn("month", month_start(parse_month_first_date("order_date")))
        .groupBy("market", "month")
        .agg(count("month").cast("double").alias("lines"))
        .filter(col("lines") > 0)
    )
    (num_months,) = monthly_counts.agg(
        calendar_months_between(F.min("month"), F.max("month")) + 1
    ).first()
    months = lit(num_months).cast("bigint")
    mean = F.sum("lines") / months
    variance = greatest(F.sum(col("lines") ** 2) / months - mean**2, lit(0.0))
    by_market = monthly_counts.groupBy("market").agg(
        months.alias("months"),
        round_half_away(mean, 1).alias("avg_monthly_orders"),
        round_half_away(percent(sqrt(variance), mean), 1).alias("variation_pct"),
    )
    return sort_rows(by_market, asc("variation_pct"))


def late_flag_audit(lines: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Return the mismatch rate between the late flag and shipping days per mode, highest first.

    Every late rate in this module depends on the flag. Lines missing either the actual or the
    scheduled day count cannot be checked.
    """
    tallies = _resolve_aggregates(
        lines, tallies, "checked", "wrongly_flagged", "unflagged"
    )
    mismatch_pct = percent(
        F.sum("wrongly_flagged") + F.sum("unflagged"), F.sum("checked")
    )
    by_mode = tallies.groupBy("shipping_mode").agg(
        F.sum("checked").alias("checked_orders"),
        F.sum("wrongly_flagged").alias("flagged_but_on_time"),
        F.sum("unflagged").alias("late_but_unflagged"),
        round_half_away(mismatch_pct, 2).alias("contradicted_pct"),
    )
    return sort_rows(by_mode, desc("contradicted_pct"))


def category_options(lines: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Return the distinct category filter values for :func:`filtered_late_shipments`, null last."""
    source_df = lines if products is None else products
    return sort_rows(
        source_df.select(col("category_name").alias("category")).distinct()
    )


def filtered_late_shipments(
    lines: DataFrame, *, category: str | None = None, limit: int = 200
) -> DataFrame:
    """Return the late lines with the longest delays, optionally filtered by category."""
    late_df = apply_optional_filters(
        lines.filter(is_late()), equal={"category_name": category}
    ).select(
        "order_id",
        col("category_name").alias("category"),
        col("order_region").alias("region"),
        "shipping_mode",
        col("days_for_shipping_real").alias("days_actual"),
        col("days_for_shipment_scheduled").alias("days_scheduled"),
        "late_delivery_risk",
        col("sales_amount").alias("sales"),
    )
    return top_n_rows(late_df, limit, desc(col("days_actual") - col("days_scheduled")))


def headline(lines: DataFrame, by_mode: DataFrame, segments: DataFrame) -> DataFrame:
    """Return a one-row summary of dataset size, overall late rate and segmented customer count."""

    def scalar_sum(df: DataFrame, column: str) -> Column:
        return df.agg(zeroifnull(F.sum(column))).scalar()

    return overall_late_rate(by_mode).select(
        scalar_sum(by_mode, "total_orders").alias("row_count"),
        lit(len(lines.columns)).cast("bigint").alias("column_count"),
        "late_pct",
        "shipping_modes",
        scalar_sum(segments, "customer_count").alias("customer_count"),
    )


def _delivery_measures() -> dict[str, Column]:
    """Return the per-line expressions that are summed into the delivery aggregates."""
    actual = col("days_for_shipping_real")
    scheduled = col("days_for_shipment_scheduled")
    is_delayed = actual > scheduled
    is_flagged = coalesce(is_late(), lit(False))
    conditions = {
        "lines": lit(True),
        "late": is_flagged,
        "checked": is_delayed.isNotNull(),
        "wrongly_flagged": is_flagged & ~is_delayed,
        "unflagged": is_delayed & ~is_flagged,
        "with_profit_ratio": isnotnull("order_item_profit_ratio"),
    }
    indicators = {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    return indicators | {"delay": (actual - scheduled).cast("double")}


def _resolve_aggregates(
    lines: DataFrame, tallies: DataFrame | None, *extra_measures: str
) -> DataFrame:
    """Return ``tallies`` if given, else add ``lines``, ``late`` and extra measures to each line."""
    if tallies is not None:
        return tallies
    measures = _delivery_measures()
    return lines.withColumns(
        {name: measures[name] for name in ("lines", "late", *extra_measures)}
    )


def _line_counts(tallied: bool) -> tuple[Column, Column]:
    """Return aggregate expressions for the total and late line counts."""
    return (
        (F.sum("lines"), F.sum("late"))
        if tallied
        else (count("*"), count_if(is_late()))
    )


def _late_pct(tallied: bool) -> Column:
    total, late = _line_counts(tallied)
    return percent(late, total)
