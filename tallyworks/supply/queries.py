"""Run the supply analyses against the Parquet tables in a warehouse directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.supply import analyses, segments
from tallyworks.supply.tables import SUPPLY_ORDERS

SHIPPING_MODES = ("Courier", "Economy", "Express", "Priority")


def late_shipment_by_mode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the late rate and mean delay per shipping mode."""
    return analyses.late_shipment_by_mode(SUPPLY_ORDERS.read(spark, warehouse))


def overall_late_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the late rate across all order lines and the number of shipping modes."""
    return analyses.overall_late_rate(late_shipment_by_mode(spark, warehouse))


def late_shipment_by_region(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the late rate per region and shipping mode with at least 50 order lines."""
    return analyses.late_shipment_by_region(SUPPLY_ORDERS.read(spark, warehouse))


def late_rate_matrix(
    spark: SparkSession, warehouse: str, *, modes: Sequence[str] | None = SHIPPING_MODES
) -> DataFrame:
    """Pivot late rates by region and mode. ``modes=None`` includes every mode with a late rate."""
    return analyses.late_rate_matrix(
        late_shipment_by_region(spark, warehouse), modes=modes
    )


def reorder_risk_by_product(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 25 products by replenishment burden, with their risk quartile."""
    return analyses.reorder_risk_by_product(SUPPLY_ORDERS.read(spark, warehouse))


def market_reliability(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the on-time rate, mean profit ratio and number of regions served per market."""
    return analyses.market_reliability(SUPPLY_ORDERS.read(spark, warehouse))


def market_volume_consistency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the variability of each market's monthly order volume."""
    return analyses.market_volume_consistency(SUPPLY_ORDERS.read(spark, warehouse))


def late_flag_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mismatch rate between the late flag and shipping days per shipping mode."""
    return analyses.late_flag_audit(SUPPLY_ORDERS.read(spark, warehouse))


def rfm_analysis(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each customer's exact RFM quartile scores and segment."""
    return segments.rfm_analysis(SUPPLY_ORDERS.read(spark, warehouse))


def rfm_segment_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the customer count and revenue per segment."""
    return segments.rfm_segment_summary(rfm_analysis(spark, warehouse))


def approx_rfm(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return RFM scores and segments from approximate quartiles. Ties get the same score."""
    return segments.approx_rfm(SUPPLY_ORDERS.read(spark, warehouse))


def category_options(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the values for the explorer's category filter."""
    return analyses.category_options(SUPPLY_ORDERS.read(spark, warehouse))


def filtered_late_shipments(
    spark: SparkSession, warehouse: str, *, category: str | None = "Trail Gear"
) -> DataFrame:
    """Return the explorer's 200 most delayed late lines. ``category=None`` disables the filter."""
    return analyses.filtered_late_shipments(
        SUPPLY_ORDERS.read(spark, warehouse), category=category
    )
