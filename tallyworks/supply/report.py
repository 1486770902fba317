"""The end-to-end supply report, from the CSV export to written results without PII.

Order lines are pre-aggregated once for the five delivery analyses and once for the two product ones.
"""

from pyspark.sql import DataFrame

from tallyworks.plans.report import HEADLINE, Report, Step, materialized
from tallyworks.profiling.analyses import column_profile, value_counts
from tallyworks.supply import analyses, segments
from tallyworks.supply.ingest import SUPPLY_ORDERS_EXPORT
from tallyworks.supply.tables import DROPPED_COLUMNS


def _drop_pii_columns(supply_orders: DataFrame) -> DataFrame:
    """Drop PII columns in case the table was not written by the loader, which also drops them."""
    return supply_orders.drop(*DROPPED_COLUMNS)


def _shipping_mode_counts(
    lines: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Count order lines per shipping mode."""
    if tallies is None:
        return value_counts(lines, "shipping_mode")
    return value_counts(tallies, "shipping_mode", times="lines")


SUPPLY_REPORT = Report(
    exports=[SUPPLY_ORDERS_EXPORT],
    shared={
        "lines": Step(_drop_pii_columns, "supply_orders"),
        "tallies": Step(materialized(analyses.delivery_aggregates), "lines"),
        "products": Step(materialized(analyses.product_averages), "lines"),
    },
    analyses={
        HEADLINE: Step(
            analyses.headline, "lines", "late_shipment_by_mode", "rfm_segment_summary"
        ),
        "profile": Step(column_profile, "lines"),
        "shipping_mode_counts": Step(
            _shipping_mode_counts, "lines", reuses=["tallies"]
        ),
        "late_shipment_by_mode": Step(
            analyses.late_shipment_by_mode, "lines", reuses=["tallies"]
        ),
        "late_shipment_by_region": Step(
            analyses.late_shipment_by_region, "lines", reuses=["tallies"]
        ),
        "late_rate_matrix": Step(analyses.late_rate_matrix, "late_shipment_by_region"),
        "reorder_risk_by_product": Step(
            analyses.reorder_risk_by_product, "lines", reuses=["products"]
        ),
        "market_reliability": Step(
            analyses.market_reliability, "lines", reuses=["tallies"]
        ),
        "market_volume_consistency": Step(analyses.market_volume_consistency, "lines"),
        "late_flag_audit": Step(analyses.late_flag_audit, "lines", reuses=["tallies"]),
        "rfm_analysis": Step(segments.rfm_analysis, "lines"),
        "rfm_segment_summary": Step(segments.rfm_segment_summary, "rfm_analysis"),
        "category_options": Step(
            analyses.category_options, "lines", reuses=["products"]
        ),
        "filtered_late_shipments": Step(analyses.filtered_late_shipments, "lines"),
    },
)
