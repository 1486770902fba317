"""Load supply orders from a Latin-1 CSV export, which contains PII that must not be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.csv_export import LATIN_1, MISSING_VALUE_TEXTS, CsvExport
from tallyworks.sources.warehouse import load_export
from tallyworks.supply.tables import DROPPED_COLUMNS, SUPPLY_ORDERS

# Source headers are title-cased column names, such as "Order Item Id", except for these.
_HEADER_OVERRIDES = {
    "order_date": "order date (DateOrders)",
    "days_for_shipping_real": "Days for shipping (real)",
    "days_for_shipment_scheduled": "Days for shipment (scheduled)",
    "late_delivery_risk": "Late_delivery_risk",
    "sales_amount": "Sales",
}

SUPPLY_ORDERS_EXPORT = CsvExport(
    SUPPLY_ORDERS,
    encoding=LATIN_1,
    missing_values=MISSING_VALUE_TEXTS,
    dropped=DROPPED_COLUMNS,
    headers={
        name: _HEADER_OVERRIDES.get(name, name.replace("_", " ").title())
        for name in (*SUPPLY_ORDERS.columns, *DROPPED_COLUMNS)
    },
)


def load_supply_orders(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load the CSV files at ``path`` into the ``supply_orders`` table and view, dropping PII."""
    return load_export(spark, SUPPLY_ORDERS_EXPORT, path, warehouse)
