"""Table definition for the supply chain orders dataset."""

from tallyworks.sources.tables import Table

# One row per order line. Rows with the same order_item_id are exact duplicates.
SUPPLY_ORDERS = Table(
    "supply_orders",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "order_customer_id": "bigint",
        "order_date": "string",
        "shipping_mode": "string",
        "order_region": "string",
        "market": "string",
        "days_for_shipping_real": "bigint",
        "days_for_shipment_scheduled": "bigint",
        "late_delivery_risk": "bigint",
        "product_name": "string",
        "category_name": "string",
        "order_item_quantity": "bigint",
        "order_item_profit_ratio": "double",
        "order_item_total": "double",
        "sales_amount": "double",
    },
)

# PII and large columns that no analysis uses. Present in the source data but never persisted.
DROPPED_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
    "order_zipcode",
    "product_image",
    "product_description",
)
