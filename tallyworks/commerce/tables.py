"""Schemas of the commerce tables.

The analyses assume that the keys noted here are unique, so they can use row counts instead of
distinct counts after a join.
"""

from tallyworks.sources.tables import Table

# One row per order_id.
ORDERS = Table(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
)

# One row per customer_id, which is generated per order. customer_unique_id identifies the person.
CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
)

# One row per unit sold; zero or more per order.
ITEMS = Table(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "price": "double",
        "freight_value": "double",
    },
)

# One row per payment; zero or more per order.
PAYMENTS = Table(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
)

# One row per review; zero or more per order.
REVIEWS = Table(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
    },
)

# One row per product_id.
PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "bigint",
    },
)

# One row per category name in the source language.
TRANSLATIONS = Table(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
)

SHOP_TABLES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, TRANSLATIONS)
