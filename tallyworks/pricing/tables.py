"""Table schema for crawled product listings."""

from tallyworks.sources.tables import Table

# One row per crawled listing. Rows with the same listing_id are exact duplicates.
LISTINGS = Table(
    "listings",
    {
        "listing_id": "bigint",
        "crawl_timestamp": "timestamp_ntz",
        "product_name": "string",
        "product_category_tree": "string",
        "retail_price": "double",
        "discounted_price": "double",
        "product_rating": "string",
        "brand": "string",
        "description": "string",
    },
)
