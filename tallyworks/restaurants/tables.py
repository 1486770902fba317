"""Table definitions for the restaurant guide."""

from tallyworks.sources.tables import Table

# One row per observation of a restaurant, so restaurant_id is not unique.
RESTAURANTS = Table(
    "restaurants",
    {
        "restaurant_id": "bigint",
        "restaurant_name": "string",
        "country_code": "bigint",
        "city": "string",
        "address": "string",
        "cuisines": "string",
        "average_cost_for_two": "bigint",
        "currency": "string",
        "has_table_booking": "string",
        "has_online_delivery": "string",
        "price_range": "bigint",
        "aggregate_rating": "double",
        "rating_text": "string",
        "votes": "bigint",
    },
)

# One row per country code. Several codes may map to the same country name.
COUNTRY_CODES = Table("country_codes", {"country_code": "bigint", "country": "string"})
