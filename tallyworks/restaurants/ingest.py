"""Ingestion of restaurants from Latin-1 CSV files and the country lookup table from workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.restaurants.tables import COUNTRY_CODES, RESTAURANTS
from tallyworks.sources.csv_export import LATIN_1, MISSING_VALUE_TEXTS, CsvExport
from tallyworks.sources.warehouse import load_export
from tallyworks.sources.workbook_export import WorkbookExport

RESTAURANTS_EXPORT = CsvExport(
    RESTAURANTS,
    encoding=LATIN_1,
    missing_values=MISSING_VALUE_TEXTS,
    # Maps each column name to its header in the source files.
    headers={
        "restaurant_id": "Restaurant ID",
        "restaurant_name": "Restaurant Name",
        "country_code": "Country Code",
        "city": "City",
        "address": "Address",
        "cuisines": "Cuisines",
        "average_cost_for_two": "Average Cost for two",
        "currency": "Currency",
        "has_table_booking": "Has Table booking",
        "has_online_delivery": "Has Online delivery",
        "price_range": "Price range",
        "aggregate_rating": "Aggregate rating",
        "rating_text": "Rating text",
        "votes": "Votes",
    },
)

COUNTRY_CODES_EXPORT = WorkbookExport(
    COUNTRY_CODES, headers={"country_code": "Country Code", "country": "Country"}
)


def load_restaurants(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load the CSV files at ``path`` into the ``restaurants`` table and view."""
    return load_export(spark, RESTAURANTS_EXPORT, path, warehouse)


def load_country_codes(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load each workbook's first sheet into the ``country_codes`` table and view."""
    return load_export(spark, COUNTRY_CODES_EXPORT, path, warehouse)
