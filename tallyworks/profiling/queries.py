"""Entry points that run data quality checks on the Parquet tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.reshape import union_with_label
from tallyworks.players.tables import PLAYERS
from tallyworks.pricing.tables import LISTINGS
from tallyworks.profiling import analyses
from tallyworks.restaurants.analyses import UNRATED
from tallyworks.restaurants.tables import RESTAURANTS
from tallyworks.sources.warehouse import open_tables
from tallyworks.supply.analyses import LATE
from tallyworks.supply.tables import SUPPLY_ORDERS


def table_profile(
    spark: SparkSession, warehouse: str, *, only_with_nulls: bool = False
) -> DataFrame:
    """Return the data type and null count of each stored column in the four single-table datasets."""
    tables = open_tables(
        spark, [RESTAURANTS, LISTINGS, SUPPLY_ORDERS, PLAYERS], warehouse
    )
    profiles = {
        name: analyses.column_profile(table, only_with_nulls=only_with_nulls)
        for name, table in tables.items()
    }
    return union_with_label(profiles, "table_name")


def value_share(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the share of unrated restaurants and of late order lines.

    Order lines with a null late flag are excluded from the denominator.
    """
    restaurants = RESTAURANTS.read(spark, warehouse)
    order_lines = SUPPLY_ORDERS.read(spark, warehouse)
    shares = {
        "unrated": analyses.value_share(restaurants, "aggregate_rating", UNRATED),
        "late": analyses.value_share(
            order_lines, "late_delivery_risk", LATE, skip_nulls=True
        ),
    }
    return union_with_label(shares, "measure")


def numeric_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the share of listings with a numeric rating, which limits any rating analysis."""
    return analyses.numeric_coverage(LISTINGS.read(spark, warehouse), "product_rating")


def value_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count order lines per shipping mode, which helps detect misspelled modes."""
    return analyses.value_counts(SUPPLY_ORDERS.read(spark, warehouse), "shipping_mode")
