"""Ingestion of crawled listings from UTF-8 CSV files with multiline descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.pricing.tables import LISTINGS
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.warehouse import load_export

LISTINGS_EXPORT = CsvExport(LISTINGS)


def load_listings(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load the CSV files at ``path`` into the ``listings`` table and view."""
    return load_export(spark, LISTINGS_EXPORT, path, warehouse)
