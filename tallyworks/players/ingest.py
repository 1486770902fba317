"""Roster ingestion from UTF-8 CSV files whose schema changes between seasons."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.players.tables import PLAYERS
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.warehouse import load_export

PLAYERS_EXPORT = CsvExport(PLAYERS)


def load_players(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Load every column of the CSV files at ``path`` into the ``players`` table and view.

    Column names come from the header and types are inferred from the data. The files must include
    the columns required by the analyses.
    """
    return load_export(spark, replace(PLAYERS_EXPORT, infer=True), path, warehouse)
