"""Readers for the corpus tables: ``documents``, ``benchmark``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

# Spark does not create input splits smaller than this.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read all columns of the table ``name`` from the warehouse."""
    return spark.read.parquet(f"{warehouse}/{name}.parquet")


def read_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give each core a split."""
    docs = read_table(spark, warehouse, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(spark, f"{warehouse}/documents.parquet")
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else docs
    )
