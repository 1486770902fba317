"""Streaming file validation and outlier alerts for incoming listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, zeroifnull

from tallyworks.functions.numeric import exact_sum
from tallyworks.pricing import spread
from tallyworks.pricing.ingest import LISTINGS_EXPORT
from tallyworks.session import materialize
from tallyworks.sources.results import result_path, write_result
from tallyworks.streaming.jobs import IngestOptions, StreamingJob
from tallyworks.streaming.novelty import deduplicate_stream
from tallyworks.streaming.quarantine import (
    read_validation_results,
    start_file_validation,
)
from tallyworks.streaming.store import read_stream_table


def write_category_medians(listings: DataFrame, output: str) -> str:
    """Write the baseline medians for streaming outlier detection and return their directory."""
    medians = spread.category_medians(spread.price_distribution(listings))
    write_result(medians, output, "category_medians")
    return result_path(output, "category_medians")


def start_outlier_alerts(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    listings: str,
    category_medians: str,
) -> StreamingJob:
    """Start a job that appends one alert per outlier in ``listings``, deduplicated by listing ID.

    ``category_medians`` is the directory of stored medians, which the pricing report also writes.
    They are materialized at startup, so the report can overwrite them while the job runs. The
    deduplication state holds only outliers, not every listing.
    """
    job = StreamingJob(spark, location, intake)
    medians = materialize(spark.read.parquet(category_medians))
    listings_stream = job.arrivals(LISTINGS_EXPORT, listings)
    outliers = spread.outlier_listings(listings_stream, medians)
    alerts = deduplicate_stream(outliers.drop("product_name", "brand"), "listing_id")
    return job.append(alerts)


def start_file_quarantine(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    listings: str,
) -> StreamingJob:
    """Start a job that ingests valid CSV files and quarantines malformed ones without failing."""
    return start_file_validation(spark, location, intake, LISTINGS_EXPORT, listings)


def read_file_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return each file processed by :func:`start_file_quarantine` with its ingested row totals."""
    null_count = sum(
        col(name).isNull().cast("int") for name in LISTINGS_EXPORT.table.columns
    )
    aggregations = {
        "row_count": count("*"),
        "null_count": F.sum(null_count),
        "retail_total": exact_sum("retail_price"),
    }
    per_file = read_stream_table(spark, location).groupBy("source_file")
    per_file = per_file.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return (
        read_validation_results(spark, location)
        .join(per_file, "source_file", "left")
        .select(
            substring_index("source_file", "/", -1).alias("file_name"),
            col("fault").isNull().alias("accepted"),
            *(zeroifnull(name).alias(name) for name in aggregations),
        )
    )
