"""Streaming jobs that update tables as order files arrive in the ``supply_orders`` folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size

from tallyworks.functions.dates import parse_month_first_date
from tallyworks.functions.numeric import exact_sum, round_half_away
from tallyworks.streaming.jobs import IngestOptions, StreamingJob
from tallyworks.supply.analyses import late_order_aggregates
from tallyworks.supply.ingest import SUPPLY_ORDERS_EXPORT
from tallyworks.supply.segments import extract_purchases


def start_order_lines(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    supply_orders: str,
) -> StreamingJob:
    """Upsert order lines without PII, deduplicating by ``order_item_id``.

    The nine PII or unused columns are dropped on read, so they are never written to storage.
    """
    job = StreamingJob(spark, location, intake)
    lines = job.arrivals(SUPPLY_ORDERS_EXPORT, supply_orders)
    return job.upsert(lines, ["order_item_id"], has_copies=True)


def start_daily_late_rate(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    supply_orders: str,
) -> StreamingJob:
    """Maintain the late rate per order day and mode. Late-arriving lines update their order day."""
    job = StreamingJob(spark, location, intake)
    late_rates = (
        job.arrivals(SUPPLY_ORDERS_EXPORT, supply_orders)
        .groupBy(
            parse_month_first_date("order_date").alias("order_day"), "shipping_mode"
        )
        .agg(*late_order_aggregates())
    )
    return job.upsert(late_rates, ["order_day", "shipping_mode"])


def start_customer_totals(
    spark: SparkSession,
    location: str,
    intake: IngestOptions = IngestOptions(),
    *,
    supply_orders: str,
) -> StreamingJob:
    """Maintain each customer's last order date, order day count and spend for RFM segmentation.

    A batch rewrites only the files that contain a customer it updates.
    """
    job = StreamingJob(spark, location, intake)
    # Streaming does not support distinct counts. The set grows with days, not with order lines.
    day_count = size(collect_set("order_day")).cast("bigint")
    totals = (
        extract_purchases(job.arrivals(SUPPLY_ORDERS_EXPORT, supply_orders))
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_order_date"),
            day_count.alias("frequency"),
            round_half_away(exact_sum("amount"), 2).alias("monetary"),
        )
    )
    return job.upsert(totals, ["customer_id"])
