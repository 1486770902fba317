"""Customer segmentation by recency, frequency and monetary value (RFM).

Each measure is scored from 1 (worst) to 4 (best), and the total score determines the segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    percentile_approx,
    unix_date,
)

from tallyworks.functions.bins import bin_label
from tallyworks.functions.dates import calendar_days_between, parse_month_first_date
from tallyworks.functions.numeric import exact_mean, exact_sum, round_half_away
from tallyworks.operators.ranking import sort_rows
from tallyworks.operators.tiles import ntile_number, with_ntiles
from tallyworks.session import materialize

# Segments from worst to best, and the minimum total score for each segment after the first.
SEGMENTS = ("Lost", "At Risk", "Loyal", "Champions")
SEGMENT_THRESHOLDS = (4, 7, 10)


def extract_purchases(lines: DataFrame) -> DataFrame:
    """Select ``customer_id``, ``order_day`` and ``amount``. Unparseable dates become null."""
    return lines.select(
        col("order_customer_id").alias("customer_id"),
        parse_month_first_date("order_date").alias("order_day"),
        col("order_item_total").alias("amount"),
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_purchases` to last order date, order days and spend per customer.

    Partial aggregation by customer and day before the shuffle limits skew: a customer with a third
    of all lines costs no more than one who orders daily. Null customer IDs form a single group.
    """
    return purchases.groupBy("customer_id").agg(
        F.max("order_day").alias("last_order_date"),
        count_distinct("order_day").alias("frequency"),
        round_half_away(exact_sum("amount"), 2).alias("monetary"),
    )


def rfm_analysis(lines: DataFrame) -> DataFrame:
    """Return each customer's RFM measures, scores and segment, highest score first.

    Quartiles are equal-sized, so tied values may get different scores; ties are broken by customer
    ID. Null measures sort last. Recency is measured from the latest order date in the dataset,
    not from today.
    """
    customers = materialize(customer_totals(extract_purchases(lines)))
    scored_df = with_ntiles(customers, "customer_id", _rfm_measures())
    return _assign_segments(scored_df, customers).orderBy(
        desc("rfm_score"), asc_nulls_last("customer_id")
    )


def approx_rfm(lines: DataFrame, *, accuracy: int = 2000) -> DataFrame:
    """Score customers using approximate quartile cutoffs, so tied values get the same score.

    A cutoff's relative rank error is at most 1/``accuracy``, and a value equal to a cutoff gets
    the lower score. Lines without a customer, an amount or a parseable date are excluded.
    """
    customers = materialize(customer_totals(extract_purchases(lines).dropna()))
    measures = _rfm_measures()
    quartiles = (
        percentile_approx(m, [0.25, 0.5, 0.75], accuracy) for m in measures.values()
    )
    scores = {
        name: ntile_number([measure > cutoff for cutoff in cutoffs or []])
        for (name, measure), cutoffs in zip(
            measures.items(), customers.agg(*quartiles).first()
        )
    }
    return _assign_segments(customers.withColumns(scores), customers).drop("rfm_score")


def rfm_segment_summary(segmented: DataFrame) -> DataFrame:
    """Summarize customers and revenue per exact or approximate segment, highest revenue first."""
    by_segment = segmented.groupBy("segment").agg(
        count("*").alias("customer_count"),
        round_half_away(exact_sum("monetary"), 2).alias("total_revenue"),
        round_half_away(exact_mean("monetary"), 2).alias("avg_revenue_per_customer"),
    )
    return sort_rows(by_segment, desc("total_revenue"))


def _rfm_measures() -> dict[str, Column]:
    """Map each score column to the measure it ranks. Higher is better for all three."""
    return {
        "recency_score": unix_date("last_order_date"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }


def _assign_segments(scored_df: DataFrame, customers: DataFrame) -> DataFrame:
    max_order_date = customers.agg(F.max("last_order_date")).scalar()
    score_columns = list(_rfm_measures())
    return scored_df.select(
        "customer_id",
        calendar_days_between("last_order_date", max_order_date).alias("recency_days"),
        "frequency",
        "monetary",
        *score_columns,
        sum(map(col, score_columns)).alias("rfm_score"),
    ).withColumn("segment", bin_label("rfm_score", SEGMENT_THRESHOLDS, SEGMENTS))
