"""Deterministic sorting and top-N selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, spark_partition_id

from tallyworks.functions.columns import quoted
from tallyworks.operators.joins import join_group_stats
from tallyworks.session import materialize


def total_order_keys(df: DataFrame, *sort_keys: Column) -> list[Column]:
    """Return ``sort_keys`` followed by every column as a tiebreaker, ascending with nulls last."""
    return [*sort_keys, *(asc_nulls_last(quoted(name)) for name in df.columns)]


def sort_rows(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort by :func:`total_order_keys`, so the result does not depend on partitioning."""
    return df.orderBy(*total_order_keys(df, *sort_keys))


def top_n_rows(df: DataFrame, limit: int, *sort_keys: Column) -> DataFrame:
    """Return the first ``limit`` rows by :func:`total_order_keys`.

    Each task keeps only its local top rows.
    """
    return sort_rows(df, *sort_keys).limit(limit)


def top_n_per_group(
    df: DataFrame, group_col: str, limit: int, *sort_keys: Column
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    ``sort_keys`` must define a unique ordering. Spark also applies the limit before the shuffle,
    so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_keys))
    top_df = df.withColumn("place", row_number).filter(col("place") <= limit)
    return top_df.withColumn("place", col("place").cast("bigint"))


def top_n_per_group_with_ties(
    df: DataFrame, group_col: str, score_col: str, max_rank: int
) -> DataFrame:
    """Return each group's rows ranked within ``max_rank``, including ties, highest score first.

    A row qualifies if fewer than ``max_rank`` rows in its group have a higher ``score_col``. Rows
    with a null score are dropped. Ties can make up most of a group, and a ranking window would
    shuffle them all to one task. Instead, only the distinct scores are ranked to find each group's
    minimum qualifying score, and the rows are then filtered in place against that threshold.
    """
    scored_df = df.filter(col(score_col).isNotNull())
    score_window = Window.partitionBy(group_col).orderBy(desc(score_col))
    score_counts = scored_df.groupBy(group_col, score_col).agg(
        count("*").alias("_rows")
    )
    qualifying_scores = (
        top_n_per_group(score_counts, group_col, max_rank, desc(score_col))
        .withColumn("_ahead", F.sum("_rows").over(score_window) - col("_rows"))
        .filter(col("_ahead") < max_rank)
        .select(group_col, col(score_col).alias("_floor"))
    )
    thresholds = (
        qualifying_scores.unionByName(
            score_counts.select(group_col, "_rows"), allowMissingColumns=True
        )
        .groupBy(group_col)
        .agg(F.min("_floor").alias("_floor"), F.sum("_rows").alias("_rows"))
    )
    # Materialize the small result, since a sort reads its input twice (first to sample it).
    top_df = materialize(
        join_group_stats(scored_df, materialize(thresholds), group_col, "_rows")
        .filter(col(score_col) >= col("_floor"))
        .drop("_floor", "_rows")
    )
    # Using the partition id as the last sort key spreads exact duplicates across several tasks.
    sort_keys = total_order_keys(top_df, asc_nulls_last(group_col), desc(score_col))
    return top_df.orderBy(*sort_keys, spark_partition_id())
