"""Data profiling and quality checks. Each runs in a single pass over any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyworks.functions.columns import quoted
from tallyworks.functions.numeric import exact_sum
from tallyworks.functions.text import parse_number
from tallyworks.operators.ranking import sort_rows
from tallyworks.operators.reshape import union_with_label


def column_profile(table: DataFrame, *, only_with_nulls: bool = False) -> DataFrame:
    """Return one row per column with its data type and its non-null and null counts.

    Zeros, empty strings and placeholders such as ``NA`` count as non-null.
    """
    counts = table.agg(
        count("*").alias("row_count"),
        array(*(count(quoted(name)) for name in table.columns)).alias("filled"),
    )
    column_names, data_types = (lit(list(values)) for values in zip(*table.dtypes))
    profile = counts.select(
        "row_count", posexplode("filled").alias("place", "filled")
    ).select(
        get(column_names, "place").alias("column_name"),
        get(data_types, "place").alias("data_type"),
        "row_count",
        col("filled").alias("non_null_count"),
        (col("row_count") - col("filled")).alias("null_count"),
    )
    return profile.filter(col("null_count") > 0) if only_with_nulls else profile


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and total null count across all columns."""

    def count_rows_and_nulls(table: DataFrame) -> DataFrame:
        row_count = count("*")
        non_null_count = sum(count(quoted(name)) for name in table.columns)
        null_count = row_count * len(table.columns) - non_null_count
        return table.agg(row_count.alias("row_count"), null_count.alias("null_count"))

    return union_with_label(
        {name: count_rows_and_nulls(table) for name, table in tables.items()},
        "table_name",
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with totals to reconcile against the source system.

    ``control_total`` is the sum of a numeric column, or the total length in code points of a string
    column. It is null for other types and for columns with no non-null values.
    """

    def build_column_stats(field: StructField) -> Column:
        value = col(quoted(field.name))
        total = lit(None)
        if isinstance(field.dataType, NumericType):
            total = exact_sum(value)
        elif isinstance(field.dataType, StringType):
            total = F.sum(length(value))
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            total.cast("double").alias("control_total"),
        )

    def summarize(table: DataFrame) -> DataFrame:
        return table.agg(
            array(*map(build_column_stats, table.schema)).alias("all")
        ).select(inline("all"))

    return union_with_label(
        {name: summarize(table) for name, table in tables.items()}, "table_name"
    )


def value_share(
    table: DataFrame, column: str, value: Any, *, skip_nulls: bool = False
) -> DataFrame:
    """Return the count and share of rows where ``column`` equals ``value``.

    With ``skip_nulls``, null values are excluded from the denominator.
    """
    return table.agg(
        count_if(col(quoted(column)) == value).alias("match_count"),
        count(quoted(column) if skip_nulls else "*").alias("row_count"),
    ).withColumn("share", try_divide("match_count", "row_count"))


def numeric_coverage(table: DataFrame, column: str) -> DataFrame:
    """Return the count and share of all rows where a string column parses as a finite decimal."""
    return table.agg(
        count(parse_number(quoted(column))).alias("numeric_count"),
        count("*").alias("row_count"),
    ).withColumn("share", try_divide("numeric_count", "row_count"))


def value_counts(
    table: DataFrame, column: str, *, times: str | None = None
) -> DataFrame:
    """Count each non-null value, most frequent first. ``times`` names an optional weight column."""
    value = col(quoted(column))
    row_count = count("*") if times is None else F.sum(quoted(times))
    counts = (
        table.filter(value.isNotNull())
        .groupBy(value.alias("value"))
        .agg(row_count.alias("row_count"))
    )
    return sort_rows(counts, desc("row_count"))
