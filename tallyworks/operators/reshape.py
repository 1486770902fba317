"""Reshaping operators: explode, pivot and union."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, isnull, lit, split

from tallyworks.functions.text import trim_spaces
from tallyworks.session import materialize


def explode_comma_separated(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Explode comma-separated ``input_col`` into one row per trimmed value in ``output_col``.

    Empty and duplicate values are kept. A null input produces no rows.
    """
    exploded_df = df.withColumn(output_col, explode(split(input_col, ",")))
    return exploded_df.withColumn(output_col, trim_spaces(output_col))


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def pivot_to_matrix(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    value_col: str,
    labels: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot ``df``, unique on ``row_col`` and ``pivot_col``, into a sorted wide table.

    Missing combinations are null. Column names are the lowercased labels, with a numeric suffix on
    collisions. If ``labels`` is given, rows with other labels are ignored. Otherwise each distinct
    label becomes a column, and exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    if labels is None:
        df = materialize(df.select(row_col, pivot_col, value_col))
        labels = _collect_distinct_labels(df, pivot_col)
    else:
        labels = list(dict.fromkeys(labels))
        df = df.filter(
            col(pivot_col).isin(labels) | (isnull(pivot_col) & (None in labels))
        )
    if not labels:
        return df.select(row_col)
    pivoted_df = df.groupBy(row_col).pivot(pivot_col, labels).agg(F.max(value_col))
    return pivoted_df.toDF(
        row_col, *_make_unique_column_names(labels, taken=[row_col])
    ).orderBy(asc_nulls_last(row_col))


def _collect_distinct_labels(df: DataFrame, column: str) -> list[Any]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        df.select(column)
        .distinct()
        .orderBy(asc_nulls_last(column))
        .take(max_values + 1)
    )
    if len(label_rows) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values; name the ones to show."
        )
    return [label for (label,) in label_rows]


def _make_unique_column_names(labels: Iterable[Any], taken: Iterable[str]) -> list[str]:
    used_names = {name.lower() for name in taken}
    names = []
    for label in labels:
        base = "null" if label is None else str(label).lower() or "empty"
        candidates = itertools.chain(
            [base], (f"{base}_{n}" for n in itertools.count(2))
        )
        names.append(next(name for name in candidates if name not in used_names))
        used_names.add(names[-1])
    return names
