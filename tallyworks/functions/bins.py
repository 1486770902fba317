"""Binning of numeric values into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyworks.functions.columns import ColumnOrName, as_column


def bin_label(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing ``value``, or null if the value is null.

    ``edges`` must be ascending, with exactly one more label than edges. Bins include their lower
    edge.
    """
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            "Bands need ascending edges and exactly one more label than edges."
        )
    value = as_column(value)
    label_expr = when(value >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value < edge, label)
    return label_expr
