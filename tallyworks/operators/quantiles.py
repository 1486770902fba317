"""Exact quantiles per group, for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here duplicates
are aggregated to counts before the first shuffle, and the distinct values remain distributed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, col, count, desc, floor, when

from tallyworks.functions.numeric import exact_sum
from tallyworks.operators.joins import join_group_stats
from tallyworks.operators.ranking import top_n_rows
from tallyworks.operators.sorted_blocks import SortedBlocks
from tallyworks.session import materialize


class ValueDistribution:
    """The frequency of each non-null value of the numeric ``value_col``, per ``group``.

    The input is read once, on construction. Null group keys form their own group.
    """

    def __init__(self, df: DataFrame, group: str, value_col: str):
        self._group = group
        self._value = value_col
        self._counts = materialize(
            df.filter(col(value_col).isNotNull())
            .groupBy(group, value_col)
            .agg(count("*").alias("occurrences"))
        )

    def counts(self) -> DataFrame:
        """Return one row per group and value, with its count in ``occurrences``."""
        return self._counts

    def describe(
        self,
        quantiles: Mapping[str, float],
        min_size: int = 1,
        largest: int | None = None,
    ) -> DataFrame:
        """Return ``group_size``, ``mean`` and each named quantile per group.

        Groups smaller than ``min_size`` are excluded. If ``largest`` is set, only that many of the
        largest groups are kept, with ties broken by group key. Groups are counted first, so
        excluded groups are never sorted. The quantile for p is linearly interpolated at position
        p * (n - 1) of the sorted values, so 0 and 1 give the minimum and maximum.
        """
        if not all(0 <= p <= 1 for p in quantiles.values()):
            raise ValueError(f"Quantiles must lie between 0 and 1, got {quantiles}.")

        def get_bounding_positions(size: Column) -> list[Column]:
            positions = [(size - 1) * float(p) for p in quantiles.values()]
            return [
                round_fn(position)
                for position in positions
                for round_fn in (floor, ceil)
            ]

        group_sizes = self._counts.groupBy(self._group).agg(
            F.sum("occurrences").alias("size")
        )
        selected_groups = group_sizes.filter(col("size") >= min_size)
        if largest is not None:
            selected_groups = top_n_rows(selected_groups, largest, desc("size"))
        counts = join_group_stats(
            self._counts, materialize(selected_groups), self._group, "size"
        )
        blocks = SortedBlocks(
            counts.drop("size"), self._group, [asc(self._value)], col("occurrences")
        )
        return (
            blocks.fetch(
                blocks.locate(
                    get_bounding_positions, total=exact_sum(self._value, "occurrences")
                )
            )
            .groupBy(self._group, "group_size")
            .agg(
                (F.max("total") / col("group_size")).alias("mean"),
                *(self._interpolate(p).alias(name) for name, p in quantiles.items()),
            )
        )

    def _interpolate(self, probability: float) -> Column:
        position = (col("group_size") - 1) * float(probability)
        lower, upper = (
            F.max(when(col("position") == round_fn(position), col(self._value)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))
