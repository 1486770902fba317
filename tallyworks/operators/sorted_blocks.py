"""Positional row lookup within sorted groups, without sorting a whole group in one task.

Exact quantiles and ntiles both build on this. Rows are sorted across the cluster and split into
fixed-size blocks. Cumulative block totals identify the block containing each target position, and
only those blocks are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from tallyworks.session import new_work_dir

# A block holds at most 2**BLOCK_BITS rows.
BLOCK_BITS = 14

# Maximum number of target blocks to push down as an IN filter, so the scan can skip the rest.
_MOST_NAMED_BLOCKS = 10_000


class SortedBlocks:
    """A DataFrame sorted by ``group`` and ``order``, where each row spans ``weight`` positions.

    ``order`` must be a total order within each group, so the sort can split a group at any row.
    """

    def __init__(
        self, df: DataFrame, group: str, order: Sequence[Column], weight: Column
    ):
        self._group = group
        self._weight = weight
        # The IDs increase in sort order but depend on Spark's sampled range partition boundaries,
        # so write them out once to give all downstream steps the same values.
        indexed_df = df.orderBy(group, *order).withColumn(
            "_id", monotonically_increasing_id()
        )
        blocks_df = indexed_df.withColumn("_block", shiftright("_id", BLOCK_BITS))
        work_dir = new_work_dir(df.sparkSession, "sorted")
        blocks_df.write.parquet(work_dir)
        self._rows = df.sparkSession.read.schema(blocks_df.schema).parquet(work_dir)

    def locate(
        self, positions_fn: Callable[[Column], Sequence[Column]], **sums: Column
    ) -> DataFrame:
        """Return one row per block that contains a target position, with its ``group_size``.

        ``positions_fn`` maps a group's size to its zero-based target positions. Each entry in
        ``sums`` is an additive aggregate whose group total is also included in the output.
        """
        # These windows process one row per block, about 1/16,000 of the rows in a large group.
        block_window = Window.partitionBy(self._group).orderBy("_block")
        group_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        agg_exprs = {"group_size": F.sum(self._weight), **sums}
        end = F.sum("group_size").over(block_window)
        ranges_df = (
            self._rows.groupBy(self._group, "_block")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .select(
                self._slot(),
                (end - col("group_size")).alias("_start"),
                end.alias("_end"),
                *(F.sum(name).over(group_window).alias(name) for name in agg_exprs),
            )
        )
        target_positions = F.filter(
            array_distinct(array(*positions_fn(col("group_size")))),
            lambda position: (position >= col("_start")) & (position < col("_end")),
        )
        located_df = ranges_df.select(
            "_slot", "_start", target_positions.alias("_wanted"), *agg_exprs
        )
        return located_df.filter(size("_wanted") > 0)

    def fetch(self, located_df: DataFrame) -> DataFrame:
        """Return the row at each position in ``located_df``, with ``position`` and group totals."""
        cumulative_weight = F.sum(self._weight).over(
            Window.partitionBy("_slot").orderBy("_id")
        )
        position, end = col("position"), col("_end")
        df = self._rows
        located_arrow = located_df.limit(_MOST_NAMED_BLOCKS + 1).toArrow()
        if len(located_arrow) <= _MOST_NAMED_BLOCKS:
            block_ids = {slot["_block"] for slot in located_arrow["_slot"].to_pylist()}
            df = df.filter(f"_block IN ({', '.join(map(str, block_ids)) or 'NULL'})")
            located_df = broadcast(
                df.sparkSession.createDataFrame(located_arrow, located_df.schema)
            )
        return (
            df.select("*", self._slot())
            .join(located_df, "_slot")
            .withColumn("_end", col("_start") + cumulative_weight)
            .withColumn("position", explode("_wanted"))
            .filter((position >= end - self._weight) & (position < end))
            .drop("_slot", "_block", "_id", "_start", "_end", "_wanted")
        )

    def _slot(self) -> Column:
        """Return the (group, block) join key. Using a struct makes the join null-safe."""
        return struct(self._group, "_block").alias("_slot")
