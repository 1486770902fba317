"""Distributed ntile computation over an entire DataFrame.

Results match ``ntile`` over an unpartitioned window, without shuffling every row to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    row_number,
)

from tallyworks.operators.ranking import total_order_keys
from tallyworks.operators.sorted_blocks import SortedBlocks
from tallyworks.session import materialize


def ntile_start_offsets(row_count: Column, num_tiles: int) -> list[Column]:
    """Return zero-based start offsets of all tiles but the first. Earlier tiles get extra rows."""
    if num_tiles < 2:
        raise ValueError(f"At least two tiles are needed, got {num_tiles}.")
    remainder = row_count % num_tiles
    base_size = ((row_count - remainder) / num_tiles).cast("bigint")
    return [base_size * i + least(remainder, lit(i)) for i in range(1, num_tiles)]


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_tiles: int = 4
) -> DataFrame:
    """Add an ntile column for each numeric measure, ranked in ascending order.

    Ties are broken by the unique ``key``, and nulls sort last. The first row of each tile is looked
    up for all measures at once, and every row is assigned a tile by comparing it with those
    boundaries. ``df`` is read more than once, so materialize it if it is expensive to compute.
    """
    # Replace nulls with NaN, which Spark sorts after every number and treats as equal to itself.
    value_exprs = {
        name: coalesce(measure.cast("double"), lit(math.nan))
        for name, measure in measures.items()
    }
    unpivoted_df = df.select(
        col(key).alias("key"),
        posexplode(array(*value_exprs.values())).alias("measure", "value"),
    )
    blocks = SortedBlocks(
        unpivoted_df, "measure", [asc("value"), asc_nulls_last("key")], lit(1)
    )
    # Safe to collect: there are fewer located blocks and fetched rows than measures times tiles.
    boundaries = blocks.fetch(
        blocks.locate(lambda size: ntile_start_offsets(size, num_tiles))
    ).collect()
    return df.withColumns(
        {
            name: ntile_number(
                [
                    _is_at_or_after(value, col(key), row)
                    for row in boundaries
                    if row.measure == index
                ]
            )
            for index, (name, value) in enumerate(value_exprs.items())
        }
    )


def top_n_rows_with_ntile(
    df: DataFrame, output_col: str, limit: int, *sort_cols: Column, tiles: int = 4
) -> DataFrame:
    """Return the top ``limit`` rows, with each row's ntile over the full input in ``output_col``.

    The tile depends only on a row's position and the row count, so only the top rows are numbered.
    """
    df = materialize(df)
    sort_keys = total_order_keys(df, *sort_cols)
    start_offsets = ntile_start_offsets(lit(df.count()), tiles)
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .withColumn(output_col, row_number().over(Window.orderBy(*sort_keys)))
        .withColumn(
            output_col,
            ntile_number([col(output_col) > offset for offset in start_offsets]),
        )
        .orderBy(*sort_keys)
    )


def ntile_number(boundary_conditions: list[Column]) -> Column:
    """Return the one-based tile number: one plus the number of true boundary conditions."""
    return sum(
        (cond.cast("bigint") for cond in boundary_conditions), lit(1).cast("bigint")
    )


def _is_at_or_after(value: Column, key: Column, boundary: Row) -> Column:
    key_at_or_after = (
        key.isNull() if boundary.key is None else key.isNull() | (key >= boundary.key)
    )
    return (value > boundary.value) | ((value == boundary.value) & key_at_or_after)
