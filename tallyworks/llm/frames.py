"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.joins import BROADCAST_BYTES, find_hot_keys, salted_join
from tallyworks.session import materialize, new_work_dir, apply_default_settings

# Readers load a whole row group at once, so with large values keep row groups small and check
# their size often.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}

# Each Arrow batch sent to Python is held in several copies, all of them off-heap.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a key that identifies documents even with null or reused ids. Duplicates share it."""
    return concat_ws(":", doc_id(), xxhash64(text_or_empty())).alias("row_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value between 0 and 1 that is stable across task retries."""
    return xxhash64(*keys) / 2.0**64 + 0.5


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per array element."""
    return transform(array(value), func)[0]


def nest_row(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(key, struct("*").alias("row"))


def with_unique_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique id column and materialize the result so the ids are stable across retries."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write large rows to the shared work directory as compressed Parquet and read them back."""
    path = new_work_dir(df.sparkSession, label)
    with apply_default_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, row_bytes: Column | int = 96) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast."""
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: Column | int = 96,
) -> DataFrame:
    """Join to a materialized ``lookup``, broadcasting it if small or else salting the hot keys."""
    if fits_broadcast(lookup, row_bytes):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, find_hot_keys(df, key), how)


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on :func:`row_key`, preserving all columns."""
    keys = materialize(excluded_df.select("row_key").distinct())
    return join_lookup(nest_row(docs, row_key()), keys, "row_key", "left_anti").select(
        "row.*"
    )


def with_rank(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based rank by ``order`` within each group, without a single task per group.

    Rows are sorted globally and numbered within each partition, then offset by the group's row
    count in preceding partitions. ``df`` should be materialized, ``order`` must uniquely identify
    each row, and the groups must be non-null and bounded in number.
    """
    numbered = with_unique_id(
        df.orderBy(group, *order).withColumn("_part", spark_partition_id()), "_n"
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The rows are sorted, so there is at most one run per group plus one per partition.
    runs = numbered.groupBy(group, "_part").agg(
        F.min("_n").alias("first"), count("*").alias("rows")
    )
    offset = zeroifnull(F.sum("rows").over(preceding_window)) - col("first")
    offsets = runs.select(group, "_part", offset.alias("_shift"))
    ranked = numbered.join(broadcast(offsets), [group, "_part"])
    return ranked.select(*df.columns, (col("_n") + col("_shift")).alias(name))
