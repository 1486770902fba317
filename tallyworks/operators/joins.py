"""Skew-resistant joins, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    grouping,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tallyworks.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 24

# Approximate row count at which a key is considered hot, and its expected count in the sample.
HOT_KEY_ROWS = 20_000
_MIN_HOT_KEY_SAMPLES = 20

# Keys outside the top 100 each hold under 1% of the rows. Adaptive query execution splits those.
_MAX_HOT_KEYS = 100


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the values of ``key``, including null, that have very high row counts.

    Counts are estimated from a sample. This only affects a join's partitioning, not its result.
    """
    return hot_keys_of(df, [key])[key]


def hot_keys_of(df: DataFrame, keys: Sequence[str]) -> dict[str, list[Any]]:
    """Find hot keys for several columns in a single scan. See :func:`find_hot_keys`."""
    hot_key_counts = (
        df.select(*keys)
        .sample(min(_MIN_HOT_KEY_SAMPLES / HOT_KEY_ROWS, 1.0), seed=0)
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            count("*").alias("_sightings"), array(*map(grouping, keys)).alias("_unused")
        )
        .filter(col("_sightings") >= _MIN_HOT_KEY_SAMPLES)
        .orderBy(desc("_sightings"))
        .take(_MAX_HOT_KEYS * len(keys))
    )
    return {
        key: [row[key] for row in hot_key_counts if not row["_unused"][index]]
        for index, key in enumerate(keys)
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence[Any],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Inner, left or semi join to a ``lookup_df`` with one row per ``key``, salting the hot keys.

    The rows of each ``hot`` key are distributed across all shuffle partitions, and its lookup row
    is replicated for each salt. Adaptive query execution is not sufficient here: it detects skew
    by compressed size, so a large number of nearly identical rows looks small.

    The salt is derived from ``spread_by``, a column that varies within a key. Exact duplicates have
    no such column, so the default is the source partition id. Unlike a random salt, it is stable
    across task retries, but Spark cannot push later filters below it.
    """
    if not hot:
        return df.join(lookup_df, key, how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isNull() | col(key).isin(*hot)
    salt_source = F.hash(spread_by) if spread_by else spark_partition_id()
    salt = when(is_hot, pmod(salt_source, num_salts)).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    key: str,
    size: str,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join rows to their group's statistics without shuffling the large groups.

    ``stats_df`` must be a stored or materialized table of scalar columns with one row per ``key``,
    where the ``size`` column is the group's row count. It is broadcast if its estimated size fits
    in ``broadcast_bytes``. Otherwise, statistics are broadcast for as many of the largest groups as
    fit, and only the rest are shuffled: if m groups fit, no shuffled group exceeds 1/m of the rows.

    The join is null-safe. ``df`` may be a streaming DataFrame.
    """
    group_count, max_row_bytes = _estimate_size(stats_df)
    max_broadcast_rows = broadcast_bytes // max_row_bytes
    if group_count <= max_broadcast_rows:
        return _join_null_safe(df, broadcast(stats_df), key)
    largest_groups = broadcast(
        materialize(stats_df.orderBy(desc(size), key).limit(max_broadcast_rows))
    )
    small_groups_df = _join_null_safe(df, largest_groups, key, "left_anti")
    large_groups_df = _join_null_safe(df, largest_groups, key)
    return large_groups_df.unionByName(_join_null_safe(small_groups_df, stats_df, key))


def _join_null_safe(
    df: DataFrame, stats_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    right_key = f"_other_{key}"
    right_df = stats_df.withColumnRenamed(key, right_key)
    return df.join(right_df, col(key).eqNullSafe(col(right_key)), how).drop(right_key)


def _estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an upper bound on the row size in bytes."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    string_bytes = octet_length(concat_ws("", *string_cols))
    row_count, max_string_bytes = df.agg(count("*"), F.max(string_bytes)).first()
    return row_count, (max_string_bytes or 0) + _BYTES_PER_FIELD * len(df.columns)


def compute_key_coverage(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Count the rows of ``left`` by how they would match on ``key``, without running the join.

    Returns one row: ``row_count``, broken down into ``null_key``, ``unmatched``, ``matched_once``
    and ``matched_many``. Both sides are aggregated to per-key counts in a single shuffle. Pass
    precomputed counts as ``key_counts``, with the key, ``left_rows`` and ``partners`` columns.
    """
    if key_counts is None:
        tagged_keys = left.select(key, lit(1).alias("on_left")).unionByName(
            right.select(key, lit(0).alias("on_left"))
        )
        key_counts = tagged_keys.groupBy(key).agg(
            F.sum("on_left").alias("left_rows"),
            (count("*") - F.sum("on_left")).alias("partners"),
        )
    match_count = when(col(key).isNotNull(), col("partners"))
    conditions = {
        "row_count": lit(True),
        "null_key": match_count.isNull(),
        "unmatched": match_count == 0,
        "matched_once": match_count == 1,
        "matched_many": match_count > 1,
    }
    return key_counts.agg(
        *(
            zeroifnull(F.sum(when(condition, col("left_rows")))).alias(name)
            for name, condition in conditions.items()
        )
    )
