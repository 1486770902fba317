"""Streaming deduplication and detection of first-seen keys.

``dropDuplicates`` on a stream shuffles every duplicate of a row to one task. These aggregates give
the same result, but combine duplicates before the shuffle. They require the update output mode, in
which a group is emitted only by batches that contain rows for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, current_timestamp

_BATCH_TIME = "_batch_time"


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses if it replays the batch."""
    return df.withColumn(_BATCH_TIME, current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that is true in a group's first batch. Needs :func:`with_batch_time`."""
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the batch where the key first appears."""
    value_aggs = (any_value(name).alias(name) for name in df.columns if name != key)
    grouped_df = (
        with_batch_time(df)
        .groupBy(key)
        .agg(is_new_group().alias("_is_new"), *value_aggs)
    )
    return grouped_df.filter("_is_new").select(df.columns)
