"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Two documents are connected by an edge if the Hamming distance between their 64-bit fingerprints is
at most ``max_distance``. Fingerprints are bucketed using a family of bit masks constructed so that
every such pair collides under at least one mask, so no edge is missed (Pagh, "Locality-sensitive
Hashing without False Negatives", 2016). Fingerprints are deduplicated before the search, which
never shuffles the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
    xxhash64,
)

from tallyworks.llm import frames
from tallyworks.llm.components import (
    EDGE_SCHEMA,
    build_spanning_forest,
    with_connected_components,
)
from tallyworks.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms a single shingle; a null text or one without words has
    fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``component_key``.
    ``component_id`` is the smallest non-null ID in the component, including the row's own, or null
    if there is none. Null and empty texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved, texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprint_col = fingerprint(frames.text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        docs.select(frames.doc_id(), frames.row_key(), fingerprint_col)
    )
    return group_fingerprints(fingerprinted, max_distance=max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` component.

    The row with the smallest ID is kept; a null ID is kept only if the component has no other.
    Ties on the ID are broken by a hash of the text, and identical rows are deduplicated.
    """
    components = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    candidates = components.filter(has_min_id)
    duplicate_keys = components.filter(~has_min_id).select("row_key")
    tied_components = materialize(
        candidates.groupBy("component_key").count().filter(col("count") > 1)
    )
    if tied_components.isEmpty():
        return frames.exclude_rows(docs, duplicate_keys)

    tied_keys = frames.join_lookup(candidates, tied_components, "component_key").select(
        "row_key", "component_key"
    )
    tied_keys = materialize(tied_keys.distinct())
    resolved_ties = (
        frames.join_lookup(
            frames.nest_row(docs, frames.row_key()), tied_keys, "row_key"
        )
        .groupBy("component_key")
        .agg(min_by("row", struct("row_key", col("row").cast("string"))).alias("row"))
    )
    untied_docs = frames.exclude_rows(
        docs, duplicate_keys.union(tied_keys.select("row_key"))
    )
    return untied_docs.union(resolved_ties.select("row.*"))


def group_fingerprints(
    df: DataFrame, *, max_distance: int = MAX_HAMMING_DISTANCE, bucket_size: int = 512
) -> DataFrame:
    """Add component columns to a materialized ``df`` that has ``doc_id`` and ``fingerprint``.

    A bucket with more than ``bucket_size`` distinct fingerprints is split by another covering
    family over the bits in which they can still differ. This bounds the work per bucket without
    losing any edges.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "The distance must be at least 0, and a bucket hold 2 ** distance rows."
        )
    agg_exprs = [F.min("doc_id").alias("least_id"), F.count("*").alias("copies")]
    distinct_fingerprints = materialize(df.groupBy("fingerprint").agg(*agg_exprs))
    edges = (
        _assign_buckets(distinct_fingerprints, max_distance, bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_bucket_edges, max_distance), EDGE_SCHEMA)
    )
    # Most fingerprints occur once and represent their own component, so omit them from the lookup.
    default_key = xxhash64("fingerprint")
    is_representative = equal_null("component_id", "least_id") & (
        col("component_key") == default_key
    )
    components = with_connected_components(
        distinct_fingerprints, "fingerprint", "least_id", edges
    )
    components = materialize(
        components.filter(~is_representative | (col("copies") > 1)).drop(
            "least_id", "copies"
        )
    )
    return frames.join_lookup(df, components, "fingerprint", "left").select(
        *df.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_key", default_key).alias("component_key"),
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_bits``.

    Any ``max_distance`` free bits are disjoint from at least one mask. Each free bit is assigned a
    nonzero binary vector of length ``max_distance + 1``, and the mask for a vector selects the bits
    whose assigned vector has an odd dot product with it. There are too few differing bits to span
    the space, so some vector has an even dot product with all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = list(zip((bit for bit in bits if not fixed_bits & bit), cycle(vectors)))
    return [
        fixed_bits
        + sum(
            bit
            for bit, bit_vector in free_bits
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return one row per fingerprint and LSH ``bucket``, splitting buckets over ``bucket_size``.

    Each level fixes over half of the remaining bits, so only a few levels and masks are needed.
    """
    df, masks, level_dfs = (
        distinct_fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        child_masks = map_from_arrays(
            lit(masks).cast("array<bigint>"),
            lit([build_covering_masks(max_distance, mask) for mask in masks]),
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        df = df.withColumn("mask", explode(child_masks[col("mask")]))
        df = df.withColumn("bucket", xxhash64(lit(len(level_dfs)), "mask", masked_bits))
        oversized_buckets = materialize(
            df.groupBy("bucket").count().filter(col("count") > bucket_size)
        )
        if oversized_buckets.isEmpty():
            level_dfs.append(df)
            break
        level_dfs.append(
            frames.join_lookup(df, oversized_buckets, "bucket", "left_anti")
        )
        df = materialize(
            frames.join_lookup(df, oversized_buckets, "bucket", "left_semi")
        )
        masks = [row.mask for row in df.select("mask").distinct().collect()]
    level_dfs = [
        level_df.select("bucket", "fingerprint", "least_id") for level_df in level_dfs
    ]
    return reduce(DataFrame.union, level_dfs)


def _find_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket of a sorted partition and yield one edge per node."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        buckets = rows["bucket"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        carryover = [rows[int(np.searchsorted(buckets, buckets[-1])) :]]
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        active_indices = np.arange(len(rows))
        left = []
        right = []
        for offset in count(1):
            active_indices = active_indices[
                active_indices + offset < bucket_ends[active_indices]
            ]
            diff_bits = (
                fingerprints[active_indices] ^ fingerprints[active_indices + offset]
            ).view(np.uint64)
            left.append(active_indices[np.bitwise_count(diff_bits) <= max_distance])
            right.append(left[-1] + offset)
            if not len(active_indices):
                break
        yield build_spanning_forest(
            fingerprints, rows["least_id"], np.hstack(left), np.hstack(right)
        )[1]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
