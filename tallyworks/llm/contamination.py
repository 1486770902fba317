"""Detect benchmark contamination in training documents, allowing for word substitutions.

Both sides are hashed with spaced seeds: fixed masks that ignore some word positions. The masks are
chosen so that every overlap within the tolerance shares at least one seed, so none is missed. The
two sides are joined on seed, and each candidate is verified by comparing the surrounding words.

The corpus is scanned once and its texts are never shuffled. A Bloom filter of the benchmark's seeds
drops nearly all document seeds during the scan; the rest are shuffled with a short hashed excerpt.

Phrases common to many items, such as "which of the following is", would pair each of those items
with every document that uses them. These hot seeds are excluded from the join. The windows around
them are rehashed with masks strict enough that any match is an overlap, so one item per window is
sufficient.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyworks.llm import frames
from tallyworks.llm.batches import (
    split_into_chunks,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from tallyworks.llm.spaced_seeds import (
    HashedWords,
    build_bloom_filter,
    masks_cover_window,
    build_case_folding_table,
    build_strict_masks,
    compute_window_seeds,
)
from tallyworks.session import materialize

_HASHED_SCHEMA = "words array<bigint>, seeds array<struct<seed: bigint, place: bigint>>"
_SEED_SCHEMA = "seed bigint, is_whole boolean"
_BATCH_BYTES = 256 * 1024
_WINDOW_BATCH_SIZE = 1024

# Seed hits in the same block of this many document words share one excerpt.
_EXCERPT_WORDS = 64


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``window`` consecutive item words with up to ``substitutions`` replaced.

    An item shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words never match, since they could occur by chance. In ``masks``, a 0 marks an
    ignored position. Words are runs of letters and digits, compared case-insensitively.
    """

    window: int = 13
    substitutions: int = 3
    min_words: int = 8
    masks: tuple[str, ...] = (
        "1111101",
        "11010111",
        "111001011",
        "1101000111",
        "11100011001",
    )

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError("A mask is made of 1 and 0, and starts and ends with 1.")
        tolerances = ((self.window, self.substitutions), (self.min_words, 0))
        if not all(
            masks_cover_window(self.masks, *tolerance) for tolerance in tolerances
        ):
            raise ValueError(
                "These masks would miss some overlaps within the tolerance."
            )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    filter_bytes: int = 32 * 1024 * 1024,
    crowd: int = 32,
) -> DataFrame:
    """Return one row per alignment between a document and an item of ``benchmark``.

    The output has ``doc_id``, ``row_key``, ``item_id``, ``item_words`` and the zero-based document
    word range from ``first_word`` to ``end_word`` (exclusive). Texts are searched in full whatever
    their length, and null or empty texts match nothing. Duplicate documents are reported once, and
    items with identical words are deduplicated to the smallest id. Null ids are preserved, other
    columns are ignored, and the result is empty if either input is empty.

    Every overlapping window of a document is covered by some row. If its wording occurs more than
    ``crowd`` times in the benchmark, only the item with the smallest id may be reported.
    """
    folding = build_case_folding_table()
    items = benchmark.select(
        col("item_id").cast("bigint"), frames.text_or_empty()
    ).mapInArrow(
        partial(_hash_items, rule, folding), f"item_id bigint, {_HASHED_SCHEMA}"
    )
    items = items.filter(size("words") >= rule.min_words).groupBy("words", "seeds")
    items = frames.with_unique_id(items.agg(F.min("item_id").alias("item_id")), "item")
    item_seeds = items.select(inline("seeds"))
    bloom = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds, filter_bytes)
    )

    excerpts = docs.select(
        frames.doc_id(), frames.row_key(), frames.text_or_empty()
    ).mapInArrow(
        partial(_extract_candidate_excerpts, rule, folding, bloom),
        f"doc_id bigint, row_key string, excerpt_start bigint, {_HASHED_SCHEMA}",
    )
    excerpts = frames.with_unique_id(excerpts, "excerpt")
    alignments = (
        _find_candidate_matches(excerpts, items, rule, filter_bytes, crowd)
        .select("excerpt", "item", (col("item_place") - col("place")).alias("shift"))
        .distinct()
        .join(excerpts.drop("seeds"), "excerpt")
    )
    passages = items.select("item", "item_id", col("words").alias("passage"))
    candidates = frames.join_lookup(
        alignments, passages, "item", row_bytes=size("passage") * 8 + 64
    )
    return _verify_candidates(candidates, rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``doc_id`` and a ``contaminated`` flag for each row of ``docs``.

    ``n_overlaps`` is the document's row count in :func:`find_overlaps`. ``item_id``,
    ``first_word``, ``end_word`` and ``item_share`` (the fraction of the item covered) describe its
    longest overlap.
    """
    first_word = col("first_word")
    end_word = col("end_word")
    item_share = ((end_word - first_word) / col("item_words")).alias("item_share")
    longest = F.min(
        struct(
            (first_word - end_word).alias("rank"),
            "item_id",
            first_word,
            end_word,
            item_share,
        )
    )
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(count("*").alias("n_overlaps"), longest.alias("longest"))
    )
    doc_keys = docs.select(frames.doc_id(), frames.row_key())
    return frames.join_lookup(
        doc_keys, materialize(overlap_stats), "row_key", "left"
    ).select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        zeroifnull("n_overlaps").alias("n_overlaps"),
        *(f"longest.{name}" for name in ("item_id", "first_word", "end_word")),
        zeroifnull("longest.item_share").alias("item_share"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap the benchmark, leaving all other rows unchanged."""
    return frames.exclude_rows(docs, find_overlaps(docs, benchmark, rule))


def _find_candidate_matches(
    excerpts: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    filter_bytes: int,
    crowd: int,
) -> DataFrame:
    """Return candidate matches between (``excerpt``, ``place``) and (``item``, ``item_place``)."""

    def join_on_seed(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("place", "item_place")
        return frames.join_lookup(left, right, "seed").drop("seed")

    excerpt_seeds = excerpts.select("excerpt", inline("seeds"))
    item_seeds = items.select("item", inline("seeds"))
    hot_seeds = materialize(
        item_seeds.groupBy("seed").count().filter(col("count") > crowd)
    )
    if hot_seeds.isEmpty():
        return join_on_seed(excerpt_seeds, item_seeds)

    rare_seeds = materialize(
        frames.join_lookup(item_seeds, hot_seeds, "seed", "left_anti")
    )
    excerpt_windows = _extract_hot_seed_windows(hot_seeds, excerpts, "excerpt", rule)
    item_windows = _extract_hot_seed_windows(hot_seeds, items, "item", rule)
    strict_matches = _find_strict_matches(
        excerpt_windows, item_windows, rule, filter_bytes
    )
    return join_on_seed(excerpt_seeds, rare_seeds).unionByName(strict_matches)


def _extract_hot_seed_windows(
    hot_seeds: DataFrame, texts: DataFrame, id_col: str, rule: OverlapRule
) -> DataFrame:
    """Explode ``texts`` into each ``window`` that may contain a hot seed, starting at ``place``.

    A window that extends past the end of its text is truncated.
    """
    position = col("place")
    max_offset = rule.window - min(map(len, rule.masks))
    starts = sequence(greatest(position - max_offset, lit(0)), position)
    return (
        frames.join_lookup(
            texts.select(id_col, inline("seeds")), hot_seeds, "seed", "left_semi"
        )
        .groupBy(id_col)
        .agg(array_distinct(flatten(collect_set(starts))).alias("places"))
        .join(texts.drop("seeds"), id_col)
        .withColumn("place", explode("places"))
        .withColumn("window", F.slice("words", position + 1, rule.window))
    )


def _find_strict_matches(
    excerpt_windows: DataFrame,
    item_windows: DataFrame,
    rule: OverlapRule,
    filter_bytes: int,
) -> DataFrame:
    """Match each excerpt window to the first overlapping item, searching duplicates only once."""
    masks = build_strict_masks(rule.window, rule.substitutions, rule.min_words)
    item_match = struct("item_id", "item", col("place").alias("item_place")).alias(
        "partner"
    )
    first_match = F.min("partner").alias("partner")
    is_full_window = size("window") == least(size("words"), lit(rule.window))
    item_windows = (
        item_windows.filter(is_full_window)
        .select(item_match, "window")
        .groupBy("window")
        .agg(first_match)
    )
    item_seeds = _with_seeds(item_windows, masks, None).filter("is_whole")
    item_seeds = materialize(item_seeds.groupBy("seed").agg(first_match))
    bloom = excerpt_windows.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds, filter_bytes)
    )

    excerpt_windows = excerpt_windows.select(
        "excerpt", "place", "window", xxhash64("window").alias("wording")
    )
    excerpt_seeds = _with_seeds(
        excerpt_windows.select("wording", "window").distinct(), masks, bloom
    )
    matches = (
        frames.join_lookup(excerpt_seeds, item_seeds, "seed")
        .groupBy("wording")
        .agg(first_match)
    )
    return frames.join_lookup(excerpt_windows, materialize(matches), "wording").select(
        "excerpt", "place", "partner.item", "partner.item_place"
    )


def _with_seeds(
    windows: DataFrame, masks: Sequence[str], bloom: Broadcast | None
) -> DataFrame:
    """Replace each ``window`` with one ``seed`` per mask, flagging seeds that span all of it."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _WINDOW_BATCH_SIZE):
                chunk = batch.slice(start, _WINDOW_BATCH_SIZE)
                row_indices, *seed_columns = compute_window_seeds(
                    chunk["window"], masks, bloom and bloom.value
                )
                chunk = chunk.drop_columns("window").take(row_indices)
                yield pa.record_batch([*chunk.columns, *seed_columns], schema.names)

    schema = StructType(
        [*windows.drop("window").schema, *StructType.fromDDL(_SEED_SCHEMA)]
    )
    return windows.mapInArrow(hash_windows, schema)


def _verify_candidates(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare aligned excerpt and passage windows, and merge those within the tolerance."""
    shift = col("shift")
    start = col("start")
    item_words = size("passage")
    width = least(item_words, lit(rule.window))
    min_start = greatest(-shift, lit(0))
    max_start = least(size("words"), item_words - shift) - width
    starts = when(min_start <= max_start, sequence(min_start, max_start))
    mismatches = zip_with(
        F.slice("words", start + 1, width),
        F.slice("passage", start + shift + 1, width),
        lambda doc_word, item_word: doc_word != item_word,
    )
    max_mismatches = when(item_words >= rule.window, rule.substitutions).otherwise(0)
    first_word = col("excerpt_start") + start
    return (
        candidates.withColumn("start", explode(starts))
        .filter(size(array_remove(mismatches, False)) <= max_mismatches)
        .withColumns(
            {"item_words": item_words, "diagonal": col("excerpt_start") - shift}
        )
        .groupBy("doc_id", "row_key", "item", "item_id", "item_words", "diagonal")
        .agg(
            F.min(first_word).alias("first_word"),
            F.max(first_word + width).alias("end_word"),
        )
        .drop("item", "diagonal")
    )


def _hash_items(
    rule: OverlapRule, folding: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        words = HashedWords.of(items["text"], folding)
        item_indices, positions, seeds = words.seeds(rule.masks)
        columns = _build_hashed_columns(
            words, words.offsets[:-1], words.offsets[1:], item_indices, positions, seeds
        )
        yield pa.record_batch({"item_id": items["item_id"], **columns})


def _extract_candidate_excerpts(
    rule: OverlapRule,
    folding: np.ndarray,
    bloom: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts that cover every window containing a seed that passes the Bloom filter."""
    for docs in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        words = HashedWords.of(docs["text"], folding)
        doc_indices, positions, seeds = words.seeds(rule.masks, bloom.value)
        if not len(seeds):
            continue
        block_starts = (
            positions - (positions - words.offsets[doc_indices]) % _EXCERPT_WORDS
        )
        _, first_indices, excerpt_indices = np.unique(
            block_starts, return_index=True, return_inverse=True
        )
        doc_indices = doc_indices[first_indices]
        last_hits = np.maximum.reduceat(positions, first_indices)
        starts = np.maximum(
            positions[first_indices] - rule.window, words.offsets[doc_indices]
        )
        ends = np.minimum(last_hits + rule.window, words.offsets[doc_indices + 1])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "row_key": docs["row_key"].take(doc_indices),
                "excerpt_start": starts - words.offsets[doc_indices],
                **_build_hashed_columns(
                    words, starts, ends, excerpt_indices, positions, seeds
                ),
            }
        )


def _build_hashed_columns(
    words: HashedWords,
    starts: np.ndarray,
    ends: np.ndarray,
    seed_span_indices: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
) -> dict[str, pa.Array]:
    """Build list columns holding the word hashes and the seeds of each span of ``words``."""
    word_span_indices, word_offsets = split_into_chunks(ends - starts, 1)
    hashes = words.hashes[starts[word_span_indices] + word_offsets].view(np.int64)
    seed_structs = pa.StructArray.from_arrays(
        [seeds, positions - starts[seed_span_indices]], ["seed", "place"]
    )
    seed_counts = np.bincount(seed_span_indices, minlength=len(starts))
    return {
        "words": pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), hashes),
        "seeds": pa.ListArray.from_arrays(
            lengths_to_offsets(seed_counts), seed_structs
        ),
    }
