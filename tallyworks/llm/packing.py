"""Pack documents into fixed-length training sequences with minimal padding.

A document is only split if it exceeds the sequence length, giving full-length chunks and one
remainder. ``packing_plan`` turns the corpus-wide histogram of chunk lengths into packing
strategies. The n-th chunk of each length is then assigned to the n-th slot of that length, so
the assignment shuffles only chunk metadata, not tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_agg,
    bit_count,
    broadcast,
    col,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tallyworks.llm import frames
from tallyworks.llm.batches import to_binary_array, split_into_chunks, rebatch_by_bytes
from tallyworks.llm.packing_plan import PackingStrategy, plan_sequences
from tallyworks.llm.tokenizing import BATCH_BYTES, SharedTokenizer

MAX_SEQUENCE_LENGTH = 2048
LAYOUT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True)
class PackedCorpus:
    """A packed corpus. Token ids are little-endian unsigned 32-bit integers.

    ``layout`` has one row per chunk, keyed by ``piece``: its ``doc_id``, its ``start`` within the
    document's ``doc_tokens`` tokens, its ``length`` and ``ids_crc32``, and its ``sequence_id`` and
    ``offset``, both contiguous from 0. ``tokens`` maps each ``piece`` to its token ``ids``.
    """

    layout: DataFrame
    tokens: DataFrame
    window: int

    def pieces(self) -> DataFrame:
        """Return the layout joined with each chunk's token ``ids``."""
        return self.layout.join(self.tokens, "piece")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's ``ids``, with ``doc_ids`` and ``lengths`` for its attention mask.

        ``n_tokens`` is the token count before padding. Sequences are padded to ``window`` unless
        that count is a power of two, which is treated as a separate batch shape.
        """
        sorted_chunks = sort_array(
            array_agg(struct("offset", "doc_id", "length", "ids"))
        )
        n_tokens = col("n_tokens")
        padded_length = (
            when(bit_count(n_tokens) == 1, n_tokens).otherwise(self.window).cast("int")
        )
        concatenated_ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return (
            self.pieces()
            .groupBy("sequence_id")
            .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
            .select(
                "sequence_id",
                "n_tokens",
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.length").alias("lengths"),
                rpad(
                    concatenated_ids,
                    padded_length * 4,
                    lit(pad_id.to_bytes(4, "little")),
                ).alias("ids"),
            )
        )


def pack_sequences(
    docs_df: DataFrame,
    tokenizer: SharedTokenizer,
    *,
    window: int = MAX_SEQUENCE_LENGTH,
    depth: int = 3,
) -> PackedCorpus:
    """Pack documents into sequences of at most ``window`` tokens, using every token exactly once.

    The least-squares step combines up to ``depth`` chunks per sequence. A null or empty text
    yields only the EOS token. Rows with null or duplicate ids are packed normally, and chunks of
    equal length are assigned in order of id and content. Other columns are ignored, and empty
    input produces no sequences.
    """
    if window < 1 or depth < 1:
        raise ValueError("A sequence must hold at least one token and one piece.")
    chunks_df = docs_df.select(frames.doc_id(), frames.text_or_empty()).mapInArrow(
        partial(_tokenize_and_chunk, tokenizer, window), _CHUNK_SCHEMA
    )
    id_columns = {"ids_crc32": crc32("ids"), "piece": monotonically_increasing_id()}
    chunks_df = frames.materialize_to_parquet(
        chunks_df.withColumns(id_columns), "pieces"
    )

    # The histogram and slot table are bounded by the sequence length, regardless of corpus size.
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = _build_slot_table(
        docs_df.sparkSession, plan_sequences(histogram, window, depth=depth)
    )
    sort_columns = ["doc_id", "start", "ids_crc32", "piece"]
    ranked_df = frames.with_rank(chunks_df.drop("ids"), "length", sort_columns, "rank")
    joined_df = ranked_df.join(broadcast(slots_df), "length")
    layout_df = joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        *chunks_df.drop("ids").columns,
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )
    return PackedCorpus(layout_df, chunks_df.select("piece", "ids"), window)


def _build_slot_table(
    spark: SparkSession, strategies: Sequence[PackingStrategy]
) -> DataFrame:
    """Build a lookup table from chunk length and rank range to first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for strategy in strategies:
        offset = 0
        for length, count in strategy.contents:
            first_rank = next_rank[length]
            next_rank[length] += count * strategy.sequences
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += strategy.sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _tokenize_and_chunk(
    tokenizer: SharedTokenizer, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        doc_indices, starts = split_into_chunks(doc_tokens, window)
        chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )
