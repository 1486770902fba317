"""Read and write a corpus as Huffman-coded token IDs, sorted by ascending ``doc_id``.

A dataset is a directory of three Parquet tables, so it works on any storage that Spark supports:

``code``
    ``token`` and ``bits``: the code lengths that define the canonical Huffman code.
``segments``
    One row per run of whole documents: its ``part``, its ``first_token`` offset within that part,
    the ``doc_ids`` and their ``doc_tokens`` counts, and the encoded ``payload``. ``checkpoints``
    holds the bit offsets of every ``block_tokens``-th token and of the end of the payload; decoding
    can start at any checkpoint.
``parts``
    ``part`` and ``part_start``, the number of tokens in all preceding parts. This table is written
    last, so an incomplete dataset cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyworks.llm import frames
from tallyworks.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from tallyworks.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tallyworks.llm.tokenizing import BATCH_BYTES, SharedTokenizer

_CODE_SCHEMA = "token bigint, bits bigint"
_PART_SCHEMA = "part int, part_start bigint"
_IDS_SCHEMA = "start bigint, n_tokens bigint, ids binary"
_SEGMENT_SCHEMA = (
    "part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, block_tokens bigint, checkpoints array<bigint>, payload binary"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    dataset_dir: str,
    *,
    max_bits: int = 20,
    block_tokens: int = 256,
    segment_tokens: int = 500_000,
) -> None:
    """Tokenize each text in full and write the encoded token IDs to a new ``dataset_dir``.

    Existing data is never overwritten. The code is optimal for the corpus-wide token counts,
    subject to a limit of ``max_bits`` per token. A null or empty text produces only the end-of-text
    token. Null document IDs sort first, ties are broken by content hash, and duplicate rows are
    preserved. A text longer than ``segment_tokens`` produces an oversized segment. Other columns
    are ignored, and empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    width = np.dtype("<u2" if tokenizer.largest_id < 2**16 else "<u4")
    tokenized = docs.select(frames.doc_id(), frames.text_or_empty()).mapInArrow(
        partial(_tokenize, tokenizer, width), "doc_id bigint, ids binary"
    )
    # The unique row ID avoids skew by letting the sort spread identical rows across tasks.
    tie_breakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    tokenized = frames.materialize_to_parquet(
        tokenized.withColumns(tie_breakers), "token-ids"
    )

    # Safe to collect: at most one row per token in the vocabulary.
    token_counts = (
        tokenized.select("ids")
        .mapInArrow(
            partial(_count, tokenizer.largest_id, width), "token bigint, count bigint"
        )
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("token")
    )
    tokens = token_counts["token"].to_numpy()
    bits = compute_code_lengths(token_counts["count"].to_numpy(), max_bits)
    _write_single_file(
        spark, {"token": tokens, "bits": bits}, _CODE_SCHEMA, f"{dataset_dir}/code"
    )

    (
        tokenized.orderBy("doc_id", *tie_breakers)
        .select(spark_partition_id().alias("part"), "doc_id", "ids")
        .mapInArrow(
            partial(
                _encode_segments, tokens, bits, width, block_tokens, segment_tokens
            ),
            _SEGMENT_SCHEMA,
        )
        .write.options(**frames.LARGE_ROW_PARQUET_OPTIONS)
        .parquet(f"{dataset_dir}/segments", compression="none")
    )

    part_sizes = (
        _read_segments(spark, dataset_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_sizes = part_sizes.toArrow().sort_by("part")
    parts = {
        "part": part_sizes["part"],
        "part_start": lengths_to_offsets(part_sizes["size"].to_numpy())[:-1],
    }
    _write_single_file(spark, parts, _PART_SCHEMA, f"{dataset_dir}/parts")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    return (
        _read_segments(spark, dataset_dir)
        .join(broadcast(_parts(spark, dataset_dir)), "part", "left")
        .mapInArrow(
            partial(_decode_segments, *_read_code_lengths(spark, dataset_dir)),
            f"doc_id bigint, {_IDS_SCHEMA}",
        )
    )


def read_token_range(
    spark: SparkSession, dataset_dir: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in ``[start, end)`` as rows of ``start``, ``n_tokens`` and ``ids``.

    This lets a training run resume from any offset. Only the parts and blocks that overlap the
    range are read and decoded. Returns one row per segment; out-of-range positions produce no rows.
    """
    parts = _parts(spark, dataset_dir)
    part_start = col("part_start")
    first_part, last_part = parts.agg(
        F.max(when(part_start <= start, col("part"))),
        F.max(when(part_start < end, col("part"))),
    ).first()
    segment_start = part_start + col("first_token")
    slice_bounds = {
        "low": greatest(start - segment_start, lit(0)),
        "high": least(end - segment_start, col("n_tokens")),
    }
    return (
        _read_segments(spark, dataset_dir)
        .drop("doc_ids", "doc_tokens")
        .filter(col("part").between(first_part or 0, last_part or 0))
        .join(broadcast(parts), "part")
        .withColumns(slice_bounds)
        .filter("low < high")
        .mapInArrow(
            partial(_decode_range, *_read_code_lengths(spark, dataset_dir)), _IDS_SCHEMA
        )
    )


def _read_code_lengths(
    spark: SparkSession, dataset_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    code_table = (
        spark.read.schema(_CODE_SCHEMA).parquet(f"{dataset_dir}/code").toArrow()
    )
    return code_table["token"].to_numpy(), code_table["bits"].to_numpy()


def _parts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the ``parts`` table, which has one row per write task and is safe to broadcast."""
    return spark.read.schema(_PART_SCHEMA).parquet(f"{dataset_dir}/parts")


def _read_segments(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{dataset_dir}/segments")


def _write_single_file(
    spark: SparkSession, columns: dict, schema: str, path: str
) -> None:
    spark.createDataFrame(pa.table(columns), schema).coalesce(1).write.parquet(path)


def _tokenize(
    tokenizer: SharedTokenizer, width: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        token_ids, offsets = tokenizer.encode(batch["text"])
        packed_ids = to_binary_array(token_ids.astype(width), offsets)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def _count(
    largest_id: int, width: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(largest_id + 1, np.int64)
    for batch in rebatch_by_bytes(batches, "ids", BATCH_BYTES):
        counts += np.bincount(
            to_byte_buffer(batch["ids"])[0].view(width), minlength=len(counts)
        )
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _encode_segments(
    tokens: np.ndarray,
    bits: np.ndarray,
    width: np.dtype,
    block_tokens: int,
    segment_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = CanonicalHuffmanCode(tokens, bits)
    tokens_written = 0
    for batch in rebatch_by_bytes(batches, "ids", segment_tokens * width.itemsize):
        data, offsets = to_byte_buffer(batch["ids"])
        token_ids = data.view(width)
        payload, checkpoints = codec.encode(token_ids, block_tokens)
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "first_token": [tokens_written],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_tokens": [np.diff(offsets) // width.itemsize],
                "block_tokens": [block_tokens],
                "checkpoints": [checkpoints],
                "payload": [payload],
            }
        )
        tokens_written += len(token_ids)


def _decode_segments(
    tokens: np.ndarray, bits: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = CanonicalHuffmanCode(tokens, bits)
    for batch in batches:
        if batch["part_start"].null_count:
            raise ValueError("The token files are unfinished: a part is not listed.")
        for segment in batch.to_struct_array():
            token_ids = codec.decode(
                segment["payload"].as_py(),
                segment["checkpoints"].values.to_numpy(),
                segment["block_tokens"].as_py(),
                segment["n_tokens"].as_py(),
            )
            offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
            segment_start = (
                segment["part_start"].as_py() + segment["first_token"].as_py()
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )


def _decode_range(
    tokens: np.ndarray, bits: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each segment's tokens in ``[low, high)``, starting from the preceding checkpoint."""
    codec = CanonicalHuffmanCode(tokens, bits)
    for batch in batches:
        for segment in map(pa.StructScalar.as_py, batch.to_struct_array()):
            low = segment["low"]
            high = segment["high"]
            block_tokens = segment["block_tokens"]
            start_block = low // block_tokens
            end_block = -(-high // block_tokens)
            checkpoints = np.array(segment["checkpoints"][start_block : end_block + 1])
            num_tokens = (
                min(end_block * block_tokens, segment["n_tokens"])
                - start_block * block_tokens
            )
            token_ids = codec.decode(
                segment["payload"], checkpoints, block_tokens, num_tokens
            )[low % block_tokens :]
            yield pa.record_batch(
                {
                    "start": [segment["part_start"] + segment["first_token"] + low],
                    "n_tokens": [high - low],
                    "ids": [token_ids[: high - low].tobytes()],
                }
            )
