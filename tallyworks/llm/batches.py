"""Conversion between Arrow batches and flat NumPy buffers inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array without nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_into_chunks(
    lengths: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``chunk_size``.

    Returns each chunk's segment index and its start offset within that segment.
    """
    chunk_counts = -(-lengths // chunk_size)
    segment_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    return (
        segment_ids,
        (np.arange(len(segment_ids)) - lengths_to_offsets(chunk_counts)[segment_ids])
        * chunk_size,
    )


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each segment delimited by ``starts``, ignoring trailing zeros."""
    lengths = np.diff(starts, append=len(values))
    if not len(lengths):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    positions = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(powers[positions] * values[starts[0] :], starts - starts[0])
    return (sums ^ (sums >> np.uint64(29))) * np.uint64(_HASH_BASE)


def iter_slices_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes``, exceeding it by less than their last value."""
    slice_ids = to_byte_buffer(values)[1][:-1] // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` each, to bound working memory."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]
