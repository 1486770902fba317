"""Canonical, length-limited Huffman coding of token ids."""

from __future__ import annotations

import numpy as np

from tallyworks.llm.batches import lengths_to_offsets

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses package-merge (Larmore and Hirschberg, 1990). A single symbol gets a one-bit code.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot be given codes of up to {max_bits} bits."
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    symbols_by_count = np.argsort(counts, kind="stable")
    leaves = counts[symbols_by_count]
    level = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[symbols_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman code defined by its code lengths, assigned in order of length, then token id.

    Bits are written most significant first, and payloads are padded to whole 32-bit words.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        tokens, lengths = tokens[order], lengths[order]
        max_length = int(lengths.max(initial=1))
        pattern_counts = 1 << (max_length - lengths)
        self._unused_bits = np.uint64(64 - max_length)

        self._length_of = np.zeros(tokens.max(initial=0) + 1, np.uint8)
        self._length_of[tokens] = lengths
        self._code_of = np.zeros(len(self._length_of), np.uint64)
        self._code_of[tokens] = (
            lengths_to_offsets(pattern_counts)[:-1].astype(np.uint64)
            << self._unused_bits
        )

        self._token_at = np.repeat(tokens.astype("<u4"), pattern_counts)
        self._length_at = np.repeat(lengths.astype(np.uint8), pattern_counts)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` into a payload and the bit offsets of its blocks and its end."""
        bit_offsets = lengths_to_offsets(self._length_of[ids])
        starts = bit_offsets[:-1]
        shifted_codes = self._code_of[ids] >> (starts & 31).view(np.uint64)
        # Codes that start in the same word never overlap, but may spill into the next word.
        first_code_indices = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 32))
        word_pairs = np.bitwise_or.reduceat(shifted_codes, first_code_indices)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        payload = words[: (bit_offsets[-1] + 31) // 32].astype(">u4").tobytes()
        return payload, np.append(starts[::block_tokens], bit_offsets[-1])

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_tokens: int, count: int
    ) -> np.ndarray:
        """Decode ``count`` ids from any contiguous range of blocks delimited by ``checkpoints``.

        Blocks are independent, so each step decodes the next id of every block at once.
        """
        words = np.frombuffer(payload + bytes(4), ">u4").astype(np.uint64)
        word_pairs = (words[:-1] << np.uint64(32)) | words[1:]
        cursors = checkpoints[:-1].astype(np.int64)
        last_block_size = count - (len(cursors) - 1) * block_tokens
        ids = np.zeros((min(block_tokens, count), len(cursors)), "<u4")
        for step, row in enumerate(ids):
            active_cursors = cursors if step < last_block_size else cursors[:-1]
            lookahead = word_pairs.take(active_cursors >> 5, mode="clip") << (
                active_cursors & 31
            ).view(np.uint64)
            pattern = (lookahead >> self._unused_bits).view(np.int64)
            row[: len(active_cursors)] = self._token_at.take(pattern, mode="clip")
            active_cursors += self._length_at.take(pattern, mode="clip")
        if not np.array_equal(cursors, checkpoints[1:]):
            raise ValueError("A block of token ids does not end at its checkpoint.")
        return ids.T.ravel()[:count]
