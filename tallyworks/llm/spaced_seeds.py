"""Vectorized spaced-seed hashing of word sequences, using masks with wildcard positions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

from tallyworks.llm.batches import lengths_to_offsets, hash_segments

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)

_BLOOM_NUM_HASHES = 4
_BLOOM_BITS_PER_SEED = 64


def masks_cover_window(
    masks: Sequence[str], window_size: int, num_substitutions: int
) -> bool:
    """Check that some mask still matches for every set of substituted positions in a window."""
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(window_size - len(mask) + 1)
    ]
    return all(
        any(not shifted_mask & sum(substituted_bits) for shifted_mask in shifted_masks)
        for substituted_bits in combinations(
            [1 << i for i in range(window_size)], num_substitutions
        )
    )


def build_strict_masks(
    window_size: int, num_substitutions: int, min_length: int
) -> list[str]:
    """Build one mask per set of substituted positions, plus one per shorter exact-match length."""
    spaced_masks = [
        "".join("0" if i in substituted_positions else "1" for i in range(window_size))
        for substituted_positions in combinations(range(window_size), num_substitutions)
    ]
    return spaced_masks + ["1" * length for length in range(min_length, window_size)]


def build_case_folding_table() -> np.ndarray:
    """Map Unicode BMP letters, marks and numbers to lowercase, and all other code points to 0."""
    characters = map(chr, range(0x10000))
    folded = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN") for c in characters
    )
    return np.fromiter(folded, np.uint16)


@dataclass(frozen=True)
class HashedWords:
    """The concatenated word hashes of n texts, with n + 1 offsets marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding_table: np.ndarray) -> HashedWords:
        """Hash the words in ``texts``: runs of characters that are nonzero in ``folding_table``."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(" ".join(["", *strings]).encode("utf-32-le"), "<u4")
        folded = folding_table.take(code_points, mode="clip")
        is_unspaced = (folded >= _UNSPACED_SCRIPT_RANGE[0]) & (
            folded <= _UNSPACED_SCRIPT_RANGE[1]
        )
        is_boundary = (folded[:-1] == 0) | is_unspaced[:-1] | is_unspaced[1:]
        word_starts = np.flatnonzero(is_boundary & (folded[1:] != 0)) + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
        return cls(
            hash_segments(folded, word_starts),
            np.searchsorted(word_starts, text_starts),
        )

    def seeds(
        self, masks: Sequence[str], bloom_filter: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of every mask placement, sorted by position.

        If ``bloom_filter`` is given, only seeds that pass it are returned.
        """
        text_indices, positions, seeds = map(
            np.concatenate, zip(*self._seeds_by_mask(masks, bloom_filter))
        )
        order = np.argsort(positions, kind="stable")
        return text_indices[order], positions[order], seeds[order].view(np.int64)

    def _seeds_by_mask(
        self, masks: Sequence[str], bloom_filter: np.ndarray | None
    ) -> Iterator[tuple]:
        for mask in masks:
            seeds = np.zeros(max(len(self.hashes) - len(mask) + 1, 0), np.uint64)
            for i, multiplier in enumerate(_mask_multipliers(mask)):
                if multiplier:
                    seeds += self.hashes[i : i + len(seeds)] * multiplier
            positions = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(bloom_filter, seeds)
            )
            text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
            in_bounds = positions + len(mask) <= self.offsets[text_indices + 1]
            yield text_indices[in_bounds], positions[in_bounds], seeds[
                positions[in_bounds]
            ]


def compute_window_seeds(
    windows: pa.ListArray, masks: Sequence[str], bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the prefix of each window of word hashes with every mask that fits in the window.

    Returns each seed's window index, the seeds, and whether each mask spans its whole window. If
    ``bloom_filter`` is given, only seeds that pass it are returned.
    """
    window_lengths = windows.value_lengths().to_numpy()
    mask_lengths = np.array(list(map(len, masks)))
    word_hashes = np.zeros((len(windows), mask_lengths.max()), np.int64)
    word_hashes[np.arange(mask_lengths.max()) < window_lengths[:, None]] = (
        windows.flatten().to_numpy()
    )
    multipliers = np.column_stack(
        [_mask_multipliers(mask.ljust(mask_lengths.max(), "0")) for mask in masks]
    )
    seeds = (
        word_hashes.view(np.uint64) @ multipliers + mask_lengths.astype(np.uint64)
    ).ravel()
    seed_indices = (
        np.arange(len(seeds))
        if bloom_filter is None
        else _probe_bloom_filter(bloom_filter, seeds)
    )
    window_indices, mask_indices = np.divmod(seed_indices, len(masks))
    length_diffs = window_lengths[window_indices] - mask_lengths[mask_indices]
    in_bounds = length_diffs >= 0
    return (
        window_indices[in_bounds],
        seeds[seed_indices[in_bounds]].view(np.int64),
        length_diffs[in_bounds] == 0,
    )


def build_bloom_filter(seeds: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter from the ``seed`` column of a materialized DataFrame.

    An undersized filter only increases the false positive rate.
    """
    target_bits = min(seeds.count() * _BLOOM_BITS_PER_SEED * 2, max_bytes * 8)
    num_bits = 1 << max(target_bits.bit_length() - 1, 6)
    high = shiftrightunsigned("seed", 32)
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    bit_indices = array(
        *((high + low * probe) % num_bits for probe in range(_BLOOM_NUM_HASHES))
    )
    nonzero_words = (
        seeds.select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _mask_multipliers(mask: str) -> np.ndarray:
    """Return a pseudorandom odd multiplier for each mask position, or 0 for wildcard positions."""
    multipliers = np.random.PCG64(int(mask, 2)).random_raw(len(mask)) | np.uint64(1)
    return multipliers * np.array([bit == "1" for bit in mask])


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in the Bloom filter."""

    def is_set(bit_indices: np.ndarray) -> np.ndarray:
        bit_indices = bit_indices.view(np.int64) & (len(bloom_filter) * 8 - 1)
        return (
            bloom_filter[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)

    seed_indices = np.flatnonzero(is_set(seeds >> np.uint64(32)))
    for probe in range(1, _BLOOM_NUM_HASHES):
        high, low = np.divmod(seeds[seed_indices], np.uint64(2**32))
        seed_indices = seed_indices[is_set(high + low * np.uint64(probe))]
    return seed_indices
