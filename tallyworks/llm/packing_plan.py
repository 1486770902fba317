"""Compute a sequence packing plan from a histogram of chunk lengths.

The cost depends on the sequence length, not the corpus size. See Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingStrategy:
    """A layout of ``(length, count)`` chunks, repeated across ``sequences`` sequences."""

    contents: tuple[tuple[int, int], ...]
    sequences: int
    room: int

    def adding(self, length: int, count: int, num_sequences: int) -> PackingStrategy:
        """Return a strategy for ``num_sequences`` sequences, each with ``count`` more chunks."""
        return PackingStrategy(
            (*self.contents, (length, count)), num_sequences, self.room - length * count
        )

    def less(self, num_sequences: int) -> PackingStrategy:
        """Return the same layout with ``num_sequences`` fewer sequences."""
        return PackingStrategy(self.contents, self.sequences - num_sequences, self.room)


def plan_sequences(
    histogram: Mapping[int, int], window: int, *, depth: int = 3, classes: int = 256
) -> list[PackingStrategy]:
    """Return packing strategies that exactly cover the chunks in the length ``histogram``.

    Lengths are rounded up into at most ``classes`` buckets. Every combination of up to ``depth``
    bucket sizes that fills the window is enumerated, and non-negative least squares gives each
    one's repeat count. Chunks remaining after the counts are rounded are packed greedily, using
    their exact lengths and with no depth limit.
    """
    bucket_width = -(-window // classes)
    capacity = window // bucket_width
    remaining = Counter(histogram)
    strategies = (
        [PackingStrategy(((window, 1),), remaining.pop(window), 0)]
        if remaining[window]
        else []
    )

    def get_bucket_lengths(size: int) -> range:
        return range(size * bucket_width, (size - 1) * bucket_width, -1)

    def count_remaining(size: int) -> int:
        return sum(remaining[length] for length in get_bucket_lengths(size))

    combinations = list(iter_integer_partitions(capacity, depth))
    packing_matrix = np.zeros((capacity, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(sizes) - 1, 1)
    bucket_counts = np.array(
        [count_remaining(size) for size in range(1, capacity + 1)], float
    )
    repeats = np.rint(non_negative_least_squares(packing_matrix, bucket_counts)).astype(
        np.int64
    )

    for column in sorted(np.flatnonzero(repeats), key=lambda column: -repeats[column]):
        sizes = combinations[column]
        repeat_limits = (
            count_remaining(size) // count for size, count in Counter(sizes).items()
        )
        new_strategies = [
            PackingStrategy((), min(int(repeats[column]), *repeat_limits), window)
        ]
        for size in sizes:
            new_strategies = [
                split
                for strategy in new_strategies
                for split in _assign_chunks(
                    strategy, get_bucket_lengths(size), remaining
                )
            ]
        strategies += new_strategies
    return _pack_best_fit_decreasing(strategies, +remaining, window)


def iter_integer_partitions(
    total: int, depth: int, min_size: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` parts, largest part first."""
    yield (total,)
    if depth > 1:
        for size in range(min_size, total // 2 + 1):
            yield from (
                (*rest, size)
                for rest in iter_integer_partitions(total - size, depth - 1, size)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0, using the Lawson-Hanson algorithm.

    The solution has at most as many nonzeros as the matrix has rows, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(np.abs(target).max(), 1.0)
    residual, previous_error = target, np.inf
    while (error := residual @ residual) < previous_error:
        neg_gradient = residual @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if (unconstrained >= 0).all():
                break
            # Step toward the unconstrained optimum until a coefficient reaches zero, then drop it.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[infeasible[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, infeasible[step_sizes.argmin()])
        solution[passive_set] = unconstrained
        residual = target - columns @ unconstrained
        previous_error = error
    return solution


def _assign_chunks(
    strategy: PackingStrategy, lengths: range, remaining: Counter
) -> Iterator[PackingStrategy]:
    """Add one chunk to each sequence, splitting ``strategy`` whenever a length is exhausted."""
    for length in lengths:
        if num_assigned := min(strategy.sequences, remaining[length]):
            remaining[length] -= num_assigned
            yield strategy.adding(length, 1, num_assigned)
            strategy = strategy.less(num_assigned)


def _pack_best_fit_decreasing(
    strategies: list[PackingStrategy], remaining: Counter, window: int
) -> list[PackingStrategy]:
    """Pack the ``remaining`` chunks, longest first, into the fullest sequences that fit them."""

    def get_free_space(strategy: PackingStrategy) -> int:
        return strategy.room

    strategies = sorted(
        [*strategies, PackingStrategy((), remaining.total(), window)],
        key=get_free_space,
    )
    for length, num_chunks in sorted(remaining.items(), reverse=True):
        while num_chunks:
            strategy = strategies.pop(
                bisect_left(strategies, length, key=get_free_space)
            )
            chunks_per_sequence = min(strategy.room // length, num_chunks)
            num_sequences = min(strategy.sequences, num_chunks // chunks_per_sequence)
            num_chunks -= chunks_per_sequence * num_sequences
            insort(
                strategies,
                strategy.adding(length, chunks_per_sequence, num_sequences),
                key=get_free_space,
            )
            if num_sequences < strategy.sequences:
                insort(strategies, strategy.less(num_sequences), key=get_free_space)
    return [strategy for strategy in strategies if strategy.contents]
