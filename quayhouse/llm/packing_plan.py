"""Build a packing plan from a histogram of piece lengths. Cost scales with the window size, not the corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Maximum number of length buckets per window in the least-squares problem. Lengths are rounded up to a bucket.
CELLS = 256


class Run(NamedTuple):
    """The placement of consecutively ranked pieces of the same length.

    Pieces are ranked by length, and positions are offsets into the concatenation of all windows.
    The piece of rank `first_rank + k` starts at `position + k // abreast * stride + k % abreast * length`.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    abreast: int
    stride: int
    placed_by: str


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `depth` positive integers, with parts in descending order."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part or total), -(-total // depth) - 1, -1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes |matrix @ x - target|, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(20 * len(matrix)):
        gradient = np.where(
            is_free, 0, (target - matrix[:, is_free] @ solution[is_free]) @ matrix
        )
        if gradient.max() <= tolerance:
            break
        is_free[gradient.argmax()] = True
        while is_free.any():
            columns = matrix[:, is_free]
            current = solution[is_free]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if (unconstrained > 0).all():
                solution[is_free] = unconstrained
                break
            step = (current / np.maximum(current - unconstrained, tolerance))[
                unconstrained <= 0
            ].min()
            solution[is_free] = current + step * (unconstrained - current)
            is_free &= solution > tolerance
            solution[~is_free] = 0
    return solution


def _consume_pattern(
    remaining: np.ndarray, pattern: Counter, max_repeats: float = np.inf
) -> int:
    """Subtract `pattern` from `remaining` in place as often as possible, up to `max_repeats`, and return the count."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in pattern.items())
        )
    )
    for length, count in pattern.items():
        remaining[length] -= repeats * count
    return repeats


def _least_squares_patterns(
    remaining: np.ndarray, window: int, depth: int
) -> Iterator[tuple[Counter, int]]:
    """Yield full-window patterns (piece counts by exact length) and their repeats, capped by the available pieces."""
    bucket_width = -(-window // CELLS)
    num_buckets = window // bucket_width
    combinations = list(integer_partitions(num_buckets, depth))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=num_buckets + 1)[1:]
            for combination in combinations
        ],
        float,
    ).T
    histogram = (
        remaining[1 : num_buckets * bucket_width + 1]
        .reshape(num_buckets, bucket_width)
        .sum(axis=1)
    )
    for combination, target_repeats in zip(
        combinations,
        np.rint(non_negative_least_squares(packing_matrix, histogram.astype(float))),
    ):
        while target_repeats:
            pattern = Counter()
            for bucket in combination:
                lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
                pattern.update(
                    [
                        length
                        for length in lengths
                        if remaining[length] > pattern[length]
                    ][:1]
                )
            if pattern.total() < len(combination):
                break
            repeats = _consume_pattern(remaining, pattern, target_repeats)
            target_repeats -= repeats
            yield pattern, repeats


def _greedy_patterns(
    remaining: np.ndarray, window: int
) -> Iterator[tuple[Counter, int]]:
    """Pack the histogram first-fit decreasing: fill each window with the longest pieces that fit, at any depth."""
    while remaining.any():
        pattern, capacity = Counter(), window
        for length in np.flatnonzero(remaining)[::-1].tolist():
            if length <= capacity:
                pattern[length] = min(int(remaining[length]), capacity // length)
                capacity -= length * pattern[length]
        yield pattern, _consume_pattern(remaining, pattern)


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int, max_padding: float
) -> list[Run]:
    """Assign every piece a position. Each pattern exhausts a length or a combination, which bounds the number of runs.

    Windows whose padding fraction exceeds `max_padding` are discarded. Their pieces are concatenated after all
    other windows and may cross window boundaries.
    """
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    next_rank = list(accumulate(remaining.tolist(), initial=0))
    patterns = [
        ("least_squares", *result)
        for result in _least_squares_patterns(remaining, window, depth)
    ]
    patterns += [("greedy", *result) for result in _greedy_patterns(remaining, window)]

    plan, unplaced, position = [], Counter(), 0
    for method, pattern, repeats in patterns:
        if sum(pattern.elements()) < (1 - max_padding) * window:
            unplaced.update(
                {length: count * repeats for length, count in pattern.items()}
            )
            continue
        offset = 0
        for length, count in pattern.items():
            plan.append(
                Run(
                    length,
                    next_rank[length],
                    count * repeats,
                    position + offset,
                    count,
                    window,
                    method,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        position += repeats * window
    for length, count in unplaced.items():
        plan.append(
            Run(length, next_rank[length], count, position, 1, length, "end_to_end")
        )
        position += count * length
    return plan
