"""Compute a sequence packing plan from a histogram of piece lengths (Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter

import numpy as np

# The piece lengths in one sequence, in descending order.
Pattern = tuple[int, ...]

# Fitting stops when a sweep reduces the squared error by a fraction below TOLERANCE, or when the error falls below
# NEGLIGIBLE, where rounding would cancel any further improvement.
TOLERANCE, NEGLIGIBLE = 1e-3, 0.01


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count per pattern such that exactly `histogram[length]` pieces of each length are used."""
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for pattern, repeats in sorted(
        fit_pattern_counts(histogram).items(), key=lambda item: (-item[1], item[0])
    ):
        _allocate_pattern(pattern, round(repeats), remaining, plan)
    _pack_greedily(remaining, plan)
    return +plan


def fit_pattern_counts(histogram: np.ndarray) -> dict[Pattern, float]:
    """Solve non-negative least squares over all patterns of up to three lengths that fill a sequence exactly.

    There are about capacity ** 2 / 12 such patterns and few are needed, so this uses coordinate descent on a working
    set. Each sweep scans all patterns, adds the one with the steepest gradient for each longest length, and then
    updates every pattern in the working set.
    """
    capacity = len(histogram) - 1
    residual, repeats = histogram.astype(float), {}
    # Length 0 represents an unused slot in a pattern.
    residual[0] = 0

    def update_coordinate(pattern: Pattern) -> None:
        slope = sum(residual[length] for length in pattern)
        curvature = sum(map(pattern.count, pattern))
        old_count = repeats.pop(pattern, 0.0)
        new_count = max(old_count + float(slope) / curvature, 0.0)
        for length in pattern:
            residual[length] -= new_count - old_count
        if new_count:
            repeats[pattern] = new_count

    previous_error = np.inf
    while NEGLIGIBLE <= residual @ residual < (1 - TOLERANCE) * previous_error:
        previous_error = residual @ residual
        for longest in range(capacity, (capacity - 1) // 3, -1):
            free_space = capacity - longest
            middle_lengths = np.arange(
                (free_space + 1) // 2, min(longest, free_space) + 1
            )
            middle = int(
                middle_lengths[
                    (
                        residual[middle_lengths] + residual[free_space - middle_lengths]
                    ).argmax()
                ]
            )
            update_coordinate(
                tuple(
                    length
                    for length in (longest, middle, free_space - middle)
                    if length
                )
            )
        for pattern in list(repeats):
            update_coordinate(pattern)
    return repeats


def _allocate_pattern(
    pattern: Pattern, max_repeats: int, remaining: np.ndarray, plan: Counter[Pattern]
) -> None:
    """Add the pattern to `plan` up to `max_repeats` times, limited by the pieces in `remaining`. Mutates both."""
    copies = Counter(pattern)
    repeats = int(
        min(max_repeats, *(remaining[length] // n for length, n in copies.items()))
    )
    for length, n in copies.items():
        remaining[length] -= n * repeats
    plan[pattern] += repeats


def _pack_greedily(remaining: np.ndarray, plan: Counter[Pattern]) -> None:
    """Pack all remaining pieces, building each pattern from the longest that fit and repeating it as often as possible."""
    while lengths := np.flatnonzero(remaining).tolist():
        pattern = []
        free_space = len(remaining) - 1
        index = len(lengths)
        while index := bisect_right(lengths, free_space, hi=index):
            index -= 1
            copies = min(free_space // lengths[index], int(remaining[lengths[index]]))
            pattern += [lengths[index]] * copies
            free_space -= copies * lengths[index]
        _allocate_pattern(tuple(pattern), remaining.sum(), remaining, plan)
