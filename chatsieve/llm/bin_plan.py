"""Bin packing on a length histogram, so cost scales with capacity rather than item count.

Items of equal length are interchangeable, as are bins with the same contents. A plan therefore
maps each pattern to the number of bins that use it.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""The contents of a bin as ``(length, item count)`` pairs, longest first."""


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction and return the fixed bins and remaining items.

    A bin dominates if any other set of items that could be packed with its first item fits into the
    slots of its other items. Some optimal packing then contains that bin. Removing items only
    removes alternatives, so the bin is repeated as many times as the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins: Counter[Pattern] = Counter()
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                items := _find_dominant_bin(counts, length, capacity)
            ):
                pattern = tuple(sorted(Counter(items).items(), reverse=True))
                num_bins = min(
                    int(counts[size]) // per_bin for size, per_bin in pattern
                )
                np.subtract.at(counts, items, num_bins)
                fixed_bins[pattern] += num_bins
                changed = True
    return fixed_bins, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each item, longest first, to the bin with the least free space that fits it."""
    bin_groups: list[tuple[int, Pattern, int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            # A bin remains the best fit for items of the same length until no more of them fit.
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    (*pattern, (length, per_bin)),
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - num_filled))
            remaining -= num_filled * per_bin
    plan: Counter[Pattern] = Counter()
    for _, pattern, num_bins in bin_groups:
        if pattern:
            plan[pattern] += num_bins
    return plan


def _find_dominant_bin(counts: np.ndarray, length: int, capacity: int) -> list[int]:
    """Return a dominant bin of up to three items including one of ``length``, or an empty list."""
    free_space = capacity - length
    sizes = np.arange(free_space + 1)
    # Cap each length at three items, since more cannot affect the checks below.
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return []

    # At most two more items fit. Pair each candidate with the largest earlier one that still fits.
    fit_counts = np.searchsorted(candidates, free_space - candidates, "right")
    pair_indices = np.minimum(fit_counts, np.arange(len(candidates))) - 1
    has_pair = pair_indices >= 0
    if (candidates[has_pair] + candidates[pair_indices[has_pair]]).max() <= largest:
        return [length, largest]
    if (
        has_pair[-1]
        and candidates[pair_indices[-1]] == candidates[pair_indices[has_pair]].max()
    ):
        return [length, largest, int(candidates[pair_indices[-1]])]
    return []
