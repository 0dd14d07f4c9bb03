"""Bin packing within a partition, with a lower bound for measuring packing quality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_DUAL_FEASIBLE_PARAMS = range(1, 21)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin ID (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if (best_fit_index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual feasible function transforms sizes so that items that fit in a bin still fit, so the
    transformed volume bounds the bin count. This uses the functions from Fekete and Schepers, "New
    classes of fast lower bounds for bin packing problems" (2001): the identity or a step function,
    after rounding sizes below a margin to zero and sizes within that margin of capacity up to it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    margin = np.arange(capacity // 2 + 1)
    size_mappings = [size]
    for num_steps in _DUAL_FEASIBLE_PARAMS:
        step, remainder = np.divmod(size * (num_steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, size * num_steps, step * capacity)
        )

    cumulative_counts = np.r_[0, np.cumsum(counts)]
    num_large = len(sizes) - cumulative_counts[capacity - margin + 1]
    bound = 0
    for mapped_sizes in size_mappings:
        cumulative_volume = np.r_[0, np.cumsum(counts * mapped_sizes)]
        medium_volume = (
            cumulative_volume[capacity - margin + 1] - cumulative_volume[margin]
        )
        bin_volume = mapped_sizes[capacity]
        bound = max(
            bound,
            int((num_large + (medium_volume + bin_volume - 1) // bin_volume).max()),
        )
    return bound
