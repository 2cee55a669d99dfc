"""Bin packing within one partition: a best-fit decreasing heuristic and a lower bound on the bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

NUM_DUAL_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that fits them."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit n of the mask is set while some bin has exactly n units of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function rescales items so that any set that fitted in one bin still does, which
    makes the rescaled total a lower bound. This takes the best bound from the identity and the first
    ``NUM_DUAL_FUNCTIONS`` rounding functions of Fekete and Schepers (2001). Each is tried with every
    threshold: items below it are discarded, and items above ``capacity - threshold`` count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        prefix_sums = np.cumsum(counts * scaled_sizes)
        medium_item_totals = (
            prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        )
        return int(
            (large_item_counts - (-medium_item_totals // scaled_sizes[capacity])).max()
        )

    def apply_dual_function(num_steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        return quotient * np.where(remainder == 0, num_steps, num_steps + 1)

    return max(
        map(
            compute_bound,
            [sizes, *map(apply_dual_function, range(1, NUM_DUAL_FUNCTIONS + 1))],
        )
    )
