"""Bin packing by minimum bin slack (Gupta and Ho), each bin seeded with the longest item (Fleszar and Hindi)."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np

FIRST_ITEMS = 128


def place_items(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item. Lengths must be between 1 and ``capacity``."""
    length_counts = Counter(lengths.tolist())
    placements = [
        (length, bin_idx, end - length)
        for bin_idx, bin_items in enumerate(fill_bins(length_counts, capacity))
        for length, end in zip(bin_items, np.cumsum(bin_items).tolist())
    ]
    result = np.empty((len(lengths), 3), np.int64)
    result[np.argsort(lengths, kind="stable")] = np.array(sorted(placements)).reshape(
        -1, 3
    )
    return result[:, 1], result[:, 2]


def fill_bins(length_counts: Counter[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of the longest remaining item plus the best-fitting subset, consuming ``length_counts`` in place."""
    available = sorted(length_counts)

    def pop_item(length: int) -> int:
        length_counts[length] -= 1
        if not length_counts[length]:
            del available[bisect.bisect_left(available, length)]
        return length

    while available:
        longest = pop_item(available[-1])
        slack = capacity - longest
        candidate_lengths = (
            available[index]
            for index in reversed(range(bisect.bisect_right(available, slack)))
        )
        items = (
            length
            for length in candidate_lengths
            for _ in range(min(length_counts[length], slack // length))
        )
        yield [longest, *map(pop_item, find_best_fit_subset(items, slack))]


def find_best_fit_subset(items: Iterable[int], capacity: int) -> list[int]:
    """Return the subset with the largest sum not exceeding ``capacity``, preferring earlier items.

    Passing long items first reserves the short ones for gaps that only they can fill. The first
    batch usually contains an exact fit, so more items are read only until one is found.
    """
    item_iter = iter(items)
    candidates = []
    selected = []
    while sum(selected) < capacity and (
        batch := list(itertools.islice(item_iter, len(candidates) + FIRST_ITEMS))
    ):
        candidates += batch
        selected = _subset_sum(candidates, capacity)
    return selected


def _subset_sum(items: list[int], capacity: int) -> list[int]:
    """Solve subset sum with one bitset shift per item. Bit ``s`` is set if a subset of later items sums to ``s``."""
    mask = (2 << capacity) - 1
    reachable = 1
    suffix_bitsets = []
    for item in reversed(items):
        suffix_bitsets.append(reachable)
        reachable |= (reachable << item) & mask
    remaining = reachable.bit_length() - 1
    selected = []
    for item, bitset in zip(items, reversed(suffix_bitsets)):
        if item <= remaining and (bitset >> (remaining - item)) & 1:
            selected.append(item)
            remaining -= item
    return selected
