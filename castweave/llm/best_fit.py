"""Best-fit decreasing bin packing for items of integer length, using only the item count per length."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns items of one `length`, starting at `first_rank`, to consecutive bins from `first_bin`, `per_bin` each."""

    length: int
    first_rank: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of consecutive bins, indexed by free space in a segment tree.

    Each node stores the maximum free space of any bin in its subtree, so the best-fitting bin for
    an item is found in a single root-to-leaf traversal, in O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space of any bin that fits `length`, or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign each item, longest first, to its best-fitting bin, given the item `counts` by length.

    A bin that receives an item remains the best fit for items of that length until no more fit,
    and the same then holds for the next bin with equal free space. One tree lookup therefore places
    a whole run of items exactly as if they were placed individually, and the number of placements
    depends only on the capacity.
    """
    open_bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while remaining := counts[length] - num_placed:
            free_space = open_bins.tightest(length) or capacity
            per_bin = min(free_space // length, remaining)
            if free_space == capacity:
                bins = range(num_bins, num_bins := num_bins + remaining // per_bin)
            else:
                bins = open_bins.take(free_space)
            used_bins = bins[: remaining // per_bin]
            open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            placements.append(
                Placement(
                    length, num_placed, used_bins.start, per_bin, capacity - free_space
                )
            )
            num_placed += per_bin * len(used_bins)
    return placements
