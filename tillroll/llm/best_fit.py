"""Best-fit-decreasing bin packing (Ding et al., "Fewer truncations improve language modeling")."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np


class FreeSpaceTree:
    """A segment tree that indexes open bins by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        # Each node stores the maximum free space of any bin in its range, or 0 if there is none.
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def _set(self, free_space: int, value: int) -> None:
        tree, node = self._most, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with its remaining free space. Full bins are ignored."""
        if free_space:
            self._bins[free_space].append(bin_id)
            self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits `length` and return its id and free space, or None."""
        tree, node = self._most, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        free_space = tree[node]
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, new_bin_size: Callable[[int], int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin id and offset within that bin.

    `lengths` must be between 1 and `capacity` and sorted in descending order. `new_bin_size` maps
    the index of an item that fits no open bin to the size of the bin to open for it.
    """
    open_bins = FreeSpaceTree(capacity)
    used_space = []
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths.tolist()):
        best_bin = open_bins.take(length)
        if best_bin is None:
            best_bin = len(used_space), (
                new_bin_size(index) if new_bin_size else capacity
            )
            used_space.append(0)
        bin_id, free_space = best_bin
        bin_ids[index], offsets[index] = bin_id, used_space[bin_id]
        used_space[bin_id] += length
        open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets
