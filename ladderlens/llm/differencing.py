"""Load-balanced bin packing of items into windows, using the multiway differencing of Karmarkar and Karp (1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np


def pack_into_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based window index for each item, such that no window's load exceeds ``capacity``.

    Starts with the fewest windows that could hold the total size. While any window overflows, adds enough
    windows to hold the overflow and partitions again.
    """
    if sizes.max() > capacity:
        raise ValueError("an item is larger than a window")
    num_windows, overflow = 0, int(sizes.sum())
    while overflow:
        num_windows += -(-overflow // capacity)
        assignments = differencing_partition(sizes.tolist(), num_windows)
        overflow = int(np.maximum(np.bincount(assignments, sizes) - capacity, 0).sum())
    return assignments


def differencing_partition(sizes: Sequence[int], num_windows: int) -> np.ndarray:
    """Assign each item to one of ``num_windows`` windows, and return the window indices.

    Each item starts as its own partial partition with one non-empty window. The two partitions with the largest
    spread between maximum and minimum load are merged, pairing heaviest windows with lightest, until one remains.
    A partition is a heap of only its non-empty windows, so the cost of a merge scales with the smaller partition.
    """
    parent = np.arange(len(sizes))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, first), (_, _, second_max_load, second) = heappop(
            partitions
        ), heappop(partitions)
        smaller, larger = sorted((first, second), key=len)
        max_load = max(max_load, second_max_load)
        # The heaviest windows on each side pair with empty ones, so only the lightest may need to be combined.
        overlap = range(len(first) + len(second) - num_windows)
        ascending = [heappop(larger) for _ in overlap]
        descending = [heappop(smaller) for _ in overlap][::-1]
        for (load, item), (other_load, other_item) in zip(
            ascending, descending, strict=True
        ):
            parent[other_item] = item
            smaller.append((load + other_load, item))
            max_load = max(max_load, load + other_load)
        for window in smaller:
            heappush(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]
