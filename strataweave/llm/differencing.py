"""Balanced bin packing by the multiway differencing method of Karmarkar and Karp (1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence


def balance_partitions(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items of positive size into bins with approximately equal loads.

    Each item starts as its own partition. The two partitions with the largest load spread are
    merged repeatedly, pairing the fullest bin of one with the emptiest bin of the other. A
    partition lists only its non-empty bins, as (load, item indices) tuples in ascending load order.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, merged = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        if len(merged) < len(other):
            merged, other = other, merged
        # The fuller bins on each side pair with empty bins, so only the emptiest need merging.
        overlap = max(len(merged) + len(other) - num_bins, 0)
        pairs = zip(merged[:overlap], reversed(other[:overlap]))
        combined = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in pairs
        ]
        del merged[:overlap]
        for bin_entry in combined + other[overlap:]:
            insort(merged, bin_entry)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    return heap[0][2] if heap else []


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced bins of at most `capacity` and return each bin's item indices.

    Starts from the lower bound on the number of bins. Bins within capacity are finalized, and the
    items in overfull bins are rebalanced across more bins than they previously occupied.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    packed, pending, overfull = [], list(range(len(sizes))), []
    while pending:
        pending_sizes = [sizes[index] for index in pending]
        num_bins = max(-(-sum(pending_sizes) // capacity), len(overfull) + 1)
        overfull = []
        for load, items in balance_partitions(pending_sizes, num_bins):
            (packed if load <= capacity else overfull).append(
                [pending[item] for item in items]
            )
        pending = [index for bin_items in overfull for index in bin_items]
    return packed
