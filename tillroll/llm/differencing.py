"""Bin packing into windows using Karmarkar-Karp multiway differencing."""

from heapq import heapify, heappop, heappush
from typing import NamedTuple


class _PartialPartition(NamedTuple):
    """A partition of a subset of the items. Tuple ordering puts the most unbalanced first."""

    negated_spread: int
    number: int
    heaviest: int
    # Non-empty windows, as a min-heap of (load, item indices).
    windows: list[tuple[int, list[int]]]


def balance_windows(
    lengths: list[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across windows and return (load, item indices) for each non-empty window.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing high-load with low-load windows, until
    only one remains.
    """
    partitions = [
        _PartialPartition(-size, i, size, [(size, [i])])
        for i, size in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        heappush(
            partitions, _merge(heappop(partitions), heappop(partitions), num_windows)
        )
    return partitions[0].windows if partitions else []


def _merge(
    first: _PartialPartition, second: _PartialPartition, num_windows: int
) -> _PartialPartition:
    """Merge two partitions. Empty windows are implicit, so cost scales with the smaller partition."""
    smaller, larger = sorted((first.windows, second.windows), key=len)
    num_empty = min(num_windows - len(larger), len(smaller))
    least_loaded = [(0, [])] * num_empty + [
        heappop(larger) for _ in range(len(smaller) - num_empty)
    ]
    max_load = max(first.heaviest, second.heaviest)
    for (load, items), (other_load, other_items) in zip(
        sorted(smaller, reverse=True), least_loaded
    ):
        heappush(larger, (load + other_load, items + other_items))
        max_load = max(max_load, load + other_load)
    spread = max_load - (larger[0][0] if len(larger) == num_windows else 0)
    return _PartialPartition(-spread, first.number, max_load, larger)


def pack_windows(
    lengths: list[int], capacity: int, slack: int
) -> tuple[list[list[int]], list[int]]:
    """Pack items into windows of at most ``capacity`` and return the windows and unpacked items.

    Differencing starts with the minimum window count for the total length. If any window
    overflows, the count grows by enough to hold the overflow. Windows within ``slack`` of being
    full are then kept, and the other items are rebalanced. Remaining items are left unpacked once
    the count is so high that their windows would average more than ``slack`` of unused capacity.
    """
    packed_windows, remaining = [], list(range(len(lengths)))
    num_windows = -(-sum(lengths) // capacity)
    while remaining and num_windows <= -(
        -sum(lengths[item] for item in remaining) // (capacity - slack)
    ):
        windows = balance_windows([lengths[item] for item in remaining], num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        num_windows += -(-overflow // capacity)
        assigned, remaining = remaining, []
        for load, indices in windows:
            items = sorted(assigned[index] for index in indices)
            if not overflow or capacity - slack <= load <= capacity:
                packed_windows.append(items)
                num_windows -= 1
            else:
                remaining += items
    return sorted(packed_windows), sorted(remaining)
