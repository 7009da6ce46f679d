"""Depth-limited deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort sorts suffixes by their first few bytes, leaving groups with long common
prefixes. These are sorted with blind tries, which read each suffix in full only once. Every step
is vectorised across all unsorted groups, so Python loops never iterate over individual suffixes.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 24
MAX_TRIE_SIZE = 24
_KEY_BYTES = 8
_COMPARED_BYTES = 1 << 20


def sort_suffixes(
    data: np.ndarray, suffix_starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by bucket, then by their first ``depth`` bytes.

    Returns the suffix array, as indices into ``suffix_starts``, and a mask of the entries that
    differ from their predecessor. Every suffix must be at least ``depth`` bytes long.
    """
    sorter = _SuffixSorter(sliding_window_view(data, depth), suffix_starts, buckets)
    sorter.sort_shallow(min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES))
    sorter.sort_deep()
    return sorter.order, sorter.opens_group


class _SuffixSorter:
    """Builds a suffix array incrementally. A group is a range of suffixes that are still tied."""

    def __init__(
        self, prefixes: np.ndarray, suffix_starts: np.ndarray, buckets: np.ndarray
    ):
        self._prefixes = prefixes
        self._starts = suffix_starts
        self._random = np.random.default_rng(0)
        self.order = np.argsort(buckets, kind="stable")
        self.opens_group = changes(buckets[self.order])

    def sort_shallow(self, limit: int) -> None:
        """Sort by the first ``limit`` bytes using multikey quicksort, eight bytes at a time."""
        group_starts, sizes = self._groups()
        depths = np.zeros_like(sizes)
        while (is_unsorted := (sizes > 1) & (depths < limit)).any():
            group_starts = group_starts[is_unsorted]
            sizes = sizes[is_unsorted]
            depths = depths[is_unsorted]
            key_view = sliding_window_view(self._prefixes, _KEY_BYTES, axis=1).view(
                ">u8"
            )
            keys = key_view[
                self._members(group_starts, sizes), np.repeat(depths, sizes), 0
            ]
            pivots = keys[self._pivots(sizes)]
            group_starts, sizes = self._partition(
                group_starts, sizes, keys < pivots, keys > pivots
            )
            depths = depths[:, None] + [0, _KEY_BYTES, 0]
            group_starts = group_starts.ravel()
            sizes = sizes.ravel()
            depths = depths.ravel()

    def sort_deep(self) -> None:
        """Sort small groups with blind tries, first partitioning larger ones around pivot suffixes."""
        group_starts, sizes = self._groups()
        while len(sizes):
            is_large = sizes > MAX_TRIE_SIZE
            is_small = ~is_large & (sizes > 1)
            self._sort_blindly(group_starts[is_small], sizes[is_small])
            group_starts = group_starts[is_large]
            sizes = sizes[is_large]
            suffix_starts = self._members(group_starts, sizes)
            bit_positions = _find_first_differing_bit(
                self._prefixes, suffix_starts, suffix_starts[self._pivots(sizes)]
            )
            differs = bit_positions >= 0
            is_greater = _get_bit(self._prefixes, suffix_starts, bit_positions) == 1
            group_starts, sizes = self._partition(
                group_starts, sizes, differs & ~is_greater, differs & is_greater
            )
            group_starts = group_starts[:, ::2].ravel()
            sizes = sizes[:, ::2].ravel()

    def _sort_blindly(self, group_starts: np.ndarray, sizes: np.ndarray) -> None:
        tries = _BlindTries(self._prefixes, self._members(group_starts, sizes), sizes)
        self._arrange(
            concat_ranges(group_starts, sizes),
            np.repeat(group_starts, sizes) + tries.ranks(),
        )

    def _partition(
        self,
        group_starts: np.ndarray,
        sizes: np.ndarray,
        is_less: np.ndarray,
        is_greater: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Three-way partition each group around its pivot and return partition starts and sizes."""
        partition_ids = 3 * parent_indices(sizes) + 1 - is_less + is_greater
        self._arrange(concat_ranges(group_starts, sizes), partition_ids)
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        return (
            group_starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes,
            partition_sizes,
        )

    def _arrange(self, positions: np.ndarray, keys: np.ndarray) -> None:
        sort_order = np.argsort(keys, kind="stable")
        self.order[positions] = self.order[positions[sort_order]]
        self.opens_group[positions] = changes(keys[sort_order])

    def _groups(self) -> tuple[np.ndarray, np.ndarray]:
        group_starts = np.flatnonzero(self.opens_group)
        return group_starts, np.diff(group_starts, append=len(self.order))

    def _members(self, group_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._starts[self.order[concat_ranges(group_starts, sizes)]]

    def _pivots(self, sizes: np.ndarray) -> np.ndarray:
        return np.repeat(
            lengths_to_offsets(sizes)[:-1] + self._random.integers(sizes), sizes
        )


class _BlindTries:
    """One binary blind trie per group, where each node stores only its branching bit position.

    Inserting suffix ``i`` creates at most one node, with ID ``i``. Its child links are stored at
    ``2 * i`` and ``2 * i + 1``, and the root links are stored after all child links. A link to the
    leaf of suffix ``i`` is encoded as ``~i``.
    """

    def __init__(
        self, prefixes: np.ndarray, suffix_starts: np.ndarray, sizes: np.ndarray
    ):
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._prefixes = prefixes
        self._starts = suffix_starts
        self._roots = 2 * len(suffix_starts) + parent_indices(sizes)
        self._links = np.concatenate(
            [np.zeros(2 * len(suffix_starts), np.int64), ~group_starts]
        )
        self._bits = np.zeros(len(suffix_starts), np.int64)
        self._leaves = np.zeros(len(suffix_starts), np.int64)
        for offset in range(1, sizes.max(initial=0)):
            self._insert(group_starts[sizes > offset] + offset)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank in its trie: the number of leaves to the left of its leaf."""
        ranks = np.zeros(len(self._starts), np.int64)
        for active, nodes, branches in self._descend(self._starts, self._roots.copy()):
            ranks[active] += branches * self._leaves_below(self._links[2 * nodes])
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        suffix_starts = self._starts[suffixes]
        links = self._roots[suffixes]
        for _ in self._descend(suffix_starts, links):
            pass
        bit_positions = _find_first_differing_bit(
            self._prefixes, suffix_starts, self._starts[~self._links[links]]
        )
        suffixes = suffixes[bit_positions >= 0]
        suffix_starts = suffix_starts[bit_positions >= 0]
        bit_positions = bit_positions[bit_positions >= 0]

        links = self._roots[suffixes]
        for _, nodes, _ in self._descend(suffix_starts, links, until=bit_positions):
            self._leaves[nodes] += 1
        branches = _get_bit(self._prefixes, suffix_starts, bit_positions)
        siblings = self._links[links]
        self._bits[suffixes] = bit_positions
        self._leaves[suffixes] = self._leaves_below(siblings) + 1
        self._links[2 * suffixes + branches] = ~suffixes
        self._links[2 * suffixes + 1 - branches] = siblings
        self._links[links] = suffixes

    def _descend(
        self,
        suffix_starts: np.ndarray,
        links: np.ndarray,
        until: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Advance ``links`` in place to leaves, or to the first nodes branching after bit ``until``.

        At each level, yields the active suffixes, the nodes they visit and the branches they take.
        """
        active = np.arange(len(suffix_starts))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = nodes >= 0
            if until is not None:
                can_descend &= self._bits[nodes] < until[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            branches = _get_bit(
                self._prefixes, suffix_starts[active], self._bits[nodes]
            )
            links[active] = 2 * nodes + branches
            yield active, nodes, branches

    def _leaves_below(self, links: np.ndarray) -> np.ndarray:
        return np.where(links < 0, 1, self._leaves[links])


def _get_bit(
    prefixes: np.ndarray, suffix_starts: np.ndarray, bit_positions: np.ndarray
) -> np.ndarray:
    return prefixes[suffix_starts, bit_positions >> 3] >> (7 - (bit_positions & 7)) & 1


def _find_first_differing_bit(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the position of the first differing bit for each suffix pair, or -1 if there is none."""
    bit_positions = np.empty(len(left), np.int64)
    batch_size = max(1, _COMPARED_BYTES // prefixes.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        xor_bytes = prefixes[left[batch]] ^ prefixes[right[batch]]
        byte_positions = (xor_bytes != 0).argmax(axis=1)
        _, bit_lengths = np.frexp(
            xor_bytes[np.arange(len(byte_positions)), byte_positions]
        )
        bit_positions[batch] = np.where(
            bit_lengths > 0, 8 * byte_positions + 8 - bit_lengths, -1
        )
    return bit_positions
