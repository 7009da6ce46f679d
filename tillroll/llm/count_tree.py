"""Set-similarity self-join using an R-tree of count vectors (Zhang et al., 2017).

Members are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum
against a bounding box's upper corner bounds the overlap with every set in the box, so entire
subtrees can be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from tillroll.llm.shingles import ShingleSets

_FAN_OUT = 8


@dataclass(frozen=True)
class _Node:
    """An R-tree node with its set IDs, bounding box upper corner and minimum set size."""

    sets: np.ndarray
    corner: np.ndarray
    least_size: int
    children: list["_Node"]


class CountTree:
    """A bulk-loaded R-tree that indexes part of a batch of non-empty, integer-encoded sets."""

    def __init__(self, sets: ShingleSets, indexed: np.ndarray, threshold: Fraction):
        self._sets = sets
        self._sizes = sets.sizes
        self._threshold = threshold
        self._marks = np.zeros(sets.members.max() + 1, bool)
        # Use about one bucket per set member so that hash collisions hide few differences.
        num_buckets = int(self._sizes.mean()) + 1
        flat_indices = parent_indices(self._sizes) * num_buckets + (
            splitmix64(sets.members) % num_buckets
        ).view(np.int64)
        vectors = np.bincount(
            flat_indices, minlength=len(self._sizes) * num_buckets
        ).reshape(-1, num_buckets)
        self._points = vectors.astype(np.min_scalar_type(vectors.max()))
        self._indexed = np.isin(np.arange(len(self._sizes)), indexed)
        self._root = self._load(indexed)

    def join(
        self, queries: np.ndarray, components: np.ndarray | None
    ) -> Iterator[tuple[int, ...]]:
        """Yield (indexed set, query, overlap) once for each pair that meets the Jaccard threshold.

        If ``components`` gives a label for each set, only edges between different components are
        yielded. Each edge merges its components in place, so a cluster of similar sets needs only
        one edge per set.
        """
        for leaf, leaf_queries in self._search(self._root, queries, components):
            for set_id in leaf.sets:
                candidates = leaf_queries[
                    (leaf_queries > set_id) | ~self._indexed[leaf_queries]
                ]
                if components is not None:
                    candidates = candidates[
                        components[candidates] != components[set_id]
                    ]
                candidates = self._within_reach(
                    candidates, self._points[set_id], self._sizes[set_id]
                )
                for query_id, overlap in self._verified(set_id, candidates):
                    if components is None or components[query_id] != components[set_id]:
                        yield set_id, query_id, overlap
                    if components is not None:
                        components[components == components[query_id]] = components[
                            set_id
                        ]

    def _load(self, sets: np.ndarray) -> _Node:
        """Build a subtree by splitting on the widest dimension, treating set size as a dimension."""
        vectors = self._points[sets]
        sizes = self._sizes[sets]
        children = []
        if len(sets) > _FAN_OUT:
            widest_column = vectors[:, np.ptp(vectors, axis=0).argmax()]
            sort_keys = (
                sizes if np.ptp(sizes) > np.ptp(widest_column) else widest_column
            )
            num_children = min(_FAN_OUT, -(-len(sets) // _FAN_OUT))
            children = [
                *map(
                    self._load,
                    np.array_split(sets[np.argsort(sort_keys)], num_children),
                )
            ]
        return _Node(sets, vectors.max(axis=0), sizes.min(), children)

    def _search(
        self, node: _Node, queries: np.ndarray, components: np.ndarray | None
    ) -> Iterator[tuple[_Node, np.ndarray]]:
        """Yield each reachable leaf with the queries that were not pruned on the path to it."""
        if (
            components is not None
            and np.ptp(node_components := components[node.sets]) == 0
        ):
            queries = queries[components[queries] != node_components[0]]
        queries = self._within_reach(queries, node.corner, node.least_size)
        if not len(queries):
            return
        if not node.children:
            yield node, queries
        for child in node.children:
            yield from self._search(child, queries, components)

    def _within_reach(
        self, queries: np.ndarray, upper_corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        max_overlaps = np.minimum(self._points[queries], upper_corner).sum(
            axis=1, dtype=np.int64
        )
        return queries[self._suffices(max_overlaps, self._sizes[queries] + min_size)]

    def _verified(
        self, set_id: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if not len(candidates):
            return iter(())
        sizes = self._sizes[candidates]
        self._marks[self._sets[set_id]] = True
        is_shared = self._marks[
            self._sets.members[concat_ranges(self._sets.offsets[candidates], sizes)]
        ]
        self._marks[self._sets[set_id]] = False
        overlaps = list_sums(is_shared, lengths_to_offsets(sizes))
        is_match = self._suffices(overlaps, sizes + self._sizes[set_id])
        return zip(candidates[is_match], overlaps[is_match])

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union_sizes = size_sums - overlaps
        return (
            self._threshold.denominator * overlaps
            >= self._threshold.numerator * union_sizes
        )
