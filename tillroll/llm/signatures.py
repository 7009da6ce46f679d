"""Prefix-filter signatures that always co-locate similar sets in a task, and rarely unrelated ones.

A set's members are hash-partitioned into groups, and a *signature* is the hash of one group's
contents. A set of size n differs from any match at Jaccard threshold t in at most
d = n(1 - t)/t members, and therefore in at most d groups. If all sets use the same group ordering,
a matching pair must share a signature among their first d + 1. No ordering causes false negatives;
putting rare, larger groups first only reduces false positives.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from tillroll.llm.shingles import ShingleSets

SKETCH_SLOTS = 1 << 20
_MAX_FILL = 15


@dataclass(frozen=True)
class SignatureGroups:
    """The signature groups for a batch of sets, ordered by layout.

    A *layout* partitions a set into a power-of-two number of groups, based on the set's size.
    A set that can match smaller sets with a different group count also gets a layout for that count.
    """

    layout_sets: np.ndarray
    layout_sizes: np.ndarray
    signatures: np.ndarray
    fills: np.ndarray

    def slots(self) -> np.ndarray:
        """Return each signature's slot in the frequency sketch."""
        return self.signatures & (SKETCH_SLOTS - 1)


def group_members(sets: ShingleSets, threshold: Fraction) -> SignatureGroups:
    """Hash-partition the members of each non-empty set into groups."""
    sizes = sets.sizes
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    min_bits, max_bits = (_group_bits(n, threshold) for n in (min_match_sizes, sizes))
    n_layouts = np.where(sizes > 0, max_bits - min_bits + 1, 0)
    layout_sets = parent_indices(n_layouts)
    layout_sizes = 1 << concat_ranges(min_bits, n_layouts)

    sizes = sizes[layout_sets]
    members = sets.members[concat_ranges(sets.offsets[layout_sets], sizes)].view(
        np.int64
    )
    group_ids = members & np.repeat(layout_sizes - 1, sizes)
    group_ids += np.repeat(lengths_to_offsets(layout_sizes)[:-1], sizes)
    checksums = concat_ranges(layout_sizes, layout_sizes)
    np.add.at(checksums, group_ids, members)
    group_sizes = np.bincount(group_ids, minlength=len(checksums))
    return SignatureGroups(
        layout_sets, layout_sizes, splitmix64(checksums).view(np.int64), group_sizes
    )


def compute_frequency_scores(sketch: np.ndarray) -> np.ndarray:
    """Score each slot by the log of its count above the noise floor. Most slots score 0."""
    p16, median = np.quantile(sketch, [0.16, 0.5])
    excess = np.maximum(sketch - median - 4 * max(median - p16, 1), 0)
    return np.ceil(np.log2(1 + excess)).astype(np.uint8)


def compute_prefix_signatures(
    sets: ShingleSets, threshold: Fraction, frequency_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures of all sets as a flat array, along with per-set offsets."""
    groups = group_members(sets, threshold)
    # Rank empty groups last. They are needed only when a set's members fall into a few groups.
    rank = (
        np.where(groups.fills > 0, frequency_scores[groups.slots()], 63).astype(
            np.int64
        )
        << 4
    )
    rank |= _MAX_FILL - np.minimum(groups.fills, _MAX_FILL)
    sorted_keys = np.sort(
        (parent_indices(groups.layout_sizes) << 10 | rank) << 32 | np.arange(len(rank))
    )
    prefix_sizes = _max_differences(sets.sizes[groups.layout_sets], threshold) + 1
    indices = (
        sorted_keys[
            concat_ranges(lengths_to_offsets(groups.layout_sizes)[:-1], prefix_sizes)
        ]
        & 0xFFFFFFFF
    )
    n_signatures = np.bincount(
        groups.layout_sets, prefix_sizes, len(sets.sizes)
    ).astype(np.int64)
    return groups.signatures[indices], lengths_to_offsets(n_signatures)


def _max_differences(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _group_bits(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return log2 of the group count, allowing two to four groups per prefix signature."""
    return np.frexp(2 * (_max_differences(sizes, threshold) + 1))[1].astype(np.int64)
