"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, window_hashes


class Tile(NamedTuple):
    """A contiguous word match between a pattern and a text that overlaps no other tile."""

    pattern_start: int
    text_start: int
    length: int


class _TilingSequence(NamedTuple):
    """The words of a pattern or text, with a mask of those not yet marked by a tile."""

    words: np.ndarray
    free: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each window of ``width`` unmarked words."""
        prefix_sums = lengths_to_offsets(self.free)
        starts = np.flatnonzero(prefix_sums[width:] - prefix_sums[:-width] == width)
        return starts, window_hashes(self.words, width)[starts]

    def still_free(self, start: int, width: int) -> bool:
        """Return whether the window is still unmarked.

        No tile is shorter than the window, so checking its endpoints detects any overlap.
        """
        return self.free[start] and self.free[start + width - 1]


def find_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Greedily find non-overlapping matches of at least ``min_match`` words, longest first.

    Ties go to the earliest position in the pattern, then in the text. Binary search finds the
    longest match length, and a single pass marks all matches of that length. Pairs of equal windows
    are never enumerated, so repetitive input such as a table of zeros costs no more than other text.
    """
    pattern_seq = _TilingSequence(pattern, np.ones(len(pattern), bool))
    positions, text_seq = _extract_seed_regions(pattern_seq, text, min_match)
    tiles, length = [], min(len(pattern), len(positions)) + 1
    while (
        length := _find_longest_match_length(
            pattern_seq, text_seq, range(min_match, length)
        )
    ) >= min_match:
        tiles += (
            Tile(p, int(positions[t]), length)
            for p, t in _mark_matches(pattern_seq, text_seq, length)
        )
    return tiles


def _extract_seed_regions(
    pattern: _TilingSequence, text: np.ndarray, min_match: int
) -> tuple[np.ndarray, _TilingSequence]:
    """Return the text positions and words in seed matches, collapsing each gap to a marked word."""
    seeds = np.flatnonzero(
        np.isin(window_hashes(text, min_match), pattern.windows(min_match)[1])
    )
    is_covered = np.zeros(len(text), bool)
    for offset in range(min_match):
        is_covered[seeds + offset] = True
    positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    return positions, _TilingSequence(text[positions], is_covered[positions])


def _find_longest_match_length(
    pattern: _TilingSequence, text: _TilingSequence, lengths: range
) -> int:
    """Return the longest length at which unmarked windows share a hash, or ``lengths.start - 1``."""

    def has_no_match(length: int) -> bool:
        pattern_hashes = set(pattern.windows(length)[1].tolist())
        return not pattern_hashes or pattern_hashes.isdisjoint(
            text.windows(length)[1].tolist()
        )

    return lengths.start + bisect_left(lengths, True, key=has_no_match) - 1


def _mark_matches(
    pattern: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Match each unmarked pattern window to the first equal unmarked text window and mark both."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    starts_by_hash = {window_hash: deque() for window_hash in pattern_hashes.tolist()}
    for t, window_hash in zip(text_starts.tolist(), text_hashes.tolist()):
        if window_hash in starts_by_hash:
            starts_by_hash[window_hash].append(t)

    for p, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        if not pattern.still_free(p, length):
            continue
        candidates = starts_by_hash[window_hash]
        words = pattern.words[p : p + length]
        while candidates and not text.still_free(candidates[0], length):
            candidates.popleft()
        for t in candidates:
            if (
                text.still_free(t, length)
                and (words == text.words[t : t + length]).all()
            ):
                pattern.free[p : p + length] = text.free[t : t + length] = False
                yield p, t
                break
