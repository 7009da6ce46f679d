"""Byte-level prediction by partial matching (PPM) for multiple languages at once.

Each language has a tree of the contexts seen in its training text. A byte is encoded in the longest
known context. If it is unseen there, an escape backs off to the next shorter context (method C,
with exclusion), and finally to a uniform distribution over the bytes never seen in that language.

The model is static, so the cost of every step can be precomputed. Scoring a text then takes one
lookup per byte, for the longest known n-gram (a context plus the byte that follows it).
An n-gram is packed into an integer as a sentinel 1 followed by its bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.arrays import find_sorted, flatten_bytes, list_sums, concat_ranges

MAX_ORDER = 6
_EMPTY = 1
_STRETCH_BYTES = 1 << 20


class GramCounts:
    """Frequency counts of byte n-grams with contexts of up to ``order`` bytes."""

    def __init__(self, order: int):
        self._order = order
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(grams) for grams, _ in self._parts)

    def add(self, texts: pa.Array) -> None:
        """Count the longest n-gram ending at each byte. Shorter n-grams are derived from these."""
        for _, grams in _iter_longest_grams(*flatten_bytes(texts), self._order):
            self._parts.append(np.unique(grams, return_counts=True))

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams of each length, with their counts."""
        grams, counts = map(np.concatenate, zip(*self._parts))
        for length in range(self._order + 1, 0, -1):
            codes, grams = pd.factorize(grams)
            counts = np.bincount(codes, counts).astype(np.int64)
            is_longest = grams >= _EMPTY << 8 * length
            yield grams[is_longest], counts[is_longest]
            grams = np.where(is_longest, _gram_suffix(grams, length - 1), grams)


class PpmModels:
    """Per-language context trees, each given as arrays of n-grams and their counts.

    For every n-gram, a language must also contain its (n-1)-byte prefix and suffix.
    """

    def __init__(self, trees: Sequence[tuple[np.ndarray, np.ndarray]], order: int):
        grams = np.unique(
            np.concatenate([[_EMPTY], *(lang_grams for lang_grams, _ in trees)])
        )
        self._order, self._grams = order, pd.Index(grams)
        self._costs = [_compute_step_costs(grams, *tree, order) for tree in trees]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        data, offsets = flatten_bytes(texts)
        bits = np.zeros((len(texts), len(self._costs)))
        last_states = np.zeros(len(texts), np.int64)
        for chunk_offsets, grams in _iter_longest_grams(data, offsets, self._order):
            states = self._longest_known(grams)
            in_chunk = chunk_offsets[1:] > chunk_offsets[:-1]
            last_states[in_chunk] = states[chunk_offsets[1:][in_chunk] - 1]
            for language, (step_costs, _) in enumerate(self._costs):
                bits[:, language] += list_sums(step_costs[states], chunk_offsets)
        # Each step includes the next byte's escape cost, so add the missing cost for a text's
        # first byte and subtract the unused cost after its last.
        for language, (_, escape_costs) in enumerate(self._costs):
            bits[:, language] += escape_costs[0] - escape_costs[last_states]
        return bits

    def _longest_known(self, grams: np.ndarray) -> np.ndarray:
        states = self._grams.get_indexer(grams)
        missing = np.flatnonzero(states < 0)
        for length in range(self._order, -1, -1):
            suffixes = np.minimum(grams[missing], _gram_suffix(grams[missing], length))
            states[missing] = self._grams.get_indexer(suffixes)
            missing = missing[states[missing] < 0]
        return states


def _compute_step_costs(
    grams: np.ndarray, lang_grams: np.ndarray, lang_counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one language's step and escape costs for the sorted ``grams`` of all languages.

    The escape cost covers backing off from the n-gram as a context and from every shorter context.
    The step cost includes that up front for the next byte, plus the cost of the n-gram's last byte,
    minus any escapes that were included for that byte but not taken.
    """
    counts = np.zeros(len(grams))
    counts[find_sorted(grams, lang_grams)] = lang_counts
    lengths = (
        np.searchsorted(_EMPTY << 8 * np.arange(order + 2), grams, side="right") - 1
    )
    context_idx = find_sorted(grams, np.maximum(grams >> 8, _EMPTY))
    suffix_idx = find_sorted(grams, _gram_suffix(grams, np.maximum(lengths - 1, 0)))

    seen = counts > 0
    distinct_counts = np.bincount(context_idx, seen, len(grams))
    context_totals = np.bincount(context_idx, counts, len(grams)) + distinct_counts
    excluded_counts = np.bincount(context_idx, counts[suffix_idx] * seen, len(grams))
    # Exclusion removes a context's seen bytes from the shorter context, making the rest more likely.
    exclusion_savings = _bits(
        context_totals[suffix_idx] - excluded_counts, context_totals[suffix_idx]
    )
    exclusion_savings[0] = np.log2(256 / max(256 - distinct_counts[0], 1))
    escape_costs = _bits(distinct_counts, context_totals) - exclusion_savings
    match_costs = _bits(counts, context_totals[context_idx])

    symbol_costs = np.full(len(grams), 8.0)
    for length in range(1, order + 2):
        level_idx = np.flatnonzero(lengths == length)
        net_costs = match_costs[level_idx] - escape_costs[context_idx[level_idx]]
        symbol_costs[level_idx] = np.where(
            seen[level_idx], net_costs, symbol_costs[suffix_idx[level_idx]]
        )
        escape_costs[level_idx] += escape_costs[suffix_idx[level_idx]]
    return symbol_costs + escape_costs, escape_costs


def _iter_longest_grams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunk-relative text offsets and the n-gram ending at each byte, one chunk at a time.

    Each n-gram includes up to ``order`` preceding bytes and never crosses a text boundary.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=1)
    prefix_lengths = np.minimum(np.diff(offsets), order)
    short_idx = concat_ranges(offsets[:-1], prefix_lengths)
    short_lengths = concat_ranges(1, prefix_lengths)
    for start in range(0, len(data), _STRETCH_BYTES):
        grams = _gram_suffix(
            byte_windows[start : start + _STRETCH_BYTES].astype(np.int64), order + 1
        )
        in_chunk = (short_idx >= start) & (short_idx < start + len(grams))
        grams[short_idx[in_chunk] - start] = _gram_suffix(
            grams[short_idx[in_chunk] - start], short_lengths[in_chunk]
        )
        yield np.clip(offsets - start, 0, len(grams)), grams


def _bits(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the code length ``-log2(counts / totals)``, or 0 where the event never occurs."""
    return np.log2(
        np.divide(totals, counts, out=np.ones(len(counts)), where=counts > 0)
    )


def _gram_suffix(grams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel = np.int64(_EMPTY) << 8 * length
    return grams & (sentinel - 1) | sentinel
