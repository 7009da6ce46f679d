"""Naive reference implementations used to verify the operators' results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removed = [False] * len(data)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removed[i : i + width] = [True] * width
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results


def find_repeated_word_spans(texts: Sequence[str | None], width: int) -> list[list]:
    """Return the word ranges in each text covered by repeated windows of ``width`` words."""
    tokenized = [
        tuple(word.encode().lower() for word in split_words(text)) for text in texts
    ]
    windows_by_doc = [
        [words[i : i + width] for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for windows in windows_by_doc:
        covered = {
            i + k
            for i, window in enumerate(windows)
            if counts[window] > 1
            for k in range(width)
        }
        starts = sorted(i for i in covered if i - 1 not in covered)
        results.append(
            list(zip(starts, sorted(i + 1 for i in covered if i + 1 not in covered)))
        )
    return results


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def find_similar_pairs(
    shingle_sets: Sequence[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    }


def find_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_greedy_tiles(
    pattern: Sequence, text: Sequence, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                pairs = zip([*pattern[p:], None], [*text[t:], None])
                length = next(
                    i for i, (a, b) in enumerate(pairs) if a is None or a != b
                )
                if length > longest_match[2]:
                    longest_match = (p, t, length)
        p, t, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[p : p + length] = text[t : t + length] = [None] * length


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    num_repeated = len(
        {
            i + k
            for i, window in enumerate(windows)
            if counts[window] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def build_ppm_coder(
    training_texts: Sequence[str], order: int
) -> Callable[[str], float]:
    """Return a function computing a text's code length in bits, using PPM-C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(order, i) + 1):
                counts_by_context[data[i - length : i]][byte] += 1

    def get_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            counts = counts_by_context.get(context[start:], {})
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            if counts:
                escape_prob *= len(counts) / total
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def compute_code_length(text: str) -> float:
        data = text.encode()
        probs = (
            get_probability(data[max(0, i - order) : i], byte)
            for i, byte in enumerate(data)
        )
        return -sum(map(math.log2, probs))

    return compute_code_length
