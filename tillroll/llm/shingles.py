"""Build word shingle sets for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.arrays import (
    changes,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from tillroll.llm.words import TokenizedTexts, tokenize_whitespace


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets. Set ``i`` is ``members[offsets[i]:offsets[i + 1]]``, sorted."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.members[self.offsets[number] : self.offsets[number + 1]]


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are stable across batches."""
    words = tokenize_whitespace(texts)
    padded, starts, counts = _pad_short_texts(words, words.hashes(), width)
    return _deduplicate_shingles(
        splitmix64(window_hashes(padded, width)[starts]), counts
    )


def encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Dictionary-encode shingles as zero-based, collision-free ids local to this batch."""
    words = tokenize_whitespace(texts)
    padded, starts, counts = _pad_short_texts(
        words, words.codes.astype(np.int64) + 1, width
    )
    shingle_ids = np.zeros(len(starts), np.int64)
    for offset in range(width):
        shingle_ids, _ = pd.factorize(shingle_ids << 32 | padded[starts + offset])
    return _deduplicate_shingles(shingle_ids, counts)


def _pad_short_texts(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the padded word values, shingle start indices and shingle count per text.

    Non-empty texts with fewer than ``width`` words are zero-padded to produce one shingle.
    """
    lengths = np.maximum(words.counts, width * (words.counts > 0))
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(values, np.repeat(words.offsets[1:], lengths - words.counts), 0)
    counts = np.maximum(lengths - width + 1, 0)
    return padded, concat_ranges(offsets[:-1], counts), counts


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = changes(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_first], lengths_to_offsets(list_sums(is_first, offsets))
    )
