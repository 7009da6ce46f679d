"""Tokenize and dictionary-encode a batch of texts, so Python processes each distinct word once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets

T = TypeVar("T")

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
_PUNCTUATION_BEYOND_ASCII = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_IS_ALPHANUMERIC_BYTE = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)
_IS_NON_WHITESPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``, as bytes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of every word. Unlike the codes, hashes are stable across batches."""
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _tokenize_by_mask(pc.ascii_lower(texts), _IS_NON_WHITESPACE_BYTE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric words. Each Chinese or Japanese character is one word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _PUNCTUATION_BEYOND_ASCII, " "
    )
    return _tokenize_by_mask(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 "),
        _IS_ALPHANUMERIC_BYTE,
    )


def split_at_boundaries(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts losslessly before each byte flagged by ``find_boundaries``."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def memoize_by_word(
    compute: Callable[[np.ndarray], Iterable[T]],
) -> Callable[[np.ndarray], list[T]]:
    """Wrap ``compute``, which returns one value per word, with a bounded cache for short words."""
    cache: dict[bytes, T] = {}

    def get_or_compute(words: np.ndarray) -> list[T]:
        values = list(map(cache.get, words))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, word, value in zip(misses, words[misses], compute(words[misses])):
            values[index] = value
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = value
        if len(cache) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            while len(cache) > _MAX_CACHED_WORDS * 3 // 4:
                cache.popitem()
        return values

    return get_or_compute


def _tokenize_by_mask(texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
    data, offsets = flatten_bytes(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = unflatten_bytes(data[in_word], lengths_to_offsets(ends + 1 - starts))
    return _dictionary_encode(words, np.searchsorted(starts, offsets))


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(vocabulary, encoded.indices.to_numpy(), offsets)
