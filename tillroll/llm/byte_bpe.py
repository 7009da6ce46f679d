"""Encode text with a ``tokenizers`` file, caching per word where that gives identical token IDs."""

import os
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.words import split_at_boundaries, memoize_by_word

ID_TYPE = np.dtype("<u4")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same IDs as tokenizing each full text, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_by_character_class(self._tokenizer)
        self._ids_of = memoize_by_word(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Null texts yield no tokens."""
        words = split_at_boundaries(texts, partial(self._cuts, texts))
        encoded = self._ids_of(words.vocabulary)
        vocabulary_ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        lengths = counts[words.codes]
        ids = vocabulary_ids[
            concat_ranges(lengths_to_offsets(counts)[words.codes], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _cuts(self, texts: pa.Array, data: np.ndarray) -> np.ndarray:
        """Return a mask of split positions. Texts containing an added token are not split."""
        splittable = np.full(len(texts), self._by_words)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            splittable &= (
                pc.find_substring(texts, token.content).fill_null(-1).to_numpy() < 0
            )
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        return _find_class_boundaries(data) & np.repeat(splittable, byte_lengths)

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = lengths_to_offsets(counts * ID_TYPE.itemsize)
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON, so tasks share its word cache."""
    return Encoder(definition)


def _splits_by_character_class(tokenizer: Tokenizer) -> bool:
    """Check for standard byte-level BPE, which pre-tokenizes by character class."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _find_class_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level BPE always splits, regardless of context.

    Boundaries fall between a Latin letter and a following symbol (ASCII digit or punctuation),
    between either of those and following whitespace, and after an isolated line feed.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_symbol = is_visible & ~is_letter
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_line_feed = data == ord("\n")
    boundaries = np.zeros(len(data), bool)
    boundaries[1:] = (is_letter | is_symbol)[:-1] & (is_line_feed | (data == ord(" ")))[
        1:
    ]
    boundaries[1:] |= (boundaries & is_line_feed)[:-1] & (is_visible | (data == 0xC3))[
        1:
    ]
    boundaries[1:] |= is_letter[:-1] & is_symbol[1:]
    return boundaries
