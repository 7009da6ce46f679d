"""Count unigram tokenizer tokens without materialising them.

An Aho-Corasick automaton finds all vocabulary pieces in a text. The Viterbi recurrence tracks the
best score and the token count at each character position, and stores no backpointers.
"""

import math
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrays import list_sums
from tillroll.llm.tasks import with_computed_columns
from tillroll.llm.words import split_at_boundaries, memoize_by_word

# Subtracted from the lowest piece score for an unknown character, as in all unigram tokenizers.
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``: the length of the best unigram segmentation of each full ``text``.

    ``model_path`` points to a SentencePiece model, whose normaliser, pieces and scores are used
    unchanged. For a BPE model, the count comes from unigram decoding of its vocabulary and
    differs from the count its merges would produce.

    Null and empty texts have 0 tokens. All rows are kept; an existing ``n_tokens`` is overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    return with_computed_columns(
        docs,
        "text",
        lambda texts: [counter_for(model.value).count(texts)],
        "n_tokens bigint",
    )


class UnigramCounter:
    """Token counter that follows the unigram rules shared by SentencePiece and ``tokenizers``.

    Ties between paths are broken in favour of the longer last piece. A character that is not a
    vocabulary piece may be treated as unknown. With ``byte_fallback`` it counts as one token per
    UTF-8 byte; otherwise consecutive unknown characters count as one token. Scores are summed in
    double precision.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalise: Callable[[str], str] = str,
    ):
        self._byte_fallback = byte_fallback
        self._normalise = normalise
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._pieces = Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._separable = _find_separable_byte_pairs(scores, byte_fallback).ravel()
        self._counts_of = memoize_by_word(lambda words: map(self._count_word, words))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = [self._normalise(text or "") for text in texts.to_pylist()]
        words = split_at_boundaries(pa.array(normalised, pa.large_string()), self._cuts)
        counts = np.array(self._counts_of(words.vocabulary), np.int64)
        return list_sums(counts[words.codes], words.offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def _count_word(self, word_bytes: bytes) -> int:
        word = word_bytes.decode()
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, longest first.
        matches = self._pieces.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            best_score, count, length = -math.inf, 0, 0
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                increment = (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + increment
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]


@lru_cache(maxsize=1)
def counter_for(model: bytes) -> UnigramCounter:
    """Return a SentencePiece model's counter, cached per process so tasks share its word cache."""
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    return UnigramCounter(
        scores, any(map(processor.is_byte, piece_ids)), processor.normalize
    )


def _find_separable_byte_pairs(
    pieces: Mapping[str, float], byte_fallback: bool
) -> np.ndarray:
    """Return a mask of the byte pairs that every segmentation splits, where counts are additive."""
    separable = np.zeros((256, 256), bool)
    if byte_fallback:
        separable[:, :0x80] = separable[:, 0xC0:] = True
    else:
        separable[:, [code for code in range(0x80) if chr(code) in pieces]] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        separable[pair] = False
    return separable
