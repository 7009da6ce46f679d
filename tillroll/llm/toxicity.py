"""Score texts for toxicity with a factorization machine over hashed terms.

The model weights pairwise interactions as well as individual terms. Unlike a linear model, it can
learn that an insult is toxic alongside a mention of a group of people even if neither is toxic
alone. Terms are the words of a text and their prefixes, so inflected forms of a word share
features regardless of stem length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import desc_nulls_last, double, named_columns
from tillroll.llm.arrays import (
    unflatten_bytes,
    changes,
    flatten_bytes,
    parent_indices,
    splitmix64,
)
from tillroll.llm.corpus import Materializer, scratch
from tillroll.llm.factorization import (
    FactorizationMachine,
    FitSettings,
    fit_factorization_machine,
)
from tillroll.llm.tasks import ColumnArrays, map_slices, with_computed_columns
from tillroll.llm.words import hash_words, tokenize_alphanumeric

# Bit masks for the first three to eight bytes of a word read as a little-endian integer.
_STEM_MASKS = np.array([[256**length - 1] for length in range(3, 9)], np.uint64)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training set size and feature selection.

    Training holds ``max_examples`` times ``telling_terms + common_terms`` bits in memory.
    """

    # Maximum number of labelled documents to train on, sampled by a hash of their id.
    max_examples: int = 50_000
    # Number of most discriminative terms to select. Their G-test must reach ``min_evidence``.
    telling_terms: int = 2048
    min_evidence: float = 15.0
    # Number of most frequent terms to select. These may matter only in pairwise interactions.
    common_terms: int = 128
    fit: FitSettings = FitSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """The term hashes selected as features and the factorization machine trained on them."""

    terms: pd.Index
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(
            _build_presence_matrix(texts, self.terms).astype(float)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model to predict the ``toxic`` label (0 or 1) from ``text``, joined on ``doc_id``.

    Null labels and ids are ignored, and null text is treated as empty. Examples are deduplicated
    by text and label. With no examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", *named_columns(toxic="int(toxic) <> 0"))
        .dropna()
        .distinct()
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(
        settings.max_examples
    )
    texts = docs.select("doc_id", *named_columns(text="coalesce(text, '')"))
    with scratch(docs.sparkSession) as materialize:
        examples = materialize(
            texts.join(F.broadcast(sample), "doc_id").drop("doc_id").distinct()
        )
        terms = _select_terms(examples, settings, materialize)
        packed = with_computed_columns(
            examples, "text", partial(_pack_presence_matrix, terms), "bits binary"
        )
        table = packed.drop("text").toArrow()
    table = table.sort_by([("bits", "ascending"), ("toxic", "ascending")])
    bits, _ = flatten_bytes(table["bits"].combine_chunks())
    features = bits.reshape(len(table), -(-len(terms) // 8))
    targets = table["toxic"].to_numpy()
    return ToxicityModel(
        terms, fit_factorization_machine(features, targets, len(terms), settings.fit)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the full ``text`` is toxic.

    Null and empty texts score the same as a text with no known terms. All rows are kept; an
    existing ``toxicity`` column is overwritten.
    """
    return with_computed_columns(
        docs, "text", lambda texts: [model.scores(texts)], "toxicity double"
    )


def _select_terms(
    examples: DataFrame, settings: ToxicitySettings, materialize: Materializer
) -> pd.Index:
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_texts = sum(class_counts.values())
    counts = map_slices(
        examples, "text", _count_terms, "term bigint, texts bigint, toxic bigint"
    )
    counts = counts.groupBy("term").agg(
        *named_columns(texts="sum(texts)", toxic="sum(toxic)")
    )
    counts = materialize(counts.where("texts > 1"))

    with_term = _log_likelihood("toxic", "texts")
    without_term = _log_likelihood(f"{n_toxic} - toxic", f"{n_texts} - texts")
    g_statistic = f"2 * ({with_term} + {without_term} - {_log_likelihood(str(n_toxic), str(n_texts))})"
    discriminative = counts.where(f"{g_statistic} >= {double(settings.min_evidence)}")
    discriminative = discriminative.orderBy(desc_nulls_last(g_statistic), "term").limit(
        settings.telling_terms
    )
    frequent = counts.orderBy(desc_nulls_last("texts"), "term").limit(
        settings.common_terms
    )
    return pd.Index(
        np.unique(discriminative.union(frequent).toArrow()["term"].to_numpy())
    )


def _log_likelihood(successes: str, trials: str) -> str:
    """Build a SQL expression for the Bernoulli log-likelihood at the observed success rate."""
    outcomes = (f"({successes})", f"({trials} - ({successes}))")
    terms = (f"if({n} > 0, {n} * ln(try_divide({n}, {trials})), 0)" for n in outcomes)
    return f"({' + '.join(terms)})"


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    """Yield each term's document frequency per batch, overall and among toxic texts."""
    for batch in batches:
        text_indices, codes, hashes = _hash_terms(batch["text"])
        term_ids, terms = pd.factorize(hashes.ravel())
        occurrences = np.sort(
            (text_indices << 32 | term_ids.reshape(hashes.shape)[:, codes]).ravel()
        )
        text_indices, term_ids = np.divmod(occurrences[changes(occurrences)], 1 << 32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        yield terms, *(
            np.bincount(ids, minlength=len(terms))
            for ids in (term_ids, term_ids[is_toxic])
        )


def _pack_presence_matrix(terms: pd.Index, texts: pa.Array) -> ColumnArrays:
    rows = np.packbits(_build_presence_matrix(texts, terms), axis=1)
    return [unflatten_bytes(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])]


def _build_presence_matrix(texts: pa.Array, terms: pd.Index) -> np.ndarray:
    """Build a boolean document-term matrix with one row per text and one column per term."""
    text_indices, codes, hashes = _hash_terms(texts)
    # Unselected terms get index -1, which maps to an extra last column that is then dropped.
    presence = np.zeros((len(texts), len(terms) + 1), bool)
    for hash_row in hashes:
        presence[text_indices, terms.get_indexer(hash_row)[codes]] = True
    return presence[:, :-1]


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and dictionary code, plus a matrix of term hashes.

    The matrix has one column per code, one row of word hashes and one row per stem length.
    """
    words = tokenize_alphanumeric(texts)
    word_hashes = hash_words(words.vocabulary)
    stem_hashes = splitmix64(words.vocabulary.astype("S8").view("<u8") & _STEM_MASKS)
    return (
        parent_indices(words.counts),
        words.codes,
        np.vstack([word_hashes, stem_hashes]).view(np.int64),
    )
