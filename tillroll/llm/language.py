"""Language identification that selects the language whose PPM model compresses a text best."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.functions.expressions import desc_nulls_last, named_columns
from tillroll.llm.corpus import scratch
from tillroll.llm.ppm import MAX_ORDER, GramCounts, PpmModels
from tillroll.llm.tasks import ColumnArrays, map_slices, with_computed_columns

UNDETERMINED = "und"
# A task flushes its partial counts once it has buffered more than this many n-grams.
_GRAMS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Fitted PPM models for a set of languages, listed in alphabetical order."""

    languages: list[str]
    trees: PpmModels

    def predict(self, texts: pa.Array) -> ColumnArrays:
        """Return the predicted language, its probability and the bits per byte for each text."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        bits = self.trees.code_lengths(texts)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        candidate_bits = np.column_stack([bits, 8.0 * byte_lengths])
        odds = np.exp2(candidate_bits.min(axis=1, keepdims=True) - candidate_bits)
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return (
            pc.if_else(
                has_letters,
                pa.array(self.languages).take(bits.argmin(axis=1)),
                UNDETERMINED,
            ),
            pc.if_else(has_letters, odds[:, :-1].max(axis=1) / odds.sum(axis=1), 0.0),
            pc.if_else(
                has_letters, bits.min(axis=1) / np.maximum(byte_lengths, 1), None
            ),
        )


def fit_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 500_000
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on each ``text`` with a non-null ``lang``.

    The model is broadcast, so it is pruned to the ``max_grams`` n-grams with the highest relative
    frequency in their language; rarer ones are handled by escapes. Duplicate rows are all counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled_docs = docs.select("lang", "text").filter(
        "lang IS NOT NULL AND text <> ''"
    )
    schema = "lang string, gram bigint, count bigint"
    counts = map_slices(labelled_docs, "text", partial(_count_partition, order), schema)
    with scratch(docs.sparkSession) as materialize:
        counts = materialize(
            counts.groupBy("lang", "gram").agg(*named_columns(count="sum(count)"))
        )
        totals = materialize(
            counts.groupBy("lang").agg(*named_columns(overall="sum(count)"))
        )
        top_grams = _select_top_grams(counts.join(totals, "lang"), max_grams)
    languages = sorted(top_grams["lang"].unique().to_pylist())
    tables = (top_grams.filter(pc.field("lang") == language) for language in languages)
    trees = [(table["gram"].to_numpy(), table["count"].to_numpy()) for table in tables]
    return LanguageModel(languages, PpmModels(trees, order))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed over each full ``text``.

    Predicts the language with the shortest code length, breaking ties alphabetically. ``score`` is
    its probability relative to the other languages and a raw-bytes baseline, so it is near 0 for a
    script not seen in training. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. All rows are kept, and existing columns with
    the same names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs, "text", lambda texts: broadcast_model.value.predict(texts), schema
    )


def _select_top_grams(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` n-grams by relative frequency within their language.

    A histogram cutoff filters out most n-grams before the sort.
    """
    rarity_expr = "floor(log2(overall / count))"
    histogram = sorted(
        counts.groupBy(*named_columns(rarity=rarity_expr)).count().collect()
    )
    bin_offsets = accumulate((size for _, size in histogram), initial=0)
    selected_bins = [
        rarity for (rarity, _), offset in zip(histogram, bin_offsets) if offset < limit
    ]
    candidates = counts.filter(f"{rarity_expr} <= {max(selected_bins, default=0)}")
    # An n-gram is never more frequent than its substrings, and longer n-grams are larger integers.
    # Substrings therefore sort first, so truncating at any limit leaves a valid context tree.
    return (
        candidates.orderBy(desc_nulls_last("count / overall"), "gram", "lang")
        .limit(limit)
        .toArrow()
    )


def _count_partition(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    counters: dict[str, GramCounts] = {}

    def flush_counts() -> Iterator[ColumnArrays]:
        while counters:
            language, counter = counters.popitem()
            for grams, counts in counter.by_length():
                yield pa.repeat(language, len(grams)), grams, counts

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counters.setdefault(language, GramCounts(order)).add(texts)
        if sum(map(len, counters.values())) > _GRAMS_PER_TASK:
            yield from flush_counts()
    yield from flush_counts()
