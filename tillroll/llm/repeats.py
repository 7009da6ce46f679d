"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* is its minimizer: the fixed-length
substring with the smallest hash. Equal windows have equal anchors, so the suffix array can be
partitioned by anchor. Consecutive windows usually share an anchor and form a *run*, which is
shuffled as one row.

1. Split the texts into runs. Drop runs whose anchor occurs only once, since they are unique.
2. Deduplicate the runs, counting the copies and fetching the bytes of one representative.
3. Sort the suffixes of a bounded number of runs per task. Equal adjacent windows are duplicates.
4. For skewed (``crowded``) anchors, recurse on the runs with longer anchors to split them up
   instead. In the last pass the anchor is the whole window, so only exact duplicates cause skew.

Repeated word sequences use the same algorithm, with word hashes in place of bytes. Positions and
widths are measured in these *symbols*, each ``unit`` bytes long.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.functions.expressions import named_columns
from tillroll.llm.arrays import (
    unflatten_bytes,
    changes,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from tillroll.llm.corpus import (
    Materializer,
    join_results,
    get_num_partitions,
    row_key,
    scratch,
    store,
)
from tillroll.llm.deep_shallow import sort_suffixes
from tillroll.llm.tasks import (
    ColumnArrays,
    map_groups,
    map_slices,
    with_computed_columns,
)
from tillroll.llm.words import tokenize_whitespace

MAX_RUNS_PER_ANCHOR = 256
SUFFIXES_PER_SORT = 200_000
# Texts are hashed in chunks small enough to fit in the CPU cache.
_STRETCH = 1 << 15
_BYTE_HASHES = splitmix64(np.arange(256))
_WORD_HASH_BYTES = 8

_RUNS = "key binary, copies bigint, start int, windows int, lead int, anchor bigint, digest binary"
# Merges overlapping or adjacent intervals. Windows have equal length, so sorting by start also
# sorts by end.
_MERGED = """zip_with(
    filter(found, (span, i) -> i = 0 OR span.start > found[i - 1].end),
    filter(found, (span, i) -> i = size(found) - 1 OR span.end < found[i + 1].start),
    (opening, closing) -> struct(bigint(opening.start) AS start, bigint(closing.end) AS end))"""
_SPANS_WITH_TEXT = """transform(array(binary(text)), bytes -> transform(spans, span -> struct(
    span AS span,
    string(substring(bytes, span.start + 1, span.end - span.start)) AS passage)))[0]"""
_BETWEEN_SPANS = """transform(array(binary(coalesce(text, ''))), bytes -> zip_with(
    array_prepend(spans.end, 0L),
    array_append(spans.start, bigint(length(bytes))),
    (start, end) -> substring(bytes, start + 1, end - start)))[0]"""
# Matches a truncated UTF-8 sequence at either end of a segment decoded as Latin-1.
_BROKEN_ENDS = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    only: Callable[[Column], Column] | None = None,
    max_runs_per_anchor: int = MAX_RUNS_PER_ANCHOR,
    report_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` UTF-8 bytes from ``text``.

    All occurrences are removed, including overlapping ones and those within a single document.
    ``only`` is a predicate on the text of each maximal repeated span; spans that fail it are kept.
    Returns every row with these columns added, replacing existing columns with the same names:

    - ``spans``: the maximal removed byte ranges, as ``start`` and exclusive ``end``;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    A repeated sequence of many short words can fall below ``min_bytes``. Setting ``report_words``
    adds a ``passages`` column: the maximal zero-based word ranges covered by repeated n-grams of
    that many words. Words are delimited by ASCII whitespace and compared ignoring ASCII case.
    Passages are detected in the input text and do not affect what is removed.

    Null text is treated as empty, and its ``kept_text`` is null. Duplicate rows count as repeats
    of each other. Rows with a null or duplicate ``doc_id`` are processed normally.
    ``max_runs_per_anchor`` bounds the work per task and never changes the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        row_key().alias("key"), *named_columns(copies="1L", bytes="binary(text)")
    )
    spans = _find_repeated_spans(texts, 1, min_bytes, max_runs_per_anchor)
    if report_words is None:
        annotated = join_results(docs, spans, row_key())
    else:
        passages = _find_repeated_passages(docs, report_words, max_runs_per_anchor)
        annotated = join_results(docs, spans.join(passages, "key", "full"), row_key())
        annotated = annotated.withColumn("passages", F.coalesce("passages", F.array()))
    trimmed_segment = (
        f"regexp_replace(decode(part, 'ISO-8859-1'), r'{_BROKEN_ENDS}', '')"
    )
    spans_to_remove = F.col("spans")
    if only is not None:
        spans_to_remove = F.filter(
            F.expr(_SPANS_WITH_TEXT), lambda x: only(x.passage)
        ).span
    return (
        annotated.withColumn("spans", F.coalesce(spans_to_remove, F.array()))
        .withColumn("kept_bytes", F.expr(f"binary({_concat_kept_segments('part')})"))
        .withColumn(
            "kept_text",
            F.when(F.size("spans") == 0, F.col("text")).otherwise(
                F.expr(
                    _concat_kept_segments(f"encode({trimmed_segment}, 'ISO-8859-1')")
                )
            ),
        )
    )


def _concat_kept_segments(segment_expr: str) -> str:
    """Build SQL that concatenates ``segment_expr`` applied to each ``part`` outside the spans."""
    return (
        f"array_join(transform({_BETWEEN_SPANS}, part -> string({segment_expr})), '')"
    )


def _find_repeated_passages(docs: DataFrame, width: int, max_runs: int) -> DataFrame:
    """Return the ``passages`` covered by repeated ``width``-word windows for each ``key``."""
    keyed = docs.select(row_key().alias("key"), "text")
    hashed = with_computed_columns(keyed, "text", _hash_words, "bytes binary")
    texts = hashed.filter(F.length("bytes") >= width * _WORD_HASH_BYTES).select(
        "key", *named_columns(copies="1L"), "bytes"
    )
    with scratch(docs.sparkSession) as materialize:
        spans = _find_repeated_spans(
            materialize(texts), _WORD_HASH_BYTES, width, max_runs
        )
    return spans.withColumnRenamed("spans", "passages")


def _hash_words(texts: pa.Array) -> ColumnArrays:
    words = tokenize_whitespace(texts)
    return [
        unflatten_bytes(words.hashes().view(np.uint8), words.offsets * _WORD_HASH_BYTES)
    ]


def _find_repeated_spans(
    texts: DataFrame, unit: int, width: int, max_runs: int
) -> DataFrame:
    """Merge repeated windows into maximal ``spans`` per ``key`` and materialize the result."""
    span = f"struct(start, start + windows + {width - 1:d} AS end)"
    with scratch(texts.sparkSession) as materialize:
        repeated = _find_repeated_windows(
            texts, unit, width, max(1, width * 3 // 4), max_runs, materialize
        )
        intervals = repeated.groupBy("key").agg(
            *named_columns(found=f"sort_array(collect_set({span}))")
        )
        return store(intervals.select("key", *named_columns(spans=_MERGED)))


def _find_repeated_windows(
    texts: DataFrame,
    unit: int,
    width: int,
    reach: int,
    max_runs: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``key``, ``start`` and the ``windows`` count for each range of repeated windows.

    Each row of ``texts`` has a ``key``, its ``bytes`` and the number of ``copies`` it represents.
    An anchor starts within the first ``reach`` symbols of its window.
    """
    runs = materialize(
        map_slices(texts, "bytes", partial(_split_into_runs, unit, width, reach), _RUNS)
    )
    is_skewed = f"count(*) > {max_runs:d}" if reach > 1 else "false"
    anchors = runs.groupBy("anchor").agg(
        *named_columns(copies="sum(copies)", crowded=is_skewed)
    )
    # Materialize both join sides so that AQE can split skewed partitions.
    runs = materialize(
        runs.join(materialize(anchors.filter("copies > 1").drop("copies")), "anchor")
    )

    distinct_runs = materialize(_deduplicate_runs(runs, texts, unit, width))
    suffix_counts_by_skew = dict(
        distinct_runs.groupBy("crowded").sum("windows").collect()
    )
    n_partitions = get_num_partitions(
        suffix_counts_by_skew.get(False, 0), SUFFIXES_PER_SORT
    )
    matches = map_groups(
        distinct_runs.filter("NOT crowded").withColumn(
            "sort", F.pmod(F.xxhash64("anchor"), n_partitions)
        ),
        ["sort"],
        partial(_find_equal_suffixes, unit, width),
        "key binary, start int, windows int",
    )
    if True in suffix_counts_by_skew:
        skewed = distinct_runs.filter("crowded").select("key", "copies", "bytes")
        skewed_matches = _find_repeated_windows(
            skewed, unit, width, max(1, reach // 7), max_runs, materialize
        )
        matches = matches.union(skewed_matches)
    matches = materialize(matches.toDF("digest", "start_in_run", "repeated"))
    return runs.join(matches, "digest").select(
        "key", *named_columns(start="start + start_in_run", windows="repeated")
    )


def _deduplicate_runs(
    runs: DataFrame, texts: DataFrame, unit: int, width: int
) -> DataFrame:
    """Return the distinct runs with their ``bytes`` and ``copies``, using the digest as ``key``."""
    group_cols = ("digest", "anchor", "lead", "windows", "crowded")
    runs_by_key = (
        runs.groupBy(*group_cols)
        .agg(*named_columns(copies="sum(copies)", place="min(struct(key, start))"))
        .groupBy("place.key")
        .agg(
            F.collect_list(F.struct(*group_cols, "copies", "place.start")).alias("runs")
        )
    )
    source_texts = texts.drop("copies").join(runs_by_key, "key").dropDuplicates(["key"])
    byte_length = f"(run.windows + {width - 1:d}) * {unit:d}"
    run_bytes = f"substring(bytes, run.start * {unit:d} + 1, {byte_length})"
    fields = (
        "run.digest AS key, run.anchor, run.lead, run.windows, run.crowded, run.copies"
    )
    # Bind the text to a lambda argument so that it is read once per row rather than once per run.
    extract_runs = (
        f"bytes -> transform(runs, run -> struct({fields}, {run_bytes} AS bytes))"
    )
    return source_texts.selectExpr(
        f"inline(transform(array(bytes), {extract_runs})[0])"
    )


def _split_into_runs(
    unit: int, width: int, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        buffer = memoryview(data)
        data = data.view(f"u{unit}")
        offsets = offsets // unit
        for chunk_start in range(0, len(data) - width + 1, _STRETCH):
            starts, n_windows, anchor_offsets, anchors = _find_runs_in_chunk(
                data, offsets, chunk_start, width, reach
            )
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            bounds = zip(
                (starts * unit).tolist(),
                ((starts + n_windows + width - 1) * unit).tolist(),
            )
            digests = [xxh3_128_digest(buffer[start:end]) for start, end in bounds]
            source_cols = batch["key"].take(row_indices), batch["copies"].take(
                row_indices
            )
            yield *source_cols, starts - offsets[
                row_indices
            ], n_windows, anchor_offsets, anchors, digests


def _find_runs_in_chunk(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, width: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return starts, window counts, anchor offsets and anchors for runs starting in a chunk."""
    # Include one window before the chunk and a full run after it to detect run boundaries.
    base = max(0, chunk_start - 1)
    chunk = data[base : chunk_start + _STRETCH + reach + width]
    symbols = _BYTE_HASHES[chunk] if data.itemsize == 1 else chunk
    hashes = window_hashes(symbols, width - reach + 1)
    minimizers = _find_minimizers(hashes, reach)

    is_run_start = changes(minimizers)
    boundaries = np.concatenate([offsets, offsets - width + 1]) - base
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    local_starts = np.flatnonzero(is_run_start)
    n_windows = np.diff(local_starts, append=len(minimizers))
    starts = local_starts + base
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    valid = (
        (starts >= chunk_start)
        & (starts < chunk_start + _STRETCH)
        & (starts + width <= text_ends)
    )
    anchors = minimizers[local_starts[valid]]
    return (
        starts[valid],
        n_windows[valid],
        anchors - local_starts[valid],
        hashes[anchors].view(np.int64),
    )


def _find_minimizers(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``reach`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & index_mask).view(np.int64)


def _find_equal_suffixes(unit: int, width: int, runs: pa.Table) -> ColumnArrays:
    """Build a suffix array over ``runs`` and return the ranges of duplicate windows."""
    data, offsets = flatten_bytes(runs["bytes"].combine_chunks())
    n_windows = runs["windows"].to_numpy()
    run_ids = parent_indices(n_windows)
    starts = concat_ranges(0, n_windows)
    _, anchor_ids = np.unique(runs["anchor"].to_numpy(), return_inverse=True)
    buckets = (anchor_ids * width + runs["lead"].to_numpy())[run_ids] - starts
    order, is_group_start = sort_suffixes(
        data, offsets[run_ids] + starts * unit, buckets, width * unit
    )

    group_ids = np.cumsum(is_group_start) - 1
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = (
        np.bincount(group_ids, runs["copies"].to_numpy()[run_ids[order]])[group_ids] > 1
    )
    range_starts = np.flatnonzero(changes(is_repeated) | changes(run_ids))
    lengths = np.diff(range_starts, append=len(is_repeated))[is_repeated[range_starts]]
    range_starts = range_starts[is_repeated[range_starts]]
    return (
        runs["key"].combine_chunks().take(run_ids[range_starts]),
        starts[range_starts],
        lengths,
    )
