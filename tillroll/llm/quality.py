"""Document quality filters and per-host boilerplate line removal.

Implemented entirely with DataFrame operations. Counting lines shuffles only their hashes; the
text itself is shuffled only if the caller selects ``clean_text``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import double, named_columns, struct
from tillroll.llm.corpus import Materializer, join_results, row_key, scratch, store

_WORD = r"r'[^\x20\x09-\x0D]+'"
_LINES = r"split(coalesce(text, ''), '\n')"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and remaining content."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is boilerplate if its document frequency within a host exceeds this count ...
    max_line_documents: int = 10
    # ... or exceeds both this count and this fraction, so that small hosts are cleaned too.
    max_small_host_documents: int = 2
    max_line_share: float = 0.3
    # A document is depleted if it retains under this fraction of its words or under ``min_words``.
    min_kept_share: float = 0.2


def with_text_statistics(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add per-document statistics for ``text``. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once;
    - ``base_failed``: whether the document has too few words or too many repeated words.

    Null text has zero words. Existing columns with the same names are replaced.
    """
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_dup_lines": _let(
            "lines",
            f"filter({_LINES}, line -> line RLIKE {_WORD})",
            "size(lines) - size(array_distinct(lines))",
        ),
        "n_repeat_words": _count_repeated_words(),
    }
    metrics_struct = struct(
        **{name: f"bigint({expr})" for name, expr in metrics.items()}
    )
    words = f"regexp_extract_all(coalesce(text, ''), {_WORD}, 0)"
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    return (
        docs.drop(*metrics)
        .select(
            "*", F.expr(f"inline(transform(array({words}), words -> {metrics_struct}))")
        )
        .withColumn("base_failed", base_failed)
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines that are frequent within a ``host`` and flag documents to keep.

    Lines are normalised for comparison: lowercased, with numbers replaced by 0 and whitespace
    collapsed. Adds the columns from :func:`with_text_statistics` and the following, replacing
    existing columns with the same names:

    - ``removed_lines``: the zero-based indices of the boilerplate lines;
    - ``n_removed_words``: the number of words in those lines;
    - ``clean_text``: the remaining lines, or null if the text is null;
    - ``depleted``: whether boilerplate removal left too few words;
    - ``kept``: whether the document passed the base checks and is not depleted.

    Rows with a null host are grouped as one host. Rows with the same ``doc_id``, text and host
    count as one document and get the same result; a null or duplicate ``doc_id`` alone does not
    make rows the same document.
    """
    join_key = row_key(host)
    pages = docs.select(join_key.alias("key"), F.xxhash64(host).alias("host"), "text")
    with scratch(docs.sparkSession) as materialize:
        boilerplate = store(_find_boilerplate(pages, limits, materialize))
    n_kept = F.col("n_words") - F.col("n_removed_words")
    too_few_words = (n_kept < limits.min_words) | (
        n_kept < limits.min_kept_share * F.col("n_words")
    )
    kept_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    kept_lines = f"transform({kept_indices}, i -> lines[i])"
    clean_text = _let("lines", r"split(text, '\n')", rf"array_join({kept_lines}, '\n')")
    return (
        join_results(with_text_statistics(docs, limits), boilerplate, join_key)
        .withColumn("removed_lines", F.expr("coalesce(removed_lines, array())"))
        .withColumn("n_removed_words", F.expr("coalesce(n_removed_words, 0)"))
        .withColumn("clean_text", F.when(F.isnotnull("text"), F.expr(clean_text)))
        .withColumn("depleted", (F.col("n_removed_words") > 0) & too_few_words)
        .withColumn("kept", F.expr("NOT base_failed AND NOT depleted"))
    )


def _find_boilerplate(
    pages: DataFrame, limits: QualityThresholds, materialize: Materializer
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` by ``key`` for pages with boilerplate."""
    collapsed = (
        r"regexp_replace(lower(text), r'[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]', ' ')"
    )
    normalised = rf"transform(split(regexp_replace({collapsed}, '[0-9]+', '0'), '\n'), l -> trim(l))"
    word_count = (
        "if(line = '', 0, octet_length(line) - octet_length(replace(line, ' ')) + 1)"
    )
    line_struct = struct(line="xxhash64(line)", number="i", words=word_count)
    hashes = (
        f"filter(transform({normalised}, (line, i) -> {line_struct}), l -> l.words > 0)"
    )
    pages = materialize(
        pages.select("key", "host", *named_columns(lines=hashes)).dropDuplicates(
            ["key"]
        )
    )

    host_counts = materialize(
        pages.groupBy("host").agg(*named_columns(host_documents="count(*)"))
    )
    repeated_lines = (
        pages.select("host", *named_columns(line="explode(array_distinct(lines.line))"))
        .groupBy("host", "line")
        .agg(*named_columns(documents="count(*)"))
        .filter(
            F.col("documents")
            > min(limits.max_line_documents, limits.max_small_host_documents)
        )
    )
    frequent_lines = repeated_lines.join(host_counts, "host").filter(
        f"documents > least({limits.max_line_documents:d}, "
        f"{double(limits.max_line_share)} * host_documents)"
    )
    # Materialize both join sides so that AQE can split partitions skewed by a very common line.
    return (
        pages.select("key", "host", F.inline("lines"))
        .join(
            materialize(frequent_lines.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(
            *named_columns(
                removed_lines="sort_array(collect_list(number))",
                n_removed_words="sum(words)",
            )
        )
    )


def _count_repeated_words() -> str:
    """Build a SQL expression that counts the ``words`` covered by a repeated n-gram.

    Most texts have no repeats and take a fast path that checks that all n-gram hashes are
    distinct. The remaining texts fall back to sorting the n-grams themselves.
    """
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(_REPEAT_WINDOW))
    starts = f"sequence(0, size(words) - {_REPEAT_WINDOW})"
    distinct_hashes = f"array_distinct(transform({starts}, i -> xxhash64({ngram})))"
    repeated_starts = _let(
        "windows",
        f"sort_array(transform({starts}, i -> struct(concat_ws(' ', {ngram}) AS content, i)))",
        """sort_array(filter(windows, (one, k) ->
            one.content IN (get(windows, k - 1).content, get(windows, k + 1).content)).i)""",
    )
    newly_covered = (
        f"transform(starts, (i, k) -> least({_REPEAT_WINDOW}, i - get(starts, k - 1)))"
    )
    n_covered = _let(
        "starts", repeated_starts, f"aggregate({newly_covered}, 0, (a, b) -> a + b)"
    )
    return f"""CASE
        WHEN size(words) <= {_REPEAT_WINDOW} THEN 0
        WHEN size({distinct_hashes}) = size(words) - {_REPEAT_WINDOW - 1} THEN 0
        ELSE {n_covered} END"""


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in the SQL expression ``body`` so that it is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"
