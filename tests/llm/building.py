"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import CORPUS_TABLES
from tillroll.workspace import create_local_dataframe

SYLLABLES = {
    "en": "th er ing sh ea wh ly ou".split(),
    "de": "sch ein ung ü ß keit pf au".split(),
    "fr": "eau é ment oi que è ier ç".split(),
}

# Edge cases: texts without words, unusual whitespace, combining marks and 2- to 4-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "a" * 3000,
    "ab " * 900,
    "it's  they'll\n\n 'RE    x\x1c \x85\n×÷é, 3.14!\r\nend\n",
    "商品😀 ΣΊΣΥΦΟΣ é \x00 İ <s> <|endoftext|> ▁",
]


def prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate ``num_words`` random words from the language's syllables."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
):
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def table(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with the schema of the named corpus table."""
    return create_local_dataframe(
        spark, list(rows), CORPUS_TABLES[table_name]
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one document per text and IDs starting at 0."""
    return table(spark, (make_doc(*id_and_text) for id_and_text in enumerate(texts)))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by ``doc_id``, as scalars for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


REPEATED_TEXT = prose(random.Random(18), 100)
EDGE_CASE_ROWS = [
    *(make_doc(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[make_doc(20, REPEATED_TEXT)] * 2,
    make_doc(20, REPEATED_TEXT[::-1], None, None),
    make_doc(None, REPEATED_TEXT.upper()),
    make_doc(None, None, None, None),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """bucket bytes component_id count coverage found i ids Kept key label lang_pred line
    lines matches n_tokens n_words part pool position record row score shard SLOT spans start
    toxic toxicity words a.b""".split()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )
