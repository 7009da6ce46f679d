"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last return the retained documents in the ``documents`` schema. Each stage inherits its operator's
handling of null, empty and duplicate rows, ignores extra columns, and returns no rows for empty
input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import get_tokenizer_path
from tillroll.llm.corpus import held_out, read_corpus, store
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.jaccard import SimilaritySettings, drop_near_duplicates
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.packing import explode_pieces, pack_documents
from tillroll.llm.queries import PACKING_TOKENIZER_FILE
from tillroll.llm.repeats import remove_repeats

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(width=5, threshold=0.8)
# A repeated span counts as a passage if it has over 50 words, which takes at least 200 bytes of
# prose. Spans of 400 bytes or more always count, since not all scripts separate words with spaces.
PASSAGE_WORDS = 50
MIN_PASSAGE_BYTES = 200
GUARANTEED_PASSAGE_BYTES = 400


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or score too low for every trained language."""
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), NEAR_DUPLICATE_SIMILARITY
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and drop documents left blank as a result."""

    def is_passage(span_text: Column) -> Column:
        word_count = F.regexp_count(span_text, F.lit(r"\S+"))
        return (word_count > PASSAGE_WORDS) | (
            F.octet_length(span_text) >= GUARANTEED_PASSAGE_BYTES
        )

    return (
        remove_repeats(docs, MIN_PASSAGE_BYTES, only=is_passage)
        .filter(r"size(spans) = 0 OR kept_text RLIKE r'\S'")
        .withColumn("text", F.col("kept_text"))
        .withColumn("n_chars", F.expr("if(size(spans) = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    contamination_df = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return contamination_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece with token ``ids``."""
    return explode_pieces(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER_FILE))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing and reading back each stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
