"""Queries that run each operator with production settings on the full tables in a corpus folder.

The queries return ids, counts and digests. The underlying operators also return the text.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expressions import named_columns
from tillroll.llm.byte_bpe import get_tokenizer_path
from tillroll.llm.corpus import held_out, read_corpus
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.extraction import extract_articles
from tillroll.llm.jaccard import SimilaritySettings, group_near_duplicates
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.packing import explode_pieces, pack_documents
from tillroll.llm.quality import apply_quality_rules
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import shuffle_into_shards, write_shards
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.workspace import new_run_folder

PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover half of a benchmark item and list the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    contamination = find_contamination(read_corpus(spark, data_dir), benchmark)
    return contamination.select("doc_id", "contaminated", "coverage", "matches")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_corpus(spark, data_dir)
    return explode_pieces(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER_FILE))
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of 400 bytes or more.

    Also counts repeated passages of over 50 words, even if they have too few bytes to be removed.
    """
    return remove_repeats(
        read_corpus(spark, data_dir), min_bytes=400, report_words=51
    ).select(
        "doc_id",
        *named_columns(
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_removed="aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept_bytes, 256)",
            n_passages="bigint(size(passages))",
            n_passage_words="aggregate(passages, 0L, (words, one) -> words + one.end - one.start)",
        ),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", *named_columns(n_chars="bigint(length(text))")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards in random order and return a manifest of their contents."""
    sharded = shuffle_into_shards(read_corpus(spark, data_dir), shards=40, seed=42)
    return write_shards(sharded, new_run_folder(spark)).select(
        "doc_id",
        *named_columns(
            size="coalesce(octet_length(text), 0) + 16L",
            text_crc32="crc32(coalesce(text, ''))",
            law="'rows'",
        ),
        "shard",
        "slot",
        *named_columns(grown_shard="int(NULL)"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using four-word shingles and a Jaccard threshold of 0.85."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir), SimilaritySettings(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and ``kept`` flag after removing host boilerplate."""
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *named_columns(n_removed_lines="bigint(size(removed_lines))"),
        "n_removed_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of the labels and score every document."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        *named_columns(score="toxicity", predicted="int(toxicity >= 0.7D)"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram decoding with a SentencePiece vocabulary."""
    token_counts = count_tokens(
        read_corpus(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    return token_counts.select("doc_id", "n_tokens")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language models on the training split and predict every document's language."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
