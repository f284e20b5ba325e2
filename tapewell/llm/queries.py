"""Queries that run each operator on its full input table with production settings and return a compact report.

Each query takes a SparkSession and a directory containing `documents`, `labels`, `pages` and `embeddings` as Parquet.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.llm.language import fit_language_model, identify_language
from tapewell.llm.licenses import scan_licenses
from tapewell.llm.mixing import mix_sources
from tapewell.llm.near_duplicates import near_duplicate_components
from tapewell.llm.neighbours import nearest_neighbours
from tapewell.llm.packing import pack_pieces
from tapewell.llm.quality import evaluate_quality, build_language_profiles
from tapewell.llm.repeats import remove_duplicate_substrings
from tapewell.llm.tokens import tokenize_and_split
from tapewell.llm.toxicity import fit_toxicity_model, score_toxicity
from tapewell.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_declared_links,
    filter_urls,
    infer_redirect_links,
)
from tapewell.operators.relational import literal_table
from tapewell.sources.tables import read_table

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# A match on one of these phrases always assigns the corresponding license label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on the crawl policy and the verdicts for its aliases."""
    pages_df = read_table(spark, data_dir, "pages")
    links_df = extract_declared_links(pages_df).union(infer_redirect_links(pages_df))
    verdicts_df = filter_urls(
        pages_df, literal_table(spark, URL_RULES, RULE_SCHEMA), links_df
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "n_aliases", "blocked_by"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = tokenize_with_production_tokenizer(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    packed_df = pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by exact phrase matches and license notice matches."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES
    )
    exact_match_score = (F.size("mentions") > 0).cast("double")
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _format_labels(F.col("mentions.label")).alias("base_labels"),
        _format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.greatest(exact_match_score, F.array_max("matches.containment")).alias(
            "score"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs_df.filter(~is_held_out),
        read_table(spark, data_dir, "labels").filter(~is_held_out),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances to the nearest language profile and `kept` flag."""
    docs_df = read_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts_df = evaluate_quality(docs_df, build_language_profiles(docs_df))
    return verdicts_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a SHA-256 hash of the remaining bytes."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def tokenize_with_production_tokenizer(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents with the production tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_split(
        docs_df, path, END_OF_TEXT, SEQUENCE_LENGTH, word_by_word=True
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
