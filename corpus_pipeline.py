"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage except the last
preserves its input columns. The first stage drops rows with null text, and empty input produces empty output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.llm.frames import (
    compute_and_checkpoint,
    configure_python_worker_memory,
    sanitize_text,
)
from tapewell.llm.language import UNDETERMINED, fit_language_model, identify_language
from tapewell.llm.mixing import mix_sources
from tapewell.llm.near_duplicates import near_duplicate_components
from tapewell.llm.packing import pack_pieces
from tapewell.llm.queries import SEQUENCE_LENGTH, tokenize_with_production_tokenizer
from tapewell.llm.repeats import remove_duplicate_substrings
from tapewell.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
LANGUAGE_FOLDS = 4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by out-of-fold prediction.

    A model memorizes its training n-grams, so each fold is scored by a model fitted on the other folds. Identical
    texts hash to the same fold. If the other folds have no `lang` labels, only documents without letters are dropped.
    """
    configure_python_worker_memory(spark)
    fold = F.pmod(F.xxhash64(sanitize_text()), F.lit(LANGUAGE_FOLDS))
    fold_dfs = [
        _filter_by_language_score(docs.filter(fold == n), docs.filter(fold != n))
        for n in range(LANGUAGE_FOLDS)
    ]
    return reduce(DataFrame.union, fold_dfs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest `doc_id`. Rows with a null id are all kept."""
    configure_python_worker_memory(spark)
    min_ids = (
        near_duplicate_components(docs).filter("doc_id = component_id").select("doc_id")
    )
    deduped = (
        _with_document_struct(docs, "doc_id")
        .join(min_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    return deduped.select("document.*").union(docs.filter(F.isnull("doc_id")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and drop documents that become blank as a result."""
    configure_python_worker_memory(spark)
    deduped = remove_duplicate_substrings(_with_document_struct(docs, "doc_id", "text"))
    is_unchanged = F.col("n_removed") == 0
    text = F.col("kept_text")
    updated_doc = (
        F.col("document")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    deduped = deduped.withColumn(
        "document", F.when(is_unchanged, F.col("document")).otherwise(updated_doc)
    )
    return deduped.filter(is_unchanged | text.rlike(r"\S")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with the target source proportions. Upsampled rows keep their original `doc_id`."""
    configure_python_worker_memory(spark)
    return mix_sources(_with_document_struct(docs, "doc_id", "text", "source")).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids and its position in a sequence."""
    configure_python_worker_memory(spark)
    return pack_pieces(tokenize_with_production_tokenizer(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output as Parquet to the shared checkpoint directory."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage_fn = STAGES[n_stages - 1]
        return compute_and_checkpoint(
            spark, lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def _filter_by_language_score(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    model = fit_language_model(training_docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_language(_with_document_struct(docs, "text"), model)
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in a `document` struct so transforms cannot overwrite its columns."""
    return docs.select(*input_cols, F.struct("*").alias("document"))
