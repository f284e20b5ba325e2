"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.functions.lookups import look_up
from tapewell.llm.arrays import HASH_MULTIPLIER, is_run_start
from tapewell.llm.frames import rebatch_by_text_size, sanitize_text, with_text_metrics

UNDETERMINED = "und"

# These limit the size of the broadcast matrix, the per-task counts, and the arrays built from one long text.
MAX_LANGUAGES = 256
MAX_LANGUAGES_IN_MEMORY = 32
CHARACTERS_PER_BLOCK = 1 << 15


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model. `log_likelihoods` has shape (languages, hash buckets); 0 marks an unseen feature."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each text's language by multiplying its sparse n-gram counts by the log-likelihood matrix."""
        log_scores = np.zeros((len(self.languages), len(texts)))
        ngram_counts, known_counts = np.zeros((2, len(texts)))
        for rows, features in _iter_hashed_ngrams(
            texts, self.max_order, self.log_likelihoods.shape[1].bit_length() - 1
        ):
            starts = np.flatnonzero(is_run_start(rows))
            feature_log_probs = self.log_likelihoods.take(features, axis=1)
            log_scores[:, rows[starts]] += np.add.reduceat(
                feature_log_probs, starts, axis=1, dtype=np.float64
            )
            known_counts[rows[starts]] += np.add.reduceat(
                feature_log_probs[0] != 0, starts, dtype=np.int32
            )
            ngram_counts[rows[starts]] += np.diff(starts, append=len(rows))

        # Divide by max_order because each character is counted once per n-gram order.
        log_posteriors = log_scores / self.max_order + self.log_priors[:, None]
        posterior = 1 / np.exp(log_posteriors - log_posteriors.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_posteriors.argmax(axis=0)]
        return {
            "lang_pred": np.where(ngram_counts > 0, predictions, UNDETERMINED),
            "score": posterior * known_counts / np.maximum(ngram_counts, 1),
        }


def fit_language_model(
    docs: DataFrame, max_order: int = 4, hash_bits: int = 18
) -> LanguageModel:
    """Fit the model on n-gram counts from the full `text` of every row that has a `lang`.

    Rows with a null language are skipped, null text has no n-grams, and duplicate rows are counted each time.
    With no training data, the model's only language is `und`.
    """
    labelled = docs.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).filter(F.isnotnull("lang"))
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    ) or {UNDETERMINED: 1}
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << hash_bits, np.int64))
        for batch in rebatch_by_text_size(batches):
            lang_ids = batch["lang"].to_numpy()
            for lang_id in np.unique(lang_ids):
                for _, features in _iter_hashed_ngrams(
                    batch["text"].filter(lang_ids == lang_id), max_order, hash_bits
                ):
                    np.add.at(counts_by_lang[lang_id], features, 1)
                if len(counts_by_lang) > MAX_LANGUAGES_IN_MEMORY:
                    yield _counts_to_record_batch(*counts_by_lang.popitem())
        yield from (_counts_to_record_batch(*item) for item in counts_by_lang.items())

    encoded = labelled.withColumn(
        "lang", look_up({name: i for i, name in enumerate(doc_counts)}, F.col("lang"))
    )
    partial_counts = encoded.mapInArrow(count_ngrams, "lang int, feature long, n long")
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(doc_counts), 1 << hash_bits), np.float32)
    counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    is_seen = counts.any(axis=0)
    counts += 0.1
    log_likelihoods = (
        np.log(counts / (counts.sum(axis=1, where=is_seen, keepdims=True) + 1))
        * is_seen
    )
    n_docs = np.array(list(doc_counts.values()))
    return LanguageModel(
        tuple(doc_counts), np.log(n_docs / n_docs.sum()), log_likelihoods, max_order
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, using each row's full `text`. Requires no shuffle.

    The score, from 0 to 1, is the language's posterior times the fraction of the text's n-grams seen in
    training, so it is low for an unknown script. Text that is null or has no letters gets `und` with score 0.
    Ties go to the language that sorts first. All rows are preserved, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    return with_text_metrics(
        docs,
        lambda texts: LanguageModel(**model_bc.value).predict(texts),
        "lang_pred string, score double",
        sanitize_text(),
    )


def _counts_to_record_batch(lang_id: int, counts: np.ndarray) -> pa.RecordBatch:
    features = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": np.full(len(features), lang_id, np.int32),
            "feature": features,
            "n": counts[features],
        }
    )


def _iter_hashed_ngrams(
    texts: pa.Array, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices of the sparse count matrix for each block and n-gram order, sorted by row."""
    all_codes, all_rows = _normalized_code_points(texts)
    for start in range(0, len(all_codes), CHARACTERS_PER_BLOCK):
        block = slice(start, start + CHARACTERS_PER_BLOCK + max_order - 1)
        codes = all_codes[block].astype(np.uint64)
        rows = all_rows[block]
        hashes = np.zeros(CHARACTERS_PER_BLOCK, np.uint64)
        for offset in range(min(max_order, len(codes))):
            size = min(CHARACTERS_PER_BLOCK, len(codes) - offset)
            hashes = (hashes[:size] + codes[offset : offset + size]) * HASH_MULTIPLIER
            is_same_row = rows[:size] == rows[offset : offset + size]
            yield rows[:size][is_same_row], (
                hashes[is_same_row] >> np.uint64(64 - hash_bits)
            ).view(np.int64)


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased words, with one space after each word, and their row indices."""
    lowercased = [text.lower() + " " for text in texts.to_numpy(zero_copy_only=False)]
    codes = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(lowercased), dtype=np.int32), [len(text) for text in lowercased]
    )

    letter_lookup = np.zeros(codes.max() + 1, bool)
    letter_lookup[codes] = True
    distinct_codes = np.flatnonzero(letter_lookup)
    letter_lookup[distinct_codes] = [chr(code).isalpha() for code in distinct_codes]
    is_letter = letter_lookup[codes]
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    return np.where(is_letter, codes, ord(" "))[keep_mask], rows[keep_mask]
