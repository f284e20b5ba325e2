"""Text quality filters based on repetition counts and distance from per-language reference profiles.

A language profile holds the typical relative frequency of each character class and of the most common words.
Menus, all-caps text, symbol noise and keyword lists have a high Jensen-Shannon distance from every profile.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewell.llm.arrays import offsets_to_parent_indices, segment_sums, window_hashes
from tapewell.llm.frames import (
    collect_distinct_values,
    map_text_batches,
    sanitize_text,
    with_text_metrics,
)
from tapewell.llm.language import MAX_LANGUAGES, UNDETERMINED
from tapewell.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    lookup_indices,
    split_words,
)

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-¡¿«»“”„‘’…–—"
CHAR_CLASSES = (
    "lower case",
    "upper case",
    "digit",
    "white space",
    "punctuation",
    "symbol",
    "other",
)
REPEAT_WINDOW = 5

# Number of histogram bins used to quantize character class shares.
SHARE_BINS = 500

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " nearest_lang string, char_distance double, word_distance double"
)


class LanguageProfile(NamedTuple):
    """A language's distributions over `CHAR_CLASSES` and its common `words`, with a final bin for all other words."""

    language: str
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Each distance threshold applies only to texts that meet its minimum length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.18
    min_chars_to_compare: int = 100
    max_word_distance: float = 0.33
    min_words_to_compare: int = 50

    def fail_base(self, n_words, n_repeat_words):
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def build_language_profiles(
    docs_df: DataFrame,
    n_common_words: int = 24,
    limits: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Build a profile for each `lang` from all its texts that pass the base rules. A null language becomes `und`.

    Character class shares are medians across texts, and words are ranked by document frequency, with ties broken
    lexicographically, so both are robust to a minority of low-quality texts. Languages with no passing texts
    get no profile.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts_df = docs_df.select(sanitize_text().alias("text"), language.alias("lang"))
    collect_distinct_values(texts_df, "lang", MAX_LANGUAGES)
    schema = "lang string, kind string, item string, n_texts long, n long"
    stats = map_text_batches(
        texts_df, partial(_count_language_stats, limits=limits), schema
    ).groupBy("lang", "kind", "item")
    stats = stats.agg(F.sum("n_texts").alias("n_texts"), F.sum("n").alias("n"))

    # The top-N limit only affects word rows. Spark applies it within each task before the shuffle.
    rank_window = Window.partitionBy(
        "lang", "kind", F.when(F.col("kind") != "word", F.col("item"))
    )
    ranked_df = stats.withColumn(
        "rank", F.row_number().over(rank_window.orderBy(F.desc("n_texts"), "item"))
    )
    stats_by_language = defaultdict(lambda: defaultdict(list))
    for row in sorted(ranked_df.filter(F.col("rank") <= n_common_words).collect()):
        stats_by_language[row.lang][row.kind].append(row)
    return [
        _build_profile(language, stats_by_kind)
        for language, stats_by_kind in stats_by_language.items()
    ]


def evaluate_quality(
    docs_df: DataFrame,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each full `text` and flag whether it is `kept`, without a shuffle.

    Words are split on ASCII whitespace. The following columns are added, overwriting any with the same name:

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters in words and characters in `SYMBOLS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`: the text has too few words or too many repeated words;
    - `nearest_lang`, with ties going to the first profile, and the `char_distance` and `word_distance` to it, from
      0 to 1. These are null if the text has no words or `references` is empty;
    - `kept`: the base rules pass and neither distance exceeds its threshold after allowing for sampling noise.

    A null text has no words and therefore fails. No rows are dropped, and empty input returns an empty DataFrame.
    """
    metrics_df = with_text_metrics(
        docs_df,
        partial(_compute_metrics, references=list(references)),
        _METRICS_SCHEMA,
        sanitize_text(),
    )
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_word_bins = max((len(profile.word_shares) for profile in references), default=0)
    is_char_outlier = _exceeds_distance_threshold(
        "char_distance",
        limits.max_char_distance,
        len(CHAR_CLASSES),
        n_chars,
        limits.min_chars_to_compare,
    )
    is_word_outlier = _exceeds_distance_threshold(
        "word_distance",
        limits.max_word_distance,
        n_word_bins,
        n_words,
        limits.min_words_to_compare,
    )
    base_failed = limits.fail_base(n_words, F.col("n_repeat_words"))
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and the expected distribution."""
    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _exceeds_distance_threshold(
    distance_col: str, threshold: float, n_bins: int, length: Column, min_length: int
) -> Column:
    """Check whether a distance exceeds its threshold after allowing for sampling noise.

    A sample of size n diverges from its source distribution by about n_bins / (8 n ln 2). Twice that is allowed.
    """
    noise_margin = n_bins / (4 * np.log(2)) / F.greatest(length, F.lit(1))
    return (length >= min_length) & (
        F.coalesce(F.col(distance_col), F.lit(0)) ** 2 > threshold**2 + noise_margin
    )


def _compute_metrics(texts: pa.Array, references: list[LanguageProfile]) -> dict:
    words = split_words(texts, NON_WHITESPACE)
    class_counts = _count_char_classes(texts)
    n_words = np.diff(words.offsets)
    metrics = {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHAR_CLASSES.index("white space")],
        "n_symbols": class_counts[:, CHAR_CLASSES.index("symbol")],
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.to_numpy(zero_copy_only=False)
        ],
        "n_repeat_words": _count_repeated_words(words),
    }
    if not references:
        return metrics | dict.fromkeys(
            ("nearest_lang", "char_distance", "word_distance"), pa.nulls(len(texts))
        )

    word_to_idx = {
        word: idx
        for idx, word in enumerate(
            {word for profile in references for word in profile.words}
        )
    }
    column_idx = lookup_indices(_normalize_words(words.vocabulary), list(word_to_idx))[
        words.ids
    ] % (len(word_to_idx) + 1)
    word_counts = _counts_by_text(
        offsets_to_parent_indices(words.offsets),
        column_idx,
        len(texts),
        len(word_to_idx) + 1,
    )
    distances = np.empty((len(texts), len(references), 2))
    for profile_idx, profile in enumerate(references):
        profile_word_counts = word_counts[
            :, [word_to_idx[word] for word in profile.words]
        ]
        histogram = np.column_stack(
            [profile_word_counts, n_words - profile_word_counts.sum(axis=1)]
        )
        distances[:, profile_idx, 0] = jensen_shannon_distance(
            class_counts, profile.class_shares
        )
        distances[:, profile_idx, 1] = jensen_shannon_distance(
            histogram, profile.word_shares
        )
    nearest_idx = distances.sum(axis=2).argmin(axis=1)
    nearest_distances = distances[np.arange(len(texts)), nearest_idx]
    is_empty = n_words == 0
    return metrics | {
        "nearest_lang": pa.array(
            [references[profile_idx].language for profile_idx in nearest_idx],
            mask=is_empty,
        ),
        "char_distance": pa.array(nearest_distances[:, 0], mask=is_empty),
        "word_distance": pa.array(nearest_distances[:, 1], mask=is_empty),
    }


def _count_language_stats(batch: pa.RecordBatch, limits: QualityThresholds) -> dict:
    """Compute per-language word frequencies, total word counts and binned character class shares for a batch."""
    words = split_words(batch["text"], NON_WHITESPACE)
    class_counts = _count_char_classes(batch["text"])
    n_words = np.diff(words.offsets)
    languages = batch["lang"].dictionary_encode()
    is_valid = ~limits.fail_base(n_words, _count_repeated_words(words)) & (n_words > 0)

    normalized = _normalize_words(words.vocabulary).dictionary_encode()
    text_idx = offsets_to_parent_indices(words.offsets)
    text_word_keys, term_counts = np.unique(
        (text_idx << 32 | normalized.indices.to_numpy()[words.ids])[is_valid[text_idx]],
        return_counts=True,
    )
    lang_idx = languages.indices.to_numpy().astype(np.int64)[text_word_keys >> 32]
    lang_word_keys, inverse, n_texts = np.unique(
        lang_idx << 32 | text_word_keys % (1 << 32),
        return_inverse=True,
        return_counts=True,
    )
    terms = normalized.dictionary.take(lang_word_keys % (1 << 32))
    counts = np.bincount(inverse, term_counts).astype(np.int64)
    parts = [
        (
            languages.dictionary.take(lang_word_keys >> 32),
            "word",
            terms,
            n_texts,
            counts,
        )
    ]

    valid_text_langs = batch["lang"].filter(is_valid)
    ones = np.ones(is_valid.sum(), np.int64)
    binned_shares = np.rint(
        SHARE_BINS
        * class_counts[is_valid]
        / class_counts[is_valid].sum(axis=1, keepdims=True)
    ).astype(np.int64)
    parts.append(
        (valid_text_langs, "all words", pa.array(ones), ones, n_words[is_valid])
    )
    parts += [
        (valid_text_langs, name, pa.array(share), ones, ones)
        for name, share in zip(CHAR_CLASSES, binned_shares.T)
    ]
    langs, kinds, items, n_texts, counts = zip(*parts)
    return {
        "lang": pa.concat_arrays(langs),
        "kind": pa.array(kinds).take(
            np.repeat(np.arange(len(kinds)), [len(part) for part in items])
        ),
        "item": pa.concat_arrays([part.cast(pa.string()) for part in items]),
        "n_texts": np.concatenate(n_texts),
        "n": np.concatenate(counts),
    }


def _build_profile(language: str, stats_by_kind: dict[str, list]) -> LanguageProfile:
    medians = []
    for name in CHAR_CLASSES:
        shares, n_texts = np.array(
            sorted((int(row.item), row.n_texts) for row in stats_by_kind[name])
        ).T
        medians.append(shares[np.searchsorted(n_texts.cumsum(), n_texts.sum() / 2)])
    counts = np.array([row.n for row in stats_by_kind["word"]])
    counts = np.append(counts, stats_by_kind["all words"][0].n - counts.sum())
    words = [row.item for row in stats_by_kind["word"]]
    return LanguageProfile(
        language, np.array(medians) / max(sum(medians), 1), words, counts / counts.sum()
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return CHAR_CLASSES.index("upper case" if character.isupper() else "lower case")
    for name, members in (
        ("white space", WHITESPACE),
        ("symbol", SYMBOLS),
        ("punctuation", PUNCTUATION),
    ):
        if character in members:
            return CHAR_CLASSES.index(name)
    return CHAR_CLASSES.index("digit" if character.isdigit() else "other")


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per character class."""
    code_points = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHAR_CLASSES))
            for classes in classes_by_text
        ]
    )


def _counts_by_text(
    text_idx: np.ndarray, column_idx: np.ndarray, n_texts: int, n_columns: int
) -> np.ndarray:
    return np.bincount(
        text_idx * n_columns + column_idx, minlength=n_texts * n_columns
    ).reshape(n_texts, n_columns)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by n-grams repeated within each text. N-grams are compared by 64-bit hash."""
    text_idx = offsets_to_parent_indices(words.offsets)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(text_idx[: len(hashes)] == text_idx[REPEAT_WINDOW - 1 :])
    _, ngram_idx, ngram_counts = np.unique(
        hashes[starts] + text_idx[starts].view(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[starts[ngram_counts[ngram_idx] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return segment_sums(is_covered, words.offsets)
