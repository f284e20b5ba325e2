import re
from collections import Counter

import numpy as np
import pytest

from tapewell.llm import queries
from tapewell.llm.quality import (
    QualityThresholds,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic texts that are deliberately low quality.
LOW_QUALITY_TEXTS = [
    generate_text(1).upper(),
    generate_text(2).replace(" ", "$$ "),
    " ".join(str(number**3) for number in range(120)),
    " ".join(word for word in generate_text(3, 900).split() if len(word) > 4),
]


def compute_expected_counts(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for lang in LANGUAGES
        for seed in range(20)
    ]
    return build_language_profiles(
        create_documents_df(spark, [*rows, *enumerate(LOW_QUALITY_TEXTS)])
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[7, 7, 0], [0, 0, 3], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_language_profiles_contain_common_words_and_ignore_low_quality_text(references):
    assert [profile.language for profile in references] == sorted(LANGUAGES)
    for profile in references:
        assert set(LANGUAGES[profile.language][0].split()) <= set(profile.words)
        assert profile.class_shares[
            1
        ] == 0 and profile.word_shares.sum() == pytest.approx(1)


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_length_or_language_label(
    spark, references
):
    clean_rows = [
        (n_words, generate_text(n_words, n_words, lang), "xx", lang)
        for lang in LANGUAGES
        for n_words in (10, 30, 60, 200, 5000)
    ]
    for row in evaluate_quality(
        create_documents_df(spark, [*enumerate(LOW_QUALITY_TEXTS), *clean_rows]),
        references,
    ).collect():
        assert not row.base_failed and row.kept == (row.lang == "xx")
        assert not row.kept or row.n_words < 30 or row.nearest_lang == row.source


def test_skips_profile_comparison_below_minimum_length(spark, references):
    docs = create_documents_df(
        spark, [(1, " ".join(LOW_QUALITY_TEXTS[0].split()[:30]))]
    )
    assert not evaluate_quality(docs, references).first().kept
    assert (
        evaluate_quality(docs, references, QualityThresholds(min_chars_to_compare=500))
        .first()
        .kept
    )


def test_counts_on_boundary_values_and_edge_cases(spark):
    distinct_words = " ".join(f"w{number}" for number in range(40))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"a b c d e {distinct_words} a b c d e"),
        (2, f"a b c d e {distinct_words[3:]} a b c d e"),
        (3, "x\n\n \nx\nx \n \nx\r\nX\nx <#>"),
        (4, "a b c d e"),
        (5, "a a a a a a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows).coalesce(1), "n_words", "kept", "kind"
    )
    result_df = evaluate_quality(docs, build_language_profiles(docs))
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS).collect(),
        [compute_expected_counts(*row[:2]) for row in rows],
    )
    assert collect_sorted_rows(
        result_df.filter("doc_id IN (1, 2)"), "doc_id", "base_failed"
    ) == [(1, False), (2, True)]
    assert result_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_applies_only_base_rules_without_language_profiles(spark):
    assert (
        build_language_profiles(create_documents_df(spark, [])) == []
        and evaluate_quality(create_documents_df(spark, []), []).count() == 0
    )
    assert collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, [(1, LOW_QUALITY_TEXTS[0])]), []),
        "kept",
        "char_distance",
    ) == [(True, None)]


def test_counts_and_retention_rates_on_sample_documents(spark, data_root):
    results = queries.quality_verdicts(spark, str(data_root / "sf0.01")).collect()
    rows = spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).collect()
    assert_same_rows(
        [row[: len(COUNT_COLUMNS)] for row in results],
        [compute_expected_counts(*row[:2]) for row in rows],
    )
    quality_labels = dict(
        collect_sorted_rows(
            spark.read.parquet(str(data_root / "sf0.01/labels.parquet")),
            "doc_id",
            "quality",
        )
    )
    passed_base_rules = [row for row in results if not row.base_failed]
    high_quality_kept, low_quality_kept = (
        [
            row.kept
            for row in passed_base_rules
            if quality_labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1
