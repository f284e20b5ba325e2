from collections import Counter

import pytest

import corpus_pipeline
from tapewell.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(100, 60)
CLEAN_ROWS = [
    (seed, generate_text(seed, 200, lang), lang, lang)
    for seed, lang in enumerate(["en", "en", "de", "fr"] * 8)
]
DIRTY_ROWS = [
    (40, CLEAN_ROWS[0][1]),
    (41, replace_random_words(CLEAN_ROWS[1][1], 0, 2)),
    (42, f"{generate_text(42)} {SHARED_PASSAGE}"),
    (43, f"{SHARED_PASSAGE}\n{generate_text(43)}"),
    (44, SHARED_PASSAGE),
    (45, "これは誰も知らない言葉で書かれた文章です", None),
]
# This edge-case row is labelled as English, but contains a mix of scripts.
UNKNOWN_LANGUAGE_IDS = {1004}


@pytest.fixture(scope="module")
def results(spark):
    """Return the output rows of each stage. Each output is written and read back, as in a real run."""
    docs = create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)
    docs = with_conflicting_columns(docs, "document", "score", "kept_text", "position")
    results = {}
    expected_dtypes = docs.dtypes
    unknown_language_df = docs.filter(docs.doc_id.isin(UNKNOWN_LANGUAGE_IDS))
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage(run_stage(spark, docs, ""), name)
        results[name] = docs.collect()
        if name == "language_id":
            # Add the unknown-language rows back, since downstream stages must handle them too.
            docs = docs.union(unknown_language_df)
            results["before_near_duplicates"] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_drops_documents_with_unknown_language(results):
    dropped = ids(CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS) - ids(
        results["language_id"]
    )
    assert set(dropped) == {45, 1000, 1001, 1002, 1003} | UNKNOWN_LANGUAGE_IDS


def test_drops_unknown_scripts_even_if_labelled_or_duplicated(spark):
    # The two sentences and their labels are synthetic test data.
    unknown_rows = [
        (doc_id, "これは誰も知らない言葉で書かれた文章です", "en")
        for doc_id in range(50, 58)
    ]
    unknown_rows += [(58, "этот текст написан на незнакомом языке", "xx")]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, CLEAN_ROWS + unknown_rows), ""
    )
    assert ids(filtered_df.collect()) == ids(CLEAN_ROWS)


def test_language_filter_keeps_single_document_corpus(spark):
    assert ids(
        corpus_pipeline.keep_known_languages(
            spark, create_documents_df(spark, CLEAN_ROWS[:1]), ""
        ).collect()
    ) == {0: 1}


def test_keeps_one_document_per_near_duplicate_group(results):
    assert ids(results["before_near_duplicates"]) - ids(results["near_duplicates"]) == {
        40: 1,
        41: 1,
        1007: 1,
    }


def test_keeps_only_first_occurrence_of_duplicate_passage(results):
    before, after = (
        {row.doc_id: row for row in results[name]}
        for name in ("near_duplicates", "repeated_passages")
    )
    assert {doc_id for doc_id in before if before[doc_id] != after.get(doc_id)} == {
        43,
        44,
    } and 44 not in after
    assert (after[43].text, after[43].n_chars) == (
        f"\n{generate_text(43)}",
        len(generate_text(43)) + 1,
    )


def test_mix_is_sampled_from_deduplicated_documents_and_fully_packed(results):
    assert results["source_mix"] and set(results["source_mix"]) <= set(
        results["repeated_passages"]
    )
    first_chunks = [chunk for chunk in results["packing"] if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == ids(results["source_mix"])
    assert sum(len(chunk.token_ids) for chunk in results["packing"]) == 4 * sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_unlabelled_corpus_drops_only_documents_without_letters(spark):
    docs = create_documents_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)]
    )
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == {
        1: 1
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
