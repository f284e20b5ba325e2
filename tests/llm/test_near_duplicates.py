import random
from fractions import Fraction
from itertools import combinations

import pytest

from tapewell.llm import near_duplicates, queries
from tapewell.llm.near_duplicates import near_duplicate_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_components(
    rows, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Compute the expected connected components from the Jaccard similarity of every document pair."""
    shingles = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles.keys() - {None}, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, *_ in rows
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_numbered_words(0, 44)),
        (2, make_numbered_words(0, 54)),
        (3, make_numbered_words(100, 143)),
        (4, make_numbered_words(100, 154)),
        *(
            (50 - step, make_numbered_words(200 + 10 * step, 304 + 10 * step))
            for step in range(20)
        ),
        (5, "Two  WORDS"),
        (6, "two\twords\n"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, replace_random_words(generate_text(1005, 150_000), 1, 1000)),
        (12, generate_text(1009)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "tokens", "component_id", "fingerprint"
    )
    actual = near_duplicate_components(docs).collect()
    assert_same_rows(actual, brute_force_components(rows))
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert {
        2: 1,
        4: 4,
        50: 31,
        6: 5,
        7: 7,
        9: 9,
        1001: 1001,
        1005: 11,
        None: None,
    }.items() <= component_ids.items()


@pytest.mark.parametrize(
    "width, threshold, docs_per_group", [(1, "0.7", 1), (2, "0.5", 5)]
)
def test_no_false_negatives_near_similarity_threshold(
    spark, width, threshold, docs_per_group
):
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnopqrstuv" if width == 1 else "abcdefg"
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(1, 13))))
        for doc_id in range(400)
    ]
    result_df = near_duplicate_components(
        create_documents_df(spark, rows),
        width,
        float(threshold),
        docs_per_group,
        shard_bytes=500,
    )
    expected = brute_force_components(rows, width, Fraction(threshold))
    assert_same_rows(result_df.collect(), expected)
    assert 20 < len({component_id for *_, component_id in expected}) < 390


def test_links_large_near_duplicate_cluster_without_comparing_all_groups(
    spark, monkeypatch
):
    candidate_counts = []
    original_open_groups = near_duplicates._open_groups

    def open_groups_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_open_groups(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_open_groups", open_groups_spy)
    # Each copy meets the similarity threshold against the original, but most pairs of copies do not.
    rows = [
        (5000, generate_text(0, 150)),
        *(
            (doc_id, replace_random_words(generate_text(0, 150), doc_id, 3))
            for doc_id in range(2000)
        ),
    ]
    result_df = near_duplicate_components(
        create_documents_df(spark, rows), shard_bytes=100_000
    )
    assert {row.component_id for row in result_df.collect()} == {0} and sum(
        candidate_counts
    ) < 2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, data_root):
    rows = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()
    assert_same_rows(
        queries.near_duplicates(spark, str(data_root / "sf0.001")).collect(),
        brute_force_components(rows),
    )
