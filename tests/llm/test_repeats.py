import hashlib
import random
import re

import pytest

from tapewell.llm import queries
from tapewell.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, length: int = 50) -> list[tuple]:
    """Return each row's ID, byte count, removed spans and remaining bytes by enumerating every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_id_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in texts:
        mask = bytearray(b"-" * len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"x" * length
        kept_bytes = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"-+", mask)
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", mask)],
                kept_bytes,
            )
        )
    return results


def run_and_verify(docs, rows, length: int = 50, **kwargs) -> dict:
    results = remove_duplicate_substrings(docs, length, **kwargs).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept_bytes)
        for row in results
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, length))
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in results)
    return {row.doc_id: row for row in results}


def test_handles_match_boundaries_and_edge_cases(spark):
    text = generate_text(1, 300)
    shared_text = generate_text(2, 20)
    rows = [
        *EDGE_CASE_ROWS,
        (1, text),
        (2, f"[{text[:49]}]"),
        (3, f"<{text[100:150]}>"),
        (4, text[200:250] + text[400:450]),
        (5, generate_text(5) * 3),
        (6, generate_text(6)[:60]),
        (7, generate_text(6)[60:120]),
        (8, generate_text(6)[20:100]),
        (9, f"é{shared_text}é"),
        (10, f"©{shared_text}è"),
        (2000, "a" * 60_000 + "b"),
        (2001, replace_random_words(generate_text(1005, 150_000), 1, 300)),
        (2002, generate_text(1009)),
    ]
    results = run_and_verify(
        with_conflicting_columns(
            create_documents_df(spark, rows), "removed", "bytes", "_starts", "_doc_id"
        ),
        rows,
    )
    assert [results[doc_id].n_removed for doc_id in (1, 2, 3, 5, 8, 1007, 2002)] == [
        0,
        0,
        50,
        0,
        0,
        0,
        0,
    ]
    assert (
        results[4].removed == [(0, 100)]
        and results[3].kept_text == "<>"
        and results[2000].kept_text == "b"
    )
    assert (results[10].kept_bytes, results[10].kept_text) == (b"\xc2\xa8", "")


@pytest.mark.parametrize("length", [1, 13])
def test_deduplicates_repetitive_random_text_across_shards_and_passes(spark, length):
    rng = random.Random(length)
    doc_ids = rng.sample(range(1000), 150)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(80)))) for doc_id in doc_ids
    ]
    run_and_verify(
        create_documents_df(spark, rows),
        rows,
        length,
        docs_per_merge=4,
        shard_bytes=300,
    )


def test_deduplicates_frequent_passage_and_near_duplicates(spark):
    passage = generate_text(-1, 60)
    original = generate_text(-2, 100)
    rows = [
        (seed, f"{generate_text(seed, 9)} {passage} {generate_text(seed + 1, 9)}")
        for seed in range(10, 610, 3)
    ]
    rows += [
        (seed, replace_random_words(original, seed, 2)) for seed in range(11, 610, 3)
    ]
    rows += [(seed, generate_text(seed)) for seed in range(12, 610, 3)]
    run_and_verify(
        create_documents_df(spark, rows), rows, docs_per_merge=10, shard_bytes=10_000
    )


def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark):
    assert run_and_verify(create_documents_df(spark, []), []) == {}
    run_and_verify(
        create_documents_df(spark, [(1, "short"), (2, "short")]),
        [(1, "short"), (2, "short")],
    )


def test_matches_brute_force_on_sample_documents(spark, data_root):
    rows = spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).collect()
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.01")).collect(),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, n_bytes, removed_spans, kept_bytes in brute_force_remove_repeats(
                rows
            )
        ],
    )
