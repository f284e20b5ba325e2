import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewell.llm import queries
from tapewell.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from tapewell.llm.tokens import tokenize_and_split
from tapewell.operators.relational import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_tokenizer_path(file_name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def compute_expected_pieces(rows, capacity: int, tokenizer_path: str) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces.update(
            (
                doc_id,
                start,
                len(token_ids),
                token_ids[start : start + capacity].tobytes(),
            )
            for start in range(0, len(token_ids), capacity)
        )
    return pieces


def get_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, then return each sequence's token count."""
    lengths = defaultdict(int)
    for piece in sorted(
        packed_rows, key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=12))
def test_packing_plan_matches_naive_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 30:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 30)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_lengths)
    assert (
        Counter(
            length
            for pattern in patterns
            for length in pattern.lengths * pattern.n_packs
        )
        == histogram
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            shortest_pack_first(
                {length: 10**11 // length for length in range(1, 2049)}, 2048
            )
        )
        <= 3 * 2048
    )


@pytest.mark.parametrize(
    "name, word_by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name, word_by_word):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "It's <|endoftext|> they'RE\u0301 \u0301a 1,024\x85x\x1fy"),
        (2, generate_text(2, 900)),
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(create_documents_df(spark, rows)),
        get_tokenizer_path(name),
        1,
        500,
        word_by_word,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            pieces.withColumnRenamed("start", "at"), "offset", "_rank"
        ),
        500,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 500, 7).collect()
    }
    assert get_sequence_lengths(packed_rows, 500) == [
        sequences[sequence_id].n_tokens for sequence_id in range(len(sequences))
    ]
    unpacked_pieces = Counter(
        (
            piece.doc_id,
            piece.at,
            piece.doc_tokens,
            token_ids[4 * piece.offset :][: 4 * piece.length],
        )
        for piece in packed_rows
        for token_ids in [sequences[piece.sequence_id].token_ids]
    )
    assert unpacked_pieces == compute_expected_pieces(
        rows, 500, get_tokenizer_path(name)
    )


def test_per_word_tokenization_matches_full_text_on_random_input(spark):
    rng = random.Random(0)
    fragments = [
        *"aAsStT'.,!?;: \n\t1-éÉßİΣ\u212a\u0301\u0338\xa0\x1c\x00漢\u1100\u1161",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices([*fragments, *" " * 8], k=40)))
        for doc_id in range(2000)
    ]
    pieces = tokenize_and_split(
        create_documents_df(spark, rows),
        get_tokenizer_path(),
        1,
        999,
        word_by_word=True,
    ).drop("length")
    assert Counter(collect_sorted_rows(pieces)) == compute_expected_pieces(
        rows, 999, get_tokenizer_path()
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [
        (i, 0, i, length, b"\1\0\0\0" * length) for i, length in enumerate((3, 4))
    ]
    packed_df = literal_table(
        spark,
        pieces,
        "sequence_id long, offset long, doc_id long, length long, token_ids binary",
    )
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, 6, pad_id=9), "sequence_id", "token_ids"
    )
    assert [np.frombuffer(token_ids, "<u4").tolist() for _, token_ids in sequences] == [
        [1, 1, 1, 9, 9, 9],
        [1, 1, 1, 1],
    ]


def test_packs_skewed_length_distribution_efficiently(spark):
    packed_rows = pack_pieces(
        spark.range(3000).selectExpr("id", "if(id % 3 = 0, 1 + id % 64, 8) AS length"),
        64,
    ).collect()
    assert (
        len(packed_rows) == 3000
        and np.mean(get_sequence_lengths(packed_rows, 64)) > 0.95 * 64
    )


def test_empty_input_returns_no_pieces_and_invalid_length_raises(spark):
    assert (
        pack_pieces(
            queries.tokenize_with_production_tokenizer(create_documents_df(spark, [])),
            2048,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(literal_table(spark, [(None,), (0,), (8,), (9,)], "length long"), 8)


def test_packs_sample_documents_with_little_padding(spark, data_root):
    packed_rows = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    rows = spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).collect()
    expected = {
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in compute_expected_pieces(
            rows, 2048, get_tokenizer_path()
        )
    }
    assert sorted(
        (row.doc_id, row.start, row.doc_tokens, row.ids_crc32) for row in packed_rows
    ) == sorted(expected)
    assert np.mean(get_sequence_lengths(packed_rows, 2048)) > 0.98 * 2048
