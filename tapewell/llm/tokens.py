"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewell.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tapewell.llm.frames import rebatch_by_text_size, sanitize_text
from tapewell.llm.words import (
    NON_WHITESPACE,
    to_binary_array,
    flatten_bytes,
    split_words,
)

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1 << 19

# Latin-1 letters only. Some others normalize to a letter plus a combining mark, which is grouped with punctuation.
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split the ids into `max_length` pieces plus a remainder.

    Each piece has its `doc_id`, its token offset as `start`, its `length`, the document's `doc_tokens`, and
    `token_ids` as little-endian uint32 values. Null or empty text produces only the EOS token. Every row is
    encoded, including duplicates and rows with a null id. Other columns are ignored, and empty input produces
    empty output.

    `tokenizer_file` is in the JSON format of the `tokenizers` library and is read on the driver.
    `word_by_word` encodes each distinct word only once, which is several times faster. It produces the same ids
    if the tokenizer lowercases, drops whitespace, and tokenizes each run of letters independently.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_word = lru_cache(WORD_CACHE_SIZE)(partial(_tokenize_word, tokenizer))
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"]
            ids, offsets = (
                _encode_words(encode_word, texts)
                if word_by_word
                else _encode(tokenizer, texts)
            )
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the texts and the per-text offsets."""
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_words(
    encode_word: Callable[[str], bytes], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word, returning token ids and offsets like `_encode`.

    Words of Latin-1 letters are first ASCII-lowercased and split from trailing punctuation to reduce cardinality.
    """
    words = split_words(texts, NON_WHITESPACE)
    stems = pc.ascii_rtrim(words.vocabulary, ".,;:!?")
    stems = pc.if_else(
        pc.match_substring_regex(stems, _PLAIN_LETTERS),
        pc.ascii_lower(stems),
        words.vocabulary,
    )
    (data, offsets), stem_lengths = (
        flatten_bytes(words.vocabulary),
        pc.binary_length(stems).to_numpy(),
    )
    suffix_lengths = np.diff(offsets) - stem_lengths
    suffixes = to_binary_array(
        data[concat_ranges(offsets[1:] - suffix_lengths, suffix_lengths)],
        lengths_to_offsets(suffix_lengths),
    ).cast(pa.string())

    parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
    ids = pa.array(
        map(encode_word, parts.dictionary.to_numpy(zero_copy_only=False)), pa.binary()
    ).take(parts.indices)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"").take(
            words.ids
        )
    )
    return data.view(TOKEN_DTYPE), offsets[words.offsets] // TOKEN_DTYPE.itemsize


def _tokenize_word(tokenizer: Tokenizer, word: str) -> bytes:
    """Return a word's packed ids. Words of only a-z skip normalization and pre-tokenization, the slowest steps."""
    if word.isascii() and word.isalpha():
        ids = [token.id for token in tokenizer.model.tokenize(word)]
    else:
        ids = tokenizer.encode(word, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // max_length)
    doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
    start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
    length = np.minimum(doc_tokens[doc_idx] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "token_ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )
