"""Vectorized tokenization of text batches within a task, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapewell.llm.arrays import lengths_to_offsets

# Masks of the bytes allowed in a word. Both include all non-ASCII bytes, so multibyte characters are never split.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text `i` are `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text. Hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data of any dtype and its offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Tokenize each text into maximal runs of the bytes allowed by `word_byte_mask`."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    separators = bytes(np.flatnonzero(~word_byte_mask).tolist())
    in_word = np.frombuffer(raw.translate(word_byte_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def lookup_indices(values: pa.Array, value_set: list[str]) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(value_set, values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
