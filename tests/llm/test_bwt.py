from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewell.llm import bwt
from tapewell.llm.arrays import lengths_to_offsets

shards = st.lists(
    st.lists(st.text("ab", max_size=14), min_size=1, max_size=4), min_size=1, max_size=4
)


def to_buffer_and_offsets(
    collections: list[list[str]],
) -> tuple[np.ndarray, np.ndarray]:
    texts = [
        "".join(string + "\0" for string in strings).encode() for strings in collections
    ]
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def test_transform_matches_known_example():
    assert (
        bwt.transform(*to_buffer_and_offsets([["banana"], ["ab", "b"]])).tobytes()
        == b"annb\0aa" + b"bb\0a\0"
    )


@settings(database=None, deadline=None, max_examples=300)
@given(shards, st.integers(1, 16))
def test_merge_matches_full_suffix_sort(collections, depth):
    symbols, offsets = to_buffer_and_offsets(collections)
    merged = bwt.merge(bwt.transform(symbols, offsets), offsets, depth)
    assert (merged.symbols == symbols).all() and sorted(merged.suffixes) == list(
        range(len(symbols))
    )

    prefixes = [
        symbols[start:].tobytes().partition(b"\0")[0][:depth]
        for start in merged.suffixes
    ]
    assert prefixes == sorted(prefixes)
    assert list(merged.common_prefixes) == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]
