"""Build Burrows-Wheeler transforms (BWTs) of small string collections, and merge them.

Each string ends in a terminator that sorts before all other symbols and matches nothing, not even another
terminator. A BWT has one row per suffix, in sorted order, holding the symbol that precedes that suffix.

The merge follows Holt and McMillan (2014), processing several symbols per pass. Longest common prefix (LCP)
lengths are derived as in Egidi and Manzini (2017).
"""

from typing import NamedTuple

import numpy as np

from tapewell.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
    segment_sums,
)

TERMINATOR = 0

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 256


class MergedSuffixArray(NamedTuple):
    """The concatenated strings of several BWTs, with their combined suffix array and LCP array.

    Up to the merge depth, `suffixes` is sorted and `common_prefixes` holds the length of the prefix that each
    suffix shares with the previous one.
    """

    symbols: np.ndarray
    suffixes: np.ndarray
    common_prefixes: np.ndarray


def transform(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the BWT of each collection of terminated strings, at the same `offsets` as the input.

    Suffixes are sorted by prefix doubling; each pass processes only those that are still tied.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be transformed at once")
    rows = suffixes = np.arange(len(symbols))
    suffix_array = np.empty_like(rows)
    rank = np.empty_like(rows)
    keys = offsets_to_parent_indices(offsets) << _BITS | np.where(
        symbols == TERMINATOR, rows, symbols.astype(np.int64) + len(rows)
    )
    prefix_length = 1
    while len(rows):
        keys = np.sort(keys << _BITS | suffixes)
        suffix_array[rows] = suffixes = keys & (1 << _BITS) - 1
        is_group_start = is_run_start(keys >> _BITS)
        rank[suffixes] = ranks = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] << _BITS | rank[suffixes + prefix_length]
        prefix_length *= 2
    return symbols[suffix_array - 1]


def merge(bwts: np.ndarray, offsets: np.ndarray, depth: int) -> MergedSuffixArray:
    """Merge the concatenated BWTs delimited by `offsets`, without re-sorting their suffixes.

    The interleave maps each position in the merged order to a row of an input BWT. If it is correct for the
    first h symbols, a stable sort by the `stride` symbols preceding each suffix makes it correct for h + `stride`.
    The first pass that separates two adjacent suffixes determines their LCP to within `stride` symbols.
    """
    size = len(bwts)
    index_bits = size.bit_length()
    stride = min((63 - index_bits) // 8, depth)
    lf = _lf_mapping(bwts, offsets)
    preceding, strided_lf = _preceding_symbols(bwts, lf, stride)
    preceding <<= index_bits

    interleave = indices = np.arange(size)
    block_ids = np.zeros(size, np.int32)
    is_tied = np.zeros(size, bool)
    tied_passes = np.zeros(size, np.min_scalar_type(depth))
    for _ in range(0, depth, stride):
        bucket_keys = np.sort(preceding.take(interleave) | indices)
        sort_order = bucket_keys & (1 << index_bits) - 1
        interleave = strided_lf.take(interleave.take(sort_order))
        source_blocks = block_ids.take(sort_order)
        bucket_keys >>= index_bits
        is_tied[1:] = (bucket_keys[1:] == bucket_keys[:-1]) & (
            source_blocks[1:] == source_blocks[:-1]
        )
        is_tied &= bucket_keys.astype(np.uint8) != TERMINATOR
        tied_passes += is_tied
        np.cumsum(~is_tied, dtype=np.int32, out=block_ids)

    positions = _suffix_positions(
        bwts, lf, concat_ranges(offsets[:-1], segment_sums(bwts == TERMINATOR, offsets))
    )
    symbols = np.empty_like(bwts)
    suffixes = positions[interleave]
    symbols[positions - 1] = bwts
    lcp = stride * tied_passes.astype(np.int64)
    for _ in range(stride - 1):
        next_symbols = symbols.take(suffixes[1:] + lcp[1:])
        lcp[1:] += (next_symbols == symbols.take(suffixes[:-1] + lcp[1:])) & (
            next_symbols != TERMINATOR
        )
    return MergedSuffixArray(symbols, suffixes, np.minimum(lcp, depth))


def _preceding_symbols(
    bwts: np.ndarray, lf: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` symbols before each row's suffix as a packed integer, and the row of the suffix starting there.

    Symbols that follow a terminator are treated as terminators.
    """
    preceding = np.zeros_like(lf)
    rows = np.arange(len(lf))
    for distance in range(count):
        symbol = bwts.take(rows)
        preceding = (symbol.astype(np.int64) << 8 * distance | preceding) * (
            symbol != TERMINATOR
        )
        rows = lf.take(rows)
    return preceding, rows


def _lf_mapping(bwts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each row to the row of the same BWT whose suffix starts one symbol earlier (the last-to-first mapping)."""
    rows = np.arange(len(bwts))
    rows_by_symbol = (
        np.sort((offsets_to_parent_indices(offsets) << 8 | bwts) << 31 | rows)
        & (1 << 31) - 1
    )
    lf = np.empty_like(rows)
    lf[rows_by_symbol] = rows
    return lf


def _suffix_positions(
    bwts: np.ndarray, lf: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the start position of each row's suffix by traversing all strings backward from their ends at once."""
    string_ids = np.empty_like(lf)
    distance_from_end = np.empty_like(lf)
    rows = end_rows
    active_ids = np.arange(len(end_rows))
    steps = 0
    while len(rows):
        string_ids[rows], distance_from_end[rows] = active_ids, steps
        has_previous = bwts[rows] != TERMINATOR
        rows = lf[rows[has_previous]]
        active_ids = active_ids[has_previous]
        steps = steps + 1
    return np.cumsum(np.bincount(string_ids))[string_ids] - 1 - distance_from_end
