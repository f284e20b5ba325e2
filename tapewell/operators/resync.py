"""Recover record boundaries in flat files corrupted by inserted or deleted bytes.

A *boundary* is the start or end of a file, or an offset where filler ends. Because a record may have no filler,
the middle of three known keys spaced one record apart counts as a weak boundary, valid only between two
recovered records. After corrupt bytes, a key followed by valid packed or zoned fields also starts a record. A
*candidate* is a byte range between two boundaries exactly one record length apart. Each record is therefore
validated independently, and one with inserted or deleted bytes is rejected regardless of its position.

Digits inside records can produce false candidates. Consecutive candidates form a *run*, and a candidate's
*support* is the number of nearby candidates in its run that follow filler and match their layout. A candidate is
recovered if it has support and outscores all overlapping candidates, first by boundary strength, then by support.
One that does not match its layout must also have strong boundaries and lie between two other candidates.

These checks only look a fixed distance around a record, so files are searched in overlapping blocks, and the
result does not depend on where blocks are split. Corruption that leaves every boundary intact is not detected.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tapewell.formats.layout import (
    SEGMENT_KEY,
    Field,
    PackedDecimal,
    Segment,
    TapeFormat,
    Text,
)
from tapewell.functions.codecs import CODE_PAGE, SPACE
from tapewell.operators.chunks import split_into_blocks

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILLER_BYTES = 20
SUPPORT_RECORDS = 512
MARGIN_RECORDS = SUPPORT_RECORDS + 8
RECORDS_PER_BLOCK = 8192

_DIGITS = "0123456789".encode(CODE_PAGE)

# Regex character classes for matching raw record bytes.
_PRINTABLE = rb"[\x40-\xFE]"
_TWO_DIGITS = b"[%s]" % b"".join(rb"\x%d0-\x%d9" % (high, high) for high in range(10))
_DIGIT_AND_SIGN = b"[%s]" % b"".join(
    rb"\x%dA-\x%dF" % (high, high) for high in range(10)
)
_ZONED_DIGIT = rb"[\xF0-\xF9]"
_SIGN_AND_DIGIT = rb"[\xC0-\xC9\xD0-\xD9\xF0-\xF9]"


def realign_records(
    chunks: DataFrame,
    tape_format: TapeFormat,
    records_per_block: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Return each recovered `record` with its `file_name` and `byte_offset`. `chunks` must have these two columns.

    `follows_gap` and `precedes_gap` flag records that have unrecovered bytes directly before or after them.
    """
    length = tape_format.record_length
    layouts = [
        (segment, layout.fields)
        for segment in tape_format.segments
        for layout in segment.layouts or [segment]
    ]
    numeric = [
        (segment, fields)
        for segment, fields in layouts
        if not all(isinstance(f, Text) for f in fields)
    ]
    keys = [int.from_bytes(key.encode(CODE_PAGE), "big") for key in tape_format.keys]
    search = _BoundarySearch(
        length,
        keys,
        _compile_layout_pattern(layouts, length),
        _compile_layout_pattern(numeric, length),
    )
    block_bytes = records_per_block * length

    def recover_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            data, data_offset = block["data"], block["data_offset"]
            starts = search.record_starts(data)
            is_gap = np.append(starts, len(data)) != np.append(0, starts + length)
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(block["file_name"], len(starts)),
                    "byte_offset": data_offset + starts,
                    "record": pa.array(
                        [data[start : start + length] for start in starts], pa.binary()
                    ),
                    "follows_gap": is_gap[:-1],
                    "precedes_gap": is_gap[1:],
                }
            ).filter((data_offset + starts) // block_bytes == block["block"])

    return split_into_blocks(chunks, block_bytes, MARGIN_RECORDS * length).mapInArrow(
        recover_records,
        "file_name string, byte_offset long, record binary, follows_gap boolean, precedes_gap boolean",
    )


@dataclass(frozen=True)
class _BoundarySearch:
    length: int
    keys: list[int]
    layouts: re.Pattern
    numeric_layouts: re.Pattern

    def record_starts(self, data: bytes) -> np.ndarray:
        """Return the start offsets of the recovered records in `data`, in ascending order."""
        byte_values = np.frombuffer(data, np.uint8)
        follows_filler, (is_key, between_keys) = _follows_filler(
            byte_values
        ), self._keys(byte_values)
        is_boundary = follows_filler | between_keys
        follows_corruption = np.zeros_like(is_key)
        for start in np.flatnonzero(
            (is_key & ~follows_filler)[: -self.length] & follows_filler[self.length :]
        ):
            follows_corruption[start] = data[start - 1] not in _DIGITS and bool(
                self.numeric_layouts.match(data, start)
            )

        starts = np.flatnonzero(
            (is_boundary | follows_corruption)[: -self.length]
            & is_boundary[self.length :]
        )
        ends = starts + self.length
        is_match = np.array(
            [bool(self.layouts.match(data, start)) for start in starts], bool
        )
        is_strong = follows_filler[starts] & follows_filler[ends]
        is_enclosed = np.isin(starts, np.append(ends, 0)) & np.isin(
            ends, np.append(starts, len(data))
        )

        support = self._support(starts, is_match & follows_filler[starts]) * (
            is_match | is_strong & is_enclosed
        )
        score = support + (support > 0) * is_strong * (2 * SUPPORT_RECORDS + 1)
        is_best = support > 0
        for distance in range(1, self.length):
            overlapping = np.flatnonzero(starts[distance:] < ends[:-distance])
            is_best[overlapping] &= score[overlapping] > score[overlapping + distance]
            is_best[overlapping + distance] &= (
                score[overlapping + distance] > score[overlapping]
            )
        starts, ends = starts[is_best], ends[is_best]
        has_valid_start = (follows_filler | follows_corruption)[starts] | np.isin(
            starts, ends
        )
        has_valid_end = follows_filler[ends] | np.isin(
            ends, np.append(starts, len(data))
        )
        return starts[has_valid_start & has_valid_end]

    def _keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the offsets with a key, and of those that also have keys one record before and after.

        The end of the data counts as a key.
        """
        is_key = np.zeros(len(data) + 1 + 2 * self.length, bool)
        is_key[
            self.length
            + np.flatnonzero(
                np.isin(data[:-1].astype(np.uint16) << 8 | data[1:], self.keys)
            )
        ] = True
        is_key[self.length + len(data) :] = True
        preceding, current, following = (
            is_key[step * self.length :][: len(data) + 1] for step in range(3)
        )
        return current, preceding & current & following

    def _support(self, starts: np.ndarray, is_match: np.ndarray) -> np.ndarray:
        """For each candidate, count the matching candidates within `SUPPORT_RECORDS` of it in the same run."""
        run_order = np.argsort(starts % self.length, kind="stable")
        run_ids = np.cumsum(np.diff(starts[run_order], prepend=0) != self.length)
        positions = np.arange(len(starts))
        window_start = np.maximum(
            np.searchsorted(run_ids, run_ids), positions - SUPPORT_RECORDS
        )
        window_end = np.minimum(
            np.searchsorted(run_ids, run_ids, "right"), positions + SUPPORT_RECORDS + 1
        )
        prefix_sums = np.append(0, np.cumsum(is_match[run_order]))
        support = np.empty_like(starts)
        support[run_order] = prefix_sums[window_end] - prefix_sums[window_start]
        return support


def _follows_filler(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end offset, that directly follow filler or the start of the data."""
    non_filler_offsets = np.append(np.flatnonzero(data != SPACE[0]), len(data))
    mask = np.zeros(len(data) + 1, bool)
    mask[
        non_filler_offsets[
            np.diff(non_filler_offsets, prepend=-FILLER_BYTES - 1) > FILLER_BYTES
        ]
    ] = True
    return mask


def _compile_layout_pattern(
    layouts: list[tuple[Segment, tuple[Field, ...]]], record_length: int
) -> re.Pattern:
    """Compile a regex that matches one complete record in any of the given layouts."""
    return re.compile(
        b"|".join(_record_pattern(*layout, record_length) for layout in layouts)
        or b"(?!)",
        re.DOTALL,
    )


def _record_pattern(
    segment: Segment, fields: tuple[Field, ...], record_length: int
) -> bytes:
    pattern = re.escape(segment.key.encode(CODE_PAGE))
    offset = SEGMENT_KEY.end
    for field in sorted(fields, key=lambda field: field.start):
        pattern += b".{%d}" % (field.start - offset) + _field_pattern(field)
        offset = field.end
    # Segments loaded into tables have more fields than their layouts declare; all others end in filler.
    return pattern + b"%s{%d}" % (
        b"." if segment.table else SPACE,
        record_length - offset,
    )


def _field_pattern(field: Field) -> bytes:
    if isinstance(field, Text):
        return b"%s{%d}" % (_PRINTABLE, field.width)
    if isinstance(field, PackedDecimal):
        return b"%s{%d}%s" % (_TWO_DIGITS, field.width - 1, _DIGIT_AND_SIGN)
    return b"%s{%d}%s" % (_ZONED_DIGIT, field.width - 1, _SIGN_AND_DIGIT)
