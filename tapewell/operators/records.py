"""Filters for tape records. Segment keys are compared as raw bytes, so excluded records are never decoded."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import SEGMENT_KEY, TapeFormat
from tapewell.functions.codecs import CODE_PAGE
from tapewell.functions.lookups import look_up
from tapewell.functions.sql_text import literals


def filter_complete_records(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Drop truncated records, which have no usable key or fields and cannot be parents."""
    return tape.filter(f"length(record) = {tape_format.record_length}")


def has_segment_key(keys: Iterable[str]) -> Column:
    """Return a predicate that is true if the record's segment key is in `keys`."""
    raw_keys = literals(*[key.encode(CODE_PAGE) for key in keys])
    return F.expr(f"{SEGMENT_KEY.raw_sql} IN ({raw_keys})" if raw_keys else "false")


def filter_segment_records(
    tape: DataFrame, tape_format: TapeFormat, keys: Iterable[str]
) -> DataFrame:
    """Return the complete records whose segment key is in `keys`."""
    return filter_complete_records(tape, tape_format).filter(has_segment_key(keys))


def segment_name(tape_format: TapeFormat) -> Column:
    """Map the `seg_key` column to its segment name, or to null for an unknown key."""
    return look_up(
        {segment.key: segment.name for segment in tape_format.segments}, "seg_key"
    )
