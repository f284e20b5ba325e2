"""Decode tape records into typed rows, and encode rows as records, using segment layouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import SEGMENT_KEY, Segment, TapeFormat
from tapewell.functions.codecs import CODE_PAGE, SPACE
from tapewell.operators.hierarchy import with_parent_records
from tapewell.operators.records import (
    has_segment_key,
    filter_segment_records,
    filter_complete_records,
)
from tapewell.sources.scratch import stage


def decode_segment(
    tape: DataFrame, tape_format: TapeFormat, segment: Segment
) -> DataFrame:
    """Decode each record of the segment into a row with its ordinal, inherited fields and own fields."""
    records = _with_inherited_fields(tape, tape_format, [segment])
    return records.filter(has_segment_key([segment.key])).select(
        _decoded_columns(tape_format, segment)
    )


def decode_tables(tape: DataFrame, tape_format: TapeFormat) -> dict[str, DataFrame]:
    """Decode all of the tape's tables as `decode_segment` would, using a single shuffle.

    Rows are decoded once and staged, partitioned by table, so downstream reads do not rescan the tape.
    """
    records = _with_inherited_fields(
        tape, tape_format, list(tape_format.tables.values())
    )
    return _split_by_table(_stage_decoded_rows(records, tape_format), tape_format)


def decode_flat_tables(
    tape: DataFrame, tape_format: TapeFormat
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Decode a tape with no inherited fields in one pass, returning its tables and each record's `raw_key`."""
    staged_df = _stage_decoded_rows(
        filter_complete_records(tape, tape_format),
        tape_format,
        SEGMENT_KEY.raw().alias("raw_key"),
    )
    return _split_by_table(staged_df, tape_format), staged_df.select("raw_key")


def encode_record(tape_format: TapeFormat, segment: Segment) -> Column:
    """Encode the columns matching the segment's field names as a fixed-length record, padded with spaces."""
    parts = [F.lit(segment.key.encode(CODE_PAGE))]
    offset = SEGMENT_KEY.end
    for field in sorted(segment.fields, key=lambda field: field.start):
        if field.start < offset:
            raise ValueError(
                f"cannot encode {field.name}: it overlaps the field before it"
            )
        if field.start > offset:
            parts.append(F.lit(SPACE * (field.start - offset)))
        parts.append(field.write())
        offset = field.end
    return F.concat(*parts, F.lit(SPACE * (tape_format.record_length - offset)))


def _with_inherited_fields(
    tape: DataFrame, tape_format: TapeFormat, segments: Sequence[Segment]
) -> DataFrame:
    """Add fields from ancestor records, dropping unrelated segments and unused bytes before the shuffle."""
    ancestors = tape_format.ancestors_of_any(segments)
    required_segments = [*ancestors, *segments]
    records = filter_segment_records(
        tape, tape_format, dict.fromkeys(segment.key for segment in required_segments)
    )
    truncated_record = F.substring(
        "record", 1, max(segment.extent for segment in required_segments)
    )
    return with_parent_records(
        records.select("ordinal", truncated_record.alias("record")),
        tape_format,
        ancestors,
    )


def _stage_decoded_rows(
    records: DataFrame, tape_format: TapeFormat, *extra_cols: Column
) -> DataFrame:
    """Stage each record's `table` name and its decoded row, stored in a struct column named after that table."""
    table_filters = {
        name: has_segment_key([segment.key])
        for name, segment in tape_format.tables.items()
    }
    table_col = F.coalesce(
        *[F.when(table_filters[name], name) for name in table_filters], F.lit("none")
    ).alias("table")
    struct_cols = [
        F.when(
            table_filters[name],
            F.struct(_decoded_columns(tape_format, tape_format.tables[name])),
        ).alias(name)
        for name in table_filters
    ]
    return stage(
        records.select(*struct_cols, *extra_cols, table_col),
        tape_format.name,
        partition_by="table" if len(struct_cols) > 1 else None,
    )


def _split_by_table(
    staged_df: DataFrame, tape_format: TapeFormat
) -> dict[str, DataFrame]:
    return {
        name: staged_df.filter(F.col("table") == name).select(f"{name}.*")
        for name in tape_format.tables
    }


def _decoded_columns(tape_format: TapeFormat, segment: Segment) -> list[Column | str]:
    inherited_cols = [field.name for field in tape_format.inherited_fields(segment)]
    return ["ordinal", *inherited_cols, *[field.read() for field in segment.fields]]
