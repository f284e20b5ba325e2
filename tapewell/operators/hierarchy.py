"""Reconstruct a tape's segment hierarchy from record order.

Child records have no foreign key: each belongs to the parent record that is *open* at its position.
A record is open from its own position until the next record of the same segment or an ancestor segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import SEGMENT_KEY, Segment, TapeFormat
from tapewell.operators.records import has_segment_key, filter_complete_records
from tapewell.operators.running import forward_fill

# Estimated size of a numeric or short string value in a row during a sort.
BYTES_PER_COLUMN = 16


def open_ordinal(segment: Segment) -> str:
    """Return the column name that `with_parent_records` uses for the ordinal of this segment's open record."""
    return f"open_{segment.key.replace(' ', '_')}_ordinal"


def with_parent_records(
    records: DataFrame,
    tape_format: TapeFormat,
    parents: Sequence[Segment],
    within: Sequence[str] = (),
    follows_gap: Column | None = None,
) -> DataFrame:
    """Add the ordinal and identity fields of each parent segment's open record to every complete record.

    The added columns are null where no such record is open. `records` must contain all records of
    `parents` and their ancestors; others can be filtered out first to reduce the shuffle. The `within`
    columns partition the records by tape. A record where `follows_gap` is true closes all earlier records.

    Counts the records eagerly so that a longer tape gets more tasks rather than larger ones.
    """
    tracked_segments = list(
        dict.fromkeys([*tape_format.ancestors_of_any(parents), *parents])
    )
    if not tracked_segments:
        return records

    markers = (
        {}
        if follows_gap is None
        else {"_last_gap": F.when(follows_gap, F.col("ordinal"))}
    )
    gap_columns = list(markers)
    for segment in tracked_segments:
        in_segment = has_segment_key([segment.key])
        markers[open_ordinal(segment)] = F.when(in_segment, F.col("ordinal"))
        markers |= {
            field.name: F.when(in_segment, field.read())
            for field in segment.identity_fields
        }
    marked = records.withColumns(markers)
    row_bytes = tape_format.record_length + BYTES_PER_COLUMN * len(marked.columns)
    filled = forward_fill(
        marked, "ordinal", list(markers), within=within, row_bytes=row_bytes
    )

    # A segment's latest record is still open only if no gap or ancestor record has occurred since.
    open_columns = {}
    for segment in tracked_segments:
        if reset_columns := [
            *gap_columns,
            *map(open_ordinal, tape_format.ancestors(segment)),
        ]:
            is_open = F.col(open_ordinal(segment)) == F.greatest(
                open_ordinal(segment), *reset_columns
            )
            open_columns |= {
                name: F.when(is_open, F.col(name))
                for name in (open_ordinal(segment), *segment.identity)
            }
    return filled.withColumns(open_columns).drop(*gap_columns)


def segment_tree(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Return each complete record with its segment key, root and parent ordinals, and ancestor identity fields.

    `parent_ordinal` is null for root records, orphans and records with unknown keys. Records with unknown
    keys inherit the identity fields of the records open at their position.
    """
    parents = tape_format.ancestors_of_any(tape_format.segments)
    records = with_parent_records(
        filter_complete_records(tape, tape_format), tape_format, parents
    )

    def parent_ordinal_if_child(parent: Segment) -> Column:
        child_keys = [
            segment.key
            for segment in tape_format.segments
            if segment.parent == parent.key
        ]
        return F.when(has_segment_key(child_keys), F.col(open_ordinal(parent)))

    return records.select(
        "ordinal",
        SEGMENT_KEY.read(),
        when_descendant_of(
            tape_format, tape_format.root, open_ordinal(tape_format.root)
        ).alias("root_ordinal"),
        F.coalesce(*map(parent_ordinal_if_child, parents)).alias("parent_ordinal"),
        *[
            when_descendant_of(tape_format, parent, name)
            for parent in parents
            for name in parent.identity
        ],
        "record",
    )


def when_descendant_of(tape_format: TapeFormat, parent: Segment, column: str) -> Column:
    """Return a column inherited from an open parent, or null for known segments outside that parent's subtree."""
    excluded_keys = [
        s.key
        for s in tape_format.segments
        if parent not in (s, *tape_format.ancestors(s))
    ]
    return F.when(~has_segment_key(excluded_keys), F.col(column)).alias(column)
