"""Encode decoded tables back into a hierarchical tape."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import TapeFormat
from tapewell.operators.joins import salted_join
from tapewell.operators.relational import union_all
from tapewell.operators.segments import encode_record
from tapewell.sources.scratch import stage


def encode_tape(tape_format: TapeFormat, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Encode the tables' rows into a single `record` column, sorted so that each child follows its parent.

    `tables` maps names to decoded tables and must include the parent of every child table. Orphan rows
    are dropped, because on tape they would be attributed to the wrong parent.
    """
    rows_by_segment: dict[str, DataFrame] = {}
    encoded_dfs, sort_keys = [], []
    segments = [tape_format.tables[name] for name in tables]
    for segment in sorted(
        segments, key=lambda segment: len(tape_format.ancestors(segment))
    ):
        df = tables[segment.table]
        parent_keys = [field.name for field in tape_format.inherited_fields(segment)]
        if segment.parent is not None:
            if segment.parent not in rows_by_segment:
                raise ValueError(
                    f"{segment.table} cannot be written without the table of its parent"
                )
            df = salted_join(
                df,
                rows_by_segment[segment.parent].select(parent_keys).distinct(),
                parent_keys,
                "left_semi",
            )
        rows_by_segment[segment.key] = df
        encoded_dfs.append(
            df.select(
                *parent_keys,
                *segment.identity,
                encode_record(tape_format, segment).alias("record"),
            )
        )
        sort_keys += segment.identity

    # Stage the records because a global sort reads its input twice. A row's position in the staged files is
    # stable across retries; as the final sort key, it spreads large groups of identical records across tasks.
    staged = stage(union_all(encoded_dfs), "records").withColumn(
        "place", F.monotonically_increasing_id()
    )
    return staged.orderBy(*map(F.asc_nulls_first, sort_keys), "record", "place").select(
        "record"
    )
