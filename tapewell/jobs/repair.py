"""Recover records from a flat-file tape corrupted by missing or extra bytes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats.layout import TapeFormat
from tapewell.operators.hierarchy import open_ordinal
from tapewell.operators.records import has_segment_key
from tapewell.plans.recovery import recovered_records
from tapewell.sources.scratch import stage_with_metrics
from tapewell.sources.tables import TableFolder
from tapewell.sources.tapes import read_flat_files, write_flat_files

log = logging.getLogger(__name__)

CHUNK_BYTES = 1 << 16
QUARANTINE_TABLE = "set_aside"


def read_damaged_files(
    spark: SparkSession, path: str, tape_format: TapeFormat
) -> DataFrame:
    """Read a corrupt file, or a folder of them, and return its `recovered_records`."""
    chunks_df = read_flat_files(
        spark, path, CHUNK_BYTES, partialRecord="keep", positions=True
    )
    return recovered_records(
        chunks_df.withColumnRenamed("record", "chunk"), tape_format
    )


def repair_tape(
    spark: SparkSession, input_path: str, output_path: str, tape_format: TapeFormat
) -> DataFrame:
    """Write the recovered records as a new flat-file tape, and return the positions of records adjacent to a gap.

    Records whose root may have been lost would be attributed to the previous root on the new tape, so they are
    quarantined in the `set_aside` table under `output_path` instead.
    """
    top_level_keys = [
        segment.key for segment in tape_format.segments if segment.parent is None
    ]
    has_known_root = F.isnotnull(open_ordinal(tape_format.root)) | has_segment_key(
        top_level_keys
    )
    records_df = read_damaged_files(spark, input_path, tape_format)
    records_df, counts = stage_with_metrics(
        records_df,
        "repair",
        placed=F.count_if(has_known_root),
        aside=F.count_if(~has_known_root),
    )

    position_cols = ("file_name", "byte_offset")
    write_flat_files(
        records_df.filter(has_known_root).orderBy(*position_cols), output_path
    )
    TableFolder(spark, output_path).replace(
        QUARANTINE_TABLE,
        records_df.filter(~has_known_root).select(*position_cols, "record"),
    )
    log.info(
        "recovered %(placed)d records, and set aside %(aside)d more whose root is unknown",
        counts,
    )
    return (
        records_df.filter("follows_gap OR precedes_gap")
        .select(*position_cols, "follows_gap", "precedes_gap")
        .orderBy(*position_cols)
    )
