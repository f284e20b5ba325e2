"""Ingest delivered flat files, reconciling each file's record count with its size in storage before loading."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import TapeFormat
from tapewell.operators.chunks import split_into_blocks, with_byte_offsets
from tapewell.operators.joins import salted_join
from tapewell.operators.records import has_segment_key
from tapewell.sources.scratch import scratch_scope, stage, stage_with_metrics
from tapewell.sources.tables import TableFolder
from tapewell.sources.tapes import read_flat_files, write_named_files

log = logging.getLogger(__name__)

RECORDS_PER_PART = 1 << 18
ADMITTED_TABLE = "admitted_records"
REPORT_TABLE = "delivery_report"
NAMES_TABLE = "file_names"


@dataclass(frozen=True)
class Delivery:
    """A folder of flat files, each split into parts named `<file_id>-<byte offset>.ebc` to allow parallel writes.

    `names` maps each `file_name`, which may not be path-safe, to its `file_id`.
    """

    folder: str
    names: DataFrame


def write_delivery(
    chunks: DataFrame,
    tape_format: TapeFormat,
    store: TableFolder,
    records_per_part: int = RECORDS_PER_PART,
) -> Delivery:
    """Write chunks (`ordinal`, `file_name`, `chunk`) as flat files to a new, permanent folder in the store."""
    folder = f"{store.folder}/deliveries/{uuid.uuid4().hex}"
    file_id = F.sha2("file_name", 256)
    names_df = chunks.select("file_name").distinct().withColumn("file_id", file_id)
    names_df = TableFolder(store.spark, folder).replace(NAMES_TABLE, names_df)
    parts_df = split_into_blocks(
        with_byte_offsets(chunks), records_per_part * tape_format.record_length
    )
    write_named_files(
        parts_df.withColumn(
            "name", F.format_string("%s-%020d.ebc", file_id, "data_offset")
        ),
        folder,
    )
    return Delivery(folder, names_df)


def ingest_files(
    delivery: Delivery, tape_format: TapeFormat, store: TableFolder
) -> DataFrame:
    """Overwrite the admitted records table, then write and return a report with a `verdict` for each file.

    A file is 'rejected' if its complete records do not add up to its size; it stays in the delivery folder for
    repair. Otherwise it is ingested and marked 'suspect' if it has an unknown segment key, or 'clean' if not.
    """
    with scratch_scope():
        parts_df = read_flat_files(
            store.spark,
            delivery.folder,
            tape_format.record_length,
            partialRecord="drop",
            positions=True,
        )
        byte_offset = (
            _parse_part_name("file_name", 2).cast("long") + F.col("byte_offset")
        ).alias("byte_offset")
        records_df = stage(
            parts_df.select(
                _parse_part_name("file_name", 1).alias("file_id"), byte_offset, "record"
            ),
            "delivered",
        )
        verdict_counts = {
            verdict: F.count_if(F.col("verdict") == verdict)
            for verdict in ("rejected", "suspect")
        }
        files_df, verdict_counts = stage_with_metrics(
            _reconcile_file_sizes(delivery, records_df, tape_format),
            "verdicts",
            **verdict_counts,
        )

        accepted_files_df = files_df.filter(F.col("verdict") != "rejected").select(
            "file_id", "file_name"
        )
        accepted_df = salted_join(records_df, accepted_files_df, ["file_id"]).select(
            "file_name", "byte_offset", "record"
        )
        stored_counts_df = (
            store.replace(ADMITTED_TABLE, accepted_df)
            .groupBy("file_name")
            .agg(F.count("*").alias("stored_records"))
        )
        report_df = (
            files_df.drop("file_id")
            .join(stored_counts_df, "file_name", "left")
            .fillna({"stored_records": 0})
        )
        report_df = store.replace(REPORT_TABLE, report_df)
    if verdict_counts["rejected"]:
        log.error(
            "rejected %d files, which stay in %s for repair",
            verdict_counts["rejected"],
            delivery.folder,
        )
    if verdict_counts["suspect"]:
        log.warning(
            "admitted %d files with unknown keys; see %s",
            verdict_counts["suspect"],
            store.path(REPORT_TABLE),
        )
    return report_df


def _reconcile_file_sizes(
    delivery: Delivery, records_df: DataFrame, tape_format: TapeFormat
) -> DataFrame:
    """Reconcile each file's record count with its size, taken from a file listing independent of the scan."""
    listing_df = records_df.sparkSession.read.load(
        delivery.folder, "binaryFile", pathGlobFilter="*.ebc"
    )
    sizes_df = listing_df.groupBy(_parse_part_name("path", 1).alias("file_id")).agg(
        F.sum("length").alias("size_bytes")
    )
    is_unknown = ~has_segment_key(tape_format.keys)
    counts_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("tallied_records"),
        F.count_if(is_unknown).alias("unknown_records"),
        F.min(F.when(is_unknown, F.col("byte_offset"))).alias("first_unknown_offset"),
    )
    files_df = delivery.names.join(sizes_df, "file_id", "left").join(
        counts_df, "file_id", "left"
    )
    unaccounted_bytes = (
        F.col("size_bytes") - F.col("tallied_records") * tape_format.record_length
    )
    verdict = (
        F.when(unaccounted_bytes != 0, "rejected")
        .when(F.col("unknown_records") > 0, "suspect")
        .otherwise("clean")
    )
    return files_df.fillna(
        0, ["size_bytes", "tallied_records", "unknown_records"]
    ).select(
        "file_id",
        "file_name",
        "size_bytes",
        "tallied_records",
        unaccounted_bytes.alias("unaccounted_bytes"),
        "unknown_records",
        "first_unknown_offset",
        verdict.alias("verdict"),
    )


def _parse_part_name(column: str, group: int) -> Column:
    """Extract the file id (group 1) or byte offset (group 2) from a part file name."""
    return F.regexp_extract(column, r"([0-9a-f]{64})-([0-9]{20})\.ebc$", group)
