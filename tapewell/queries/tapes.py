"""Queries on the raw tapes: audits, segment decoding, record hierarchy and flat file round trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import (
    CYCLE_KEY,
    P4,
    P5,
    PRODUCTION,
    TAPE_FORMATS,
    WELLS,
    production,
    wells,
)
from tapewell.formats.layout import Segment, TapeFormat
from tapewell.operators.hierarchy import segment_tree
from tapewell.operators.records import filter_complete_records
from tapewell.operators.segments import decode_segment
from tapewell.plans import tape_audits, tape_contents
from tapewell.plans.tape_audits import for_each_tape
from tapewell.plans.tape_encoding import encode_tape
from tapewell.queries.workspace import all_tapes, open_tape, output_folder, tape_path
from tapewell.session import run_concurrently
from tapewell.sources.tables import read_table
from tapewell.sources.tapes import read_flat_files, stored_sizes, write_flat_files


def tape_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tape's size is a multiple of its record length and that every record was read in full."""

    def check_alignment(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
        file_sizes = stored_sizes(spark, tape_path(spark, data_dir, tape_format))
        return tape_audits.alignment(
            tape, tape_format, None if file_sizes is None else sum(file_sizes)
        )

    return for_each_tape(all_tapes(spark, data_dir), check_alignment)


def tape_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tape's records by segment key, with segment name and share of total. Unknown keys are flagged."""
    counts = for_each_tape(all_tapes(spark, data_dir), tape_audits.key_counts)
    return counts.orderBy("tape", F.desc("record_count"), "seg_key")


def tape_head_sample(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return the first `size` records of each tape as a deterministic sample."""
    samples = {
        tape_format: open_tape(spark, data_dir, tape_format, maxRecords=size)
        for tape_format in TAPE_FORMATS
    }
    return for_each_tape(samples, partial(tape_audits.head_sample, size=size))


def tape_text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lossless, human-readable text dump of the entire P-5 tape."""
    return tape_audits.text_dump(open_tape(spark, data_dir, P5), P5)


def packed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, undecodable and negative values in each packed decimal field of the production tape."""
    return tape_audits.packed_field_audit(
        open_tape(spark, data_dir, PRODUCTION), PRODUCTION
    )


def zoned_sign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the signs of zoned decimal coordinates. Negating longitude is only correct if it is stored unsigned."""
    return tape_audits.zoned_sign_audit(
        open_tape(spark, data_dir, WELLS), WELLS, wells.LOCATION
    )


def tape_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each loaded field that are not byte-identical after a decode/encode round trip."""
    return for_each_tape(all_tapes(spark, data_dir), tape_audits.round_trip_audit)


def tape_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan records per child segment, with the positions of the first and last orphan."""
    return for_each_tape(all_tapes(spark, data_dir), tape_audits.orphan_counts)


def tape_production_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode lease records with their stock and overproduction balances."""
    return _read_segment(PRODUCTION, production.LEASE, spark, data_dir)


def tape_production_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each monthly cycle's allowables and balances, with the lease derived from record order."""
    return _read_segment(PRODUCTION, production.CYCLE, spark, data_dir)


def tape_previous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each superseded report's posting date, with the lease and month derived from record order."""
    return _read_segment(PRODUCTION, production.PREVIOUS_REPORT, spark, data_dir)


def tape_well_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each well bore's API number, first completion, depth and plug status."""
    return _read_segment(WELLS, wells.WELL_BORE, spark, data_dir)


def tape_well_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode surface locations to signed degrees, with the well derived from record order."""
    return _read_segment(WELLS, wells.LOCATION, spark, data_dir)


def tape_p5_organization_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each organization's type, city and dates using an extended record layout."""
    return tape_contents.organization_details(open_tape(spark, data_dir, P5))


def decode_remaining_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode segments that load jobs only count (dispositions, remarks, officers, casing, etc.), with parent keys."""
    records = for_each_tape(all_tapes(spark, data_dir), tape_contents.minor_segments)
    position_cols = [
        "tape",
        "ordinal",
        "seg_key",
        "segment_name",
        "root_ordinal",
        "parent_ordinal",
    ]
    parent_key_cols = ["oil_gas_code", *CYCLE_KEY, "operator_number", "api_number"]
    return records.select(
        *position_cols,
        *parent_key_cols,
        *records.drop(*position_cols, *parent_key_cols).columns,
    )


def stamp_production_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every production record, decoded or not, with the lease and month derived from record order."""
    tree = segment_tree(open_tape(spark, data_dir, PRODUCTION), PRODUCTION)
    return tree.drop("root_ordinal", "parent_ordinal", "record")


def tape_p4_segment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every P-4 record with its lease and direct parent, derived from record order."""
    return segment_tree(open_tape(spark, data_dir, P4), P4).drop("record")


def well_record_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each well bore's child records to find wells with no completion, location or plugging record."""
    return tape_contents.well_record_inventory(open_tape(spark, data_dir, WELLS))


def resolve_api_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded API number to the current one, flagging circular and dangling references."""
    return tape_contents.resolved_api_numbers(open_tape(spark, data_dir, WELLS))


def tape_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each tape as flat files and read them back using only the record length."""
    tapes = all_tapes(spark, data_dir)
    export_dir = output_folder(spark, output_dir)

    def export_and_scan(tape_format: TapeFormat) -> DataFrame:
        return _round_trip_files(
            filter_complete_records(tapes[tape_format], tape_format).orderBy("ordinal"),
            tape_format,
            export_dir,
        )

    return for_each_tape(
        run_concurrently(spark, export_and_scan, tapes), lambda scanned, _: scanned
    )


def write_production_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leases, cycles and reports as a tape with packed decimals, and read its records back."""
    return _write_and_read_tape(
        PRODUCTION,
        [production.LEASE, production.CYCLE, production.REPORT],
        spark,
        data_dir,
        output_dir,
    )


def write_wells_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write well bores, completions and locations as a tape with zoned coordinates, and read its records back."""
    return _write_and_read_tape(
        WELLS,
        [wells.WELL_BORE, wells.COMPLETION, wells.LOCATION],
        spark,
        data_dir,
        output_dir,
    )


def _read_segment(
    tape_format: TapeFormat, segment: Segment, spark: SparkSession, data_dir: str
) -> DataFrame:
    return decode_segment(open_tape(spark, data_dir, tape_format), tape_format, segment)


def _write_and_read_tape(
    tape_format: TapeFormat,
    segments: list[Segment],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    tables = {
        segment.table: read_table(spark, data_dir, segment.table)
        for segment in segments
    }
    return _round_trip_files(
        encode_tape(tape_format, tables), tape_format, output_folder(spark, output_dir)
    )


def _round_trip_files(
    records: DataFrame, tape_format: TapeFormat, export_dir: str
) -> DataFrame:
    """Write sorted records as a tape's flat files, then read back each record's index and hex contents."""
    path = f"{export_dir}/{tape_format.tape_name}.ebc"
    write_flat_files(records, path)
    scanned = read_flat_files(records.sparkSession, path, tape_format.record_length)
    return scanned.select(
        F.col("ordinal").alias("record_index"), F.hex("record").alias("record_hex")
    )
