"""Load a tape: decode its main segments, validate them, and overwrite the stored tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import PRODUCTION
from tapewell.formats.layout import SEGMENT_KEY, TapeFormat
from tapewell.functions.codecs import SPACE
from tapewell.jobs.audited import Audited, audit
from tapewell.operators.records import has_segment_key
from tapewell.operators.relational import literal_table
from tapewell.operators.segments import decode_flat_tables, decode_tables
from tapewell.plans.tape_audits import key_counts, count_raw_keys
from tapewell.session import run_concurrently
from tapewell.sources.scratch import scratch_scope, stage
from tapewell.sources.tables import TableFolder
from tapewell.sources.tapes import is_table, read_tape, stored_sizes

log = logging.getLogger(__name__)

KEY_COUNTS_TABLE = "key_counts"


class IncompleteScanError(Exception):
    """Raised when the scanned record count differs from the count implied by the tape's file sizes."""


@dataclass(frozen=True)
class StoredTape:
    """A tape at a path. Flat files ending in a partial record are rejected unless `drop_partial_records` is set."""

    spark: SparkSession
    path: str
    tape_format: TapeFormat
    drop_partial_records: bool = False

    def load(self, store: TableFolder) -> Audited:
        """Overwrite the tape's tables in the store and clean up scratch data, unless a table fails a hard check."""
        with scratch_scope() as keep_scratch:
            result = self.audit().store(store)
            if not result.written:
                keep_scratch()
        return result

    def audit(self) -> Audited:
        """Count, decode and validate the tape's records. For flat files, the count must match the file sizes."""
        file_sizes = stored_sizes(self.spark, self.path)
        expected_records = (
            None
            if file_sizes is None
            else sum(size // self.tape_format.record_length for size in file_sizes)
        )
        return audit_tape(self._records(), self.tape_format, expected_records)

    def _records(self) -> DataFrame:
        """Read the records, scanning flat files once and staging a compressed copy if parent lookup needs a second pass.

        Records that are only counted are blanked except for their key, so they take very little space in the copy.
        """
        tape_df = read_tape(
            self.spark,
            self.path,
            self.tape_format,
            "drop" if self.drop_partial_records else "fail",
        )
        table_segments = list(self.tape_format.tables.values())
        ancestors = self.tape_format.ancestors_of_any(table_segments)
        if is_table(self.path) or not ancestors:
            return tape_df
        is_needed = has_segment_key(
            segment.key for segment in [*table_segments, *ancestors]
        )
        key_only = F.concat(
            SEGMENT_KEY.raw(),
            F.lit(SPACE * (self.tape_format.record_length - SEGMENT_KEY.width)),
        )
        return stage(
            tape_df.withColumn(
                "record", F.when(is_needed, F.col("record")).otherwise(key_only)
            ),
            "tape",
        )


def load_tape(
    tape_df: DataFrame, tape_format: TapeFormat, store: TableFolder
) -> Audited:
    """Overwrite the tape's tables in the store, unless one of them fails a hard check."""
    return audit_tape(tape_df, tape_format).store(store)


def audit_tape(
    tape_df: DataFrame, tape_format: TapeFormat, expected_records: int | None = None
) -> Audited:
    """Count, decode and validate a tape's records. Each decoded row keeps the `ordinal` of its source record."""
    if tape_format.ancestors_of_any(tape_format.tables.values()):
        tasks = (
            lambda: decode_tables(tape_df, tape_format),
            lambda: _validate_key_counts(
                key_counts(tape_df, tape_format), tape_format, expected_records
            ),
        )
        tables, counts_df = run_concurrently(
            tape_df.sparkSession, lambda task: task(), tasks
        ).values()
    else:
        tables, keys_df = decode_flat_tables(tape_df, tape_format)
        counts_df = _validate_key_counts(
            count_raw_keys(keys_df, tape_format), tape_format, expected_records
        )
    outputs = tables | {KEY_COUNTS_TABLE: counts_df}
    return audit({name: outputs[name] for name in output_names(tape_format)})


def output_names(tape_format: TapeFormat) -> list[str]:
    """Return a load's output table names. Key counts are always logged, but stored only for the production tape."""
    return [
        *tape_format.tables,
        *([KEY_COUNTS_TABLE] if tape_format == PRODUCTION else []),
    ]


def _validate_key_counts(
    counts_df: DataFrame, tape_format: TapeFormat, expected_records: int | None
) -> DataFrame:
    """Collect and log the record count for each two-byte key, and check the total against `expected_records`."""
    rows = sorted(counts_df.collect(), key=lambda row: (-row.record_count, row.seg_key))
    log.info(
        "%s: %s",
        tape_format.tape_name,
        {row.seg_key: row.record_count for row in rows if row.is_known},
    )
    if unknown_counts := [row.record_count for row in rows if not row.is_known]:
        log.warning(
            "%s: %d records have one of %d unknown keys",
            tape_format.tape_name,
            sum(unknown_counts),
            len(unknown_counts),
        )
    if expected_records not in (None, total := sum(row.record_count for row in rows)):
        raise IncompleteScanError(
            f"{tape_format.tape_name}: tallied {total} records, but its files hold {expected_records}"
        )
    return literal_table(counts_df.sparkSession, rows, counts_df.schema.toDDL())
