"""Record recovery and stock balance reconciliation for corrupted files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats import CYCLE_KEY, production
from tapewell.formats.layout import Segment, TapeFormat
from tapewell.operators.hierarchy import open_ordinal, with_parent_records
from tapewell.operators.records import has_segment_key
from tapewell.operators.resync import realign_records
from tapewell.operators.running import forward_fill
from tapewell.sources.scratch import stage


def recovered_records(chunks: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Return the output of `realign_records` with the offsets and keys of each record's unambiguous parents.

    A gap may have contained a parent record, so it resets the parent context: later records have no parents
    until the next root. Each file is processed independently.
    """
    records = stage(realign_records(chunks, tape_format), "recovered").withColumn(
        "ordinal", F.col("byte_offset")
    )
    parents = [segment for segment in tape_format.segments if segment.identity]
    return with_parent_records(
        records, tape_format, parents, ["file_name"], F.col("follows_gap")
    ).drop("ordinal")


def stock_balance(records: DataFrame) -> DataFrame:
    """Reconcile opening stock + production - dispositions with closing stock for each cycle of a known lease.

    Opening stock is the closing stock of the previous cycle under the same root. A cycle is 'unchecked' if it
    is the first, if a value cannot be decoded, or if some of its child records may have been lost in a gap.
    """
    root_col = open_ordinal(production.LEASE)
    cycle_col = open_ordinal(production.CYCLE)
    cycles = (
        records.dropna(subset=[root_col, cycle_col])
        .groupBy(
            "file_name", root_col, F.col(cycle_col).alias("byte_offset"), *CYCLE_KEY
        )
        .agg(
            _total(production.REPORT, "oil_production_bbl").alias("produced_bbl"),
            _total(production.OIL_DISPOSITION, "amount").alias("disposed_bbl"),
            _total(production.CYCLE, "oil_ending_balance_bbl").alias("closing_bbl"),
            F.bool_or("precedes_gap").alias("is_cut_short"),
        )
    )
    cycles = stage(cycles, "cycles").withColumn(
        "before", F.struct(root_col, "closing_bbl")
    )
    cycles = forward_fill(
        cycles, "byte_offset", ["before"], include_current=False, within=["file_name"]
    )
    opening_stock = F.when(
        F.col("before")[root_col] == F.col(root_col), F.col("before.closing_bbl")
    )
    net_change = F.col("produced_bbl") - F.col("disposed_bbl")
    imbalance = F.when(
        ~F.col("is_cut_short"), opening_stock + net_change - F.col("closing_bbl")
    )
    status = (
        F.when(imbalance == 0, "balanced")
        .when(imbalance != 0, "unbalanced")
        .otherwise("unchecked")
    )
    return cycles.select(
        "file_name",
        "byte_offset",
        *CYCLE_KEY,
        opening_stock.alias("opening_bbl"),
        "produced_bbl",
        "disposed_bbl",
        "closing_bbl",
        imbalance.alias("imbalance_bbl"),
        status.alias("status"),
    )


def _total(segment: Segment, field_name: str) -> Column:
    """Sum a field over a segment's records. Return 0 if there are none, or null if any value fails to decode."""
    value = F.when(
        has_segment_key([segment.key]), segment.field(field_name).read()
    ).otherwise(0)
    return F.when(F.count(value) == F.count("*"), F.sum(value))
