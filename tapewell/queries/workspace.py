"""Shared helpers for the named queries: reading inputs from a data directory and resolving output locations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tapewell.formats import NATURAL_KEYS, TAPE_FORMATS
from tapewell.formats.layout import TapeFormat
from tapewell.jobs.refresh import get_required_tapes
from tapewell.jobs.site import PipelineContext
from tapewell.operators.segments import decode_tables
from tapewell.plans.analytics import (
    LEASE_OPERATORS,
    OIL_PRODUCTION,
    AnalyticsTable,
    deduplicated_lease_operators,
)
from tapewell.plans.lease_months import lease_months
from tapewell.settings import Settings
from tapewell.sources.files import SharedPath
from tapewell.sources.scratch import scratch_folder
from tapewell.sources.tables import TableFolder, read_table, read_tables
from tapewell.sources.tapes import read_tape
from tapewell.sources.warehouse import SessionWarehouse, Warehouse


def open_site(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> PipelineContext:
    """Create a pipeline context for the tapes in `data_dir`. Each persistent output directory has its own database."""
    warehouse_type = Warehouse if output_dir else SessionWarehouse
    output_dir = output_folder(spark, output_dir)
    settings = Settings(
        **{
            tape_format.tape_name: tape_path(spark, data_dir, tape_format)
            for tape_format in TAPE_FORMATS
        },
        store_dir=f"{output_dir}/store",
        export_dir=f"{output_dir}/exports",
        warehouse_dir=f"{output_dir}/warehouse",
        database=f"tapewell_{hashlib.sha256(output_dir.encode()).hexdigest()[:16]}",
    )
    return PipelineContext(spark, settings, warehouse_type=warehouse_type)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return (
        str(output_dir).rstrip("/") if output_dir else scratch_folder(spark, "output")
    )


def open_tape(
    spark: SparkSession, data_dir: str, tape_format: TapeFormat, **options: int
) -> DataFrame:
    """Read a tape from `data_dir`. If a flat file ends in a truncated record, that record is kept."""
    return read_tape(
        spark, tape_path(spark, data_dir, tape_format), tape_format, "keep", **options
    )


def all_tapes(spark: SparkSession, data_dir: str) -> dict[TapeFormat, DataFrame]:
    return {
        tape_format: open_tape(spark, data_dir, tape_format)
        for tape_format in TAPE_FORMATS
    }


def all_decoded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in NATURAL_KEYS}


def build_from_decoded_tables(
    table: AnalyticsTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build an analytics table from the decoded tables in `data_dir`, without validation."""
    return table.build(TableFolder(spark, data_dir).read)


def build_from_tapes(
    table: AnalyticsTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build an analytics table directly from the tapes in `data_dir`, without validation."""
    return table.plan(*inputs_from_tapes(table, spark, data_dir))


def inputs_from_tapes(
    table: AnalyticsTable, spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Decode an analytics table's input tables from the tapes in `data_dir`."""
    decoded = {}
    for tape_format in get_required_tapes([table]):
        decoded |= decode_tables(open_tape(spark, data_dir, tape_format), tape_format)
    return [decoded[name] for name in table.inputs]


def load_lease_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil production by lease and cycle. The totals match those of the oil production table."""
    return lease_months(*read_tables(spark, data_dir, *OIL_PRODUCTION.inputs))


def load_deduplicated_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lease operators table with one row per lease, even if organization records are duplicated."""
    return deduplicated_lease_operators(
        *read_tables(spark, data_dir, *LEASE_OPERATORS.inputs)
    )


def tape_path(spark: SparkSession, data_dir: str, tape_format: TapeFormat) -> str:
    """Return the tape's flat file path if it exists, otherwise its table path."""
    flat_file_path = f"{data_dir}/{tape_format.tape_name}.ebc"
    if SharedPath(spark, flat_file_path).exists():
        return flat_file_path
    return TableFolder(spark, data_dir).path(tape_format.tape_name)
