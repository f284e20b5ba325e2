"""Load jobs for the four tapes. Each returns its main table, even if a failed hard check blocked the write."""

from pyspark.sql import DataFrame, SparkSession

from tapewell.formats import P4, P5, PRODUCTION, WELLS
from tapewell.formats.layout import TapeFormat
from tapewell.jobs.audited import Audited
from tapewell.queries.workspace import open_site


def load_production_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode, validate and store leases, cycles and reports; return the reports with lease and month."""
    return _load(PRODUCTION, spark, data_dir, output_dir).tables["production_report"]


def load_p4_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode, validate and store the current operator of every oil lease and gas well."""
    return _load(P4, spark, data_dir, output_dir).tables["p4_root"]


def load_p5_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode, validate and store every organization's number, name and status."""
    return _load(P5, spark, data_dir, output_dir).tables["p5_organizations"]


def load_wells_tape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode, validate and store well bores, completions and locations; return the completions with their well."""
    return _load(WELLS, spark, data_dir, output_dir).tables["wells_completion"]


def _load(
    tape_format: TapeFormat, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Audited:
    context = open_site(spark, data_dir, output_dir)
    return context.tape(tape_format).load(context.store)
