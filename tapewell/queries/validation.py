"""Validation reports that list every rule with its failed row count. Failed checks never raise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import TAPE_FORMATS
from tapewell.formats.layout import TapeFormat
from tapewell.jobs.audited import audit
from tapewell.operators.relational import literal_table, union_all
from tapewell.plans.analytics import (
    LEASE_OPERATORS,
    OIL_PRODUCTION,
    OIL_WELLS,
    weighted_leases,
    weighted_reports,
)
from tapewell.queries.workspace import (
    all_decoded_tables,
    build_from_decoded_tables,
    open_site,
)
from tapewell.session import run_concurrently
from tapewell.sources.tables import TableFolder, read_table, read_tables
from tapewell.validation.checks import check, failure_cases
from tapewell.validation.suites import SUITES


def validate_production_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lease records for well-formed keys, decodable balances and one record per lease."""
    return _check_table("production_root", spark, data_dir)


def validate_production_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cycles for a parent lease, a four-digit key and one cycle per lease-month."""
    return _check_table("production_cycle", spark, data_dir)


def validate_production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reports for both parents, decodable volumes and one report per cycle. Negative volumes only warn."""
    return _check_table("production_report", spark, data_dir)


def validate_p4_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check operator records for well-formed keys. Blank operators and duplicate leases only warn."""
    return _check_table("p4_root", spark, data_dir)


def validate_p5_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check organizations for a number and a name. Unknown status codes and duplicate numbers only warn."""
    return _check_table("p5_organizations", spark, data_dir)


def validate_wells_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check well bores for a unique eight-character API number and a numeric year and depth."""
    return _check_table("wells_root", spark, data_dir)


def validate_wells_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check completions for a parent well and a well-formed lease. Unknown oil codes only warn."""
    return _check_table("wells_completion", spark, data_dir)


def validate_wells_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check locations for a parent well. Coordinates outside the state only warn."""
    return _check_table("wells_new_location", spark, data_dir)


def validate_oil_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the oil production table for one row per lease-month, valid volumes and known districts."""
    reports = weighted_reports(*read_tables(spark, data_dir, *OIL_PRODUCTION.inputs))
    return check(reports, SUITES[OIL_PRODUCTION.name], weight="copies")


def validate_lease_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lease operators table for one row per lease and a low rate of missing organization names."""
    leases = weighted_leases(*read_tables(spark, data_dir, *LEASE_OPERATORS.inputs))
    return check(leases, SUITES[LEASE_OPERATORS.name], weight="copies")


def validate_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the wells table for one row per well, plausible depths and years, and coordinates within the state."""
    return check(
        build_from_decoded_tables(OIL_WELLS, spark, data_dir), SUITES[OIL_WELLS.name]
    )


def validation_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail hard checks in the decoded tables, to help diagnose a rejected load."""
    return union_all(
        failure_cases(df, SUITES[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in all_decoded_tables(spark, data_dir).items()
    )


def validation_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each source's decoded tables only if they all pass their hard checks; return a summary per source."""
    incoming = TableFolder(spark, data_dir)
    store = open_site(spark, data_dir, output_dir).store

    def validate_and_store(source: TapeFormat) -> tuple:
        result = audit(
            {
                name: incoming.read_as_stored(name)
                for name in source.tables
                if name in SUITES
            }
        ).store(store)
        rows_stored = (
            sum(table.count() for table in result.tables.values())
            if result.written
            else 0
        )
        return (
            source.name,
            len(result.verdict.hard),
            len(result.verdict.soft),
            result.written,
            rows_stored,
        )

    return literal_table(
        spark,
        run_concurrently(spark, validate_and_store, TAPE_FORMATS).values(),
        "source_name string, hard_failed bigint, soft_failed bigint, is_stored boolean, rows_stored bigint",
    )


def _check_table(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return check(read_table(spark, data_dir, name), SUITES[name])
