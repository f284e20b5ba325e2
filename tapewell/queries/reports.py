"""Reports and models on leases, operators and wells."""

from pyspark.sql import DataFrame, SparkSession

from tapewell.formats import P4, P4_HISTORY_TAPE
from tapewell.operators.segments import decode_segment
from tapewell.plans import lease_history, leases, production_reports
from tapewell.plans.analytics import OIL_PRODUCTION, OIL_WELLS
from tapewell.plans.lease_months import lease_months
from tapewell.plans.plug_model import plug_probabilities
from tapewell.queries.workspace import (
    build_from_decoded_tables,
    load_deduplicated_operators,
    load_lease_months,
    inputs_from_tapes,
    open_site,
    open_tape,
)
from tapewell.sources.tables import read_table, read_tables


def top_operators_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten oil producers in each district, with their share of district production."""
    operators = load_deduplicated_operators(spark, data_dir)
    return production_reports.top_operators_by_district(
        load_lease_months(spark, data_dir), operators
    )


def production_by_operator_of_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each lease's operator history and attribute monthly production to the operator of record at the time."""
    periods = lease_history.operator_periods(
        read_table(spark, data_dir, P4_HISTORY_TAPE)
    )
    periods = open_site(spark, data_dir, output_dir).store.replace(
        "operator_periods", periods
    )
    organizations = read_table(spark, data_dir, "p5_organizations")
    return lease_history.production_by_operator(
        load_lease_months(spark, data_dir), periods, organizations
    )


def county_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly oil and gas production by county, with the month-over-month change."""
    wells = build_from_decoded_tables(OIL_WELLS, spark, data_dir)
    return production_reports.county_monthly_production(
        load_lease_months(spark, data_dir), wells
    )


def overproduction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each lease's streaks of consecutive overproduced months, with its operator."""
    operators = load_deduplicated_operators(spark, data_dir)
    return production_reports.overproduction_streaks(
        load_lease_months(spark, data_dir), operators
    )


def unreported_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases with cycles that have no report. The oil production table excludes these cycles."""
    return production_reports.unreported_cycles(
        *read_tables(spark, data_dir, "production_report", "production_cycle")
    )


def report_posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting lag by month, with counts of corrected and electronically filed reports."""
    return production_reports.posting_lag(
        read_table(spark, data_dir, "production_report")
    )


def idle_wells_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's unplugged wells on leases with no reported oil in the last twelve months."""
    wells = build_from_decoded_tables(OIL_WELLS, spark, data_dir)
    operators = load_deduplicated_operators(spark, data_dir)
    return production_reports.idle_wells_by_operator(
        load_lease_months(spark, data_dir), wells, operators
    )


def lease_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each lease's monthly decline rate and forecast its oil production for the next month."""
    return production_reports.decline_fit(load_lease_months(spark, data_dir))


def production_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lease-months whose stored volumes differ from the tape and would be overwritten by a merge."""
    incoming = lease_months(*inputs_from_tapes(OIL_PRODUCTION, spark, data_dir))
    return production_reports.revisions(load_lease_months(spark, data_dir), incoming)


def lease_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county assigned to each lease in the views, flagging leases with wells in multiple counties."""
    return leases.lease_counties(build_from_decoded_tables(OIL_WELLS, spark, data_dir))


def operator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find oil leases on the P-4 tape that are new or have changed operator since the stored extract."""
    incoming = decode_segment(open_tape(spark, data_dir, P4), P4, P4.root)
    return leases.operator_changes(read_table(spark, data_dir, "p4_root"), incoming)


def linked_lease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leases connected by shared wells, so that reassigning a well does not split a property."""
    return leases.linked_lease_groups(read_table(spark, data_dir, "wells_completion"))


def plugged_well_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each oil well's plug probability from its age, depth and setting, alongside its recorded status."""
    return plug_probabilities(build_from_decoded_tables(OIL_WELLS, spark, data_dir))
