"""Operator and name history for oil leases, derived from a P-4 tape."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY, P4, p4
from tapewell.formats.layout import Segment
from tapewell.functions.identifiers import lease_id
from tapewell.functions.text import is_blank
from tapewell.operators.records import has_segment_key
from tapewell.operators.relational import union_all
from tapewell.operators.running import forward_fill
from tapewell.operators.segments import decode_segment
from tapewell.plans.analytics import oil_leases
from tapewell.plans.tape_contents import first_matching_layout

UNKNOWN_OPERATOR = "unknown"


def operator_periods(history_tape: DataFrame) -> DataFrame:
    """Return each oil lease's operator periods, from `valid_from` to `valid_through` (null for the current operator).

    Same-day filings are deduplicated first by aggregation, keeping the last one on the tape. This limits each
    lease's window partition to one row per day, regardless of the number of filings.
    """
    filings = _decode_oil_lease_segment(history_tape, p4.FILING).filter(
        ~is_blank(F.col("operator_number"))
    )
    daily_filings = filings.dropna(subset=["effective_date"]).groupBy(
        *LEASE_KEY, F.col("effective_date").alias("valid_from")
    )
    daily_filings = daily_filings.agg(
        F.max_by("operator_number", "ordinal").alias("operator_number")
    )
    lease_window = Window.partitionBy(*LEASE_KEY).orderBy("valid_from")
    changes = daily_filings.withColumn(
        "before", F.lag("operator_number").over(lease_window)
    ).filter("NOT before <=> operator_number")
    valid_through = F.date_sub(F.lead("valid_from").over(lease_window), 1).alias(
        "valid_through"
    )
    return changes.select(*LEASE_KEY, "operator_number", "valid_from", valid_through)


def production_by_operator(
    lease_months: DataFrame, periods: DataFrame, p5_organizations: DataFrame
) -> DataFrame:
    """Aggregate monthly oil and gas by each lease's operator as of the first day of the month.

    The as-of join is implemented as a union and a per-lease forward fill, which avoids a range join.
    """
    monthly_production = lease_months.dropna(subset=["report_month"]).withColumn(
        "day", F.col("report_month")
    )
    events = union_all(
        [
            monthly_production,
            periods.select(
                *LEASE_KEY, "operator_number", F.col("valid_from").alias("day")
            ),
        ]
    )
    as_of_window = Window.partitionBy(*LEASE_KEY).orderBy(
        "day", F.asc_nulls_first("report_month")
    )
    operator = F.coalesce(
        F.last("operator_number", ignorenulls=True).over(as_of_window),
        F.lit(UNKNOWN_OPERATOR),
    )
    attributed_production = events.withColumn("operator_number", operator).dropna(
        subset=["report_month"]
    )
    totals = attributed_production.groupBy("operator_number", "report_month").agg(
        F.count("*").alias("lease_count"),
        F.coalesce(F.sum("oil_production_bbl"), F.lit(0)).alias("oil_bbl"),
        F.coalesce(F.sum("casinghead_gas_mcf"), F.lit(0)).alias("gas_mcf"),
    )
    operator_names = p5_organizations.groupBy("operator_number").agg(
        F.min("organization_name").alias("organization_name")
    )
    return totals.join(operator_names, "operator_number", "left").select(
        "operator_number",
        "report_month",
        "organization_name",
        "lease_count",
        "oil_bbl",
        "gas_mcf",
    )


def lease_names(history_tape: DataFrame) -> DataFrame:
    """Return each oil lease's original name, current name and number of name changes, based on tape order."""
    name_history = (
        _decode_oil_lease_segment(history_tape, p4.LEASE_NAME)
        .filter("name != ''")
        .withColumn("before", F.col("name"))
    )
    name_history = forward_fill(
        name_history, "ordinal", ["before"], include_current=False, within=LEASE_KEY
    )
    leases = oil_leases(decode_segment(history_tape, P4, P4.root)).select(*LEASE_KEY)
    return (
        union_all([name_history, leases])
        .groupBy(*LEASE_KEY)
        .agg(
            lease_id().alias("lease_id"),
            F.min_by("name", "ordinal").alias("original_name"),
            F.max_by("name", "ordinal").alias("current_name"),
            F.count_if(F.col("name") != F.col("before")).alias("rename_count"),
        )
    )


def _decode_oil_lease_segment(history_tape: DataFrame, segment: Segment) -> DataFrame:
    """Decode the records of a minor segment that match its main layout and belong to an oil lease."""
    record_filter = has_segment_key([P4.root_key]) | has_segment_key([segment.key]) & (
        first_matching_layout(segment) == segment.layouts[-1].name
    )
    return oil_leases(decode_segment(history_tape.filter(record_filter), P4, segment))
