"""The three analytics tables, built from the decoded tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tapewell.formats import CYCLE_KEY, LEASE_KEY, codes
from tapewell.functions.dates import cycle_month
from tapewell.functions.identifiers import lease_id, pad_lease_number
from tapewell.functions.text import parse_integer
from tapewell.operators.joins import salted_join, splittable_join
from tapewell.operators.relational import min_row_per_key
from tapewell.plans.districts import district_id


def oil_production(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Join each report to its cycle's allowable and overproduction.

    Cycles without a report are dropped. Duplicate lease-months fan out instead of being silently
    merged, so that validation can reject them.
    """
    cycle_limits = production_cycle.select(
        *CYCLE_KEY, "oil_allowable_cycle_bbls", "present_oil_status_bbl"
    )
    joined_df = salted_join(production_report, cycle_limits, CYCLE_KEY, salt_right=True)
    return _with_report_details(joined_df).select(OIL_PRODUCTION.schema.names)


def weighted_reports(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Return the report side of `oil_production`, with each report's output row count in `copies`.

    This lets validation count violations without materializing the join fan-out of duplicate lease-months.
    """
    cycle_counts = production_cycle.groupBy(*CYCLE_KEY).agg(
        F.count("*").alias("copies")
    )
    return _with_report_details(salted_join(production_report, cycle_counts, CYCLE_KEY))


def lease_operators(p4_root: DataFrame, p5_organizations: DataFrame) -> DataFrame:
    """Return each oil lease with one operator, including the operator's name and status if available.

    Duplicate organizations produce duplicate lease rows, so that validation can reject them.
    """
    organizations = p5_organizations.select(
        "operator_number", "organization_name", "p5_status"
    )
    return _join_lease_operators(p4_root, organizations).select(
        LEASE_OPERATORS.schema.names
    )


def deduplicated_lease_operators(
    p4_root: DataFrame, p5_organizations: DataFrame
) -> DataFrame:
    """Return the `lease_operators` row that the views use for each lease, deduplicating before the join."""
    organizations = min_row_per_key(
        p5_organizations, ["operator_number"], ["organization_name", "p5_status"]
    )
    return lease_operators(p4_root, organizations)


def weighted_leases(p4_root: DataFrame, p5_organizations: DataFrame) -> DataFrame:
    """Pre-aggregate `lease_operators` for validation. `copies` counts rows by lease and whether the name is null."""
    organization_counts = p5_organizations.groupBy(
        "operator_number", F.isnull("organization_name").alias("is_nameless")
    ).agg(
        F.min("organization_name").alias("organization_name"),
        F.count("*").alias("copies"),
    )
    return _join_lease_operators(p4_root, organization_counts).fillna({"copies": 1})


def wells(
    wells_root: DataFrame, wells_completion: DataFrame, wells_new_location: DataFrame
) -> DataFrame:
    """Return each wellbore that has an oil completion, with one lease, one location and cleaned values.

    A well may have completions on several leases and multiple location records. Deduplication keeps the
    lowest values, which is arbitrary but deterministic. Placeholders and out-of-range values become null.
    """
    join_key = ["api_number"]
    well_leases = min_row_per_key(
        oil_completions(wells_completion),
        join_key,
        [*LEASE_KEY, "well_nbr", "active_inactive_code"],
    )
    well_locations = min_row_per_key(
        wells_new_location, join_key, ["loc_county", "latitude", "longitude"]
    )
    return salted_join(
        wells_root, well_leases.join(well_locations, join_key, "left"), join_key
    ).select(
        "api_number",
        "district_code",
        pad_lease_number().alias("lease_nbr"),
        lease_id(lease_nbr=pad_lease_number()).alias("lease_id"),
        F.trim("well_nbr").alias("well_nbr"),
        (F.col("active_inactive_code") == codes.ACTIVE).alias("is_active"),
        F.coalesce("loc_county", "res_cnty_code").alias("county_code"),
        F.when(has_position(), F.col("latitude")).alias("latitude"),
        F.when(has_position(), F.col("longitude")).alias("longitude"),
        _null_if_out_of_range("orig_compl_year", codes.COMPLETION_YEARS).alias(
            "orig_compl_year"
        ),
        _null_if_out_of_range("total_depth", codes.DEPTHS_FT).alias("total_depth_ft"),
        (F.col("plug_flag") == codes.YES).alias("is_plugged"),
        "water_land_code",
    )


def oil_leases(p4_root: DataFrame) -> DataFrame:
    """Filter operator records to oil leases. Gas wells reuse the same numbers, so joins must exclude them."""
    return p4_root.filter(F.col("oil_gas_code") == codes.OIL)


def oil_completions(wells_completion: DataFrame) -> DataFrame:
    """Filter to oil completions. The lease fields have a different meaning for other completion types."""
    return wells_completion.filter(F.col("oil_code") == codes.OIL)


def has_position() -> Column:
    """Return whether a location has coordinates. (0, 0) is the placeholder for missing coordinates."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


def _join_lease_operators(p4_root: DataFrame, operators: DataFrame) -> DataFrame:
    leases = (
        oil_leases(p4_root)
        .groupBy(*LEASE_KEY)
        .agg(F.min("operator_number").alias("operator_number"))
    )
    return splittable_join(leases, operators, ["operator_number"], "left").withColumn(
        "lease_id", lease_id()
    )


def _with_report_details(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {
            "report_month": cycle_month(F.col("rpt_cycle_key_yymm")),
            "is_corrected_report": F.col("corrected_report_flag") == codes.YES,
            "is_filed_by_edi": F.col("filed_by_edi_flag") == codes.YES,
            "rrc_district_id": district_id(),
        }
    )


def _null_if_out_of_range(column: str, bounds: tuple[int, int]) -> Column:
    value = parse_integer(F.col(column))
    return F.when(value.between(*bounds), value)


@dataclass(frozen=True, eq=False)
class AnalyticsTable:
    """Definition of an analytics table: its plan, decoded input tables and output schema.

    A table whose joins can fan out even when its inputs pass validation has a `weighted_plan`, which is
    used to validate it before it is materialized.
    """

    name: str
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    schema: StructType
    weighted_plan: Callable[..., DataFrame] | None = None

    def build(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Build the table, using `read_table` to load each decoded input by name."""
        return self.plan(*map(read_table, self.inputs))


def _build_schema(**column_types: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in column_types.items()]
    )


OIL_PRODUCTION = AnalyticsTable(
    "oil_production",
    oil_production,
    inputs=("production_report", "production_cycle"),
    schema=_build_schema(
        district_code=StringType,
        lease_nbr=StringType,
        report_month=DateType,
        oil_production_bbl=LongType,
        casinghead_gas_mcf=LongType,
        casinghead_gas_lift_mcf=LongType,
        oil_allowable_cycle_bbls=LongType,
        present_oil_status_bbl=LongType,
        is_corrected_report=BooleanType,
        is_filed_by_edi=BooleanType,
        rrc_district_id=StringType,
    ),
)

LEASE_OPERATORS = AnalyticsTable(
    "lease_operators",
    lease_operators,
    inputs=("p4_root", "p5_organizations"),
    schema=_build_schema(
        district_code=StringType,
        lease_nbr=StringType,
        lease_id=StringType,
        operator_number=StringType,
        organization_name=StringType,
        p5_status=StringType,
    ),
    weighted_plan=weighted_leases,
)

OIL_WELLS = AnalyticsTable(
    "wells",
    wells,
    inputs=("wells_root", "wells_completion", "wells_new_location"),
    schema=_build_schema(
        api_number=StringType,
        district_code=StringType,
        lease_nbr=StringType,
        lease_id=StringType,
        well_nbr=StringType,
        is_active=BooleanType,
        county_code=StringType,
        latitude=DoubleType,
        longitude=DoubleType,
        orig_compl_year=IntegerType,
        total_depth_ft=IntegerType,
        is_plugged=BooleanType,
        water_land_code=StringType,
    ),
)

ANALYTICS_TABLES = (OIL_PRODUCTION, LEASE_OPERATORS, OIL_WELLS)
