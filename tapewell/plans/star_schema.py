"""Star schema: a monthly production fact table with lease, operator, well, district and month dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY
from tapewell.functions.identifiers import county_fips, lease_id
from tapewell.operators.joins import splittable_join
from tapewell.operators.relational import min_row_per_key, union_all
from tapewell.plans.districts import district_id, district_name, districts

FACT_TABLE = "fact_monthly_production"
UNKNOWN_MONTH_KEY = 0

# Use natural keys, which are stable across rebuilds.
PRIMARY_KEYS = {
    FACT_TABLE: ("lease_id", "month_key"),
    "dim_lease": ("lease_id",),
    "dim_operator": ("operator_number",),
    "dim_well": ("api_number",),
    "dim_district": ("district_code",),
    "dim_month": ("month_key",),
}

# The dimensions each table references; foreign key columns share the name of the primary key. Oil is reported
# by lease, so wells join to the fact table through their lease. A null operator means none is on record.
FOREIGN_KEYS = {
    FACT_TABLE: ("dim_lease", "dim_month", "dim_district", "dim_operator"),
    "dim_lease": ("dim_district", "dim_operator"),
    "dim_well": ("dim_lease",),
}


def monthly_volumes(lease_months: DataFrame) -> DataFrame:
    """Aggregate volumes to the fact grain. Cycles with no month use `UNKNOWN_MONTH_KEY` to preserve totals."""
    month_key = F.coalesce(
        F.year("report_month") * 100 + F.month("report_month"), F.lit(UNKNOWN_MONTH_KEY)
    )
    return lease_months.groupBy(
        lease_id().alias("lease_id"), *LEASE_KEY, month_key.alias("month_key")
    ).agg(
        F.sum("oil_production_bbl").alias("oil_production_bbl"),
        F.sum("casinghead_gas_mcf").alias("casinghead_gas_mcf"),
        F.max("present_oil_status_bbl").alias("cumulative_overproduction_bbl"),
    )


def production_facts(volumes: DataFrame, dim_lease: DataFrame) -> DataFrame:
    operators = dim_lease.select("lease_id", "operator_number")
    return splittable_join(volumes.drop("lease_nbr"), operators, ["lease_id"])


def lease_dimension(
    volumes: DataFrame, lease_operators: DataFrame, wells: DataFrame
) -> DataFrame:
    """Build the lease dimension, with one row per lease found in any source."""
    sources = [
        volumes.select("lease_id", *LEASE_KEY),
        lease_operators.select("lease_id", *LEASE_KEY, "operator_number"),
        wells.select("lease_id", *LEASE_KEY, "county_code"),
    ]
    attributes = [
        F.min(name).alias(name)
        for name in (*LEASE_KEY, "operator_number", "county_code")
    ]
    return (
        union_all(sources)
        .groupBy("lease_id")
        .agg(*attributes)
        .withColumn("county_fips", county_fips())
    )


def operator_dimension(
    lease_operators: DataFrame, p5_organizations: DataFrame
) -> DataFrame:
    """Build the operator dimension from all organizations, plus lease operators with no organization record."""
    operators = union_all([lease_operators, p5_organizations])
    return min_row_per_key(
        operators, ["operator_number"], ["organization_name", "p5_status"]
    )


def well_dimension(wells: DataFrame) -> DataFrame:
    return min_row_per_key(
        wells, ["api_number"], wells.drop("api_number", *LEASE_KEY).columns
    )


def district_dimension(dim_lease: DataFrame) -> DataFrame:
    """Build the district dimension from the official districts, plus any other code found in `dim_lease`."""
    district_codes = (
        union_all([districts(dim_lease.sparkSession), dim_lease])
        .select("district_code")
        .distinct()
    )
    return district_codes.withColumns(
        {"rrc_district_id": district_id(), "district_name": district_name()}
    )


def month_dimension(volumes: DataFrame) -> DataFrame:
    month_key = F.when(F.col("month_key") != UNKNOWN_MONTH_KEY, F.col("month_key"))
    first_day = F.make_date(
        F.floor(month_key / 100).cast("int"), month_key % 100, F.lit(1)
    )
    return (
        volumes.select("month_key")
        .distinct()
        .select(
            "month_key",
            first_day.alias("report_month"),
            F.year(first_day).alias("year"),
            F.quarter(first_day).alias("quarter"),
            F.month(first_day).alias("month"),
            F.dayofmonth(F.last_day(first_day)).alias("day_count"),
        )
    )


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, duplicate primary keys and orphaned foreign keys for each table."""
    results = []
    for name, primary_key in PRIMARY_KEYS.items():
        table = tables[name].withColumn("table_name", F.lit(name))
        key_counts = table.groupBy(*primary_key).count()
        results.append(
            key_counts.agg(
                F.lit(name).alias("table_name"),
                F.sum("count").alias("row_count"),
                F.sum(F.col("count") - 1).alias("repeated_keys"),
            )
        )
        for dimension in FOREIGN_KEYS.get(name, ()):
            foreign_key = list(PRIMARY_KEYS[dimension])
            foreign_key_counts = (
                table.dropna(subset=foreign_key)
                .groupBy("table_name", *foreign_key)
                .count()
            )
            orphaned_keys = foreign_key_counts.join(
                tables[dimension], foreign_key, "left_anti"
            )
            results.append(
                orphaned_keys.select(
                    "table_name", F.col("count").alias("dangling_keys")
                )
            )
    totals = [
        F.sum(name).alias(name)
        for name in ("row_count", "repeated_keys", "dangling_keys")
    ]
    return union_all(results).groupBy("table_name").agg(*totals).fillna(0)
