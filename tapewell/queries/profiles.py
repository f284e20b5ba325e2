"""Data profiling queries for assessing an extract before use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import P4, P5, p4, p5
from tapewell.operators.quantiles import approximate_quantiles, exact_quantiles
from tapewell.operators.relational import global_aggregate
from tapewell.plans import profiles
from tapewell.plans.analytics import OIL_WELLS
from tapewell.plans.leases import multi_county_share
from tapewell.plans.tape_audits import field_counts
from tapewell.queries.workspace import (
    all_decoded_tables,
    build_from_decoded_tables,
    open_tape,
)
from tapewell.sources.tables import read_table, read_tables

QUANTILES = ("0.5", "0.9", "0.95", "0.99", "0.999")
FAR_TAIL = ("0.9999", "1.0")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the decoded tables."""
    return profiles.missing_values_by_table(all_decoded_tables(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and exact duplicate rows in each decoded table."""
    return profiles.duplicates_by_table(all_decoded_tables(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the coded fields, including undocumented values."""
    table_names = (
        "production_report",
        "p5_organizations",
        "wells_root",
        "wells_completion",
    )
    return profiles.code_counts(*read_tables(spark, data_dir, *table_names))


def profile_production_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months covered by the extract and the number of all-zero reports."""
    return profiles.production_coverage(
        *read_tables(spark, data_dir, "production_report", "production_cycle")
    )


def profile_invalid_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile production values that violate the format specification."""
    return profiles.invalid_production(
        *read_tables(spark, data_dir, "production_root", "production_report")
    )


def profile_invalid_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid, unassigned and undocumented values in the operator and organization records."""
    return profiles.invalid_operators(
        *read_tables(spark, data_dir, "p4_root", "p5_organizations")
    )


def profile_invalid_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unset and invalid values in the well records."""
    return profiles.invalid_wells(
        *read_tables(
            spark, data_dir, "wells_root", "wells_completion", "wells_new_location"
        )
    )


def profile_p4_filing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count P-4 filings by effective year. Reads the tape directly, as no load job decodes this segment."""
    year_counts = field_counts(
        open_tape(spark, data_dir, P4), P4, p4.FILING, p4.EFFECTIVE_YEAR
    )
    return year_counts.withColumnRenamed("record_count", "filing_count").orderBy(
        "effective_year"
    )


def profile_p5_built_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organizations by record creation year, with the overall year range on each row."""
    year_counts = field_counts(
        open_tape(spark, data_dir, P5), P5, p5.ORGANIZATION, p5.BUILT_YEAR
    )
    year_stats = F.struct(
        F.count("*").alias("distinct_years"),
        F.min("built_year").alias("earliest_year"),
        F.max("built_year").alias("latest_year"),
    )
    counts_with_stats = year_counts.withColumn(
        "span", global_aggregate(year_counts, year_stats)
    )
    return counts_with_stats.select(
        "built_year", F.col("record_count").alias("organization_count"), "span.*"
    )


def profile_completion_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count well bores by decade of first completion, using raw values to expose implausible years."""
    return profiles.completion_decades(read_table(spark, data_dir, "wells_root"))


def profile_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and range of well coordinates against the state's approximate bounds."""
    return profiles.coordinate_coverage(
        read_table(spark, data_dir, "wells_new_location")
    )


def profile_wells_per_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count of distinct well numbers per oil lease: mean, maximum and the ten smallest counts."""
    return profiles.well_numbers_per_lease(
        read_table(spark, data_dir, "wells_completion")
    )


def depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of raw well depth, including the extreme upper tail to expose data entry errors."""
    depths = profiles.raw_depths(read_table(spark, data_dir, "wells_root"))
    return exact_quantiles(depths, "depth_ft", QUANTILES + FAR_TAIL)


def approx_depth_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0001
) -> DataFrame:
    """Compute approximate quantiles of raw well depth using a single-pass sketch."""
    depths = profiles.raw_depths(read_table(spark, data_dir, "wells_root"))
    return approximate_quantiles(depths, "depth_ft", QUANTILES, rank_error)


def approx_distinct_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of oil wells and leases per district."""
    return profiles.estimated_wells_by_district(
        read_table(spark, data_dir, "wells_completion")
    )


def lease_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of oil completions whose padded lease number matches an operator record."""
    return profiles.lease_match_rate(
        *read_tables(spark, data_dir, "wells_completion", "p4_root")
    )


def multi_lease_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells linked to multiple leases or districts. The wells table keeps only one per well."""
    return profiles.multi_lease_wells(read_table(spark, data_dir, "wells_completion"))


def multi_county_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leases with wells in multiple counties. The views show only one county per lease."""
    return multi_county_share(build_from_decoded_tables(OIL_WELLS, spark, data_dir))
