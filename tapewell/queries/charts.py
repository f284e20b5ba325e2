"""Queries for the dashboard's oil well charts."""

from pyspark.sql import DataFrame, SparkSession

from tapewell.plans import charts
from tapewell.plans.analytics import OIL_WELLS
from tapewell.queries.workspace import build_from_decoded_tables


def chart_county_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count oil wells by district and county."""
    return charts.wells_by_county_and_district(
        build_from_decoded_tables(OIL_WELLS, spark, data_dir)
    )


def chart_wells_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count oil wells by year and decade of first completion."""
    return charts.wells_by_year(build_from_decoded_tables(OIL_WELLS, spark, data_dir))


def chart_active_plugged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of oil wells by active and plugged status."""
    return charts.well_shares_by(
        build_from_decoded_tables(OIL_WELLS, spark, data_dir), "is_active", "is_plugged"
    )


def chart_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of oil well depths in 1,000-foot bins."""
    return charts.wells_by_depth(build_from_decoded_tables(OIL_WELLS, spark, data_dir))


def chart_wells_per_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leases by their number of oil wells."""
    return charts.leases_by_size(build_from_decoded_tables(OIL_WELLS, spark, data_dir))


def chart_land_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of oil wells by location type: land, bay, offshore or inland water."""
    return charts.well_shares_by(
        build_from_decoded_tables(OIL_WELLS, spark, data_dir), "water_land_code"
    )


def chart_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point for each oil well that has coordinates."""
    return charts.map_points(build_from_decoded_tables(OIL_WELLS, spark, data_dir))
