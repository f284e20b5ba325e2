"""Aggregations for the dashboard's well charts. Each accepts the wells table or the wells view."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewell.functions.identifiers import county_fips
from tapewell.functions.numbers import floor_to_multiple
from tapewell.operators.relational import global_aggregate
from tapewell.plans.districts import district_name
from tapewell.plans.views import LAT_LONG


def wells_by_county_and_district(wells: DataFrame) -> DataFrame:
    return _well_counts(wells, "district_code", "county_code").select(
        "district_code",
        "county_code",
        district_name().alias("district_name"),
        county_fips().alias("county_fips"),
        "well_count",
    )


def wells_by_year(wells: DataFrame) -> DataFrame:
    """Count wells by original completion year, with the decade total on each row."""
    yearly_counts = _well_counts(
        wells.dropna(subset=["orig_compl_year"]), "orig_compl_year"
    )
    yearly_counts = yearly_counts.withColumn(
        "decade", floor_to_multiple(F.col("orig_compl_year"), 10)
    )
    return yearly_counts.withColumn(
        "decade_well_count", F.sum("well_count").over(Window.partitionBy("decade"))
    )


def wells_by_depth(wells: DataFrame, step_ft: int = 1000) -> DataFrame:
    depth_bin = floor_to_multiple(F.col("total_depth_ft"), step_ft).alias(
        "depth_from_ft"
    )
    return _well_counts(wells.dropna(subset=["total_depth_ft"]), depth_bin)


def well_shares_by(wells: DataFrame, *group_cols: str) -> DataFrame:
    """Count wells by `group_cols`, with each group's share of all wells."""
    counts = _well_counts(wells, *group_cols)
    return counts.withColumn(
        "share", F.col("well_count") / global_aggregate(counts, F.sum("well_count"))
    )


def leases_by_size(wells: DataFrame) -> DataFrame:
    """Count leases by their number of distinct wells."""
    lease_sizes = wells.groupBy("lease_id").agg(
        F.count_distinct("api_number").alias("wells_on_lease")
    )
    return lease_sizes.groupBy("wells_on_lease").agg(F.count("*").alias("lease_count"))


def map_points(wells: DataFrame) -> DataFrame:
    """Return the wells that have both a latitude and a longitude."""
    located_wells = wells.dropna(subset=["latitude", "longitude"]).withColumn(
        "lat_long", F.expr(LAT_LONG)
    )
    return located_wells.select(
        "api_number", "lease_id", "latitude", "longitude", "lat_long", "is_plugged"
    )


def _well_counts(wells: DataFrame, *group_cols: Column | str) -> DataFrame:
    return wells.groupBy(*group_cols).agg(F.count("*").alias("well_count"))
