"""Lease analytics: county assignment, linked lease groups and operator changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY
from tapewell.functions.identifiers import lease_id, pad_lease_number
from tapewell.functions.text import is_blank
from tapewell.operators.graphs import connected_components
from tapewell.operators.joins import splittable_join
from tapewell.operators.relational import min_row_per_key, union_all
from tapewell.plans.analytics import oil_completions, oil_leases
from tapewell.sources.scratch import stage


def lease_counties(wells: DataFrame) -> DataFrame:
    """Return each lease's county as assigned in the views, and whether its wells span multiple counties."""
    county_counts = (
        wells.dropna(subset=["county_code"]).groupBy("lease_id", "county_code").count()
    )
    return county_counts.groupBy("lease_id").agg(
        F.min("county_code").alias("county_code"),
        F.sum("count").alias("well_count"),
        F.count("*").alias("county_count"),
        (F.count("*") > 1).alias("is_multi_county"),
    )


def multi_county_share(wells: DataFrame) -> DataFrame:
    """Return one row with the number of leases that have a county, and the count and share that have several."""
    return lease_counties(wells).agg(
        F.count("*").alias("lease_count"),
        F.count_if("is_multi_county").alias("multi_county_leases"),
        F.try_divide(F.count_if("is_multi_county"), F.count("*")).alias("share"),
    )


def operator_per_lease(lease_operators: DataFrame) -> DataFrame:
    """Deduplicate to one row per lease, keeping the same operator as the views."""
    return min_row_per_key(
        lease_operators, ["lease_id"], ["operator_number", "organization_name"]
    )


def operator_changes(earlier_p4_root: DataFrame, later_p4_root: DataFrame) -> DataFrame:
    """Return the oil leases in the later extract that are 'new' or 'transferred' to another operator."""
    old_col = "old_operator_number"
    new_col = "new_operator_number"
    extracts = [
        oil_leases(earlier_p4_root).select(
            *LEASE_KEY, F.col("operator_number").alias(old_col)
        ),
        oil_leases(later_p4_root).select(
            *LEASE_KEY, F.col("operator_number").alias(new_col)
        ),
    ]
    leases = (
        union_all(extracts)
        .groupBy(*LEASE_KEY)
        .agg(F.min(old_col).alias(old_col), F.min(new_col).alias(new_col))
    )
    changed_leases = leases.filter(
        F.isnotnull(new_col) & ~F.equal_null(old_col, new_col)
    )
    change_kind = F.when(F.isnull(old_col), "new").otherwise("transferred")
    return changed_leases.select(
        *LEASE_KEY, change_kind.alias("change_kind"), old_col, new_col
    )


def linked_lease_groups(wells_completion: DataFrame) -> DataFrame:
    """Group oil leases into connected components, where leases are connected by shared wells.

    The group ID is the minimum lease ID in the component. For each well, edges only connect its leases to its
    minimum lease. This gives the same components as connecting all pairs, with just one edge per lease.
    """
    completions = oil_completions(wells_completion).filter(
        ~is_blank(F.col("api_number"))
    )
    lease_id_col = lease_id(lease_nbr=pad_lease_number()).alias("lease_id")
    memberships = stage(
        completions.select("api_number", lease_id_col).distinct(), "memberships"
    )
    shared_wells = (
        memberships.groupBy("api_number")
        .agg(F.min("lease_id").alias("lowest"), F.max("lease_id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
    )
    edges = (
        splittable_join(memberships, shared_wells, ["api_number"])
        .select("lowest", "lease_id")
        .toDF("a", "b")
    )

    components = connected_components(edges).withColumnRenamed("node", "lease_id")
    groups = components.groupBy("component").agg(
        F.min("lease_id").alias("group_id"), F.count("*").alias("group_size")
    )
    lease_groups = splittable_join(components, groups, ["component"])
    return (
        memberships.select("lease_id")
        .distinct()
        .join(lease_groups, "lease_id", "left")
        .select(
            "lease_id",
            F.coalesce("group_id", "lease_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
