"""Data quality profiles of the decoded tables, computed before cleaning so that source issues stay visible."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY, NATURAL_KEYS, codes
from tapewell.functions.dates import cycle_month
from tapewell.functions.identifiers import pad_lease_number
from tapewell.functions.numbers import floor_to_multiple
from tapewell.functions.text import is_blank, is_digits, matches, parse_integer
from tapewell.operators.profiling import (
    count_duplicates,
    unpivot_fields,
    count_flags,
    count_missing_values,
)
from tapewell.operators.relational import merge_group_id, global_aggregate, union_all
from tapewell.plans.analytics import has_position, oil_completions, oil_leases

UNSET_DISTRICT = "00"
UNSET_YEAR = "0000"
UNASSIGNED_OPERATOR = "000000"

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def missing_values_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        _with_table_name(count_missing_values(df), name) for name, df in tables.items()
    )


def duplicates_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        _with_table_name(count_duplicates(df, NATURAL_KEYS[name]), name)
        for name, df in tables.items()
    )


def code_counts(
    production_report: DataFrame,
    p5_organizations: DataFrame,
    wells_root: DataFrame,
    wells_completion: DataFrame,
) -> DataFrame:
    """Return value counts for the coded fields, including undocumented values."""
    unpivoted_dfs = [
        unpivot_fields(production_report, "posting_year"),
        unpivot_fields(p5_organizations, "p5_status"),
        unpivot_fields(wells_root, "plug_flag", "water_land_code"),
        unpivot_fields(wells_completion, "oil_code"),
        unpivot_fields(oil_completions(wells_completion), "district_code"),
    ]
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.orderBy("field_name", "field_value")


def production_coverage(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Return a single-row summary of zero-volume reports and the range of cycles in the extract."""
    cycle_key = F.col("rpt_cycle_key_yymm")
    cycle_range = F.struct(
        F.count("*").alias("cycle_key_count"),
        F.min(cycle_key).alias("first_cycle_key"),
        F.max(cycle_key).alias("last_cycle_key"),
        F.min(cycle_month(cycle_key)).alias("first_month"),
        F.max(cycle_month(cycle_key)).alias("last_month"),
    )
    is_zero = (F.col("oil_production_bbl") == 0) & (F.col("casinghead_gas_mcf") == 0)
    report_stats = production_report.agg(
        F.count("*").alias("report_count"),
        F.count_if(is_zero).alias("zero_volume_count"),
        F.try_divide(F.count_if(is_zero), F.count("*")).alias("zero_volume_share"),
    )
    cycle_stats = global_aggregate(
        production_cycle.select(cycle_key).distinct(), cycle_range
    )
    return report_stats.withColumn("cycles", cycle_stats).select(
        *report_stats.columns, "cycles.*"
    )


def invalid_production(
    production_root: DataFrame, production_report: DataFrame
) -> DataFrame:
    """Count production values that violate the format specification."""
    lease_flags = {
        "oil_code": _not_in("oil_code", codes.OIL),
        "district_code": _not_in("district_code", *codes.DISTRICT_CODES),
    }
    report_flags = {
        "corrected_report_flag": _not_in("corrected_report_flag", codes.YES, codes.NO),
        "filed_by_edi_flag": _not_in("filed_by_edi_flag", codes.YES, codes.NO, " "),
        "posting_month": ~matches(F.col("posting_month"), " *0*(?:[1-9]|1[0-2]) *"),
        "negative_oil": F.col("oil_production_bbl") < 0,
        "negative_gas": F.col("casinghead_gas_mcf") < 0,
    }
    return union_all(
        [
            count_flags(production_root, lease_flags),
            count_flags(production_report, report_flags),
        ]
    )


def invalid_operators(p4_root: DataFrame, p5_organizations: DataFrame) -> DataFrame:
    """Count invalid, unassigned and undocumented values in the operator and organization records."""
    lease_flags = {
        "p4_oil_gas_code": _not_in("oil_gas_code", codes.OIL, codes.GAS),
        "p4_district_code": _not_in("district_code", *codes.DISTRICT_CODES),
        "p4_operator_number": ~is_digits(F.col("operator_number"), 6),
        "p4_unassigned": F.col("operator_number") == UNASSIGNED_OPERATOR,
    }
    organization_flags = {
        "p5_operator_number": ~is_digits(F.col("operator_number"), 6),
        "p5_status": _not_in("p5_status", *codes.DOCUMENTED_STATUSES),
        "p5_blank_name": is_blank(F.col("organization_name")),
    }
    return union_all(
        [
            count_flags(p4_root, lease_flags),
            count_flags(p5_organizations, organization_flags),
        ]
    )


def invalid_wells(
    wells_root: DataFrame, wells_completion: DataFrame, wells_new_location: DataFrame
) -> DataFrame:
    """Count unset and invalid values in the well records."""
    bore_flags = {
        "unset_field_district": F.col("field_district") == UNSET_DISTRICT,
        "unset_year": F.col("orig_compl_year") == UNSET_YEAR,
        "plug_flag": _not_in("plug_flag", codes.YES, codes.NO),
        "water_land_code": _not_in("water_land_code", *codes.WATER_LAND_CODES),
        "too_deep": _raw_depth() > max(codes.DEPTHS_FT),
    }
    location_flags = {
        "unset_coordinates": (F.col("latitude") == 0) & (F.col("longitude") == 0)
    }
    completion_flags = {"unset_oil_district": F.col("district_code") == UNSET_DISTRICT}
    return union_all(
        [
            count_flags(wells_root, bore_flags),
            count_flags(wells_new_location, location_flags),
            count_flags(oil_completions(wells_completion), completion_flags),
        ]
    )


def completion_decades(wells_root: DataFrame) -> DataFrame:
    """Count well bores by decade of first completion. Shares are relative to all bores, including undated ones."""
    raw_year = F.col("orig_compl_year")
    raw_counts = wells_root.groupBy(raw_year).agg(F.count("*").alias("well_count"))
    years = raw_counts.withColumn(
        "year", F.when(raw_year != UNSET_YEAR, parse_integer(raw_year, max_digits=4))
    ).dropna()
    decades = years.groupBy(floor_to_multiple(F.col("year"), 10).alias("decade")).agg(
        F.sum("well_count").alias("well_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return decades.withColumn(
        "share", F.col("well_count") / global_aggregate(wells_root, F.count("*"))
    )


def coordinate_coverage(wells_new_location: DataFrame) -> DataFrame:
    """Return a single-row summary of populated coordinates: count, bounding box and out-of-state count."""
    latitude, longitude = (
        F.when(has_position(), F.col(name)) for name in ("latitude", "longitude")
    )
    is_in_state = latitude.between(*codes.ROUGH_LATITUDES) & longitude.between(
        *codes.ROUGH_LONGITUDES
    )
    return wells_new_location.agg(
        F.count("*").alias("location_count"),
        F.count_if(has_position()).alias("set_count"),
        F.min(latitude).alias("min_latitude"),
        F.max(latitude).alias("max_latitude"),
        F.min(longitude).alias("min_longitude"),
        F.max(longitude).alias("max_longitude"),
        (F.count_if(has_position()) - F.count_if(is_in_state)).alias("outside_count"),
    )


def well_numbers_per_lease(
    wells_completion: DataFrame, smallest: int = 10
) -> DataFrame:
    """Return the first `smallest` histogram bins of distinct well numbers per oil lease, with overall statistics."""
    well_count = F.col("wells_on_lease")
    lease_count = F.col("lease_count")
    by_lease = oil_completions(wells_completion).groupBy(*LEASE_KEY)
    wells_per_lease = by_lease.agg(F.count_distinct("well_nbr").alias("wells_on_lease"))
    histogram = wells_per_lease.groupBy(well_count).agg(
        F.count("*").alias("lease_count")
    )
    stats = F.struct(
        F.sum(lease_count).alias("total_leases"),
        F.try_divide(F.sum(well_count * lease_count), F.sum(lease_count)).alias(
            "mean_wells"
        ),
        F.max(well_count).alias("max_wells"),
    )
    summary = histogram.withColumn(
        "figures", global_aggregate(histogram, stats)
    ).select(well_count, lease_count, "figures.*")
    return summary.orderBy(well_count).limit(smallest)


def raw_depths(wells_root: DataFrame) -> DataFrame:
    """Return each well bore's `depth_ft` without range validation. Non-numeric values become null."""
    return wells_root.select(_raw_depth().alias("depth_ft"))


def lease_match_rate(wells_completion: DataFrame, p4_root: DataFrame) -> DataFrame:
    """Return a single-row summary of oil completions that match an operator record on the padded lease key."""
    completions = oil_completions(wells_completion).select(
        "district_code",
        pad_lease_number().alias("lease_nbr"),
        F.lit(True).alias("is_completion"),
    )
    operator_leases = oil_leases(p4_root).select(
        *LEASE_KEY, F.lit(True).alias("is_operated")
    )
    leases = (
        union_all([completions, operator_leases])
        .groupBy(*LEASE_KEY)
        .agg(
            F.count("is_completion").alias("completions"),
            F.bool_or("is_operated").alias("is_operated"),
        )
    )
    totals = leases.agg(
        F.sum("completions").alias("oil_completions"),
        F.sum(F.when(F.col("is_operated"), F.col("completions"))).alias(
            "matched_completions"
        ),
    )
    return totals.fillna(0).withColumn(
        "match_rate", F.try_divide("matched_completions", "oil_completions")
    )


def multi_lease_wells(wells_completion: DataFrame) -> DataFrame:
    """Return a single-row summary of oil wells with completions in multiple leases or multiple districts."""
    multi_value_flags = [
        (F.min(name) < F.max(name)).alias(f"{name}_varies") for name in LEASE_KEY
    ]
    wells = (
        oil_completions(wells_completion)
        .dropna(subset=["api_number"])
        .groupBy("api_number")
        .agg(F.count("*").alias("completions"), *multi_value_flags)
    )
    return wells.agg(
        F.sum("completions").alias("oil_completions"),
        F.count("*").alias("oil_wells"),
        F.count_if(F.col("district_code_varies") | F.col("lease_nbr_varies")).alias(
            "multi_lease_wells"
        ),
        F.count_if("district_code_varies").alias("multi_district_wells"),
    ).fillna(0)


def estimated_wells_by_district(wells_completion: DataFrame) -> DataFrame:
    """Estimate distinct oil wells and leases per district with HyperLogLog. Only small sketches are shuffled."""
    completions = oil_completions(wells_completion).select(
        "district_code", "api_number", "lease_nbr", merge_group_id()
    )
    sketches = completions.groupBy("district_code", "merge_group").agg(
        F.count("*").alias("completions"),
        _sketch("api_number").alias("wells"),
        _sketch("lease_nbr").alias("leases"),
    )
    return sketches.groupBy("district_code").agg(
        F.sum("completions").alias("completion_count"),
        _estimate_distinct("wells").alias("approx_wells"),
        _estimate_distinct("leases").alias("approx_leases"),
    )


def _sketch(column: str) -> Column:
    # Hash first so that the empty string counts as a distinct value.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def _estimate_distinct(sketch_column: str) -> Column:
    # A single sketch's estimate depends on insertion order. Union it with itself so that the estimate
    # depends only on the set of values.
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def _raw_depth() -> Column:
    return parse_integer(F.col("total_depth"), max_digits=9)


def _not_in(column: str, *allowed: str) -> Column:
    return ~F.col(column).isin(*allowed)


def _with_table_name(profile: DataFrame, table_name: str) -> DataFrame:
    return profile.select(F.lit(table_name).alias("table_name"), "*")
