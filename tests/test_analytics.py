"""Test the business rules of the analytics tables and views using minimal input rows."""

from datetime import date

import pytest

from tapewell.plans import analytics, views
from tests.compare import collect_sorted_rows
from tests.records import table


@pytest.fixture
def wells(spark):
    def build_wells(roots=({},), completions=({},), locations=()):
        return analytics.wells(
            table(spark, "wells_root", *roots),
            table(spark, "wells_completion", *completions),
            table(spark, "wells_new_location", *locations),
        )

    return build_wells


@pytest.mark.parametrize(
    "declared", analytics.ANALYTICS_TABLES, ids=lambda table_spec: table_spec.name
)
def test_output_schema_matches_declared_schema(spark, declared):
    assert (
        declared.build(lambda name: table(spark, name)).schema.simpleString()
        == declared.schema.simpleString()
    )


def test_oil_production_joins_reports_to_cycles(spark):
    reports = table(
        spark,
        "production_report",
        {"oil_production_bbl": 90},
        {"district_code": "99"},
        {"lease_nbr": None},
    )
    cycles = table(
        spark,
        "production_cycle",
        {"oil_allowable_cycle_bbls": 60},
        {"district_code": "99"},
        {"lease_nbr": None},
        {"rpt_cycle_key_yymm": "2402"},
    )
    assert collect_sorted_rows(analytics.oil_production(reports, cycles)) == [
        ("08", "000042", date(2024, 1, 1), 90, 0, 0, 60, 0, False, True, "7B"),
        ("99", "000042", date(2024, 1, 1), 0, 0, 0, 0, 0, False, True, None),
    ]


def test_oil_lease_keeps_lowest_operator_number_even_without_organization_match(spark):
    leases = table(
        spark,
        "p4_root",
        {},
        {},
        {"operator_number": "999999"},
        {"oil_gas_code": "G", "operator_number": "000001"},
        {"lease_nbr": "000043", "operator_number": "555555"},
    )
    assert collect_sorted_rows(
        analytics.lease_operators(leases, table(spark, "p5_organizations", {}))
    ) == [
        ("08", "000042", "08-000042", "100200", "EXAMPLE OIL", "A"),
        ("08", "000043", "08-000043", "555555", None, None),
    ]


def test_well_keeps_oil_completion_with_lowest_lease_number(wells):
    completions = [
        {"lease_nbr": "00900"},
        {"lease_nbr": "00050", "well_nbr": "  2A  ", "active_inactive_code": "I"},
        {"lease_nbr": "00001", "oil_code": "G"},
        {"api_number": "00100002", "oil_code": "G"},
    ]
    wells_df = wells(roots=[{}, {"api_number": "00100002"}], completions=completions)
    assert collect_sorted_rows(
        wells_df, "api_number", "lease_id", "well_nbr", "is_active"
    ) == [("00100001", "08-000050", "2A", False)]


def test_county_falls_back_to_root_and_placeholder_coordinates_become_null(wells):
    well_keys = [{"api_number": api_number} for api_number in "ABCD"]
    locations = [
        {"api_number": "B", "latitude": 0.0, "longitude": 0.0},
        {"api_number": "C", "latitude": 31.5, "longitude": 0.0, "loc_county": "   "},
        {"api_number": "D", "latitude": None},
        {"api_number": "D", "latitude": 35.0},
    ]
    assert collect_sorted_rows(
        wells(well_keys, well_keys, locations),
        "api_number",
        "county_code",
        "latitude",
        "longitude",
    ) == [
        ("A", "001", None, None),
        ("B", "003", None, None),
        ("C", "   ", 31.5, 0.0),
        ("D", "003", 35.0, -101.25),
    ]


def test_implausible_years_and_depths_become_null(wells):
    raw_values = [
        ("0000", "    0"),
        ("1899", "40001"),
        ("19X4", "ABCDE"),
        ("1900", "    1"),
        ("2026", "40000"),
    ]
    wells_df = wells(
        [{"orig_compl_year": year, "total_depth": depth} for year, depth in raw_values]
    )
    assert collect_sorted_rows(wells_df, "orig_compl_year", "total_depth_ft") == [
        *[(None, None)] * 3,
        (1900, 1),
        (2026, 40000),
    ]


def test_violations_view_sorts_by_severity_and_handles_missing_or_duplicate_lookup_rows(
    spark,
):
    production = table(
        spark,
        "oil_production",
        {
            "present_oil_status_bbl": 5,
            "oil_production_bbl": 90,
            "oil_allowable_cycle_bbls": 60,
            "rrc_district_id": "7B",
        },
        {
            "present_oil_status_bbl": 8,
            "oil_production_bbl": 90,
            "lease_nbr": "000043",
            "rrc_district_id": None,
        },
        {"present_oil_status_bbl": 0},
    )
    violations = views.VIOLATIONS.over(
        oil_production=production,
        lease_operators=table(
            spark,
            "lease_operators",
            {"organization_name": None},
            {},
            {"organization_name": "ZED"},
        ),
        wells=table(
            spark,
            "wells",
            {"county_code": "005"},
            {"county_code": "003"},
            {"county_code": None},
        ),
    )
    columns = (
        "lease_id",
        "district_name",
        "organization_name",
        "county_fips",
        "allowable_utilization_ratio",
    )
    assert list(map(tuple, violations.select(*columns).collect())) == [
        ("08-000043", None, None, None, None),
        ("08-000042", "Eastern Permian", "EXAMPLE OIL", "48003", 1.5),
    ]


def test_well_details_keeps_duplicates_and_unmatched_leases_and_never_joins_null_keys(
    spark, wells
):
    wells_df = wells(
        roots=[{"api_number": api_number} for api_number in ("A", "A", "B", "", None)],
        completions=[
            {"api_number": "A"},
            {"api_number": "B", "lease_nbr": None},
            {"api_number": "", "lease_nbr": ""},
            {"api_number": None},
        ],
    )
    view = views.WELL_DETAILS.over(
        wells=wells_df,
        lease_operators=table(spark, "lease_operators", {}, {"lease_id": None}),
    )
    assert collect_sorted_rows(view, "api_number", "lease_id", "organization_name") == [
        ("", "08-000000", None),
        *[("A", "08-000042", "EXAMPLE OIL")] * 2,
        ("B", None, None),
    ]


def test_lat_long_uses_plain_decimal_notation(spark):
    expected = {
        (31.0, -101.25): "31,-101.25",
        (0.5, -0.0): "0.5,0",
        (1e-7, -100.0): "0.0000001,-100",
        (2.0, None): None,
    }
    wells_df = table(
        spark,
        "wells",
        *[
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in expected
        ]
    )
    view = views.WELL_DETAILS.over(
        wells=wells_df, lease_operators=table(spark, "lease_operators")
    )
    assert {
        (row.latitude, row.longitude): row.lat_long for row in view.collect()
    } == expected
