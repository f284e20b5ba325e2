"""Test each chart dataset against manually computed expected rows."""

import pytest

from tapewell.operators.relational import literal_table
from tapewell.plans import charts
from tests.compare import collect_sorted_rows


@pytest.fixture
def wells(spark):
    return literal_table(
        spark,
        [
            ("w1", "A", "01", "003", 1979, 999, True, False, "L", 31.0, -101.25),
            ("w1", "A", "01", "003", 1980, 1000, True, False, "L", None, None),
            ("w2", "A", "01", None, 1989, 1999, False, True, "L", 30.5, None),
            ("w3", "B", "99", "003", None, None, False, False, "B", 0.0000001, -100.0),
        ],
        "api_number string, lease_id string, district_code string, county_code string, orig_compl_year int,"
        " total_depth_ft int, is_active boolean, is_plugged boolean, water_land_code string,"
        " latitude double, longitude double",
    )


def test_wells_by_county_and_district(wells):
    chart_df = charts.wells_by_county_and_district(wells)
    assert collect_sorted_rows(chart_df.drop("district_name")) == [
        ("01", None, None, 1),
        ("01", "003", "48003", 2),
        ("99", "003", "48003", 1),
    ]
    assert collect_sorted_rows(
        chart_df.filter("district_name IS NULL"), "district_code"
    ) == [("99",)]


def test_wells_by_year_includes_decade_totals(wells):
    assert collect_sorted_rows(charts.wells_by_year(wells)) == [
        (1979, 1, 1970, 1),
        (1980, 1, 1980, 2),
        (1989, 1, 1980, 2),
    ]


def test_depth_bins_include_lower_bound(wells):
    assert collect_sorted_rows(charts.wells_by_depth(wells)) == [(0, 1), (1000, 2)]


def test_well_shares_by_status_and_water_land_code(wells):
    assert collect_sorted_rows(charts.well_shares_by(wells, "water_land_code")) == [
        ("B", 1, 0.25),
        ("L", 3, 0.75),
    ]
    assert collect_sorted_rows(
        charts.well_shares_by(wells, "is_active", "is_plugged")
    ) == [
        (False, False, 1, 0.25),
        (False, True, 1, 0.25),
        (True, False, 2, 0.5),
    ]


def test_lease_size_counts_distinct_wells(wells):
    assert collect_sorted_rows(charts.leases_by_size(wells)) == [(1, 1), (2, 1)]


def test_map_points_require_both_coordinates(wells):
    points = collect_sorted_rows(charts.map_points(wells), "api_number", "lat_long")
    assert points == [("w1", "31,-101.25"), ("w3", "0.0000001,-100")]
