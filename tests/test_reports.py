"""Test the production and lease reports against hand-calculated results."""

from datetime import date

import pytest

from tapewell.operators.relational import literal_table
from tapewell.plans import leases, production_reports
from tests.compare import collect_sorted_rows
from tests.records import table_from_tuples


def month_start(month: int) -> date:
    """Return the first day of the given month, where month 1 is January 2023."""
    return date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def create_lease_months_df(spark, *rows):
    """Create a lease-month DataFrame for district 01 from (lease, month, oil, overproduction) tuples."""
    return literal_table(
        spark,
        [
            ("01", lease, month and month_start(month), oil, 1, oil, overproduction)
            for lease, month, oil, overproduction in rows
        ],
        "district_code string, lease_nbr string, report_month date, oil_production_bbl long,"
        " casinghead_gas_mcf long, largest_report_bbl long, present_oil_status_bbl long",
    )


@pytest.fixture
def operators(spark):
    rows = [
        ("01-A", "1", "ONE"),
        ("01-B", "1", "ONE"),
        ("01-C", "2", None),
        ("01-D", "3", "THREE"),
    ]
    return table_from_tuples(
        spark, "lease_operators", "lease_id operator_number organization_name", *rows
    )


@pytest.fixture
def wells(spark):
    rows = [
        ("w1", "01-A", "005", False),
        ("w2", "01-A", "003", False),
        ("w3", "01-B", "003", False),
    ]
    return table_from_tuples(
        spark,
        "wells",
        "api_number lease_id county_code is_plugged",
        *rows,
        ("w4", "01-C", None, True)
    )


def test_top_operator_share_denominator_includes_leases_without_operator(
    spark, operators
):
    production_df = create_lease_months_df(
        spark,
        ("A", 1, 10, 0),
        ("B", 1, 20, 0),
        ("C", 1, 25, 0),
        ("D", 1, 25, 0),
        ("X", 1, 120, 0),
    )
    assert collect_sorted_rows(
        production_reports.top_operators_by_district(production_df, operators, places=2)
    ) == [
        ("01", 1, "1", "ONE", 2, 30, 0.15),
        ("01", 2, "2", None, 1, 25, 0.125),
    ]


def test_county_month_over_month_change_requires_consecutive_months(spark, wells):
    production_df = create_lease_months_df(
        spark,
        ("A", 12, 10, 0),
        ("B", 12, 5, 0),
        ("A", 13, 11, 0),
        ("A", 15, 1, 0),
        ("C", 1, None, 0),
    )
    assert collect_sorted_rows(
        production_reports.county_monthly_production(production_df, wells)
    ) == [
        ("48003", month_start(12), 2, 15, 2, None),
        ("48003", month_start(13), 1, 11, 1, -4),
        ("48003", month_start(15), 1, 1, 1, None),
        ("unknown", month_start(1), 1, 0, 1, None),
    ]


def test_overproduction_streak_ends_at_compliant_or_missing_month(spark, operators):
    production_df = create_lease_months_df(
        spark,
        ("A", 12, 0, 3),
        ("A", 13, 0, 9),
        ("A", 14, 0, 0),
        ("A", 15, 0, 1),
        ("A", 17, 0, 2),
    )
    assert collect_sorted_rows(
        production_reports.overproduction_streaks(production_df, operators)
    ) == [
        ("01-A", month_start(12), month_start(13), 2, 9, "1", "ONE"),
        ("01-A", month_start(15), month_start(15), 1, 1, "1", "ONE"),
        ("01-A", month_start(17), month_start(17), 1, 2, "1", "ONE"),
    ]


def test_duplicate_unreported_cycle_is_counted_once(spark):
    allowables = [("2401", 100), ("2402", 5), ("2402", 7), ("2404", 1)]
    cycles_df = table_from_tuples(
        spark,
        "production_cycle",
        "rpt_cycle_key_yymm oil_allowable_cycle_bbls",
        *allowables
    )
    reports_df = table_from_tuples(
        spark, "production_report", "rpt_cycle_key_yymm", ("2401",), ("2403",)
    )
    assert collect_sorted_rows(
        production_reports.unreported_cycles(reports_df, cycles_df)
    ) == [("08", "000042", 2, "2402", "2404", 8)]


def test_posting_lag_is_measured_from_month_end(spark):
    postings = [("02", "01", "Y"), ("03", "01", "N"), ("02", "30", "N")]
    reports_df = table_from_tuples(
        spark,
        "production_report",
        "posting_month posting_day corrected_report_flag",
        *postings
    )
    assert collect_sorted_rows(production_reports.posting_lag(reports_df)) == [
        (date(2024, 1, 1), 3, 1, 3, 2, 15.5, 30)
    ]


def test_lease_is_idle_after_twelve_months_without_oil(spark, wells, operators):
    production_df = create_lease_months_df(
        spark, ("A", 1, 5, 0), ("B", 2, 5, 0), ("A", 13, 0, 0)
    )
    assert collect_sorted_rows(
        production_reports.idle_wells_by_operator(production_df, wells, operators)
    ) == [("1", "ONE", 3, 2, 1)]


def test_decline_fit_requires_six_producing_months(spark):
    declining_rows = [
        (lease, month, 2 ** (7 - month), 0) for lease in "AB" for month in range(1, 7)
    ]
    fit_df = production_reports.decline_fit(
        create_lease_months_df(
            spark, *declining_rows[:-1], ("B", 6, 0, 0), ("A", None, 9, 0)
        )
    )
    assert collect_sorted_rows(fit_df) == [
        ("01", "A", 6, month_start(6), pytest.approx(0.5), pytest.approx(1))
    ]


def test_revisions_returns_changed_months_present_in_both_snapshots(spark):
    previous_df = create_lease_months_df(
        spark, ("A", 1, 5, 0), ("A", 2, 5, 0), ("A", 3, None, 0), ("A", 4, 5, 0)
    )
    current_df = create_lease_months_df(
        spark, ("A", 1, 5, 9), ("A", 2, 3, 0), ("A", 3, 1, 0), ("A", 5, 5, 0)
    )
    revisions_df = production_reports.revisions(previous_df, current_df)
    assert collect_sorted_rows(revisions_df, "report_month", "oil_change_bbl") == [
        (month_start(2), -2),
        (month_start(3), None),
    ]


def test_lease_is_assigned_its_lowest_county_code(wells):
    assert collect_sorted_rows(leases.lease_counties(wells)) == [
        ("01-A", "003", 2, 2, True),
        ("01-B", "003", 1, 1, False),
    ]
    assert collect_sorted_rows(leases.multi_county_share(wells)) == [(2, 1, 0.5)]


def test_operator_changes_ignore_gas_wells_and_removed_leases(spark):
    columns = "oil_gas_code lease_nbr operator_number"
    previous_df = table_from_tuples(
        spark, "p4_root", columns, "OA1", "OB1", "GC1", "OD1"
    )
    current_df = table_from_tuples(
        spark, "p4_root", columns, "OA1", "OA2", "OB2", "OC3", "GD4"
    )
    assert collect_sorted_rows(leases.operator_changes(previous_df, current_df)) == [
        ("08", "B", "transferred", "1", "2"),
        ("08", "C", "new", None, "3"),
    ]


def test_leases_are_linked_transitively_by_non_blank_api_numbers(spark):
    completions_df = table_from_tuples(
        spark,
        "wells_completion",
        "api_number lease_nbr",
        "a1",
        "a2",
        "b2",
        "b3",
        "c4",
        " 4",
        " 1",
    )
    assert collect_sorted_rows(leases.linked_lease_groups(completions_df)) == [
        ("08-000001", "08-000001", 3),
        ("08-000002", "08-000001", 3),
        ("08-000003", "08-000001", 3),
        ("08-000004", "08-000004", 1),
    ]
