"""Test each data profile against manually computed expected rows."""

import pytest

from tapewell.operators import joins
from tapewell.plans import profiles
from tests.compare import collect_sorted_rows
from tests.records import table_from_tuples


def get_flagged_counts(report_df) -> dict[str, int]:
    return dict(collect_sorted_rows(report_df, "rule_name", "n_flagged"))


def test_counts_missing_values_and_duplicates(spark):
    rows = [("1", "A"), ("1", "A"), ("1", "\xa0"), ("2", None)]
    tables = {
        "p5_organizations": table_from_tuples(
            spark, "p5_organizations", "operator_number organization_name", *rows
        )
    }
    assert ("p5_organizations", "organization_name", 4, 1, 1) in collect_sorted_rows(
        profiles.missing_values_by_table(tables)
    )
    assert collect_sorted_rows(profiles.duplicates_by_table(tables)) == [
        ("p5_organizations", 4, 2, 1)
    ]


@pytest.mark.parametrize(
    "rows_per_piece",
    [100, 3, 1],
    ids=["no hot key", "one hot key", "every repeated key hot"],
)
def test_duplicates_match_nulls_signed_zeros_and_nans_but_respect_case_and_padding(
    spark, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_PIECE", rows_per_piece)
    nan = float("nan")
    rows = [
        *[(None, None, 1.0), (None, 1.0, None), (None, None, 1.0)],
        *[
            ("a", 0.0, 1.0),
            ("a", -0.0, 2.0),
            ("a", -0.0, 1.0),
            ("a", nan, 1.0),
            ("a", nan, 1.0),
        ],
        *[("A", 0.0, 1.0), ("a ", 0.0, 1.0), ("", None, 1.0)],
    ]
    tables = {
        "wells_new_location": table_from_tuples(
            spark, "wells_new_location", "api_number latitude longitude", *rows
        ),
        "wells_root": table_from_tuples(spark, "wells_root", "api_number"),
    }
    assert collect_sorted_rows(profiles.duplicates_by_table(tables)) == [
        ("wells_new_location", 11, 6, 3),
        ("wells_root", 0, 0, 0),
    ]


def test_districts_are_counted_for_oil_completions_only(spark):
    counts_df = profiles.code_counts(
        table_from_tuples(
            spark, "production_report", "posting_year", ("2024",), ("2024",)
        ),
        table_from_tuples(spark, "p5_organizations", "p5_status", "X"),
        table_from_tuples(spark, "wells_root", "plug_flag water_land_code", "yL"),
        table_from_tuples(
            spark, "wells_completion", "oil_code district_code", "O1", "G2"
        ),
    )
    assert collect_sorted_rows(counts_df) == [
        ("district_code", "1", 1),
        ("oil_code", "G", 1),
        ("oil_code", "O", 1),
        ("p5_status", "X", 1),
        ("plug_flag", "y", 1),
        ("posting_year", "2024", 2),
        ("water_land_code", "L", 1),
    ]


def test_coverage_distinguishes_cycle_keys_from_valid_months(spark):
    volumes = [(0, 0), (0, 1), (None, 0), (1, 0)]
    reports_df = table_from_tuples(
        spark, "production_report", "oil_production_bbl casinghead_gas_mcf", *volumes
    )
    cycles_df = table_from_tuples(
        spark,
        "production_cycle",
        "rpt_cycle_key_yymm",
        ("2401",),
        ("2401",),
        ("2412",),
        ("2413",),
    )
    *metrics, first_month, last_month = profiles.production_coverage(
        reports_df, cycles_df
    ).first()
    assert (*metrics, str(first_month), str(last_month)) == (
        4,
        1,
        0.25,
        3,
        "2401",
        "2413",
        "2024-01-01",
        "2024-12-01",
    )


def test_invalid_production_values(spark):
    roots_df = table_from_tuples(
        spark,
        "production_root",
        "oil_code district_code",
        ("O", "14"),
        ("o", "15"),
        ("O", "00"),
    )
    columns = "corrected_report_flag filed_by_edi_flag posting_month oil_production_bbl casinghead_gas_mcf"
    reports_df = table_from_tuples(
        spark,
        "production_report",
        columns,
        (" ", " ", "12", -1, 0),
        ("Y", "n", "13", 0, None),
    )
    assert get_flagged_counts(profiles.invalid_production(roots_df, reports_df)) == {
        "oil_code": 1,
        "district_code": 2,
        "corrected_report_flag": 1,
        "filed_by_edi_flag": 1,
        "posting_month": 1,
        "negative_oil": 1,
        "negative_gas": 0,
    }


def test_invalid_operator_values(spark):
    roots_df = table_from_tuples(
        spark,
        "p4_root",
        "oil_gas_code operator_number",
        ("G", "000000"),
        ("X", "12345"),
    )
    organizations_df = table_from_tuples(
        spark, "p5_organizations", "p5_status organization_name", "SA", "H ", "DA"
    )
    assert get_flagged_counts(
        profiles.invalid_operators(roots_df, organizations_df)
    ) == {
        "p4_oil_gas_code": 1,
        "p4_district_code": 0,
        "p4_operator_number": 1,
        "p4_unassigned": 1,
        "p5_operator_number": 0,
        "p5_status": 1,
        "p5_blank_name": 1,
    }


def test_invalid_well_values(spark):
    columns = "field_district orig_compl_year plug_flag water_land_code total_depth"
    report_df = profiles.invalid_wells(
        table_from_tuples(
            spark,
            "wells_root",
            columns,
            ("00", "0000", "Y", "I", "40000"),
            ("01", "1900", " ", "l", "40001"),
        ),
        table_from_tuples(
            spark,
            "wells_completion",
            "oil_code district_code",
            ("O", "00"),
            ("G", "00"),
        ),
        table_from_tuples(
            spark, "wells_new_location", "latitude longitude", (0.0, 0.0), (0.0, -100.0)
        ),
    )
    assert list(get_flagged_counts(report_df).values()) == [1] * 7


def test_decades_keep_implausible_years_and_compute_share_of_all_wellbores(spark):
    wellbores_df = table_from_tuples(
        spark,
        "wells_root",
        "orig_compl_year",
        *zip(["0079", "1980", "1989", "0000", "19X0"])
    )
    assert collect_sorted_rows(profiles.completion_decades(wellbores_df)) == [
        (70, 1, 79, 79, 0.2),
        (1980, 2, 1980, 1989, 0.4),
    ]


def test_state_bounding_box_is_inclusive(spark):
    points = [
        (25.8, -106.7),
        (36.6, -93.4),
        (36.6000001, -100.0),
        (0.0, -100.0),
        (0.0, 0.0),
    ]
    locations_df = table_from_tuples(
        spark, "wells_new_location", "latitude longitude", *points
    )
    assert collect_sorted_rows(profiles.coordinate_coverage(locations_df)) == [
        (5, 4, 0.0, 36.6000001, -106.7, -93.4, 2)
    ]


def test_well_lease_cardinality_and_match_rate(spark):
    columns = "oil_code api_number district_code lease_nbr well_nbr"
    completions_df = table_from_tuples(
        spark,
        "wells_completion",
        columns,
        "Oa111",
        "Oa121",
        "Ob112",
        "Ob211",
        "Oc111",
        "Gc331",
    )
    root_rows = [("O", "1", "000001"), ("G", "1", "000002")]
    p4_roots_df = table_from_tuples(
        spark, "p4_root", "oil_gas_code district_code lease_nbr", *root_rows
    )
    assert collect_sorted_rows(
        profiles.well_numbers_per_lease(completions_df, smallest=1)
    ) == [(1, 2, 3, 4 / 3, 2)]
    assert collect_sorted_rows(profiles.multi_lease_wells(completions_df)) == [
        (5, 3, 2, 1)
    ]
    assert collect_sorted_rows(
        profiles.lease_match_rate(completions_df, p4_roots_df)
    ) == [(5, 3, 0.6)]
