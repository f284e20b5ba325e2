import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tapewell.validation.checks import check, failure_cases
from tapewell.validation.gate import ValidationError, validate
from tapewell.validation.rules import Suite, not_null, no_duplicates, unique
from tapewell.validation.suites import SUITES
from tests.compare import collect_sorted_rows
from tests.records import table

JANUARY = {"report_month": date(2024, 1, 1)}
TEN_LEASES = [{"lease_nbr": f"{number:06}"} for number in range(10)]


@pytest.mark.parametrize(
    "name, rows, expected",
    [
        ("production_root", [{}], []),
        (
            "production_root",
            [{}, {"oil_code": "X"}],
            ["hard key unique 2", "soft oil_code in_set 1"],
        ),
        (
            "production_cycle",
            [{"rpt_cycle_key_yymm": "2401\n"}],
            ["hard rpt_cycle_key_yymm digits 1"],
        ),
        (
            "production_report",
            [{"lease_nbr": None}] * 2,
            ["hard key unique 2", "hard lease_nbr not_null 2"],
        ),
        (
            "production_report",
            [{"oil_production_bbl": -1}],
            ["soft oil_production_bbl non_negative 1"],
        ),
        (
            "p4_root",
            [{}, {}, {}, {"oil_gas_code": "X"}],
            ["hard oil_gas_code in_set 1", "soft key repeats 2"],
        ),
        ("p5_organizations", [{"p5_status": "X"}], []),
        ("p5_organizations", [{"p5_status": "Z"}], ["soft p5_status in_set 1"]),
        (
            "p5_organizations",
            [{"p5_status": ""}],
            ["hard p5_status length 1", "soft p5_status in_set 1"],
        ),
        ("wells_root", [{"total_depth": "    0", "field_district": "00"}], []),
        (
            "wells_root",
            [{"total_depth": "ABCDE", "api_number": "1234567"}],
            ["hard api_number length 1", "hard total_depth digits 1"],
        ),
        (
            "wells_completion",
            [{}, {"district_code": "\xa0 "}],
            ["hard district_code not_blank 1"],
        ),
        (
            "wells_new_location",
            [{"latitude": None, "longitude": 0.0}],
            ["soft longitude in_range 1"],
        ),
        (
            "oil_production",
            [JANUARY, JANUARY | {"rrc_district_id": None}],
            ["hard key unique 2", "soft rrc_district_id not_null 1"],
        ),
        ("lease_operators", [{}, {}], ["hard key unique 2"]),
        ("lease_operators", [*TEN_LEASES, {"organization_name": None}], []),
        (
            "lease_operators",
            [*TEN_LEASES[1:], {"organization_name": None}],
            ["soft organization_name null_rate 1"],
        ),
        (
            "wells",
            [{"total_depth_ft": 40_001}, {"latitude": 45.0}],
            [
                "hard key unique 2",
                "hard total_depth_ft in_range 1",
                "soft latitude in_range 1",
            ],
        ),
    ],
)
def test_validate_reports_expected_rule_failures(spark, name, rows, expected):
    failures = validate({name: table(spark, name, *rows)}).failures
    assert (
        sorted(
            f"{f.severity} {f.column_name} {f.rule_name} {f.n_failed}" for f in failures
        )
        == expected
    )


def test_missing_and_mistyped_columns_are_hard_failures_on_empty_table(spark):
    invalid_df = (
        table(spark, "p4_root")
        .drop("lease_nbr")
        .withColumns({"operator_number": F.lit(7), "extra": F.lit(1)})
    )
    failures = validate({"p4_root": invalid_df}).hard
    assert {(f.column_name, f.rule_name) for f in failures} == {
        ("lease_nbr", "present"),
        ("operator_number", "type"),
    }


def test_table_missing_all_columns_is_reported_without_raising(spark):
    wrong_schema_df = spark.range(3)
    report_df = check(wrong_schema_df, SUITES["p5_organizations"])
    assert set(collect_sorted_rows(report_df, "rule_name", "n_failed", "passed")) == {
        ("present", 3, False)
    }
    assert failure_cases(wrong_schema_df, SUITES["p5_organizations"]).count() == 0


def test_soft_failures_are_logged_and_hard_failures_are_raised_together(spark, caplog):
    tables = {
        "wells_root": table(spark, "wells_root", {"orig_compl_year": "19"}),
        "wells_completion": table(
            spark, "wells_completion", {"api_number": None, "oil_code": "?"}
        ),
        "prev_production": table(spark, "prev_production", {"lease_nbr": None}),
    }
    with caplog.at_level(logging.WARNING, "tapewell"):
        result = validate(tables)
    assert (
        "soft check: wells_completion.oil_code fails in_set in 1 rows"
        in caplog.messages
    )
    with pytest.raises(
        ValidationError,
        match=r"wells_root\.orig_compl_year .* wells_completion\.api_number",
    ) as exc_info:
        result.raise_if_failed()
    assert len(exc_info.value.failures) == 2


def test_failure_case_counts_match_validation_report(spark):
    cycles_df = table(
        spark,
        "production_cycle",
        *[{"lease_nbr": None}] * 3,
        {"district_code": " "},
        {},
    )
    cases = collect_sorted_rows(failure_cases(cycles_df, SUITES["production_cycle"]))
    assert ("key", "unique", "08|<null>|2401", 3) in cases

    failure_counts = Counter()
    for column, rule, _, n_rows in cases:
        failure_counts[column, rule] += n_rows
    failed_checks = (
        check(cycles_df, SUITES["production_cycle"]).filter("NOT passed").collect()
    )
    assert failure_counts == {
        (row.column_name, row.rule_name): row.n_failed for row in failed_checks
    }


@pytest.mark.parametrize(
    "rules",
    [
        [unique("lease_nbr"), no_duplicates("district_code")],
        [not_null("no_such_column")],
    ],
)
def test_invalid_suites_are_rejected(rules):
    with pytest.raises(ValueError):
        Suite(SUITES["p4_root"].schema, rules)
