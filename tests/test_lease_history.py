from datetime import date

from tapewell.formats import P4
from tapewell.plans.lease_history import (
    lease_names,
    operator_periods,
    production_by_operator,
)
from tapewell.plans.lease_months import lease_months
from tests.compare import collect_sorted_rows
from tests.records import record, table, tape

OIL_LEASE = record(P4, "01")
GAS_WELL = record(P4, "01", oil_gas_code="G")


def filing_record(effective_date: str, operator_number: str) -> bytes:
    return record(
        P4, "02", effective_date=effective_date, operator_number=operator_number
    )


def named(name: str) -> bytes:
    return record(P4, "07", name=name)


def test_production_is_attributed_to_operator_at_month_start(spark):
    records = [
        filing_record("19990101", "ORPHAN"),
        OIL_LEASE,
        filing_record("20240302", "000002"),
        filing_record("20240201", "000009"),
        filing_record("20240230", "NO DAY"),
        filing_record("00000000", "UNSET "),
        filing_record("20240215", " "),
        filing_record("20240216", "STRAY ")[:-1] + b"\x01",
        GAS_WELL,
        filing_record("20240101", "GAS   "),
        OIL_LEASE,
        filing_record("20240201", "000001"),
        filing_record("20240220", "000001"),
    ]
    periods_df = operator_periods(tape(spark, records))
    assert collect_sorted_rows(periods_df) == [
        ("08", "000042", "000001", date(2024, 2, 1), date(2024, 3, 1)),
        ("08", "000042", "000002", date(2024, 3, 2), None),
    ]

    cycle_keys = [
        {"rpt_cycle_key_yymm": key}
        for key in ("2401", "2402", "2403", "2404", "2404", "2413")
    ]
    reports_df = table(
        spark,
        "production_report",
        *[key | {"oil_production_bbl": 5} for key in cycle_keys]
    )
    organizations = [
        {"operator_number": "000001", "organization_name": name} for name in ("a", "Z")
    ]
    months_df = lease_months(reports_df, table(spark, "production_cycle", *cycle_keys))
    assert collect_sorted_rows(
        production_by_operator(
            months_df, periods_df, table(spark, "p5_organizations", *organizations)
        )
    ) == [
        ("000001", date(2024, 2, 1), "Z", 1, 5, 0),
        ("000001", date(2024, 3, 1), "Z", 1, 5, 0),
        ("000002", date(2024, 4, 1), None, 1, 20, 0),
        ("unknown", date(2024, 1, 1), None, 1, 5, 0),
    ]


def test_lease_names_are_tracked_across_duplicate_roots(spark):
    coded_amount_record = bytes.fromhex("F0F7 F0F1 000000005C").ljust(92, b"\x40")
    records = [
        named("ORPHAN"),
        OIL_LEASE,
        *map(named, (" SMITH A", "SMITH A", "", "Smith A")),
        GAS_WELL,
        named("GAS"),
        OIL_LEASE,
        named("SMITH A"),
        coded_amount_record,
        named("STRAY")[:-1] + b"\x01",
        record(P4, "01", lease_nbr="000043"),
    ]
    assert collect_sorted_rows(lease_names(tape(spark, records))) == [
        ("08", "000042", "08-000042", "SMITH A", "SMITH A", 2),
        ("08", "000043", "08-000043", None, None, 0),
    ]
