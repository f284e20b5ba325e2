import pytest

from tapewell.formats import P5, PRODUCTION, WELLS
from tapewell.plans.tape_audits import UNKNOWN_SEGMENT
from tapewell.queries import tapes
from tests.compare import collect_sorted_rows
from tests.records import (
    cycle_record,
    lease_record,
    to_ordinal_rows,
    record,
    report,
    make_valid_tapes,
    write_table,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write four tapes with a few injected errors: three as tables and one as a truncated flat file."""
    tapes_dir = tmp_path_factory.mktemp("tapes")
    records_by_tape = make_valid_tapes()
    records_by_tape["production_tape"] = [
        report(b"\x40" * 5),
        lease_record(),
        report(bytes.fromhex("000000001F")),
        cycle_record(),
        report(-1),
        record(PRODUCTION, "09"),
        record(PRODUCTION, "99"),
    ]
    records_by_tape["wells_tape"].append(record(WELLS, "13", latitude=b"\xf0" * 10))
    indented_record = record(P5, "A ", organization_name=" INDENTED")
    (tapes_dir / "p5_tape.ebc").write_bytes(
        b"".join(
            [*records_by_tape.pop("p5_tape"), indented_record, indented_record[:9]]
        )
    )
    for tape_name, records in records_by_tape.items():
        write_table(tapes_dir, tape_name, to_ordinal_rows(records))
    return str(tapes_dir)


def test_key_counts_sort_by_frequency_and_label_unknown_keys(spark, data_dir):
    counts = tapes.tape_key_counts(spark, data_dir).collect()
    assert [row[1:] for row in counts if row.tape == "production_tape"] == [
        ("03", 3, 42.86, True, "Production report"),
        ("01", 1, 14.29, True, "Lease"),
        ("02", 1, 14.29, True, "Monthly cycle"),
        ("09", 1, 14.29, True, "Commingled production"),
        ("99", 1, 14.29, False, UNKNOWN_SEGMENT),
    ]


def test_head_sample_returns_requested_size_per_tape(spark, data_dir):
    assert [
        row.ordinal for row in tapes.tape_head_sample(spark, data_dir, size=2).collect()
    ] == [0, 1] * 4


def test_round_trip_changes_only_normalized_values(spark, data_dir):
    audit_rows = collect_sorted_rows(tapes.tape_round_trip_audit(spark, data_dir))
    assert [row for row in audit_rows if row[4]] == [
        ("p5_tape", "A ", "organization_name", 2, 1, 2),
        ("production_tape", "03", "oil_production_bbl", 3, 2, 0),
        ("wells_tape", "13", "latitude", 2, 1, 3),
    ]
    assert ("wells_tape", "13", "longitude", 2, 0, None) in audit_rows


def test_orphans_are_counted_by_segment(spark, data_dir):
    counts = collect_sorted_rows(tapes.tape_orphan_counts(spark, data_dir))
    assert [row for row in counts if row[3]] == [
        ("production_tape", "03", 3, 2, 0, 2),
        ("production_tape", "09", 1, 1, 5, 5),
    ]
    assert ("p5_tape", "K ", 1, 0, None, None) in counts
