import random

import pytest

from tapewell.formats import P4, P5, PRODUCTION, TAPE_FORMATS, WELLS, production, wells
from tapewell.formats.layout import PackedDecimal, Segment, TapeFormat, Text
from tapewell.operators.hierarchy import segment_tree
from tapewell.operators.segments import decode_segment, decode_tables, encode_record
from tapewell.plans.tape_contents import minor_segments
from tapewell.plans.tape_encoding import encode_tape
from tapewell.queries.tapes import decode_remaining_segments, tape_key_counts
from tests.awkward import edge_case_tape
from tests.compare import collect_sorted_rows
from tests.records import (
    well_bore_record,
    cycle_record,
    lease_record,
    record,
    report,
    table,
    tape,
)


def test_reports_inherit_lease_and_month_from_preceding_parents(spark):
    records = [
        report(1),
        cycle_record("2312"),
        report(2),
        lease_record("000001"),
        report(3),
        cycle_record("2401"),
        record(PRODUCTION, "22"),
        lease_record("999999")[:50],
        report(4),
        lease_record("000002"),
        report(5),
    ]
    reports_df = decode_segment(tape(spark, records), PRODUCTION, production.REPORT)
    assert collect_sorted_rows(
        reports_df, "oil_production_bbl", "lease_nbr", "rpt_cycle_key_yymm"
    ) == [
        (1, None, None),
        (2, None, "2312"),
        (3, "000001", None),
        (4, "000001", "2401"),
        (5, "000002", None),
    ]


def test_longitude_is_stored_as_degrees_west(spark):
    location = record(WELLS, "13", longitude="101250000{".encode("cp037"))
    decoded_df = decode_segment(
        tape(spark, [well_bore_record("00300007"), location]), WELLS, wells.LOCATION
    )
    assert collect_sorted_rows(decoded_df) == [(1, "00300007", "003", 31.5, -101.25)]


def test_layout_can_be_extended_with_fields_of_any_width(spark):
    extended_segment = P4.root.extended(PackedDecimal("land_bore_count", 46, 49))
    data = record(P4, extended_segment, land_bore_count=bytes.fromhex("00012C"))
    assert collect_sorted_rows(
        decode_segment(tape(spark, [data]), P4, extended_segment),
        "lease_nbr",
        "land_bore_count",
    ) == [("000042", 12)]


@pytest.mark.parametrize(
    "tape_format", TAPE_FORMATS, ids=lambda tape_format: tape_format.name
)
def test_parent_ordinals_match_sequential_reader(spark, tape_format):
    rows = edge_case_tape(random.Random(2), tape_format)
    expected, active_ordinals = [], {}
    for ordinal, data in sorted((row["ordinal"], row["record"]) for row in rows):
        if len(data) != tape_format.record_length:
            continue
        key = data[:2].decode("cp037")
        if key not in tape_format.keys:
            expected.append((ordinal, None))
            continue
        segment = tape_format.segment(key)
        expected.append((ordinal, active_ordinals.get(segment.parent)))
        descendant_keys = {
            other.key
            for other in tape_format.segments
            if segment in tape_format.ancestors(other)
        }
        active_ordinals = {
            seg_key: seg_ordinal
            for seg_key, seg_ordinal in active_ordinals.items()
            if seg_key not in descendant_keys
        } | {key: ordinal}

    tree_df = segment_tree(table(spark, tape_format.tape_name, *rows), tape_format)
    assert collect_sorted_rows(tree_df, "ordinal", "parent_ordinal") == expected


def test_minor_segments_are_decoded_using_their_own_layouts(spark):
    records = [
        record(P5, "A "),
        record(P5, "K ", name="A. EXAMPLE", title="PARTNER"),
        record(P5, "U ", code="02", amount=-7),
        record(P5, "1T", remark="CODE TABLE"),
        record(P5, "ZZ"),
    ]
    columns = (
        "ordinal",
        "segment_name",
        "operator_number",
        "name",
        "title",
        "code",
        "amount",
        "remark",
    )
    assert collect_sorted_rows(minor_segments(tape(spark, records), P5), *columns) == [
        (1, "Officer or agent", "100200", "A. EXAMPLE", "PARTNER", None, None, None),
        (2, "Activity", "100200", None, None, "02", -7, None),
        (3, "Code table entry", None, None, None, None, None, "CODE TABLE"),
    ]


def test_malformed_record_is_flagged_and_raw_bytes_are_preserved(spark):
    bodies = [
        "07SMITH A",
        "0712\x00\x00\x00\x00*",
        "07" + "X" * 33,
        "05AB",
        "02" + " " * 16 + "20230229",
        "03",
    ]
    decoded_df = minor_segments(
        tape(spark, [body.ljust(92).encode("cp037") for body in bodies]), P4
    )
    assert collect_sorted_rows(
        decoded_df,
        "ordinal",
        "layout",
        "fits_layout",
        "name",
        "code",
        "amount",
        "remainder_hex",
    ) == [
        (0, "lease_name", True, "SMITH A", None, None, None),
        (1, "amount", True, None, "12", 5, None),
        (2, "lease_name", False, None, None, None, "E7" * 33),
        (3, "amount", False, None, None, None, "C1C2"),
        (4, "filing", False, None, None, None, "40" * 16 + "F2F0F2F3F0F2F2F9"),
        (5, "amount", False, None, None, None, ""),
    ]


def test_every_known_record_without_a_table_is_decoded(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    table_segments = {
        (fmt.tape_name, segment.key)
        for fmt in TAPE_FORMATS
        for segment in fmt.tables.values()
    }
    known_key_counts = collect_sorted_rows(
        tape_key_counts(spark, data_dir).where("is_known"),
        "tape",
        "seg_key",
        "record_count",
    )

    decoded_pdf = decode_remaining_segments(spark, data_dir).toPandas()
    counts = decoded_pdf.groupby(["tape", "seg_key"]).size()
    assert [(*key, count) for key, count in counts.items()] == [
        row for row in known_key_counts if row[:2] not in table_segments
    ]
    assert (
        decoded_pdf["fits_layout"].mean() > 0.99
        and (decoded_pdf["fits_layout"] == decoded_pdf["remainder_hex"].isna()).all()
    )


def test_tape_decode_encode_round_trip(spark):
    records = [
        lease_record("000001", movable_balance_bbl=-3),
        cycle_record("2312", present_oil_status_bbl=9),
        cycle_record("2401"),
        report(b"\xff" * 5, batch_number="\xe9\x00"),
        lease_record("000002"),
        cycle_record("2312"),
        report(7),
        report(7),
    ]
    encoded_df = encode_tape(
        PRODUCTION, decode_tables(tape(spark, [report(1), *records]), PRODUCTION)
    )
    assert [row.record for row in encoded_df.collect()] == records


def test_children_cannot_be_encoded_without_their_parents(spark):
    with pytest.raises(ValueError, match="without the table of its parent"):
        encode_tape(WELLS, {"wells_completion": table(spark, "wells_completion", {})})


def test_overlapping_fields_cannot_be_encoded(spark):
    with pytest.raises(ValueError, match="overlaps"):
        encode_record(P4, P4.root.extended(Text("lease_prefix", 5, 7)))


@pytest.mark.parametrize(
    "segments, complaint",
    [
        ([Segment("01", "again")], "declared twice"),
        ([Segment("02", "orphan", parent="09")], "undeclared parent"),
        ([Segment("02", "long", fields=(Text("x", 2, 11),))], "longer than a record"),
    ],
)
def test_invalid_formats_are_rejected(segments, complaint):
    with pytest.raises(ValueError, match=complaint):
        TapeFormat("faulty", 10, "01", (Segment("01", "root"), *segments))


def test_identity_fields_must_be_text():
    with pytest.raises(ValueError, match="must be text"):
        Segment(
            "01", "root", fields=(PackedDecimal("number", 2, 7),), identity=("number",)
        )
