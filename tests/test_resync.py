"""Test record recovery from corrupt tapes. All corruption in these tests is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tapewell.formats import P4, PRODUCTION, TAPE_FORMATS, WELLS
from tapewell.jobs.repair import QUARANTINE_TABLE, read_damaged_files, repair_tape
from tapewell.operators.relational import literal_table
from tapewell.operators.resync import realign_records
from tapewell.queries.deliveries import tape_resync
from tapewell.queries.tapes import stamp_production_records
from tapewell.sources.tables import read_table
from tapewell.sources.tapes import read_tape
from tests.compare import collect_sorted_rows
from tests.records import well_bore_record, cycle_record, lease_record, record, report


def make_production_records(num_leases: int) -> list[bytes]:
    """Build distinct production records, including remarks, an unknown segment key and an undecodable volume."""
    records = []
    for n in range(num_leases):
        records += [
            lease_record(f"{n:06}"),
            cycle_record("2401", oil_allowable_cycle_bbls=n),
            report(n),
            record(PRODUCTION, "05", code="01", amount=n),
            f"99{n}".ljust(102).encode("cp037"),
            cycle_record("2402", oil_allowable_cycle_bbls=n),
            report(b"\xff" * 5, item_number=f"{n:04}"),
            record(PRODUCTION, "06", code="02", amount=n),
            record(PRODUCTION, "22", remark=f"REMARK A{n}"),
            record(PRODUCTION, "22", remark=f"REMARK B{n}"),
        ]
    return records


def recover_records(
    spark, raw_records: list[bytes], tape_format=PRODUCTION, **options
) -> list[bytes]:
    data = b"".join(raw_records)
    chunks = [
        ("file", offset, data[offset : offset + 7001])
        for offset in range(0, len(data), 7001)
    ]
    chunks = literal_table(
        spark, chunks, "file_name string, byte_offset long, chunk binary"
    )
    return [
        data
        for _, data in collect_sorted_rows(
            realign_records(chunks, tape_format, **options), "byte_offset", "record"
        )
    ]


def resize_records(
    records: list[bytes], size_deltas: dict[int, int], at: int = 12
) -> list[bytes]:
    """Insert or delete bytes at offset `at`; `size_deltas` maps a record index to its change in length."""
    return [
        data[:at] + b"\xf0" * delta + data[at + max(-delta, 0) :]
        for index, data in enumerate(records)
        for delta in [size_deltas.get(index, 0)]
    ]


def without(records: list[bytes], excluded_indices) -> list[bytes]:
    return [data for index, data in enumerate(records) if index not in excluded_indices]


def test_intact_tape_is_read_in_full(spark):
    records = make_production_records(3)[4:-5]
    assert recover_records(spark, records) == records


def test_only_corrupt_records_are_dropped(spark, tmp_path):
    records = make_production_records(12)
    corrupt_records = {
        11: records[11][:20] + records[11][57:],
        42: records[42][:8] + b"\x01\x02\x03" + records[42][8:],
        71: records[71][:80] + bytes(250) + records[71][80:],
        119: records[119][:30],
    }
    raw_records = [
        corrupt_records.get(index, data) for index, data in enumerate(records)
    ]
    (tmp_path / "reel-1").write_bytes(b"".join(raw_records[:58]))
    (tmp_path / "reel-2").write_bytes(b"".join(raw_records[58:]))

    recovered = sorted(read_damaged_files(spark, str(tmp_path), PRODUCTION).collect())
    assert [row.record for row in recovered] == without(records, corrupt_records)
    assert [records.index(row.record) for row in recovered if row.follows_gap] == [
        12,
        43,
        72,
    ]
    assert [records.index(row.record) for row in recovered if row.precedes_gap] == [
        10,
        41,
        70,
        118,
    ]
    assert recovered[56][:2] == ("reel-2", 0)


def test_other_formats_are_repaired_using_their_own_layouts(spark):
    records = []
    for n in range(6):
        records += [
            well_bore_record(f"{n:08}"),
            record(WELLS, "06", code="01", amount=n),
            record(WELLS, "13", latitude=30 + n),
        ]
        records.append(record(WELLS, "04", remark="A FULL RECORD" * 20))
    assert (
        recover_records(spark, [records[0][100:], *records[1:]], WELLS) == records[1:]
    )


def test_digits_resembling_segment_key_are_not_a_record_boundary(spark):
    # Insert two bytes: at offset 2 of every record, the API number looks like a completion segment key.
    records = [well_bore_record(f"02{n:06}") for n in range(10)]
    assert recover_records(
        spark, resize_records(records, {6: 2}, at=50), WELLS
    ) == without(records, {6})


def test_filler_and_segment_key_inside_remark_are_not_a_record_boundary(spark):
    remarks = [
        record(PRODUCTION, "22", remark=f"{n:<30}22 SEE ABOVE") for n in range(200)
    ]
    records = [lease_record(), *remarks, cycle_record()]
    assert recover_records(spark, resize_records(records, {100: -3})) == without(
        records, {100}
    )


@pytest.mark.parametrize("changes", [(-3, 3), (-3, -5)])
@pytest.mark.parametrize("tape_format", [PRODUCTION, P4], ids=lambda fmt: fmt.name)
def test_text_between_two_corrupt_records_is_recovered_without_false_positives(
    spark, tape_format, changes
):
    if tape_format == PRODUCTION:
        records = [
            lease_record(),
            *(record(PRODUCTION, "22", remark=f"REMARK {n:04}") for n in range(200)),
            cycle_record(),
        ]
    else:
        records = [
            data
            for n in range(500)
            for data in (record(P4, "01", lease_nbr=f"{n:06}"), record(P4, "02"))
        ]
    size_deltas = dict(zip((10, len(records) - 12), changes))
    assert recover_records(
        spark, resize_records(records, size_deltas), tape_format
    ) == without(records, size_deltas)


@pytest.mark.parametrize("tape_format", TAPE_FORMATS, ids=lambda fmt: fmt.name)
def test_random_corruption_yields_no_false_positives_regardless_of_block_size(
    spark, data_root, tape_format
):
    raw_records = pq.read_table(
        data_root / f"sf0.01/{tape_format.tape_name}.parquet"
    ).sort_by("ordinal")["record"]
    records = [
        data
        for data in raw_records.to_pylist()
        if len(data) == tape_format.record_length
    ]
    rng = random.Random(1)
    size_deltas = {
        index: rng.choice([-1, 1]) * rng.randint(1, 40)
        for index in range(50, len(records), 97)
    }
    raw_records = [
        resize_records([data], {0: size_deltas.get(index, 0)}, rng.randint(1, 50))[0]
        for index, data in enumerate(records)
    ]

    recovered = recover_records(spark, raw_records, tape_format)
    intact = without(records, size_deltas)
    remaining = iter(intact)
    assert (
        all(data in remaining for data in recovered)
        and len(intact) - len(recovered) <= 0.1 * len(size_deltas) + 2
    )
    assert recovered == recover_records(
        spark, raw_records, tape_format, records_per_block=300
    )


def test_orphaned_children_are_quarantined_instead_of_assigned_to_previous_root(
    spark, tmp_path
):
    records = make_production_records(3)
    (tmp_path / "damaged").write_bytes(b"".join(resize_records(records, {10: -4})))
    repaired_dir = str(tmp_path / "repaired")
    repair_tape(spark, str(tmp_path / "damaged"), repaired_dir, PRODUCTION)
    assert collect_sorted_rows(read_tape(spark, repaired_dir, PRODUCTION)) == list(
        enumerate(records[:10] + records[20:])
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            read_table(spark, repaired_dir, QUARANTINE_TABLE)
        )
    ] == records[11:20]


def test_resync_of_sample_tape_never_assigns_wrong_lease_or_month(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_by_ordinal = {
        row.ordinal: row for row in stamp_production_records(spark, data_dir).collect()
    }
    expected_by_offset, offset = {}, 0
    for ordinal, data in collect_sorted_rows(
        read_table(spark, data_dir, "production_tape")
    ):
        expected_by_offset[offset], offset = expected_by_ordinal.get(
            ordinal
        ), offset + len(data)

    recovered = (
        tape_resync(spark, data_dir).filter("source = 'production_tape'").collect()
    )
    assert len(recovered) > 0.999 * len(expected_by_ordinal) and sum(
        row.lease_nbr is not None for row in recovered
    ) > 0.9 * len(recovered)
    for row in recovered:
        assert all(
            row[name] in (None, expected_by_offset[row.byte_offset][name])
            for name in ("lease_nbr", "rpt_cycle_key_yymm")
        )
