"""All files and data corruption in these tests are synthetic."""

from pathlib import Path

from tapewell.formats import PRODUCTION
from tapewell.jobs import deliveries
from tapewell.jobs.deliveries import ADMITTED_TABLE, ingest_files, write_delivery
from tapewell.queries.deliveries import oil_stock_balance
from tapewell.sources.tables import TableFolder
from tests.compare import collect_sorted_rows
from tests.records import (
    cycle_record,
    split_into_random_chunks,
    lease_record,
    record,
    report,
    table,
    write_table,
)

VALID_TAPE = lease_record() + cycle_record() + report() * 3
FILES = {
    "../clean": VALID_TAPE,
    "cancelling": lease_record()[:-3] + cycle_record() + bytes(3) + report(),
    "cut off": VALID_TAPE[:-2],
    "empty": b"",
}


def test_ingestion_classifies_each_file_and_is_idempotent(spark, tmp_path, caplog):
    store = TableFolder(spark, str(tmp_path))
    chunks_df = table(spark, "production_files", *split_into_random_chunks(FILES))
    delivery = write_delivery(chunks_df, PRODUCTION, store, records_per_part=2)
    ingest_files(delivery, PRODUCTION, store)
    assert collect_sorted_rows(ingest_files(delivery, PRODUCTION, store)) == [
        ("../clean", 510, 5, 0, 0, None, "clean", 5),
        ("cancelling", 306, 3, 0, 1, 102, "suspect", 3),
        ("cut off", 508, 4, 100, 0, None, "rejected", 0),
        ("empty", 0, 0, 0, 0, None, "clean", 0),
    ]
    ingested_rows = collect_sorted_rows(store.read(ADMITTED_TABLE))
    assert len(ingested_rows) == 8 and all(
        FILES[name][offset : offset + 102] == data
        for name, offset, data in ingested_rows
    )
    assert sum(
        part.stat().st_size for part in Path(delivery.folder).glob("*.ebc")
    ) == sum(map(len, FILES.values()))
    assert (
        "rejected 1 files" in caplog.text
        and "admitted 1 files with unknown keys" in caplog.text
    )


def test_file_is_rejected_when_scan_skips_record(spark, tmp_path, monkeypatch):
    original_read = deliveries.read_flat_files
    store = TableFolder(spark, str(tmp_path))
    monkeypatch.setattr(
        deliveries,
        "read_flat_files",
        lambda *args, **kwargs: original_read(*args, **kwargs).filter("ordinal != 3"),
    )
    delivery = write_delivery(
        table(spark, "production_files", *split_into_random_chunks({"a": VALID_TAPE})),
        PRODUCTION,
        store,
    )
    assert collect_sorted_rows(ingest_files(delivery, PRODUCTION, store)) == [
        ("a", 510, 4, 102, 0, None, "rejected", 0)
    ]


def test_stock_is_reconciled_within_root_and_not_across_gaps(spark, tmp_path):
    def build_month_records(
        yymm: str, closing_balance: int, *movements: int | bytes
    ) -> bytes:
        child_records = [
            (
                record(PRODUCTION, "05", amount=-volume)
                if isinstance(volume, int) and volume < 0
                else report(volume)
            )
            for volume in movements
        ]
        return b"".join(
            [cycle_record(yymm, oil_ending_balance_bbl=closing_balance), *child_records]
        )

    first_file_records = [
        build_month_records("2400", 1),
        lease_record(),
        build_month_records("2401", 10, 10),
        build_month_records("2402", 25, 10, 10, -2, -3),
        build_month_records("2403", 20),
        build_month_records("2404", 20, b"\xff" * 5),
        lease_record(),
        build_month_records("2405", 7, b"\x40" * 5),
        build_month_records("2406", 9, 2),
        report()[:60],
        build_month_records("2407", 9),
    ]
    files = {
        "a": b"".join(first_file_records),
        "b": build_month_records("2408", 9)
        + lease_record()
        + build_month_records("2409", 1)
        + build_month_records("2409", 1),
    }
    write_table(tmp_path, "production_files", split_into_random_chunks(files))
    assert [
        row[4:] for row in collect_sorted_rows(oil_stock_balance(spark, str(tmp_path)))
    ] == [
        ("2401", None, 10, 0, 10, None, "unchecked"),
        ("2402", 10, 20, 5, 25, 0, "balanced"),
        ("2403", 25, 0, 0, 20, 5, "unbalanced"),
        ("2404", 20, None, 0, 20, None, "unchecked"),
        ("2405", None, 404040404, 0, 7, None, "unchecked"),
        ("2406", 7, 2, 0, 9, None, "unchecked"),
        ("2409", None, 0, 0, 1, None, "unchecked"),
        ("2409", 1, 0, 0, 1, 0, "balanced"),
    ]
