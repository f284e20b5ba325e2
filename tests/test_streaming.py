import os
import time
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tapewell.formats import PRODUCTION
from tapewell.session import isolated_session, shuffle_partitions
from tapewell.sources.tables import FIXED_SCHEMAS, TableFolder
from tapewell.streaming.arrivals import read_inbox
from tapewell.streaming.key_tally import KEY_COUNTS_TABLE, tally_keys
from tapewell.streaming.live_table import LiveTable
from tapewell.streaming.monthly_totals import TOTALS_TABLE, total_reports
from tapewell.streaming.tape_load import load_chunks, read_loaded
from tests.compare import collect_sorted_rows
from tests.records import (
    cycle_record,
    lease_record,
    to_ordinal_rows,
    record,
    report,
    table,
    write_table,
)


class StreamingHarness:
    """Set up the input directory, output store and checkpoint location for one streaming job."""

    def __init__(self, spark, base_dir, name: str) -> None:
        self.name = name
        self.inbox = base_dir / "inbox"
        self.chunks = 0
        self.inbox.mkdir()
        self.stream = read_inbox(spark, str(self.inbox), FIXED_SCHEMAS[name])
        self.store = TableFolder(spark, str(base_dir / "store"))
        self.checkpoint = base_dir / "checkpoint"

    def deliver(self, rows: list[dict], days_under_way: int = 0) -> None:
        self.chunks += 1
        chunk_dir = self.inbox / str(self.chunks)
        write_table(chunk_dir, self.name, reversed(rows))
        modified_at = time.time() - days_under_way * 86_400
        os.utime(chunk_dir / f"{self.name}.parquet", (modified_at, modified_at))

    def lose_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash after the output is written, so Spark replays the batch."""
        latest_commit = max((self.checkpoint / "commits").glob("[0-9]*"))
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
        latest_commit.unlink()


def test_parent_keys_persist_across_chunks_restarts_and_batch_replay(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "production_tape")
    start_query = partial(
        load_chunks,
        harness.stream,
        PRODUCTION,
        ["production_report"],
        harness.store,
        str(harness.checkpoint),
    )
    rows = to_ordinal_rows(
        [
            lease_record("000001"),
            cycle_record("2401"),
            record(PRODUCTION, "22"),
            report(1),
            lease_record("000002"),
            report(2),
        ]
    )
    for chunk in (rows[:2], rows[2:3], rows[3:5]):
        harness.deliver(chunk)
        start_query().awaitTermination()
    harness.lose_last_commit()
    harness.deliver(rows[5:])
    start_query().awaitTermination()

    loaded_df = read_loaded(harness.store, PRODUCTION, "production_report")
    assert collect_sorted_rows(
        loaded_df, "ordinal", "lease_nbr", "rpt_cycle_key_yymm"
    ) == [(3, "000001", "2401"), (5, "000002", None)]

    harness.deliver(rows[1:2])
    with pytest.raises(
        StreamingQueryException, match="record 1 arrived after record 5"
    ):
        start_query().awaitTermination()


def test_key_counts_include_late_records_and_are_idempotent_on_replay(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "production_tape")
    start_query = partial(
        tally_keys, harness.stream, PRODUCTION, harness.store, str(harness.checkpoint)
    )
    rows = to_ordinal_rows(
        [lease_record(), lease_record()[:9], record(PRODUCTION, "99"), lease_record()]
    )
    harness.deliver(rows[3:])
    start_query().awaitTermination()
    assert collect_sorted_rows(LiveTable(harness.store, KEY_COUNTS_TABLE).read()) == [
        ("01", 1, 3, 3, True)
    ]

    harness.lose_last_commit()
    harness.deliver(rows[:3], days_under_way=400)
    start_query().awaitTermination()
    assert collect_sorted_rows(LiveTable(harness.store, KEY_COUNTS_TABLE).read()) == [
        ("01", 2, 0, 3, True),
        ("99", 1, 2, 2, False),
    ]


def test_monthly_totals_include_late_reports_and_are_idempotent_on_replay(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, "production_report")
    cycles_df = table(
        spark, "production_cycle", {}, *[{"rpt_cycle_key_yymm": "0501"}] * 2
    )
    start_query = partial(
        total_reports, harness.stream, cycles_df, harness.store, str(harness.checkpoint)
    )
    harness.deliver(
        [{"oil_production_bbl": 10}, {"oil_production_bbl": 99, "lease_nbr": "NOSUCH"}]
    )
    start_query().awaitTermination()
    harness.deliver(
        [
            {"oil_production_bbl": 5},
            {"oil_production_bbl": 3, "rpt_cycle_key_yymm": "0501"},
        ]
    )
    start_query().awaitTermination()
    harness.lose_last_commit()
    start_query().awaitTermination()

    totals = collect_sorted_rows(
        LiveTable(harness.store, TOTALS_TABLE).read(),
        "report_month",
        "total_oil_production_bbl",
    )
    assert totals == [(date(2005, 1, 1), 6), (date(2024, 1, 1), 15)]


def test_live_table_stays_readable_across_replacement_and_failed_write(spark, tmp_path):
    live_table = LiveTable(TableFolder(spark, str(tmp_path)), "counts")
    with pytest.raises(FileNotFoundError):
        live_table.read()
    for row_count in range(1, 5):
        live_table.replace(spark.range(row_count))
    previous_snapshot_df = live_table.read()
    live_table.replace(spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        live_table.replace(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    assert (previous_snapshot_df.count(), live_table.read().count()) == (4, 5)


def test_isolated_session_config_does_not_affect_parent_session(spark):
    stream_session = isolated_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (shuffle_partitions(stream_session), shuffle_partitions(spark)) == (3, 8)
