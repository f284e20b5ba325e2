"""Streaming jobs, backfilled from stored tables in chunks with a restart after each chunk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import PRODUCTION, WELLS
from tapewell.queries.workspace import open_tape
from tapewell.session import isolated_session
from tapewell.sources.scratch import scratch_folder
from tapewell.sources.tables import TableFolder, read_tables
from tapewell.streaming.arrivals import replay
from tapewell.streaming.key_tally import (
    KEY_COUNTS_SETTINGS,
    KEY_COUNTS_TABLE,
    tally_keys,
)
from tapewell.streaming.live_table import LiveTable
from tapewell.streaming.monthly_totals import TOTALS_TABLE, total_reports
from tapewell.streaming.tape_load import load_chunks, read_loaded


def stream_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production tape's reports incrementally, forward-filling lease and month across chunk boundaries."""
    store, checkpoint = _new_stream(spark)
    tape = open_tape(spark, data_dir, PRODUCTION)
    table_name = "production_report"
    replay(
        tape,
        F.col("ordinal"),
        lambda chunks: load_chunks(chunks, PRODUCTION, [table_name], store, checkpoint),
    )
    return read_loaded(store, PRODUCTION, table_name)


def stream_tape_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the well bore tape, keeping running counts by segment key, and return the final counts."""
    store, checkpoint = _new_stream(spark)
    tape = open_tape(isolated_session(spark, KEY_COUNTS_SETTINGS), data_dir, WELLS)
    replay(
        tape,
        F.col("ordinal"),
        lambda chunks: tally_keys(chunks, WELLS, store, checkpoint),
    )
    return LiveTable(store, KEY_COUNTS_TABLE).read()


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate oil production by month and district, replaying reports in posting date order."""
    store, checkpoint = _new_stream(spark)
    reports, cycles = read_tables(
        spark, data_dir, "production_report", "production_cycle"
    )
    posting_date = F.coalesce(
        F.concat("posting_year", "posting_month", "posting_day").try_cast("bigint"),
        F.lit(0),
    )
    replay(
        reports,
        posting_date,
        lambda report_stream: total_reports(report_stream, cycles, store, checkpoint),
    )
    return LiveTable(store, TOTALS_TABLE).read()


def _new_stream(spark: SparkSession) -> tuple[TableFolder, str]:
    """Return a new store and checkpoint location, since a backfill starts with no prior state."""
    scratch_dir = scratch_folder(spark, "stream")
    return TableFolder(spark, f"{scratch_dir}/store"), f"{scratch_dir}/checkpoint"
