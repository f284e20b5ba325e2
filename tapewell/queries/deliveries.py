"""Queries on raw, possibly corrupt flat file deliveries, stored as chunks in `production_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY, PRODUCTION, PRODUCTION_FILES, production
from tapewell.formats.layout import SEGMENT_KEY
from tapewell.jobs.deliveries import ingest_files, write_delivery
from tapewell.operators.chunks import with_byte_offsets
from tapewell.operators.hierarchy import when_descendant_of
from tapewell.operators.relational import union_all
from tapewell.plans.recovery import recovered_records, stock_balance
from tapewell.queries.workspace import open_site, open_tape
from tapewell.session import run_concurrently
from tapewell.sources.tables import read_table


def validate_tape_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivered files, ingest those whose size matches their records, and return each file's result."""
    store = open_site(spark, data_dir, output_dir).store
    delivery = write_delivery(
        read_table(spark, data_dir, PRODUCTION_FILES), PRODUCTION, store
    )
    return ingest_files(delivery, PRODUCTION, store)


def tape_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from corrupt files, adding their lease and month unless a gap makes these ambiguous.

    In addition to the delivered files, the production tape is read as a single file, which is misaligned
    by its truncated records.
    """
    tape = open_tape(spark, data_dir, PRODUCTION).withColumnRenamed("record", "chunk")
    sources = {
        PRODUCTION_FILES: read_table(spark, data_dir, PRODUCTION_FILES),
        PRODUCTION.tape_name: tape.withColumn("file_name", F.lit(PRODUCTION.tape_name)),
    }

    def recover_source(source: str) -> DataFrame:
        return recovered_records(with_byte_offsets(sources[source]), PRODUCTION).select(
            F.lit(source).alias("source"),
            "file_name",
            "byte_offset",
            SEGMENT_KEY.read(),
            *LEASE_KEY,
            when_descendant_of(PRODUCTION, production.CYCLE, "rpt_cycle_key_yymm"),
            "follows_gap",
            "precedes_gap",
            F.hex("record").alias("record_hex"),
        )

    return union_all(run_concurrently(spark, recover_source, sources).values())


def oil_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closing stock against stock movements for each lease-month in the recovered records."""
    chunks = with_byte_offsets(read_table(spark, data_dir, PRODUCTION_FILES))
    return stock_balance(recovered_records(chunks, PRODUCTION))
