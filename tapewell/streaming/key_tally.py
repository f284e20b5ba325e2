"""Running record counts per segment key, for tracking a tape's progress and detecting unknown keys early."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewell.formats.layout import SEGMENT_KEY, TapeFormat
from tapewell.operators.records import has_segment_key, filter_complete_records
from tapewell.sources.tables import TableFolder
from tapewell.streaming.arrivals import start
from tapewell.streaming.live_table import LiveTable

KEY_COUNTS_TABLE = "key_tally"

# Each batch commits one state file per shuffle partition, so use few partitions for this small query.
KEY_COUNTS_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def tally_keys(
    chunks: DataFrame,
    tape_format: TapeFormat,
    store: TableFolder,
    checkpoint: str,
    **trigger
) -> StreamingQuery:
    """Count records by segment key, overwriting the live table `KEY_COUNTS_TABLE` after each batch.

    Records may arrive in any order. State is bounded to one row per two-byte key, so no watermark is
    needed and late records are never dropped.
    """
    counts_df = (
        filter_complete_records(chunks, tape_format)
        .groupBy(SEGMENT_KEY.raw().alias("record"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("ordinal").alias("first_ordinal"),
            F.max("ordinal").alias("last_ordinal"),
        )
    )
    output_df = counts_df.select(
        SEGMENT_KEY.read(),
        "record_count",
        "first_ordinal",
        "last_ordinal",
        has_segment_key(tape_format.keys).alias("is_known"),
    )

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        LiveTable(store, KEY_COUNTS_TABLE).replace(batch_df)

    return start(
        output_df.writeStream.outputMode("complete"),
        write_counts,
        checkpoint,
        **trigger
    )
