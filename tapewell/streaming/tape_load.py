"""Load a tape incrementally as its chunks arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapewell.formats import TAPE_SCHEMA
from tapewell.formats.layout import Segment, TapeFormat
from tapewell.operators.records import has_segment_key, filter_complete_records
from tapewell.operators.segments import decode_segment
from tapewell.session import run_concurrently
from tapewell.sources.tables import TableFolder
from tapewell.streaming.arrivals import start
from tapewell.streaming.carry import BatchStateStore


class ChunkOutOfOrderError(Exception):
    """Raised when a chunk arrives out of order. Records already loaded may have the wrong parents."""


def load_chunks(
    chunks: DataFrame,
    tape_format: TapeFormat,
    tables: Sequence[str],
    store: TableFolder,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Decode each chunk and append its rows to the given tables.

    Chunks must arrive in tape order, but may end at any record. The latest record of each parent segment
    is saved as state for the next batch, so child records can resolve parents from any earlier batch,
    and each batch uses the same distributed decoding as a full tape. Each batch writes its own
    partition and overwrites it on retry, making the load idempotent.
    """
    state_store = BatchStateStore(checkpoint)
    parents = tape_format.ancestors_of_any(
        tape_format.tables[table] for table in tables
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = state_store.add_to(
            filter_complete_records(batch_df, tape_format).withColumn(
                "is_new", F.lit(True)
            ),
            batch_id,
        )
        first_new_ordinal, latest_ordinals = _boundary_ordinals(records_df, parents)

        def write_partition(table: str) -> None:
            decoded_df = decode_segment(
                records_df, tape_format, tape_format.tables[table]
            ).filter(F.col("ordinal") >= first_new_ordinal)
            decoded_df.write.mode("overwrite").parquet(
                f"{store.path(table)}/batch={batch_id}"
            )

        run_concurrently(batch_df.sparkSession, write_partition, tables)
        state_store.hand_on(
            records_df.filter(F.col("ordinal").isin(latest_ordinals)).withColumn(
                "is_new", F.lit(False)
            ),
            batch_id,
        )

    return start(chunks.writeStream, load_batch, checkpoint, **trigger)


def read_loaded(store: TableFolder, tape_format: TapeFormat, table: str) -> DataFrame:
    """Read the rows that `load_chunks` has appended to a table so far."""
    schema = StructType(
        [TAPE_SCHEMA["ordinal"], *tape_format.schema(tape_format.tables[table])]
    )
    return store.read(table, schema).select(schema.names)


def _boundary_ordinals(
    records_df: DataFrame, parents: Sequence[Segment]
) -> tuple[int | None, list[int]]:
    """Return the first new ordinal and the ordinals to keep as state: the latest overall and per parent segment."""
    ordinal = F.col("ordinal")
    is_new = F.col("is_new")
    first_new_ordinal, last_processed_ordinal, *latest_ordinals = records_df.agg(
        F.min(F.when(is_new, ordinal)),
        F.max(F.when(~is_new, ordinal)),
        F.max(ordinal),
        *[F.max(F.when(has_segment_key([parent.key]), ordinal)) for parent in parents],
    ).first()
    if (
        None not in (first_new_ordinal, last_processed_ordinal)
        and first_new_ordinal <= last_processed_ordinal
    ):
        raise ChunkOutOfOrderError(
            f"record {first_new_ordinal} arrived after record {last_processed_ordinal}"
        )
    return first_new_ordinal, [value for value in latest_ordinals if value is not None]
