"""Streaming ingestion of Parquet chunks from an inbox directory."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tapewell.sources.scratch import scratch_folder


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream chunks from `inbox_dir`. Each chunk is a file or a directory of files, and must appear atomically."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(inbox_dir)
    )


def start(
    writer: DataStreamWriter,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    **trigger
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint. `on_batch` must be idempotent."""
    writer = writer.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger or {"availableNow": True}).start()


def replay(
    df: DataFrame,
    order_col: Column,
    job: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, in chunks of similar size.

    Chunks are ordered by `order_col`, a non-null integer column. The job stops after each chunk and
    resumes for the next.
    """
    inbox_dir = scratch_folder(df.sparkSession, "inbox")
    percentiles = [index / num_chunks for index in range(1, num_chunks)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    for lower_bound, upper_bound in pairwise([None, *(boundaries or []), None]):
        chunk_df = df if lower_bound is None else df.filter(order_col > lower_bound)
        chunk_df = (
            chunk_df
            if upper_bound is None
            else chunk_df.filter(order_col <= upper_bound)
        )
        chunk_df.write.mode("append").parquet(inbox_dir)
        job(read_inbox(df.sparkSession, inbox_dir, df.schema)).awaitTermination()
