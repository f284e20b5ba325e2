"""Shared DataFrame utilities for the text operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewell.llm.arrays import batch_slices, lengths_to_offsets
from tapewell.operators.running import running_sum
from tapewell.session import overridden
from tapewell.sources.scratch import stage_result

# Tasks process this much text at a time to keep their arrays small regardless of Spark's batch size.
BATCH_BYTES = 1 << 20
BYTES_PER_ROW = 256

# Without this, Spark keeps a finished job's shuffle files until garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_text_metrics(
    df: DataFrame, metrics_fn: Callable[..., Mapping], schema: str, *inputs: Column
) -> DataFrame:
    """Add the metric columns in `schema`, replacing existing columns of the same name.

    `metrics_fn` receives a small batch of each input, the first of which must be text, and returns a mapping
    of column names to values.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_metrics(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                metrics_fn(*[column[batch_slice] for column in columns]), arrow_schema
            )
            for batch_slice in _text_batch_slices(columns[0])
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Wrap the UDF in explode so that a downstream filter does not evaluate it a second time.
    metrics_df = df.withColumn(
        "_measures", F.explode(F.array(compute_metrics(*inputs)))
    )
    return (
        metrics_df.drop(*spark_schema.names)
        .select("*", "_measures.*")
        .drop("_measures")
    )


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply `batch_fn`, which returns columns by name, to small batches of a DataFrame with a `text` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `BATCH_BYTES` of `text`."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in _text_batch_slices(batch["text"])
    )


def compute_and_checkpoint(
    spark: SparkSession, compute_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Eagerly run a multi-step job, leaving only its final result in the shared checkpoint directory."""
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        return stage_result(spark, compute_fn, label)


def configure_python_worker_memory(spark: SparkSession) -> None:
    """Prevent executor JVMs from starving their Python workers of memory in a long chain of jobs.

    Limits the Arrow batch size for the rest of the session. Also requests garbage collection on each JVM,
    since heap allocated by earlier jobs is only released after a collection.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * BATCH_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    gc_call = F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(n_cores, numPartitions=n_cores).select(gc_call).write.save(
        format="noop", mode="overwrite"
    )


def with_row_index(
    df: DataFrame, name: str, block: Column, *order_by: Column | str
) -> DataFrame:
    """Add a contiguous zero-based row index, ordered by the integer `block` and then by `order_by`.

    Each block is sorted as one window partition and offset by the row count of earlier blocks, so blocks must
    be small. The input is read twice, so it must be deterministic.
    """
    df = df.withColumns(
        {"_block": block.cast("int"), "_order": F.struct(*order_by)}
    ).drop("_size", "_end")
    block_sizes = df.groupBy("_block").agg(F.count("*").alias("_size"))
    block_ends = running_sum(
        block_sizes.withColumn("_end", F.col("_size")), "_block", ["_end"]
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy("_order"))
    indexed = df.join(block_ends, "_block").withColumn(
        name, F.col("_end") - F.col("_size") + row_number - 1
    )
    return indexed.drop("_block", "_order", "_size", "_end")


def collect_distinct_values(df: DataFrame, column: str, max_values: int) -> list:
    """Collect a column's distinct values in ascending order, raising if there are more than `max_values`."""
    values = sorted(
        row[0] for row in df.select(column).distinct().limit(max_values + 1).collect()
    )
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return values


def _text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return batch_slices(lengths_to_offsets(byte_lengths + BYTES_PER_ROW), BATCH_BYTES)
