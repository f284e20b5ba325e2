"""Operators for files stored as rows, each with a binary `chunk`, its `file_name` and its `byte_offset`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.functions.numbers import integer_divide
from tapewell.operators.running import running_sum


def with_byte_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's byte offset within its file, in `ordinal` order. Scales to files of any size."""
    size = F.length("chunk").cast("long")
    end_offsets = running_sum(
        chunks.withColumn("end", size), "ordinal", ["end"], within=["file_name"]
    )
    return end_offsets.select(
        "file_name", (F.col("end") - size).alias("byte_offset"), "chunk"
    )


def split_into_blocks(
    chunks: DataFrame, block_bytes: int, margin: int = 0
) -> DataFrame:
    """Rechunk each file into numbered, fixed-size blocks.

    The `data` of each `block` includes `margin` bytes of overlap on either side. `data_offset` is the file
    offset of the first byte of `data`.
    """
    offset = F.col("byte_offset")
    size = F.length("chunk")
    first_byte = F.greatest(offset - margin, F.lit(0))
    last_byte = offset + size - 1 + margin
    block_ids = F.sequence(
        integer_divide(first_byte, block_bytes), integer_divide(last_byte, block_bytes)
    )
    start = F.greatest(F.col("block") * block_bytes - margin, offset)
    end = F.least((F.col("block") + 1) * block_bytes + margin, offset + size)
    part = F.struct(
        start.alias("start"),
        F.substring("chunk", start - offset + 1, end - start).alias("data"),
    )
    parts = (
        chunks.filter(size > 0)
        .withColumn("block", F.explode(block_ids))
        .withColumn("part", part)
    )
    return parts.groupBy("file_name", "block").agg(
        F.min("part.start").alias("data_offset"),
        F.expr("listagg(part.data) WITHIN GROUP (ORDER BY part.start)").alias("data"),
    )
