"""Running aggregates over a global ordering, without a single-partition sort.

Spark evaluates a window with ORDER BY but no PARTITION BY in a single task. To avoid this, rows are split
into blocks of adjacent positions. Each block gets a seed row holding the aggregate of all preceding blocks,
computed recursively, and is then evaluated as its own window partition. This takes one shuffle of the rows
and no joins or broadcasts. Blocks depend only on position, so skewed values cannot increase their size.

Aggregates restart for each group of the `within` columns, if given. `position` must be a non-null integer
that is unique within each group. The input is read twice, so it must be deterministic.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tapewell.functions.sql_text import identifier
from tapewell.session import partition_bytes

# Position bits consumed at each recursion level. The top level gets the remaining 16 of 64 bits, so a window
# partition never exceeds 2^17 rows plus a seed row, regardless of the number or sparsity of positions.
BLOCK_BITS = (14, 17, 17)
BLOCK_BITS_FOR_INT = (16,)

MIN_ROWS_PER_TASK = 4096


class _Aggregate(NamedTuple):
    """SQL templates for an order-independent block aggregate and its cumulative window equivalent."""

    of_block: str
    so_far: str


_LAST = _Aggregate(
    "max_by({value}, if({value} IS NULL, NULL, {position}))", "last({value}, true)"
)
_SUM = _Aggregate("sum({value})", "sum({value})")


def forward_fill(
    df: DataFrame,
    position: str,
    columns: Sequence[str],
    include_current: bool = True,
    block_bits: Sequence[int] | None = None,
    within: Sequence[str] = (),
    row_bytes: int | None = None,
) -> DataFrame:
    """Replace each of `columns` with its last non-null value up to the current row.

    Spark sizes partitions by compressed bytes, so highly compressible data can leave a task with too many rows to sort.
    If `row_bytes` (estimated in-memory row size) is set, the input is counted eagerly and partitioned by that size instead.
    """
    num_partitions = _task_count(df, row_bytes) if row_bytes else None
    return _running_aggregate(
        df,
        position,
        columns,
        _LAST,
        include_current,
        block_bits or _default_block_bits(df, position),
        within,
        num_partitions,
    )


def running_sum(
    df: DataFrame,
    position: str,
    columns: Sequence[str],
    block_bits: Sequence[int] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Replace each of `columns` with its cumulative sum, including the current row."""
    return _running_aggregate(
        df,
        position,
        columns,
        _SUM,
        True,
        block_bits or _default_block_bits(df, position),
        within,
    )


def _default_block_bits(df: DataFrame, position: str) -> Sequence[int]:
    """Use only as many levels as the position column's type requires, since each adds two short stages."""
    return (
        BLOCK_BITS_FOR_INT
        if df.schema[position].dataType == IntegerType()
        else BLOCK_BITS
    )


def _task_count(df: DataFrame, row_bytes: int) -> int:
    """Return a task count that meets the session's partition size and uses every core, capped for small inputs."""
    spark, row_count = df.sparkSession, df.count()
    target_tasks = max(
        ceil(row_count * row_bytes / partition_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return min(target_tasks, row_count // MIN_ROWS_PER_TASK + 1)


def _running_aggregate(
    df: DataFrame,
    position: str,
    columns: Sequence[str],
    aggregate: _Aggregate,
    include_current: bool,
    block_bits: Sequence[int],
    within: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    position_sql = identifier(position)

    def build_column_exprs(template: str) -> dict[str, Column]:
        return {
            name: F.expr(template.format(value=identifier(name), position=position_sql))
            for name in columns
        }

    def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
        # Seed rows have a null position, so they sort first in their block.
        frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
        partition_clause = (
            f"PARTITION BY {', '.join(map(identifier, partition_cols))}"
            if partition_cols
            else ""
        )
        frame = f"ORDER BY {{position}} NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return df.withColumns(
            build_column_exprs(f"{aggregate.so_far} OVER ({partition_clause} {frame})")
        )

    if not block_bits:
        return apply_window(df, *within)

    block_col = f"_block_{len(block_bits)}"
    df = df.withColumn(
        block_col, F.expr(f"shiftright(bigint({position_sql}), {block_bits[0]})")
    )
    block_aggs = [
        expr.alias(name)
        for name, expr in build_column_exprs(aggregate.of_block).items()
    ]
    block_summaries = df.groupBy(*within, block_col).agg(*block_aggs)
    seeds = _running_aggregate(
        block_summaries, block_col, columns, aggregate, False, block_bits[1:], within
    )
    seeded_df = df.unionByName(seeds, allowMissingColumns=True)
    if num_partitions:
        seeded_df = seeded_df.repartition(num_partitions, *within, block_col)
    return (
        apply_window(seeded_df, *within, block_col)
        .filter(f"{position_sql} IS NOT NULL")
        .drop(block_col)
    )
