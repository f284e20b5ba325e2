"""Deduplication, unions and aggregations that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MERGE_GROUPS = 256


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the lexicographically smallest `value_cols`, with nulls last.

    This is an aggregation, so each task reduces its rows for a hot key to one row before the shuffle.
    The first value column is aggregated separately, so the rest are pruned from the scan and shuffle if unused.
    """
    first_col, *other_cols = value_cols
    value_struct = F.struct(*value_cols)
    has_null = reduce(or_, map(F.isnull, value_cols))
    aggregated = df.groupBy(*keys).agg(
        F.min(first_col).alias(first_col),
        # Null flags widen the rows being sorted, so add them only to structs that contain a null.
        F.min(F.when(~has_null, value_struct)).alias("_complete"),
        F.min(F.when(has_null, _nulls_last(value_struct, value_cols))).alias(
            "_incomplete"
        ),
    )
    min_rows = aggregated.withColumn(
        "_lowest", F.least(_nulls_last(F.col("_complete"), value_cols), "_incomplete")
    )
    return min_rows.select(
        *keys, first_col, *[f"_lowest.{name}" for name in other_cols]
    )


def merge_group_id() -> Column:
    """Assign each partition to one of `MERGE_GROUPS` groups for two-level aggregation.

    Each scan task produces its own sketch or top-N list. Merging these within groups first avoids
    merging them all in a single task, without limiting the parallelism of the scan.
    """
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def bottom_n_rows(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` rows with the smallest values in a unique column, in ascending order."""
    row_number = F.row_number().over(Window.partitionBy("merge_group").orderBy(column))
    candidates = (
        df.select("*", merge_group_id())
        .withColumn("_place", row_number)
        .where(F.col("_place") <= n)
    )
    return candidates.select(df.columns).orderBy(column).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result compares tables by key in one pre-aggregated shuffle, without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, without moving the rows to a single partition."""
    return df.agg(aggregate).scalar()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _nulls_last(struct: Column, fields: Sequence[str]) -> Column:
    """Insert a null flag before each struct field so that nulls sort last."""
    pairs = [
        (F.isnull(struct[name]).alias(f"_no_{name}"), struct[name].alias(name))
        for name in fields
    ]
    return F.struct([column for pair in pairs for column in pair])
