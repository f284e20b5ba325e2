"""Data profiling for any table. Every profile except `count_duplicates` uses a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapewell.functions.sql_text import identifier, literal
from tapewell.functions.text import BLANK, anchor_pattern
from tapewell.operators.joins import split_off_hot_keys


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the row count, null count and blank string count for each column."""
    aggregates = []
    for field in df.schema:
        column = identifier(field.name)
        is_blank = (
            f"{column} RLIKE {literal(anchor_pattern(BLANK))}"
            if field.dataType == StringType()
            else "false"
        )
        aggregates.append(
            F.expr(
                f"struct({literal(field.name)} AS column_name, count(*) AS row_count,"
                f" count_if({column} IS NULL) AS null_count, count_if({is_blank}) AS blank_count)"
            )
        )
    return _aggregate_to_rows(df, aggregates)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total rows, duplicate keys and exact duplicate rows. First occurrences do not count as duplicates.

    Identical rows share a key, so one shuffle by key finds both kinds of duplicate. Hot keys would skew that
    shuffle, so they are detected first and counted separately. The input must therefore be deterministic.
    """
    non_hot_df, hot_df = split_off_hot_keys(df, keys)
    counts = _duplicate_counts_by_row(non_hot_df, keys).unionByName(
        _duplicate_counts_by_key(hot_df, keys)
    )
    return counts.agg(*[F.sum(name).alias(name) for name in counts.columns]).fillna(0)


def count_flags(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Return the count and fraction of rows that match each named condition."""
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(flag).alias("n_flagged"),
            F.count("*").alias("n_rows"),
        )
        for name, flag in flags.items()
    ]
    return _aggregate_to_rows(df, counts).withColumn(
        "share", F.try_divide("n_flagged", "n_rows")
    )


def unpivot_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the given columns into `field_name` and `field_value`."""
    return df.unpivot([], list(columns), "field_name", "field_value")


def _duplicate_counts_by_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts per row. Identical rows share a rank, equal to the row number of the first occurrence."""
    window = Window.partitionBy(*keys).orderBy(*df.columns)
    row_number = F.row_number().over(window)
    rank = F.rank().over(window)
    return df.select(
        F.lit(1).alias("row_count"),
        (row_number > 1).cast("int").alias("repeated_keys"),
        (row_number > rank).cast("int").alias("repeated_rows"),
    )


def _duplicate_counts_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts per key. Uses two shuffles, but neither sends all of a key's rows to one task."""
    distinct_rows = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct")
    )
    return key_counts.select(
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - 1).alias("repeated_keys"),
        (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
    )


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even if the input is empty."""
    return df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))
