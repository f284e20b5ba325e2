"""Exact and approximate quantiles of an integer column. Both return `quantile`, the column, and `value_count`."""

from collections.abc import Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.functions.numbers import integer_divide
from tapewell.operators.relational import merge_group_id, global_aggregate
from tapewell.operators.running import running_sum


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[str]) -> DataFrame:
    """Compute exact quantiles with linear interpolation, ignoring nulls.

    Spark's `percentile` merges all distinct values in one task. This instead ranks the distinct values with a
    cumulative count and interpolates between the two values around each quantile's position.
    """
    counts = df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("up_to"))
    ranked = running_sum(counts, column, ["up_to"]).withColumn(
        "n", global_aggregate(counts, F.sum("up_to"))
    )

    def interpolate(q: str) -> Column:
        position = F.lit(Decimal(q)) * (F.col("n") - 1)
        lower = F.min(F.when(F.col("up_to") > F.floor(position), F.col(column))).cast(
            "double"
        )
        upper = F.min(F.when(F.col("up_to") > F.ceil(position), F.col(column)))
        return lower + (upper - lower) * F.max((position % 1).cast("double"))

    summary = ranked.agg(
        F.array([interpolate(q) for q in quantiles]).alias("values"),
        F.max("n").alias("n"),
    )
    return _explode_quantiles(summary, column, quantiles)


def approximate_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute approximate quantiles in one pass, with ranks accurate to `rank_error` times the row count.

    Each group of tasks builds a sketch and reduces it to equally weighted values at evenly spaced ranks. Each of
    these two steps uses half the error budget. The quantiles of the weighted values are then computed exactly.
    """
    n_points = ceil(1 / rank_error)
    probs = F.split(
        F.lit(",".join(str((i + 0.5) / n_points) for i in range(n_points))), ","
    ).cast("array<double>")
    sketches = df.select(column, merge_group_id()).dropna().groupBy("merge_group")
    sketches = sketches.agg(
        F.percentile_approx(column, probs, 2 * n_points).alias("spaced"),
        F.count("*").alias("n"),
    )
    weights = (
        sketches.withColumn(column, F.explode("spaced"))
        .groupBy(column)
        .agg(F.sum("n").alias("up_to"))
    )
    ranked = running_sum(weights, column, ["up_to"]).withColumn(
        "total", global_aggregate(weights, F.sum("up_to"))
    )

    values = [
        F.min(
            F.when(F.col("up_to") >= F.lit(Decimal(q)) * F.col("total"), F.col(column))
        )
        for q in quantiles
    ]
    value_count = integer_divide(F.max("total"), n_points)
    summary = ranked.agg(
        F.array(values).cast("array<bigint>").alias("values"), value_count.alias("n")
    )
    return _explode_quantiles(summary, column, quantiles)


def _explode_quantiles(
    summary: DataFrame, column: str, quantiles: Sequence[str]
) -> DataFrame:
    results = [
        F.struct(F.lit(q).alias("quantile"), F.get("values", index).alias(column))
        for index, q in enumerate(quantiles)
    ]
    return summary.select(
        F.inline(F.array(results)), F.coalesce("n", F.lit(0)).alias("value_count")
    )
