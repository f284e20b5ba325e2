"""Mix data sources to target weights using Poisson resampling."""

from collections.abc import Mapping
from math import ceil, isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.llm.frames import sanitize_text, with_row_index
from tapewell.operators.joins import salted_join
from tapewell.operators.relational import literal_table
from tapewell.session import shuffle_partitions
from tapewell.sources.scratch import stage_with_metrics

MAX_BROADCAST_SOURCES = 100_000
BYTES_PER_BLOCK = 1 << 24
BLOCKS_PER_PARTITION = 16
COPIES_PER_LIST = 4096


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target proportion, then shuffle the documents.

    Proportions follow `weights`; unlisted sources get weight 0. Without weights, each source is weighted by its
    size to the power of `exponent`. The expected output size is `epochs` times the input size. Size is measured
    in bytes of `text` plus one per document, so null and empty texts also count.

    A source's sampling `rate` is its target size divided by its input size. Each document's copy count is drawn
    from a Poisson distribution with that mean, using a hash of `seed`, `doc_id` and `text`, so the output is
    deterministic. Rows keep their columns and gain `rate`, a `copy` number, and a contiguous zero-based
    `position` in the shuffled order. These replace existing columns of the same name. Each partition holds
    contiguous ranges of that order.

    Null is treated as a separate source. Duplicate rows get the same copy count and are adjacent in the output.
    The output is empty if the input is empty or none of its sources has a weight.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    spark = docs.sparkSession
    docs = docs.drop("rate", "copy", "position").withColumn("_source", _source_key())

    sizes = docs.groupBy("_source").agg(
        F.sum(F.octet_length(sanitize_text()) + 1).alias("size")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", exponent))
    else:
        weights_df = literal_table(
            spark, weights.items(), "source string, weight double"
        )
        sizes = sizes.join(
            weights_df.select(_source_key().alias("_source"), "weight"),
            "_source",
            "left",
        ).fillna(0.0)
    sizes, totals = stage_with_metrics(
        sizes, "sources", size=F.sum("size"), weight=F.sum("weight"), n=F.count("*")
    )
    target_size = epochs * (totals["size"] or 0)
    rate = F.col("weight") / (totals["weight"] or 1) * target_size / F.col("size")
    rates = sizes.select("_source", rate.alias("rate"))

    if totals["n"] <= MAX_BROADCAST_SOURCES:
        docs_with_rate = docs.join(F.broadcast(rates), "_source")
    else:
        docs_with_rate = salted_join(docs, rates, ["_source"])
    docs_with_rate = docs_with_rate.withColumn(
        "_draw", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    # Wrap the UDF in explode so that the filter on its result does not start a second Python worker per task.
    copy_count = F.arrow_udf(_poisson_counts, "long")(
        _hash_to_uniform(F.col("_draw")), "rate"
    )
    docs_with_count = docs_with_rate.withColumn(
        "_count", F.explode(F.array(copy_count))
    )

    # Explode the copies in two steps so that a very high rate never builds one huge array.
    chunk_starts = F.sequence(F.lit(0), F.col("_count") - 1, F.lit(COPIES_PER_LIST))
    copies = docs_with_count.filter("_count > 0").withColumn(
        "copy", F.explode(chunk_starts)
    )
    chunk_end = F.least(F.col("copy") + COPIES_PER_LIST, F.col("_count")) - 1
    copies = copies.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))

    sort_key = _hash_to_uniform(F.xxhash64("_draw", "copy"))
    n_blocks = max(
        ceil(target_size / BYTES_PER_BLOCK),
        BLOCKS_PER_PARTITION * shuffle_partitions(spark),
    )
    shuffled = with_row_index(
        copies, "position", sort_key * n_blocks, sort_key, "_draw", "copy", "_source"
    )
    return shuffled.drop("_source", "_draw", "_count").sortWithinPartitions("position")


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds each probability.

    Only counts with non-negligible probability in double precision are tabulated, so any mean is supported.
    """
    if not mean:
        return np.zeros(len(probabilities), np.int64)
    half_width = 10 * mean**0.5 + 20
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_weights = np.append(0, np.cumsum(np.log(mean / counts[1:])))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probabilities, "right")]


def _poisson_counts(probabilities: pa.Array, means: pa.Array) -> pa.Array:
    probabilities = probabilities.to_numpy()
    means = means.to_numpy()
    counts = np.zeros(len(means), np.int64)
    for mean in np.unique(means):
        counts[means == mean] = poisson_quantiles(probabilities[means == mean], mean)
    return pa.array(counts)


def _source_key() -> Column:
    """Build a fixed-size, null-safe join key for `source`, so the source count bounds the broadcast size."""
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
