"""Equi-joins that handle skewed join keys.

Neither join adds a broadcast hint to its inputs: Spark broadcasts a side only if it is below the size threshold.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_INTERVAL = 64

# Keys are counted in a fixed number of hash buckets. A bucket is hot if it needs more than one split. The target
# split size is the larger of MIN_ROWS_PER_PIECE and the table's row count divided by SPLITS_PER_TABLE.
KEY_HASH_BUCKETS = 1 << 18
MIN_ROWS_PER_PIECE = 20_000
SPLITS_PER_TABLE = 1 << 16


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: str | None = None,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys. Intended for inputs with distinct rows.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator
    relies on its partitioning. Joining to a table that was just deduplicated on the join key breaks
    the first condition, and grouping on that key afterwards breaks the second. Adding a hash of the keys
    as an extra join key forces a dedicated shuffle, which restores both.

    The hash adds eight incompressible bytes to every shuffled row. If `salt` names a column on both
    sides, it is used as the extra join key instead, and is also dropped from the result.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            "the keys must have the same types on both sides, or equal keys would hash differently"
        )
    if salt:
        return left.join(right, [*keys, salt], how).drop(salt)
    key_hash = F.xxhash64(*keys)
    left, right = left.withColumn("_key_hash", key_hash), right.withColumn(
        "_key_hash", key_hash
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_right: bool = False,
) -> DataFrame:
    """Join with salting to handle heavily duplicated rows on the left side, or on both sides with `salt_right`.

    AQE detects skew by compressed size, so it misses skew caused by duplicates. This join spreads the rows of each
    hot key across salt values and replicates the matching rows for each value; all other keys are joined
    normally. The plan is lazy and does not depend on the input size. A salted side is
    read twice, so it must be deterministic.
    """
    if how != "inner" and (salt_right or how not in ("left", "left_semi", "left_anti")):
        raise ValueError(f"a {how} join would keep the repeats of an unmatched row")
    hot_keys = find_hot_keys(left, keys).select(
        "slot", F.col("pieces").alias("left"), F.lit(1).alias("right")
    )
    if salt_right:
        by_bucket = hot_keys.union(
            find_hot_keys(right, keys).select("slot", F.lit(1), "pieces")
        ).groupBy("slot")
        # If a key is hot on both sides, split the side that needs more splits and replicate the other.
        max_splits = F.max(
            F.struct(F.greatest("left", "right"), "left", "right")
        ).alias("cut")
        hot_keys = by_bucket.agg(max_splits).select("slot", "cut.left", "cut.right")
    hot_keys = hot_keys.select(
        F.col("slot").alias("_hot_key"), F.struct("left", "right").alias("_pieces")
    )
    left = _add_salt(left, keys, hot_keys, "left", "right")
    right = _add_salt(right, keys, hot_keys, "right", "left")
    return splittable_join(left, right, keys, how, salt="_salt")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hash bucket (`slot`) that needs more than one split, with its split count (`pieces`).

    There are at most `KEY_HASH_BUCKETS` counts regardless of table size, so they can be summed in one task and
    broadcast. Rows read directly from Parquet are sampled by file row index; other inputs are counted in full.
    The result is deterministic in both cases.
    """
    row_index = _file_row_index(rows)
    sampled = (
        rows
        if row_index is None
        else rows.filter(F.hash(row_index) % SAMPLE_INTERVAL == 0)
    )
    estimated_rows = F.count("*") * (1 if row_index is None else SAMPLE_INTERVAL)
    bucket_sizes = sampled.groupBy(_slot(keys).alias("slot")).agg(
        estimated_rows.alias("size")
    )
    rows_per_split = F.sum("size").over(Window.partitionBy()) / SPLITS_PER_TABLE
    n_splits = F.ceil(
        F.col("size") / F.greatest(rows_per_split, F.lit(MIN_ROWS_PER_PIECE))
    ).cast("int")
    return bucket_sizes.select("slot", n_splits.alias("pieces")).filter("pieces > 1")


def split_off_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (non-hot, hot) using `find_hot_keys`. Rows with the same key, even null, stay together."""
    hot_keys = F.broadcast(
        find_hot_keys(rows, keys).select(F.col("slot").alias("_hot_key"))
    )
    is_hot = _slot(keys) == F.col("_hot_key")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def _slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_HASH_BUCKETS))


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    this_side: str,
    other_side: str,
) -> DataFrame:
    """Add `_salt`: rows of keys split on `this_side` get one value; rows of keys split on `other_side` get all values.

    The salt is derived from the file row index, falling back to the partition ID, so duplicate rows are spread out.
    Unlike a random number, both stay the same when tasks are retried after an executor is lost.
    """
    row_index = _file_row_index(rows)
    rows = rows.withColumn(
        "_salt", F.hash(F.spark_partition_id() if row_index is None else row_index)
    )
    rows = rows.drop(*hot_keys.columns).join(
        F.broadcast(hot_keys), _slot(keys) == F.col("_hot_key"), "left"
    )
    n_splits, n_replicas = (
        F.coalesce(F.col("_pieces")[side], F.lit(1)) for side in (this_side, other_side)
    )
    salt = F.pmod("_salt", n_splits)
    return rows.withColumn(
        "_salt", F.explode(F.sequence(salt, salt + n_replicas - 1))
    ).drop(*hot_keys.columns)


def _file_row_index(rows: DataFrame) -> Column | None:
    """Return each row's index within its Parquet file, or None if the rows are not read directly from Parquet."""
    try:
        row_index = rows.metadataColumn("_metadata")["row_index"]
        rows.select(row_index)
    except AnalysisException:
        return None
    return row_index
