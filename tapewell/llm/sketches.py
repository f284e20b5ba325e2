"""Near-duplicate detection with MinHash sketches (Broder, 1997), without shuffling any text.

Texts that match on an LSH band are candidates, which are then verified on their full sketches. Each text is
compared only with the minimum key in each of its bands, avoiding all-pairs comparison in large duplicate clusters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from tapewell.llm.frames import with_text_metrics
from tapewell.llm.words import NON_WHITESPACE, split_words
from tapewell.operators.joins import splittable_join

SHINGLE_WORDS = 5
SKETCH_SIZE, BAND_SIZE = 64, 4

# Lower bound on the Jaccard similarity of two texts that each have a similarity of 0.8 with a third.
MIN_SIMILARITY = 0.6


def with_minhash_sketch(texts: DataFrame) -> DataFrame:
    """Add a MinHash `sketch` over all word shingles of each `text`, which must be valid and non-null."""
    return with_text_metrics(
        texts, _compute_minhash_sketches, "sketch array<smallint>", F.col("text")
    )


def with_canonical_key(sketch_df: DataFrame, key: str, within: str) -> DataFrame:
    """Replace `sketch` with `original`, the minimum `key` among the row and its detected near-duplicates.

    Keys must be unique. Rows are compared only if their `within` values are equal or both null. Similarity is
    estimated, so pairs near the threshold may be misclassified. The input is scanned several times.
    """
    bands = [
        F.xxhash64(within, F.lit(offset), F.slice("sketch", offset + 1, BAND_SIZE))
        for offset in range(0, SKETCH_SIZE, BAND_SIZE)
    ]
    bands_df = sketch_df.select(key, F.explode(F.array(bands)).alias("band"))
    band_min_keys = (
        bands_df.groupBy("band")
        .agg(F.min(key).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    pairs = splittable_join(bands_df, band_min_keys, ["band"]).filter(
        F.col(key) != F.col("original")
    )
    pairs = (
        pairs.select(key, "original")
        .distinct()
        .join(sketch_df.select(key, "sketch"), key)
    )
    pairs = splittable_join(
        pairs, sketch_df.select(key, "sketch").toDF("original", "other"), ["original"]
    )

    n_equal = F.size(
        F.array_remove(F.zip_with("sketch", "other", lambda a, b: a == b), False)
    )
    matches = (
        pairs.filter(n_equal >= MIN_SIMILARITY * SKETCH_SIZE)
        .groupBy(key)
        .agg(F.min("original").alias("original"))
    )
    return (
        sketch_df.drop("sketch")
        .join(matches, key, "left")
        .withColumn("original", F.coalesce("original", key))
    )


def _compute_minhash_sketches(texts: pa.Array) -> dict[str, pa.Array]:
    """Return the low 16 bits of each text's minimum shingle hash under each of `SKETCH_SIZE` permutations."""
    words = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
    # Pad each text so that one with too few words still produces a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], SHINGLE_WORDS), 0)
    n_shingles = np.maximum(np.diff(words.offsets) - SHINGLE_WORDS + 1, 1)
    positions = concat_ranges(
        words.offsets[:-1] + SHINGLE_WORDS * np.arange(len(texts)), n_shingles
    )
    shingles = window_hashes(padded, SHINGLE_WORDS)[positions]
    starts = lengths_to_offsets(n_shingles)[:-1]

    min_hashes = np.empty((len(texts), SKETCH_SIZE), np.int16)
    for permutation in range(SKETCH_SIZE):
        shingles *= HASH_MULTIPLIER
        min_hashes[:, permutation] = np.minimum.reduceat(shingles, starts).astype(
            np.int16
        )
    return {
        "sketch": pa.ListArray.from_arrays(
            SKETCH_SIZE * np.arange(len(texts) + 1), min_hashes.ravel()
        )
    }
