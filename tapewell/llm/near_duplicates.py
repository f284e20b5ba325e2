"""An exact Jaccard self-join over word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are partitioned into small groups, and the matrix stores the union of each group's shingles.
A query's overlap with that union is an upper bound on its overlap with any member, so members are only
compared in groups that pass the bound.

The matrix is sparse and is read by column: a query only probes groups containing one of its rarest shingles,
which causes no false negatives. Probing runs in two passes to avoid all-pairs comparisons within large clusters
of near-duplicates. First, each query probes the group of each column's most typical document, which links most
near-duplicates. It then probes the remaining groups in those columns, skipping its own connected component.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
    window_hashes,
)
from tapewell.llm.census import Census
from tapewell.llm.frames import compute_and_checkpoint, sanitize_text
from tapewell.llm.words import NON_WHITESPACE, split_words
from tapewell.operators.graphs import connected_components
from tapewell.operators.joins import splittable_join
from tapewell.sources.scratch import stage, stage_with_metrics

TOKENS_PER_GROUP = 1 << 15


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    docs_per_group: int = 8,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of shingles, or by a single shingle of the whole text if it has too few words. Two documents match if the
    Jaccard similarity of their sets is at least `threshold` (inclusive). `component_id` is the smallest
    `doc_id` in the document's connected component of matches.

    Text that is null or has no words has an empty set and matches nothing. A null `doc_id` matches nothing and
    has a null component. Each ID must identify a single text; duplicate rows are preserved. A very long text is
    processed in full, in one shard. Other columns are ignored, and empty input produces empty output.

    `docs_per_group` and `shard_bytes` only tune performance and never change the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))

    def compute_components() -> DataFrame:
        sets = stage(
            _build_shingle_sets(texts, shingle_words, jaccard, shard_bytes),
            "shingle-sets",
        )
        can_match = F.isnotnull("doc_id") & F.isnotnull("fingerprint")
        # Deduplicate identical sets: only the document with the smallest ID is added to the matrix.
        min_ids = stage(
            sets.filter(can_match)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id")),
            "firsts",
        )
        distinct_sets = sets.join(min_ids, ["doc_id", "fingerprint"]).dropDuplicates(
            ["doc_id", "fingerprint"]
        )
        labels = _find_components(
            _assign_groups(stage(distinct_sets, "distinct-sets"), docs_per_group),
            jaccard,
        )

        labelled = min_ids.join(labels, "doc_id", "left")
        labelled = labelled.select(
            "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        clustered = splittable_join(sets.filter(can_match), labelled, ["fingerprint"])
        singletons = sets.filter(~can_match).withColumn("component_id", F.col("doc_id"))
        return clustered.unionByName(singletons).select(
            "doc_id", "n_shingles", "component_id"
        )

    return compute_and_checkpoint(
        docs.sparkSession, compute_components, "near-duplicates"
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold stored as a fraction so that all bounds are exact."""

    numerator: int
    denominator: int

    def could_link(self, overlap, size):
        """Return whether a set of `size` tokens could meet the threshold by sharing `overlap` of them."""
        return overlap * self.denominator >= size * self.numerator

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the largest set size that matches a set of `size` tokens, given `overlap` shared tokens."""
        scaled_overlap = overlap.cast("long") * (self.numerator + self.denominator)
        return F.call_function("div", scaled_overlap, F.lit(self.numerator)) - size


def _build_shingle_sets(
    texts: DataFrame, width: int, jaccard: _JaccardThreshold, shard_bytes: int
) -> DataFrame:
    """Build each document's shingle set and count its `n_shingles`.

    `tokens` holds the shingles shared with other documents, rarest in the corpus first. `typicality` increases
    with the frequency of the set's shingles, and identical sets have the same `fingerprint`. Both `tokens` and
    `fingerprint` are null if the set is empty or shares too few shingles to match another.
    """
    census = Census.of(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shard_bytes
    )

    def count_shingles(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, key_indices = census.keys(np.concatenate(_hash_shingles(shard, width)))
        return keys, np.minimum(np.bincount(key_indices), 255).astype(np.uint8)

    def compute_log_freqs(
        offsets: np.ndarray, _shards: np.ndarray, doc_counts: np.ndarray
    ) -> np.ndarray:
        """Return each shingle's log-scaled document frequency, which is 0 only if it occurs in one document."""
        return (4 * np.log2(segment_sums(doc_counts, offsets))).astype(np.uint8)[
            offsets_to_parent_indices(offsets)
        ]

    def build_shard_sets(shard: pa.Table, log_freqs: np.ndarray) -> pa.Table:
        sets = _hash_shingles(shard, width)
        sizes = np.array([len(tokens) for tokens in sets])
        log_freqs = log_freqs[census.keys(np.concatenate(sets))[1]]
        offsets = lengths_to_offsets(sizes)
        n_shared = segment_sums(log_freqs > 0, offsets)
        fingerprints = [None] * len(sets)
        shared_tokens = [None] * len(sets)
        for row in np.flatnonzero((sizes > 0) & jaccard.could_link(n_shared, sizes)):
            frequency_order = np.argsort(
                log_freqs[offsets[row] : offsets[row + 1]], kind="stable"
            )
            fingerprints[row] = xxhash.xxh3_128_digest(sets[row])
            shared_tokens[row] = sets[row][frequency_order[-n_shared[row] :]].view(
                np.int64
            )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
                "typicality": segment_sums(log_freqs, offsets) / np.maximum(sizes, 1),
            }
        )

    schema = "doc_id long, n_shingles long, fingerprint binary, tokens array<long>, typicality double"
    return census.run(
        texts, count_shingles, compute_log_freqs, build_shard_sets, schema
    )


def _hash_shingles(shard: pa.Table, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(shard["text"].combine_chunks()), NON_WHITESPACE)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _assign_groups(sets: DataFrame, docs_per_group: int) -> DataFrame:
    """Assign each set a `group` by its minimum hash, which similar sets tend to share. Large buckets are salted."""
    sets = sets.select(
        "doc_id",
        "n_shingles",
        "tokens",
        "typicality",
        F.array_min("tokens").alias("family"),
    )
    groups_needed = F.greatest(
        F.count("*") / docs_per_group, F.sum("n_shingles") / TOKENS_PER_GROUP
    )
    group_counts = sets.groupBy("family").agg(F.ceil(groups_needed).alias("n_groups"))
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), F.col("n_groups")))
    return stage(
        splittable_join(sets, group_counts, ["family"]).withColumn("group", group_id),
        "grouped-sets",
    )


def _find_components(sets: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return the `component_id` of each `doc_id` that has at least one match."""
    matrix = sets.groupBy("group").agg(
        F.collect_list(F.struct("doc_id", "n_shingles", "tokens")).alias("members")
    )
    matrix = stage(
        matrix.withColumn("union", F.array_distinct(F.flatten("members.tokens"))),
        "token-group-matrix",
    )

    first_pass = stage(
        _representative_groups(_explode_prefix_tokens(sets, jaccard)), "first-wave"
    )
    labels = connected_components(_open_groups(first_pass, sets, matrix, jaccard)).toDF(
        "doc_id", "component"
    )

    labelled = sets.join(labels, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    second_pass = _cross_component_candidate_groups(
        _explode_prefix_tokens(labelled, jaccard)
    ).join(first_pass, ["doc_id", "group"], "left_anti")
    edges, metrics = stage_with_metrics(
        _open_groups(second_pass, sets, matrix, jaccard), "links", n=F.count("*")
    )
    if metrics["n"]:
        labels = connected_components(edges.union(labels)).toDF("doc_id", "component")

    component_ids = labels.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return splittable_join(labels, component_ids, ["component"]).drop("component")


def _explode_prefix_tokens(sets: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return one row per prefix `token`, i.e. each token that could be the rarest one shared with a matching set.

    The overlap is then limited to that token and those after it, so `reach` bounds the matching set's size.
    """
    size = F.col("n_shingles")
    remaining = F.col("n_tokens") - F.col("place")
    exploded = sets.select(
        "*",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("tokens").alias("place", "token"),
    )
    prefixes = exploded.drop("tokens").filter(
        jaccard.could_link(remaining.cast("long"), size)
    )
    return prefixes.withColumn("reach", jaccard.largest_partner(remaining, size))


def _representative_groups(prefixes: DataFrame) -> DataFrame:
    """For each of a query's prefix tokens, return the group of the most typical document with that prefix token."""
    representatives = prefixes.groupBy("token").agg(
        F.max(F.struct("typicality", "doc_id", "group")).alias("head")
    )
    joined = splittable_join(
        prefixes.select("token", "doc_id"), representatives, ["token"]
    )
    return (
        joined.filter(F.col("doc_id") != F.col("head.doc_id"))
        .select("doc_id", "head.group")
        .distinct()
    )


def _cross_component_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return the groups in which each query could match an equal-sized or larger set from another component.

    Tokens are joined at the component level first, so sets in the same component are never paired.
    """
    prefixes = stage(
        prefixes.select("token", "doc_id", "group", "component", "n_shingles", "reach"),
        "prefixes",
    )
    cells = prefixes.groupBy("token", "group", F.col("component").alias("held_by")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max(F.least("n_shingles", "reach")).alias("largest_query"),
    )
    queries = prefixes.filter("reach >= n_shingles").drop("group")
    component_bounds = queries.groupBy("token", "component").agg(
        F.min("n_shingles").alias("n_shingles"), F.max("reach").alias("reach")
    )
    can_match = (
        "component != held_by AND smallest <= reach AND n_shingles <= largest_query"
    )
    pairs = (
        splittable_join(cells, component_bounds, ["token"])
        .filter(can_match)
        .drop("n_shingles", "reach")
    )
    return (
        splittable_join(queries, pairs, ["token", "component"])
        .filter(can_match)
        .select("doc_id", "group")
        .distinct()
    )


def _open_groups(
    candidates: DataFrame,
    sets: DataFrame,
    matrix: DataFrame,
    jaccard: _JaccardThreshold,
) -> DataFrame:
    """Return edges (`a`, `b`) between queries and matching members of candidate groups that pass the overlap bound."""
    size = F.col("n_shingles")
    queries = sets.select("doc_id", "n_shingles", "tokens")
    pairs = splittable_join(
        splittable_join(candidates, queries, ["doc_id"]), matrix, ["group"]
    )

    def is_match(tokens: Column, other_size: Column) -> Column:
        return other_size <= jaccard.largest_partner(
            F.size(F.array_intersect("tokens", tokens)), size
        )

    min_match_size = F.call_function(
        "div", size * jaccard.numerator, F.lit(jaccard.denominator)
    )
    viable_pairs = pairs.filter(
        is_match(
            F.col("union"),
            F.greatest(F.array_min("members.n_shingles"), min_match_size),
        )
    )
    matches = F.filter(
        "members",
        lambda doc: (doc.doc_id != F.col("doc_id"))
        & is_match(doc.tokens, doc.n_shingles),
    )
    return viable_pairs.select(
        F.col("doc_id").alias("a"), F.explode(matches.doc_id).alias("b")
    )
