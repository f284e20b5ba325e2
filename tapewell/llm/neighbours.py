"""Approximate maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query if
it falls into a window centred on the query's projection. Widening the windows searches a larger radius
without rehashing. Vectors that reach the collision threshold become candidates and are scored exactly.

Each pair of vector shard and query block is indexed and searched independently, and the per-shard top-k results
are merged. Shards are hash-partitioned by id, so dense clusters and duplicate embeddings do not cause skew.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewell.llm.arrays import concat_ranges

# Distances are between points on the unit sphere. A window extends HALF_WIDTH radii to either side of the query.
RADIUS_GROWTH = sqrt(2)
HALF_WIDTH = 1.15
QUERY_BATCH_SIZE = 16


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    n_projections: int = 160,
    miss_rate: float = 0.08,
    shard_size: int = 8192,
    queries_per_block: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact inner product in
    double precision, and ties go to the smaller id. A query never matches its own id, and gets all candidates if
    there are no more than `k`. Each true neighbour is missed with a probability of at most about `miss_rate`.

    Rows are dropped if the id is null or the vector is null, empty, zero, or contains a null or non-finite value.
    Only vectors of the same dimension are compared. An id must identify a single vector; duplicate rows count
    once. Empty input returns an empty DataFrame.
    """
    vectors_df = _filter_valid_vectors(vectors_df)
    queries_df = _filter_valid_vectors(queries_df)
    n_shards = ceil(vectors_df.count() / shard_size) or 1
    n_blocks = ceil(queries_df.count() / queries_per_block) or 1
    vectors_df = vectors_df.withColumn(
        "shard", _hash_partition_id(n_shards)
    ).withColumn("block", _explode_partition_ids(n_blocks))
    queries_df = queries_df.withColumn(
        "shard", _explode_partition_ids(n_shards)
    ).withColumn("block", _hash_partition_id(n_blocks))

    search = _NeighbourSearch(k, n_projections, miss_rate, seed)
    group_keys = ("dimensions", "shard", "block")
    cogrouped = vectors_df.groupBy(*group_keys).cogroup(queries_df.groupBy(*group_keys))
    candidates_df = cogrouped.applyInArrow(
        lambda shard, block: search.run(shard, block),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class CollisionIndex:
    """An LSH index that stores the sorted random projections of one shard.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by appending a coordinate (Neyshabur and
    Srebro, 2015). The nearest neighbours of a unit query are then the vectors with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, n_projections: int, seed: int) -> None:
        norms = _l2_norms(vectors)
        self.scale = norms.max()
        self.directions = np.random.default_rng(seed).standard_normal(
            (n_projections, vectors.shape[1] + 1)
        )
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.centroid, projections = (
            augmented.mean(axis=0),
            self.directions @ augmented.T,
        )
        order = np.argsort(projections, axis=1)
        self.sorted_projections = np.take_along_axis(projections, order, axis=1)
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.places, order, np.arange(len(vectors)), axis=1)

    def first_radii(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return initial radii of half each query's RMS distance to the vectors, so chance collisions are rare."""
        return np.sqrt(np.maximum(2 - 2 * unit_queries @ self.centroid[:-1], 1e-6)) / 2

    def collisions(self, unit_queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls inside the query's window."""
        centres = self.directions[:, :-1] @ unit_queries.T
        half_widths = HALF_WIDTH * radii
        window_starts = self._places_of(centres - half_widths)
        window_sizes = self._places_of(centres + half_widths) - window_starts
        counts = np.zeros(
            (len(radii), self.places.shape[1]), np.min_scalar_type(len(self.places))
        )
        for batch_start in range(0, len(radii), QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + QUERY_BATCH_SIZE)
            for ranks, start, size in zip(
                self.places, window_starts[:, batch, None], window_sizes[:, batch, None]
            ):
                # Ranks are unsigned, so those before the window wrap around and one comparison checks both bounds.
                counts[batch] += (ranks - start < size).view(np.uint8)
        return counts

    def _places_of(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(np.searchsorted, self.sorted_projections, values)),
            self.places.dtype,
        )


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    n_projections: int
    miss_rate: float
    seed: int

    @property
    def threshold(self) -> int:
        """The collision count that a vector exactly at the search radius reaches with probability 1 - `miss_rate`."""
        collision_prob = 2 * NormalDist().cdf(HALF_WIDTH) - 1
        mean = self.n_projections * collision_prob
        return int(
            NormalDist(mean, sqrt(mean * (1 - collision_prob))).inv_cdf(self.miss_rate)
        )

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Return the top-k neighbours in the shard for each query in the block."""
        query_ids = np.zeros(0, np.int64)
        vec_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        if len(shard) and len(block):
            (vec_ids, vectors), (query_ids, queries) = _to_ids_and_matrix(
                shard
            ), _to_ids_and_matrix(block)
            scores, is_top_k = self.search(
                vectors, queries, skipped=query_ids[:, None] == vec_ids
            )
            query_idx, vec_idx = np.nonzero(is_top_k)
            counts = np.bincount(query_idx)
            top = np.lexsort((-scores[query_idx, vec_idx], query_idx))[
                concat_ranges(counts.cumsum() - counts, counts.clip(0, self.k))
            ]
            query_ids = query_ids[query_idx[top]]
            vec_ids = vec_ids[vec_idx[top]]
            top_scores = scores[query_idx[top], vec_idx[top]]
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": top_scores})

    def search(
        self, vectors: np.ndarray, queries: np.ndarray, skipped: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand each query's search radius until it covers the k-th best candidate or no vectors remain to score.

        Return the score matrix and a mask of the scored candidates that are at least as good as the k-th best.
        """
        index = CollisionIndex(vectors, self.n_projections, self.seed)
        norms = _l2_norms(queries)
        scores = np.full(skipped.shape, -np.inf)
        is_visited = skipped.copy()
        unit_queries = queries / norms[:, None]
        active = np.arange(len(queries))
        radii = index.first_radii(unit_queries)
        kth_best = np.full(len(queries), -np.inf)
        while len(active):
            is_candidate = (
                index.collisions(unit_queries[active], radii) >= self.threshold
            )
            for query_idx, is_new in zip(active, is_candidate & ~is_visited[active]):
                new_idx = np.flatnonzero(is_new)
                scores[query_idx, new_idx], is_visited[query_idx, new_idx] = (
                    vectors[new_idx] * queries[query_idx]
                ).sum(axis=1), True
                if (
                    len(visited_scores := scores[query_idx, is_visited[query_idx]])
                    >= self.k
                ):
                    kth_best[query_idx] = np.partition(visited_scores, -self.k)[-self.k]

            distances = np.sqrt(
                np.maximum(2 - 2 * (kth_best / norms)[active] / index.scale, 0)
            )
            should_expand = ~(distances <= radii) & ~is_visited[active].all(axis=1)
            active = active[should_expand]
            radii = np.fmin(radii * RADIUS_GROWTH, distances)[should_expand]
        return scores, is_visited & ~skipped & (scores >= kth_best[:, None])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a matrix."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices],
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, avoiding overflow and underflow from squaring."""
    return np.hypot.reduce(vectors, axis=1, initial=0)
