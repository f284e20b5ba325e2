import numpy as np
import pytest

from tapewell.llm import neighbours, queries
from tapewell.llm.neighbours import CollisionIndex, nearest_neighbours
from tapewell.operators.relational import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate every score and rank, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        scores, rows = vectors @ vectors[query_id], sorted(
            row for row in results if row.query_id == query_id
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in rows]], reverse=True)
        )
        scores[query_id] = -np.inf
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_collision_counts_match_brute_force():
    vectors = np.random.default_rng(0).standard_normal((300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, 40, seed=1)
    radii = np.linspace(0.1, 3, 20)
    projected = vectors @ index.directions[:, :-1].T
    in_window = (
        abs(projected[:20, None] - projected)
        < neighbours.HALF_WIDTH * radii[:, None, None]
    )
    assert (index.collisions(vectors[:20], radii) == in_window.sum(axis=2)).all()


def test_recall_across_shards_and_query_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 32)) * rng.lognormal(0, 0.4, (3000, 1))
    embeddings = table(spark, enumerate(vectors))
    result_df = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 50 = 0"),
        10,
        shard_size=1000,
        queries_per_block=25,
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 50), 10) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    embeddings = table(
        spark,
        [
            (vec_id, [0.3, 0.4] if vec_id % 3 == 0 else [-0.1, 0.2])
            for vec_id in range(900)
        ],
    )
    result_df = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 3"), 3, shard_size=200
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [-3e30, 0.0]),
        (11, [-3e30, 0.0]),
        (12, [2e-30, 1e-30]),
        (None, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows]),
        "score",
        "rank",
        "dimensions",
    )
    assert collect_sorted_rows(
        nearest_neighbours(embeddings, embeddings, 20), "query_id", "rank", "vec_id"
    ) == [
        (10, 1, 12),
        (10, 2, 11),
        (11, 1, 12),
        (11, 2, 10),
        (12, 1, 10),
        (12, 2, 11),
    ]
    assert nearest_neighbours(table(spark, []), embeddings, 20).count() == 0
    assert nearest_neighbours(embeddings, table(spark, []), 20).count() == 0


def test_recall_on_sample_embeddings(spark, data_root):
    rows = (
        spark.read.parquet(str(data_root / "sf0.1/embeddings.parquet"))
        .orderBy("vec_id")
        .collect()
    )
    results = queries.similar_vectors(spark, str(data_root / "sf0.1")).collect()
    assert (
        compute_recall(
            results,
            np.array([row.embedding for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
