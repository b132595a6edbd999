import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import queries
from kerbside.llm.neighbours import build_index, search_index
from kerbside.llm.proximity_graph import GraphConfig, robust_prune
from tests.support import by, create_df


def vectors(spark, pairs):
    records = [
        {"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in pairs
    ]
    return create_df(
        spark,
        "vec_id bigint, embedding array<double>, shard string, dimensions string, score int",
        records,
    )


def compute_recall(result_df, embeddings: np.ndarray, query_ids: range) -> float:
    """Return recall@5 against exact search, also asserting that scores are correct and in descending order."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    neighbours = by(result_df, "query_id", "rank")
    hits = 0
    assert neighbours.keys() == {
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    }
    for query_id in query_ids:
        similarities = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -2,
            unit_vectors @ unit_vectors[query_id],
        )
        ids, scores = (
            [neighbours[query_id, rank][name] for rank in range(1, 6)]
            for name in ("vec_id", "score")
        )
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids].tolist(), abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5].tolist()))
    return hits / (5 * len(query_ids))


def test_pruning_keeps_edges_in_different_directions():
    angles = np.radians([0, 10, 12, 15, -30, 100])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[5, 4, 3, 2, 1, 0]])
    assert robust_prune(
        points, node, candidates, GraphConfig(4, relaxation=1.0)
    ).tolist() == [[1, 4, 0, 0]]
    assert robust_prune(
        points, node, candidates, GraphConfig(4, relaxation=1.2)
    ).tolist() == [[1, 4, 5, 0]]


def test_recall_across_shards_and_query_blocks_with_dense_cluster(spark):
    rng = np.random.default_rng(7)
    embeddings = rng.normal(size=(6000, 48)) * rng.uniform(0.1, 10, (6000, 1))
    embeddings[::3] = embeddings[0] + rng.normal(0, 0.01, (2000, 48))
    vectors_df = vectors(spark, enumerate(embeddings))
    index_df = build_index(vectors_df, shard_vectors=2000)
    assert tuple(
        index_df.agg(F.sum(F.size("vec_ids")), F.count_distinct("shard")).first()
    ) == (6000, 3)
    result_df = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), 5, block_queries=50
    )
    assert compute_recall(result_df, embeddings, range(0, 6000, 50)) >= 0.95


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    pairs = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 1),
        (7, [-1e300, 0.0]),
    ]
    pairs += [(vec_id, [3.0, 4.0]) for vec_id in range(40, 10, -1)] + [
        (50, [1.0, 0.0, 0.0]),
        (51, [0.0, 2.0, 0.0]),
    ]
    vectors_df = vectors(spark, pairs)
    result_df = search_index(
        build_index(vectors_df, shard_vectors=12),
        vectors_df.filter("vec_id < 8 OR vec_id = 50"),
        3,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *((0, rank, 10 + rank, 1.0) for rank in (1, 2, 3)),
        *(
            (7, rank, vec_id, pytest.approx(-0.6))
            for rank, vec_id in ((1, 0), (2, 11), (3, 12))
        ),
        (50, 1, 51, 0.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search_index(
            build_index(vectors(spark, [])), vectors(spark, [(0, [1.0])]), 5
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, data_dir, sql):
    embeddings = np.array(
        [row["embedding"] for row in sql("FROM embeddings ORDER BY vec_id")]
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, data_dir),
            embeddings,
            range(0, len(embeddings), 50),
        )
        >= 0.95
    )
