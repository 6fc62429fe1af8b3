import numpy as np
import pytest

from quayhouse.llm.graph_index import (
    GraphConfig,
    build_graph,
    insertion_order,
    robust_prune,
    search_graph,
)
from quayhouse.llm.neighbours import build_index
from quayhouse.llm.queries import nearest_neighbours
from tests.llm.made_up import sample_folder, read_sample_rows


def find_neighbours_brute_force(vectors: dict, k: int):
    """Yield the exact top-k (query ID, rank, neighbour ID, inner product) tuples for each ID divisible by 20."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in sorted(ids[ids % 20 == 0].tolist()):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        )


def generate_vectors(kind):
    rng = np.random.default_rng(19)
    noise = rng.normal(size=(4000, 48))
    return {
        "spread": noise,
        "unequal lengths": noise * rng.lognormal(0, 1, (4000, 1)),
        "clusters": rng.normal(size=(40, 48))[rng.integers(40, size=4000)] + noise / 5,
        "a third nearly equal": np.where(
            np.arange(4000)[:, None] % 3, noise, noise[0] + noise / 100
        ),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["spread", "unequal lengths", "clusters", "a third nearly equal"]
)
def test_single_graph_recall(kind):
    vectors = generate_vectors(kind)[200:]
    queries = generate_vectors(kind)[:200]
    vectors = vectors[insertion_order(vectors)]
    approx_neighbours, _ = search_graph(
        vectors, build_graph(vectors, GraphConfig()), queries, 128
    )
    exact_neighbours = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_neighbours, approx_neighbours)
            ]
        )
        >= 0.95
    )


def test_pruning_keeps_edges_in_different_directions():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 5], [9, 0]], np.float32)

    def prune_candidates(relaxation):
        return robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, 2, 1, 1, 0, -1]]),
            GraphConfig(4, 8, relaxation),
        )[0].tolist()

    assert prune_candidates(1.0) == [1, 3, -1, -1] and prune_candidates(1.2) == [
        1,
        3,
        4,
        -1,
    ]


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    exact_scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in find_neighbours_brute_force(vectors, 20)
    }
    results = nearest_neighbours(spark, sample_folder("sf0.1")).collect()
    assert len(results) == len(exact_scores)
    assert sum(
        exact_scores.get((row.query_id, row.vec_id)) == row.score for row in results
    ) >= 0.97 * len(exact_scores)


@pytest.mark.parametrize("k", [5, 400])
def test_small_shards_match_brute_force_on_edge_case_rows(spark, k):
    rng = np.random.default_rng(20)
    vectors = {
        vec_id: rng.integers(-3, 4, 3).tolist() if vec_id % 3 else [3, 3, 3]
        for vec_id in range(-40, 200)
    }
    vectors = {
        vec_id: [*map(float, vector)]
        for vec_id, vector in vectors.items()
        if any(vector)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
        [1.0, float("-inf"), 1.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (300, [2.0]),
        (None, [9.0] * 3),
        *((400 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    ).selectExpr("*", "1 AS vector", "2 AS shard")
    results = (
        build_index(embeddings_df, shard_rows=60)
        .search(embeddings_df.where("vec_id % 20 = 0"), k, block_queries=7)
        .collect()
    )
    assert sorted(map(tuple, results)) == list(
        find_neighbours_brute_force(vectors | {300: [2.0, 0.0, 0.0]}, k)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert build_index(embeddings_df).search(embeddings_df).isEmpty()
