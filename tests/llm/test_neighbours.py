"""Tests for graph-based nearest-neighbour search, checked against brute-force search."""

import math

import numpy as np
import pytest

from railwatch.llm import neighbours, vamana
from railwatch.llm.vamana import GraphSettings
from tests.llm.made_up import table, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("kind", ["even", "varied_lengths", "tight_cluster"])
def test_recall_across_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(1500, 48))
    if kind == "varied_lengths":
        vectors *= rng.lognormal(0, 0.7, (1500, 1))
    if kind == "tight_cluster":
        vectors[::3] = vectors[0] + 0.02 * rng.normal(size=(500, 48))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, shard_vectors=800)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, int(vec_id))
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    actual = neighbours.search(index_df, queries_df, 20, block_queries=40).collect()
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in actual
    )
    if kind == "even":
        exact_df = neighbours.exact_search(index_df, queries_df, 20)
        assert {(row.query_id, row.vec_id) for row in exact_df.collect()} == expected
        assert neighbours.recall(exact_df.filter("rank <= 15"), exact_df) == 0.75


def compute_recall(results_df, vectors, query_ids) -> float:
    """Return recall@20 against brute force. Vector ids are row indices, and every query must have 20 results."""
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores, strict=True)
        for vec_id in np.argsort(-row)[:20]
    }
    actual = {(row.query_id, row.vec_id) for row in results_df.collect()}
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(
    ("dimensions", "stretch", "shard_vectors"),
    [(384, 1, 4096), (64, 1e4, 4096), (64, 1e4, 500)],
)
def test_recall_with_high_dimensions_or_large_norm_outlier(
    spark, dimensions, stretch, shard_vectors
):
    vectors = np.random.default_rng(11).normal(size=(4096, dimensions))
    vectors[7] *= stretch
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, shard_vectors=shard_vectors)
    assert (
        compute_recall(
            neighbours.search(index_df, embeddings_df.filter("vec_id % 40 = 0"), 20),
            vectors,
            range(0, 4096, 40),
        )
        >= 0.93
    )


@pytest.mark.parametrize("n_clusters", [20, 100])
def test_queries_probe_few_cells_regardless_of_cluster_count(spark, n_clusters):
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(n_clusters, 32)), 100, axis=0)
    vectors += 0.3 * rng.normal(size=vectors.shape)
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    index_df = neighbours.build_index(embeddings_df, shard_vectors=200)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index_df.select("cell").distinct().count() >= 0.9 * n_clusters
    assert (
        neighbours.route_queries(index_df, queries_df, 20).count()
        <= 4 * queries_df.count()
    )
    assert (
        compute_recall(
            neighbours.search(index_df, queries_df, 20),
            vectors,
            range(0, len(vectors), 20),
        )
        >= 0.93
    )


def test_later_search_rounds_find_all_neighbours_with_ties_or_small_first_cell(spark):
    vectors = np.random.default_rng(13).choice([-1.0, 1.0], size=(300, 12))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    cell_settings = neighbours.CellSettings(sample_per_cell=4, recall=1.0)
    index_df = neighbours.build_index(
        embeddings_df, shard_vectors=20, cells=cell_settings
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    expected = []
    for query_id in range(0, 300, 10):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:12], 1)
        ]
    assert (
        sorted(
            neighbours.search(index_df, queries_df, 12, cells=cell_settings).collect()
        )
        == expected
    )


def test_beam_is_sorted_by_signed_inner_product_and_padded():
    points = np.array([[-0.5], [0.25], [-1.0], [0.0], [1.0]], np.float32)
    path_graph = np.array([[1], [2], [3], [4], [vamana.NO_NODE]], np.int32)
    beams = vamana.beam_search(
        points, path_graph, np.array([[1.0], [-1.0]], np.float32), beam=6, entries=1
    )
    assert beams.tolist() == [
        [4, 1, 3, 0, 2, vamana.NO_NODE],
        [2, 0, 3, 1, 4, vamana.NO_NODE],
    ]


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [(n, [1.0, 0.0]) for n in range(1, 6)] + [
        (6, [0.5, 3.0]),
        (6, [0.5, 3.0]),
        (7, [-1.0, 1e-300]),
        (8, [1.0, 2.0, 3.0]),
    ]
    rows += [
        (9, None),
        (10, []),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [-math.inf, 1.0]),
    ]
    rows += [(None, [9.0, 9.0])]
    embeddings_df = with_clashing_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "vector", "shard", "score"
    )
    index_df = neighbours.build_index(embeddings_df)
    actual = sorted(
        neighbours.search(
            index_df, embeddings_df.filter("vec_id IN (2, 8, 9, 11, 13)"), 20
        ).collect()
    )
    assert actual == [
        (2, 1, 1, 1),
        (2, 2, 3, 1),
        (2, 3, 4, 1),
        (2, 4, 5, 1),
        (2, 5, 6, 0.5),
        (2, 6, 7, -1),
    ]
    assert (
        sorted(
            neighbours.search(index_df, embeddings_df.filter("vec_id = 2"), 2).collect()
        )
        == actual[:2]
    )


def test_pruning_keeps_diverse_edges_and_higher_relaxation_keeps_more():
    angles = np.radians([0, 10, 14, 100, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_edges(relaxation):
        settings = GraphSettings(degree=4, relaxation=relaxation)
        return vamana.robust_prune(
            points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, -1]]), settings
        )[0].tolist()

    assert prune_edges(1.0) == [1, 4, -1, -1]
    assert prune_edges(1.2) == [1, 4, 3, -1]


def test_empty_table(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert neighbours.search(
        neighbours.build_index(empty_df), single_row_df, 20
    ).isEmpty()
    assert neighbours.search(
        neighbours.build_index(single_row_df), empty_df, 20
    ).isEmpty()
