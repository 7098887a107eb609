"""Tests that graph-based approximate nearest neighbour search has high recall and exact scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lakeferry.llm import queries
from lakeferry.llm.neighbours.graph import Graph, robust_prune
from lakeferry.llm.neighbours.index import build_index
from tests.llm.corpus import read_stored_rows
from tests.support import make_dataframe, collect_tuples

SCHEMA = "vec_id long, embedding array<float>"


def recall(results, rows):
    """Return recall@5 against brute-force search, also asserting valid ranks and cosine scores."""
    ids, vectors = zip(*sorted(rows))
    assert list(ids) == list(range(len(ids)))
    vectors = np.array(vectors, np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits, query_ids = 0, range(0, len(ids), 50)
    for query_id in query_ids:
        _, ranks, neighbour_ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        similarities = vectors @ vectors[query_id]
        similarities[query_id] = -2
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(neighbour_ids)], abs=1e-12)
        hits += len(set(neighbour_ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


def test_nearest_neighbours_query_has_high_recall(spark, sample_folder):
    results = collect_tuples(queries.nearest_neighbours(spark, sample_folder))
    assert (
        recall(
            results,
            read_stored_rows(sample_folder, "embeddings", "vec_id", "embedding"),
        )
        >= 0.95
    )


def test_sharded_index_has_high_recall_with_dense_cluster(spark):
    vectors = np.random.default_rng(0).normal(size=(6_000, 48))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_dataframe(spark, rows, SCHEMA)
    index = build_index(vectors_df, shard_vectors=2_000)
    assert index.nodes.count() == len(rows)
    result = index.search(vectors_df.where("vec_id % 50 = 0"), block_queries=70)
    assert recall(collect_tuples(result), rows) >= 0.95


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    duplicates = [(n, [1, 1]) for n in (*range(100, 10, -1), 11)]
    rows = [
        *enumerate(invalid_vectors),
        *duplicates,
        (None, [1, 1]),
        (200, [1, 0, 0]),
        (201, [-2, 0, 0]),
    ]
    vectors_df = make_dataframe(spark, rows, SCHEMA).withColumns(
        {"vector": lit(1), "shard": lit(2)}
    )
    queries_df = vectors_df.where("vec_id NOT BETWEEN 13 AND 199")
    result = build_index(vectors_df, shard_vectors=40).search(queries_df)
    neighbours = {
        11: (12, 13, 14, 15, 16),
        12: (11, 13, 14, 15, 16),
        200: (201,),
        201: (200,),
    }
    expected = [
        (query_id, *ranked)
        for query_id, ids in neighbours.items()
        for ranked in enumerate(ids, 1)
    ]
    assert sorted(collect_tuples(result, "query_id", "rank", "vec_id")) == expected


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    for vectors_df in (
        make_dataframe(spark, rows, SCHEMA) for rows in ([], [(0, [1, 2])])
    ):
        assert build_index(vectors_df).search(vectors_df).isEmpty()


def test_robust_prune_prefers_diverse_neighbours_over_closer_ones():
    angles = np.radians([0, 10, 11, -30])
    graph = Graph.over(np.column_stack([np.cos(angles), np.sin(angles)]), 3)
    neighbours = robust_prune(
        graph, np.array([0]), np.array([[2, 3, 1]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, graph.n]]
