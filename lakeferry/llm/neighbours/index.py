"""Sharded graph index for approximate nearest neighbour search.

Vectors are hash-partitioned into shards, so clusters and duplicates cannot cause skew. Every query
block is searched against every shard, and Spark merges the per-shard top-k results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lakeferry.functions.columns import column
from lakeferry.llm import arrays
from lakeferry.llm.frames import Columns, repartition_round_robin, map_groups, store
from lakeferry.llm.neighbours.graph import Graph, build_graph

_NODE_SCHEMA = (
    "shard long, node int, vector array<double>, vec_ids array<long>, edges array<int>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A materialized table of graph nodes. Duplicate vectors within a shard share one node."""

    nodes: DataFrame
    n_shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        beam_width: int = 64,
        exclude_self: bool = True,
        block_queries: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the
        double-precision cosine similarity of the original vectors, with ties broken by smallest id.
        Queries are filtered by `select_valid_vectors` and compared only with vectors of the same
        dimension. Duplicate ids on either side are deduplicated, keeping the highest score.

        Args:
            block_queries: Approximate maximum number of queries a task holds alongside a shard.
        """
        query_df = store(
            select_valid_vectors(queries, id_column, vector_column), "queries"
        )
        n_blocks = max(1, -(-query_df.count() // block_queries))
        query_df = query_df.select(
            col("vec_id").alias("query_id"),
            "vector",
            pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).alias("block"),
            _explode_range(self.n_shards).alias("shard"),
        )
        # All ids of a node tie on score, so only the smallest ones can reach a query's top k.
        nodes = self.nodes.withColumn("vec_ids", F.slice("vec_ids", 1, k + 1))
        tasks_df = nodes.withColumn("block", _explode_range(n_blocks)).unionByName(
            query_df, True
        )
        tasks_df = tasks_df.withColumn("task", col("shard") * n_blocks + col("block"))

        def search_group(group: pa.RecordBatch) -> Iterator[Columns]:
            for batch in _group_by_dimension(group):
                shard = batch.filter(pc.is_valid(batch["node"])).sort_by("node")
                block = batch.filter(pc.is_null(batch["node"]))
                if len(shard) and len(block):
                    yield from _search_shard(
                        shard, block, k, max(beam_width, k + 1), exclude_self
                    )

        partitioned = repartition_round_robin(
            tasks_df, "task", self.n_shards * n_blocks
        )
        hits = map_groups(
            partitioned,
            "task",
            search_group,
            "query_id long, vec_id long, score double",
        )
        deduplicated = hits.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = deduplicated.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    shard_vectors: int = 8_192,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> GraphIndex:
    """Index the rows that pass `select_valid_vectors`. Empty input produces an empty index.

    Args:
        shard_vectors: Target number of vectors per shard. Larger shards are cheaper to search but
            need a wider beam for the same recall.
        degree: Number of edges per node retained by pruning.
        beam_width: Beam width of the searches that generate candidate edges.
        alpha: Pruning factor: how much closer a retained neighbour must be to prune a candidate.
    """
    valid_df = select_valid_vectors(vectors, id_column, vector_column)
    n_shards = max(1, -(-vectors.count() // shard_vectors))
    row_hash = xxhash64("vec_id", "vector")
    df = valid_df.select(
        "*", row_hash.alias("lot"), pmod(row_hash, lit(n_shards)).alias("shard")
    )

    def build_shard(shard: pa.RecordBatch) -> Iterator[Columns]:
        for batch in _group_by_dimension(shard.sort_by("lot")):
            matrix = _to_matrix(batch)
            ids = batch["vec_id"].to_numpy()
            node_ids = pc.dictionary_encode(
                pa.array(map(bytes, matrix))
            ).indices.to_numpy()
            _, first_idx = np.unique(node_ids, return_index=True)
            graph = build_graph(
                _l2_normalize(matrix[first_idx]), degree, beam_width, alpha
            )
            members = np.unique(np.column_stack([node_ids, ids]), axis=0)
            vec_ids = np.split(members[:, 1], arrays.run_starts(members[:, 0])[1:])
            edges = [row[row != graph.n] for row in graph.edges[:-1]]
            yield [
                *(
                    batch["shard"].take(first_idx),
                    np.arange(graph.n),
                    batch["vector"].take(first_idx),
                ),
                *(arrays.to_list_array(vec_ids), arrays.to_list_array(edges)),
            ]

    nodes = map_groups(
        repartition_round_robin(df, "shard", n_shards),
        "shard",
        build_shard,
        _NODE_SCHEMA,
    )
    return GraphIndex(store(nodes, "graph-index"), n_shards)


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector."""
    vector = col("vector")
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    projected = df.select(
        column(id_column).cast("long").alias("vec_id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_nonzero = exists(vector, lambda x: x != 0)
    return projected.where(col("vec_id").isNotNull() & ~is_invalid & is_nonzero)


def _search_shard(
    nodes: pa.RecordBatch,
    query_block: pa.RecordBatch,
    k: int,
    beam_width: int,
    exclude_self: bool,
) -> Iterator[Columns]:
    unit_vectors = _l2_normalize(_to_matrix(nodes))
    queries = _l2_normalize(_to_matrix(query_block))
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    graph = Graph.over(unit_vectors, max(1, degrees.max()))
    source_nodes = np.repeat(np.arange(graph.n), degrees)
    graph.edges[source_nodes, arrays.ranges(0, degrees)] = (
        nodes["edges"].flatten().to_numpy()
    )
    n_ids = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    id_offsets = arrays.lengths_to_offsets(n_ids)
    all_ids = nodes["vec_ids"].flatten().to_numpy()
    results = []
    beams = graph.search(queries, beam_width)
    for query_id, query, neighbours in zip(
        query_block["query_id"].to_numpy(), queries, beams
    ):
        neighbours = neighbours[neighbours != graph.n]
        ids = all_ids[arrays.ranges(id_offsets[neighbours], n_ids[neighbours])]
        # Sum row-wise so that identical vectors get exactly the same score in every shard.
        scores = np.repeat(
            (unit_vectors[neighbours] * query).sum(axis=1), n_ids[neighbours]
        )
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        top_k = (order[ids[order] != query_id] if exclude_self else order)[:k]
        results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    yield [np.concatenate(values) for values in zip(*results)]


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    return (batch.filter(dims == dim) for dim in np.unique(dims))


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring the components.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
