"""A directed proximity graph over the unit vectors of one shard.

Searches are batched and advance one hop at a time, so each hop is vectorized across queries.
Node id `n`, one past the last node, is the padding sentinel for unused slots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeferry.llm import arrays

# Searches start from the first nodes. Multiple entry points avoid getting stuck in a dense cluster.
_ENTRY_NODES = 32

_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """Unit `vectors` padded with a final zero row, and each node's out-neighbours in `edges`."""

    vectors: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, max_edges: int) -> Graph:
        """Create a graph over `vectors` with no edges."""
        padded = np.vstack([vectors, np.zeros_like(vectors[:1])]).astype(np.float32)
        return cls(padded, np.full((len(padded), max_edges), len(vectors), np.int32))

    @property
    def n(self) -> int:
        return len(self.vectors) - 1

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` nearest nodes found by beam search for each unit query vector."""
        batches = np.array_split(
            queries.astype(np.float32), -(-len(queries) // _SEARCH_BATCH_SIZE)
        )
        return np.vstack([self.walk(batch, beam_width, self.n)[0] for batch in batches])

    def walk(
        self, queries: np.ndarray, beam_width: int, n_inserted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's best frontier node until none remain. Return the beams and paths."""
        rows = np.arange(len(queries))[:, None]
        is_visited = np.zeros((len(queries), self.n + 1), bool)
        is_visited[:, self.n] = True
        nodes = np.full((len(queries), beam_width), self.n, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        in_frontier = np.zeros(nodes.shape, bool)
        candidates = np.tile(
            np.arange(min(_ENTRY_NODES, n_inserted), dtype=np.int32), (len(queries), 1)
        )
        path = []
        while True:
            is_new = ~is_visited[rows, candidates]
            is_visited[rows, candidates] = True
            candidates = np.where(is_new, candidates, self.n)
            scores = np.hstack([scores, self.similarities(queries, candidates)])
            top_idx = (
                np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width]
                + rows * scores.shape[1]
            )
            scores = scores.take(top_idx)
            nodes = np.hstack([nodes, candidates]).take(top_idx)
            in_frontier = np.hstack([in_frontier, is_new]).take(top_idx)
            if not in_frontier.any():
                return nodes, np.hstack(path)
            next_idx = np.where(in_frontier, scores, -np.inf).argmax(
                axis=1, keepdims=True
            )
            path.append(
                np.where(in_frontier[rows, next_idx], nodes[rows, next_idx], self.n)
            )
            in_frontier[rows, next_idx] = False
            candidates = self.edges[path[-1][:, 0]]

    def similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute cosine similarities between each query and its corresponding row of `nodes`."""
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == self.n, -np.inf, dot_products)


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build a graph by inserting `vectors`, which must be in random order, in growing batches.

    For each new vector, beam search finds candidate neighbours, pruning selects up to `degree` of
    them, and reverse edges are added. Reverse edges may grow a node's out-degree to 1.5 times
    `degree` before it is pruned again.
    """
    graph = Graph.over(vectors, degree + degree // 2)
    n_inserted = 1
    while n_inserted < graph.n:
        batch = np.arange(
            n_inserted,
            min(n_inserted + min(1 + n_inserted // 4, _SEARCH_BATCH_SIZE), graph.n),
        )
        _, candidates = graph.walk(graph.vectors[batch], beam_width, n_inserted)
        graph.edges[batch, :degree] = robust_prune(
            graph, batch, candidates, degree, alpha
        )
        _add_reverse_edges(graph, batch, degree, alpha)
        n_inserted += len(batch)
    # Pruning can remove a node's last incoming edge, so add a ring to keep all nodes reachable.
    ring = np.append((np.arange(graph.n) + 1) % graph.n, graph.n).astype(np.int32)[
        :, None
    ]
    ring[(graph.edges == ring).any(axis=1)] = graph.n
    return Graph(graph.vectors, np.hstack([graph.edges, ring]))


def robust_prune(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping occluded candidates.

    A candidate is occluded if it is closer to a selected neighbour than to the node. This yields
    a sparse set of edges in diverse directions. A second pass fills the remaining slots with
    candidates for which no selected neighbour is `alpha` times closer.
    """
    rows = np.arange(len(nodes))
    scores = graph.similarities(graph.vectors[nodes], candidates)
    order = np.argsort(-scores, axis=1)
    candidates, scores = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, scores)
    )
    vectors = graph.vectors.take(candidates, axis=0)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    pairwise_dist = np.maximum(
        1 - vectors @ vectors.transpose(0, 2, 1), np.float32(1e-12)
    )
    occlusion = np.where(candidates == graph.n, np.inf, 0).astype(np.float32)
    selected = np.full((len(nodes), degree), graph.n, np.int32)
    counts = np.zeros(len(nodes), int)
    for threshold in (1, alpha**2):
        while True:
            nearest = (occlusion <= threshold).argmax(axis=1)
            active = np.flatnonzero(
                (occlusion[rows, nearest] <= threshold) & (counts < degree)
            )
            if not len(active):
                break
            nearest = nearest[active]
            selected[active, counts[active]] = candidates[active, nearest]
            counts[active] += 1
            occlusion[active] = np.maximum(
                occlusion[active], (1 - scores[active]) / pairwise_dist[active, nearest]
            )
            occlusion[active, nearest] = np.inf
    return selected


def _add_reverse_edges(
    graph: Graph, batch: np.ndarray, degree: int, alpha: float
) -> None:
    row_idx, col_idx = np.nonzero(graph.edges[batch] != graph.n)
    targets = graph.edges[batch[row_idx], col_idx]
    order = np.argsort(targets, kind="stable")
    sources = batch[row_idx][order]
    targets = targets[order]
    starts = arrays.run_starts(targets)
    nodes = targets[starts]
    n_new = arrays.run_lengths(starts, len(targets))
    n_old = (graph.edges[nodes] != graph.n).sum(axis=1)
    capacity = graph.edges.shape[1]
    merged = np.full(
        (len(nodes), max(capacity, (n_old + n_new).max())), graph.n, np.int32
    )
    merged[:, :capacity] = graph.edges[nodes]
    merged[np.repeat(np.arange(len(nodes)), n_new), arrays.ranges(n_old, n_new)] = (
        sources
    )
    overflow_rows = np.flatnonzero(n_old + n_new > capacity)
    # Prune nodes with similar candidate counts together, in matrices of bounded size.
    overflow_rows = overflow_rows[np.argsort((n_old + n_new)[overflow_rows])]
    for start, end in arrays.slices_by_weight(
        (n_old + n_new)[overflow_rows] ** 2, 1 << 20
    ):
        rows = overflow_rows[start:end]
        candidates = merged[rows, : (n_old + n_new)[rows[-1]]]
        merged[rows] = graph.n
        merged[rows, :degree] = robust_prune(
            graph, nodes[rows], candidates, degree, alpha
        )
    graph.edges[nodes] = merged[:, :capacity]
