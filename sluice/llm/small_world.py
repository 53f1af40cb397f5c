"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

A shard's graph has layers of exponentially fewer nodes. In each, a node links
to near nodes that came before it, chosen so that they lie in different
directions, and is linked back. Neighbours are stored as one flat array per
layer. A search descends greedily and explores the lowest layer widely.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.vectors import search_in_blocks, usable_vectors

TOP = 10
QUERY_STEP = 100
SHARD_ROWS = 4096
PART_QUERIES = 4096
LINKS = 12
CANDIDATES = 48
EXPLORED = 80


def _spread(node: int, near: list[int], distances: np.ndarray, most: int) -> list[int]:
    """Of near nodes, nearest first, those that are nearer to node than to any chosen before."""
    chosen: list[int] = []
    for other in near:
        if all(distances[other, c] > distances[node, other] for c in chosen):
            chosen.append(other)
            if len(chosen) == most:
                break
    return chosen


class SmallWorldGraph:
    """Graph over distinct vectors; layer 0 holds them all, each next one about 1 in LINKS of it."""

    def __init__(self, vectors: np.ndarray, links: int = LINKS, seed: int = 1):
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        heights = np.random.default_rng(seed).geometric(1 - 1 / links, len(vectors)) - 1
        heights[:1] = max(heights, default=0)  # node 0 is the entry, on every layer
        distances = self.squares[:, None] + self.squares - 2 * vectors @ vectors.T
        self.layers = [self._layer(np.flatnonzero(heights >= h), distances, 2 * links if h == 0 else links)
                       for h in range(int(heights[0]) + 1 if len(heights) else 0)]

    def _layer(self, nodes: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Neighbours of every node as a flat array (nodes, most), filled up with -1."""
        linked: dict[int, list[int]] = {int(n): [] for n in nodes}
        for i, node in enumerate(nodes.tolist()):
            earlier = nodes[:i]
            away = distances[node, earlier]
            if i > CANDIDATES:
                near = np.argpartition(away, CANDIDATES)[:CANDIDATES]
                earlier, away = earlier[near], away[near]
            for other in _spread(node, earlier[np.argsort(away)].tolist(), distances, max(1, most // 2)):
                linked[node].append(other)
                linked[other].append(node)
        flat = np.full((len(self.vectors), most), -1, np.int32)
        for node, others in linked.items():
            if len(others) > most:
                others.sort(key=distances[node].__getitem__)
                spread = _spread(node, others, distances, most)
                others = (spread + [o for o in others if o not in set(spread)])[:most]
            flat[node, :len(others)] = others
        return flat

    def search(self, query: np.ndarray, explored: int = EXPLORED) -> list[int]:
        """About the nearest nodes, at most explored of them, in no order."""
        norms, vectors, doubled = self.squares, self.vectors, 2 * query
        node = 0
        best = norms[0] - vectors[0] @ doubled
        for layer in self.layers[:0:-1]:
            while True:
                near = layer[node]
                near = near[near >= 0]
                away = norms[near] - vectors[near] @ doubled
                if not len(near) or away.min() >= best:
                    break
                node, best = int(near[away.argmin()]), away.min()
        seen = np.zeros(len(vectors), bool)
        seen[node] = True
        frontier, kept = [(best, node)], [(-best, node)]
        while frontier:
            away, node = heapq.heappop(frontier)
            if len(kept) >= explored and away > -kept[0][0]:
                break
            near = self.layers[0][node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for d, other in zip((norms[near] - vectors[near] @ doubled).tolist(), near.tolist()):
                if len(kept) < explored:
                    heapq.heappush(kept, (-d, other))
                elif d < -kept[0][0]:
                    heapq.heapreplace(kept, (-d, other))
                else:
                    continue
                heapq.heappush(frontier, (d, other))
        return [node for _, node in kept]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest rows of one shard for each query, with their exact Euclidean distances.

    Equal vectors are one node, which stands for its k + 1 smallest ids: a query
    cannot need more of them.
    """
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    shuffled = np.random.default_rng(0).permutation(len(distinct))
    graph = SmallWorldGraph(distinct[shuffled])
    order = np.argsort(node, kind="stable")
    bounds = np.searchsorted(node[order], np.arange(len(distinct) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for key, query in zip(query_ids, queries):
        nodes = shuffled[graph.search(query)]
        rows = np.concatenate([order[bounds[n]:min(bounds[n + 1], bounds[n] + k + 1)] for n in nodes])
        rows = rows[ids[rows] != key]
        away = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((ids[rows], away))[:k]
        found.append((np.full(len(best), key), ids[rows[best]], away[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, about the 10 nearest others by Euclidean distance; zero vectors take no part."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).where("exists(vector, x -> x <> 0)")
    return search_in_blocks(vectors, vectors.where(f"id % {QUERY_STEP} = 0"), search_shard, TOP,
                            SHARD_ROWS, PART_QUERIES, "double", best_first=False)
