"""Forests of random-projection trees over vectors.

Each tree halves the vectors again and again by their projection on a random direction, at
the median of a bounded sample. All trees are complete binary trees, so a node's children
are found by arithmetic and whole batches are routed at once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that the directions' medians are taken from at most (smallest hashed ids).
SAMPLE_ROWS = 20_000


@dataclass
class Forest:
    """``directions[tree, node]`` and ``cuts[tree, node]`` of the inner nodes, numbered from
    0 at the root so that node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int

    @property
    def trees(self) -> int:
        return len(self.cuts)

    @property
    def leaves(self) -> int:
        return 2 ** self.depth

    def leaf_sets(self, x: np.ndarray, spill: float = 0.0) -> list[np.ndarray]:
        """For each tree a boolean matrix of rows by leaves. Rows within ``spill`` of a cut
        go to both sides."""
        out = []
        for directions, cuts in zip(self.directions, self.cuts):
            inside = np.ones((len(x), 1), bool)
            for level in range(self.depth):
                nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                margin = x @ directions[nodes].T - cuts[nodes]
                inside = np.stack([inside & (margin <= spill), inside & (margin > -spill)], 2).reshape(len(x), -1)
            out.append(inside)
        return out

    def search(self, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``(tree, leaf)`` pairs that a priority queue shared by all trees gives
        for a query. A node waits with the smallest margin on its path: how far inside the
        query lies, or, negated, how far beyond a cut."""
        margins = self.directions @ query - self.cuts if self.depth else None
        queue, found, first_leaf = [(-np.inf, t, 0) for t in range(self.trees)], [], self.leaves - 1
        while queue and len(found) < leaves:
            distance, tree, node = heapq.heappop(queue)
            if node >= first_leaf:
                found.append((tree, node - first_leaf))
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(distance, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(distance, -margin), tree, 2 * node + 2))
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Trees of the given depth with random directions, cut at the sample's medians."""
    rng = np.random.default_rng(seed)
    nodes, width = 2 ** depth - 1, sample.shape[1]
    directions = rng.normal(size=(trees, nodes, width))
    directions /= np.maximum(np.linalg.norm(directions, axis=2, keepdims=True), 1e-12)
    cuts = np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = members.pop(node)
            projected = sample[rows] @ directions[tree, node]
            cuts[tree, node] = np.median(projected) if len(rows) else 0.0
            right = projected > cuts[tree, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    return Forest(directions, cuts, depth)


def depth_for(rows: int, leaf_rows: int, sample_rows: int = SAMPLE_ROWS) -> int:
    """The depth at which leaves hold about ``leaf_rows`` rows, while each cut still rests
    on eight sampled rows at least."""
    return max(0, min(int(np.ceil(np.log2(max(1, rows / leaf_rows)))), int(np.log2(max(1, min(rows, sample_rows) / 8)))))


def usable(vector: str) -> Column:
    """Whether a vector is not null, has no null or non-finite components and isn't zero."""
    v = F.col(vector)
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & good & F.exists(v, lambda x: x != 0), F.lit(False))


def sample_vectors(vectors: DataFrame, key: str, vector: str, most: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``most`` vectors, those with the smallest hashed keys, as a matrix."""
    rows = vectors.select(key, vector).orderBy(F.xxhash64(key), key).limit(most).toPandas()[vector]
    return np.array(rows.tolist(), "float64") if len(rows) else np.zeros((0, 1))
