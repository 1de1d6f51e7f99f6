"""Exact maximum inner product search within one shard (Ram and Gray, 2012).

The inner product of a query q with any vector in a ball is at most q . centre + |q| * radius. Nodes
are visited in descending order of this bound, and a node is pruned for a query once the query's
k-th best score exceeds it. Bounds are doubles padded with a tolerance, while the scores of integer
vectors are exact integers.
"""

import heapq
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np

from tillroll.llm.batches import run_starts

# Relative padding added to radii so that rounding errors never prune a tie.
TOLERANCE = 1e-9
# Integer scores are clamped to the int64 range.
LEAST, GREATEST = -(2**63), 2**63 - 1
_QUERIES_PER_BATCH = 2048


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Leaves hold vector indices, and internal nodes have two children."""

    centre: np.ndarray
    radius: float
    members: np.ndarray | None
    children: tuple["Ball", ...] = ()

    @classmethod
    def around(cls, vectors: np.ndarray, members: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree by recursive median splits along the line between two distant pivots."""
        points = vectors[members]
        centre = points.mean(0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() * (1 + TOLERANCE) + TOLERANCE * np.linalg.norm(centre)
        if len(members) <= leaf_size:
            return cls(centre, radius, members)
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            members[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return cls(
            centre,
            radius,
            None,
            tuple(cls.around(vectors, h, leaf_size) for h in halves),
        )


class TopKCandidates:
    """The running top k for each query. Empty slots hold the minimum score a candidate needs."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, 1)
        self.ids = np.full(self.scores.shape, GREATEST)
        self.filled = np.zeros(self.scores.shape, bool)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray | bool,
    ) -> None:
        """Update the top k from a score matrix with one row per query and one column per id."""
        k = self.scores.shape[1]
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        rows, columns = np.nonzero(
            ((scores > kth_score) | (scores == kth_score) & (ids <= kth_id)) & allowed
        )
        changed = query_indices[rows[run_starts(rows)]]
        merged_queries = np.concatenate([query_indices[rows], np.repeat(changed, k)])
        merged_scores = np.concatenate(
            [scores[rows, columns], self.scores[changed].ravel()]
        )
        merged_ids = np.concatenate([ids[columns], self.ids[changed].ravel()])
        merged_filled = np.concatenate(
            [np.ones(len(rows), bool), self.filled[changed].ravel()]
        )
        order = np.lexsort(
            (merged_filled, ~merged_ids, merged_scores, ~merged_queries)
        )[::-1]
        best = order[run_starts(merged_queries[order])[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = merged_scores[best], merged_ids[best]
        self.filled[changed] = merged_filled[best]


def _exact_product_dtype(vectors: np.ndarray, max_magnitude: float) -> type:
    """Return the fastest dtype in which integer sums up to `max_magnitude` are exact."""
    if vectors.dtype.kind == "f" or max_magnitude < 2**52:
        return np.float64
    return np.int64 if max_magnitude < 2**62 else object


def search(
    vectors: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    top_k: TopKCandidates,
    leaf_size: int = 256,
) -> int:
    """Update `top_k` with every vector that could rank in it, excluding self-matches by id.

    Returns the number of inner products computed.
    """
    float_vectors = vectors.astype(np.float64)
    float_queries = queries.astype(np.float64)
    norms = np.linalg.norm(float_queries, axis=1)
    exact_dtype = _exact_product_dtype(
        vectors, norms.max() * np.linalg.norm(float_vectors, axis=1).max()
    )
    tiebreaker, heap, num_products = count(), [], 0

    def push(ball: Ball, active: np.ndarray) -> None:
        bounds = float_queries[active] @ ball.centre + norms[active] * ball.radius
        heapq.heappush(heap, (-bounds.max(), next(tiebreaker), ball, active, bounds))

    root = Ball.around(float_vectors, np.arange(len(float_vectors)), leaf_size)
    for batch in np.array_split(
        np.arange(len(queries)), ceil(len(queries) / _QUERIES_PER_BATCH)
    ):
        push(root, batch)
    while heap:
        _, _, ball, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        for child in ball.children:
            push(child, active)
        if ball.members is not None:
            scores = (
                queries[active].astype(exact_dtype)
                @ vectors[ball.members].astype(exact_dtype).T
            )
            if exact_dtype is object:
                scores = scores.clip(LEAST, GREATEST)
            allowed = query_ids is None or query_ids[active, None] != ids[ball.members]
            top_k.offer(
                active, scores.astype(vectors.dtype), ids[ball.members], allowed
            )
            num_products += scores.size
    return num_products
