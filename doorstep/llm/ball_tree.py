"""Exact maximum-inner-product search within one shard of integer vectors.

Uses branch and bound from Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012): no vector in a ball
scores more than ``query . centre + |query| * radius``. Queries traverse the tree as a batch, so each node costs one
matrix product. A subtree is pruned for a query when its upper bound cannot beat that query's k-th best result.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms, raising ``ValueError`` if an inner product could overflow 64 bits."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    if norms.max(initial=0) >= 3e9:
        raise ValueError(
            "A vector is too long for 64-bit inner products; quantise it more coarsely."
        )
    return norms


class TopK:
    """Running top ``k`` per query, by descending score then ascending id, initialized to ``k`` copies of its floor."""

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int) -> None:
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self.scores, self.ids = (np.repeat(column, k, axis=1) for column in self._floor)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        accepted = self.admits(query_idx, scores, ids)
        k = self.scores.shape[1]
        updated_queries = np.unique(query_idx[accepted])
        query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx[accepted]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[accepted]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[accepted]])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_idx],
            ids[top_idx],
        )

    def above_floor(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every result that ranks above its query's floor."""
        found = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        return np.nonzero(found)[0], self.ids[found], self.scores[found]


@dataclass(frozen=True)
class BallTree:
    """A balanced tree in heap order: node ``n`` holds rows ``spans[n]`` and has children ``2n + 1``, ``2n + 2``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    smallest_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
        """Bisect each node along the axis between two distant pivots until leaves have at most ``leaf_rows`` rows."""
        vector_norms(vectors)
        order = np.argsort(ids)
        num_internal_nodes = (
            1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        ) - 1
        spans, balls = [(0, len(ids))], []
        for node, (start, end) in enumerate(spans):
            points = vectors[order[start:end]].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            balls.append((centre, distances.max(), ids[order[start:end]].min()))
            if node < num_internal_nodes:
                pivot_a = points[distances.argmax()]
                pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
                order[start:end] = order[start:end][
                    np.argsort(points @ (pivot_a - pivot_b), kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        min_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
        return cls(
            ids[order],
            vectors[order].astype(min_dtype),
            np.array(spans),
            *map(np.array, zip(*balls)),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(content)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` from this tree, excluding self-matches, and return the number of inner products computed."""
        norms = vector_norms(queries)
        float_queries = queries.astype(float)
        max_scores = norms * (np.linalg.norm(self.centres[0]) + self.radii[0])
        # Doubles multiply faster and are exact below 2**53. Bounds include a margin for rounding error.
        exact_queries = (
            float_queries if max_scores.max(initial=0) < 2.0**52 else queries
        )
        margin = 1e-9 * max_scores
        num_products = 0
        frontier = [
            (-np.inf, 0, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[top_k.admits(active, bounds, self.smallest_ids[node])]
            if not active.size:
                continue
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + norms[active] * self.radii[child]
                    )
                    heapq.heappush(
                        frontier,
                        (
                            -bounds.max(),
                            child,
                            active,
                            np.floor(bounds + margin[active]),
                        ),
                    )
            else:
                rows = slice(*self.spans[node])
                scores = exact_queries[active] @ self.vectors[rows].T.astype(
                    exact_queries.dtype
                )
                num_products += scores.size
                candidates = np.flatnonzero(
                    scores >= top_k.scores[active, -1:].astype(exact_queries.dtype)
                )
                query_idx = active[candidates // scores.shape[1]]
                ids = self.ids[rows][candidates % scores.shape[1]]
                not_self = ids != query_ids[query_idx]
                top_k.offer(
                    query_idx[not_self],
                    scores.take(candidates[not_self]).astype(np.int64),
                    ids[not_self],
                )
        return num_products
