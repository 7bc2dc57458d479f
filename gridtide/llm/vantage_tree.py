"""Vantage-point trees (Yianilos 1993) over 64-bit fingerprints under Hamming distance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VANTAGE_CANDIDATES = 8


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


class Split(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` go to child ``inside``, the rest to ``inside + 1``."""

    vantage: np.int64
    radius: int
    inside: int


class VantageTree:
    """A vantage-point tree over distinct fingerprints. Each node id is a key in either ``splits`` or ``leaves``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.splits: dict[int, Split] = {}
        self.leaves: dict[int, np.ndarray] = {}
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                self.leaves[node] = points
                continue
            # Pick the candidate with the highest distance variance, so fewer searches visit both subtrees.
            candidates = points[:: -(-len(points) // VANTAGE_CANDIDATES)]
            distances = hamming(candidates[:, None], points)
            best = distances.var(axis=1).argmax()
            radius = int(
                np.abs(np.bincount(distances[best]).cumsum() - len(points) / 2).argmin()
            )
            inner_child = 2 * len(self.splits) + 1
            in_radius = distances[best] <= radius
            self.splits[node] = Split(candidates[best], radius, inner_child)
            stack += [
                (inner_child, points[in_radius]),
                (inner_child + 1, points[~in_radius]),
            ]

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries that may match in it within ``max_distance``.

        Subtrees are pruned by the triangle inequality: the distances from a vantage point to a query and to its match
        differ by at most ``max_distance``. With ``max_distance=0``, every query maps to exactly one leaf.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if node in self.leaves:
                yield node, indices
                continue
            vantage, radius, inner_child = self.splits[node]
            distances = hamming(queries[indices], vantage)
            subsets = (
                indices[distances <= radius + max_distance],
                indices[distances > radius - max_distance],
            )
            stack += [
                (child, subset)
                for child, subset in enumerate(subsets, inner_child)
                if len(subset)
            ]

    def matches(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, point) pairs within ``max_distance`` as parallel arrays, one leaf at a time."""
        for leaf, indices in self.reach(queries, max_distance):
            leaf_queries = queries[indices]
            points = self.leaves[leaf]
            is_match = hamming(leaf_queries[:, None], points) <= max_distance
            if is_match.any():
                query_indices, point_indices = np.nonzero(is_match)
                yield leaf_queries[query_indices], points[point_indices]
