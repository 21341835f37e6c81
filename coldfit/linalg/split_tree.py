"""A balanced k-d tree that partitions points into similarly sized leaves, with nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from coldfit.linalg.arrays import positions_by_code, smallest_per_row

_POINTS_PER_LEAF = 64
_QUERY_BATCH_SIZE = 8192


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A k-d tree in 1-based heap order. A point goes right if its ``axis`` coordinate is at least ``cut``.

    ``low`` and ``high`` hold the bounding box of the points under each node.
    """

    depth: int
    dimensions: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> SplitTree:
        """Build a tree of the given ``depth``, splitting each node at the median of its highest-variance axis."""
        tree = cls(
            depth,
            points.shape[1],
            np.zeros(2**depth, dtype=np.intp),
            np.full(2**depth, np.inf),
        )
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < 2 ** depth and len(node_points) > 1:
                tree.axis[node] = node_points.var(axis=0).argmax()
                coordinates = node_points[:, tree.axis[node]]
                tree.cut[node] = max(
                    np.median(coordinates), np.nextafter(coordinates.min(), np.inf)
                )
                is_right = coordinates >= tree.cut[node]
                stack += [
                    (2 * node, node_points[~is_right]),
                    (2 * node + 1, node_points[is_right]),
                ]
        return tree

    def enclosing(
        self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> SplitTree:
        """Return a copy of the tree with bounding boxes propagated up from its non-empty ``leaves``."""
        shape = (2 ** (self.depth + 1), self.dimensions)
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        for level in range(self.depth + 1):
            np.minimum.at(low, leaves >> level, lows)
            np.maximum.at(high, leaves >> level, highs)
        return replace(self, low=low, high=high)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axis[nodes]] >= self.cut[nodes]
            )
        return nodes

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the non-empty leaves whose bounding box is within each point's radius, excluding its own leaf.

        Returns parallel arrays of point indices, in ascending order, and leaves.
        """
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            point_idx = point_idx.repeat(2)
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
            gaps = np.maximum(
                self.low[nodes] - points[point_idx],
                points[point_idx] - self.high[nodes],
            ).clip(min=0)
            distances = np.linalg.norm(gaps, axis=1)
            in_range = np.isfinite(distances) & (
                distances <= radii[point_idx] * (1 + 1e-12)
            )
            point_idx = point_idx[in_range]
            nodes = nodes[in_range]
        is_other_leaf = nodes != self.home(points)[point_idx]
        return point_idx[is_other_leaf], nodes[is_other_leaf]


class Matches(NamedTuple):
    """Parallel arrays of query indices (``seekers``), reference indices (``known``) and their distances."""

    seekers: np.ndarray
    known: np.ndarray
    distances: np.ndarray


def nearest_within(
    queries: np.ndarray, radii: np.ndarray, references: np.ndarray, k: int
) -> Matches:
    """Find each query's ``k`` nearest reference points within its radius, sorted by query, distance and index."""
    matches = [Matches(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if not len(references):
        return matches[0]
    tree = SplitTree.fit(
        references, max(len(references) // _POINTS_PER_LEAF, 1).bit_length() - 1
    )
    leaf_members, radii = dict(positions_by_code(tree.home(references))), radii.copy()
    bounds = np.array(
        [
            (references[idx].min(axis=0), references[idx].max(axis=0))
            for idx in leaf_members.values()
        ]
    )
    tree = tree.enclosing(np.array(list(leaf_members)), bounds[:, 0], bounds[:, 1])

    def search_leaves(query_idx: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, pair_idx in positions_by_code(leaves):
            leaf_queries = query_idx[pair_idx]
            members = leaf_members.get(leaf, np.empty(0, np.intp))
            axes = zip(queries[leaf_queries].T, references[members].T)
            distances = np.sqrt(
                sum(
                    np.subtract.outer(query_axis, ref_axis) ** 2
                    for query_axis, ref_axis in axes
                )
            )
            top_idx = smallest_per_row(distances, min(k, len(members)))
            top_dists = np.take_along_axis(distances, top_idx, axis=1)
            if len(members) >= k:
                radii[leaf_queries] = np.minimum(radii[leaf_queries], top_dists[:, -1])
            in_range = top_dists <= radii[leaf_queries, None]
            matches.append(
                Matches(
                    leaf_queries.repeat(in_range.sum(axis=1)),
                    members[top_idx[in_range]],
                    top_dists[in_range],
                )
            )

    # Sort queries by leaf so that each batch searches only a few distinct leaves.
    query_leaves = tree.home(queries)
    for batch in np.array_split(
        np.argsort(query_leaves), 1 + len(queries) // _QUERY_BATCH_SIZE
    ):
        search_leaves(batch, query_leaves[batch])
        batch_idx, nearby_leaves = tree.reached(queries[batch], radii[batch])
        search_leaves(batch[batch_idx], nearby_leaves)

    query_idx, reference_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((reference_idx, distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return Matches(query_idx[top_k], reference_idx[top_k], distances[top_k])
