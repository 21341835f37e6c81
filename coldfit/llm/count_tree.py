"""An R-tree over count vectors that generates candidate pairs for set similarity joins (Zhang et al., 2020).

Each set's tokens are hashed into buckets, giving a vector of counts per bucket. The sum of the element-wise minima of
two vectors is an upper bound on the overlap of their sets. Bounding boxes extend this bound to all vectors in a node.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

POINTS_PER_LEAF, FAN_OUT = 16, 4


class _TreeNode(NamedTuple):
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: int
    largest: int
    children: list[_TreeNode]


def is_similar(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check in exact arithmetic whether two sets with this overlap and summed size meet the Jaccard ``threshold``."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def find_candidate_pairs(
    points: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with different ``labels`` whose similarity upper bound meets ``threshold``, highest first."""
    sizes = points.sum(axis=1, dtype=np.int64)
    root = _bulk_load(points, sizes, np.arange(len(points)))
    stack = [(root, root)]
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    while stack:
        left, right = stack.pop()
        labels_differ = labels[left.members, None] != labels[right.members]
        if (
            not labels_differ.any()
            or left is not right
            and not _may_be_similar(left, right, threshold)
        ):
            continue
        if left.children and left is right:
            stack += combinations_with_replacement(left.children, 2)
        elif left.children or right.children:
            stack += product(left.children or [left], right.children or [right])
        else:
            rows, columns = np.nonzero(
                labels_differ & (left.members[:, None] < left.members)
                if left is right
                else labels_differ
            )
            left_idx = left.members[rows]
            right_idx = right.members[columns]
            max_overlap = np.minimum(points[left_idx], points[right_idx]).sum(
                axis=1, dtype=np.int64
            )
            total_size = sizes[left_idx] + sizes[right_idx]
            is_candidate = is_similar(max_overlap, total_size, threshold)
            candidates.append(
                (
                    left_idx[is_candidate],
                    right_idx[is_candidate],
                    (max_overlap / total_size)[is_candidate],
                )
            )
    left_idx, right_idx, scores = map(np.concatenate, zip(*candidates))
    order = np.argsort(-scores, kind="stable")
    return left_idx[order], right_idx[order]


def _bulk_load(points: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> _TreeNode:
    """Build a subtree, splitting ``members`` evenly by set size or by a coordinate, whichever has the widest range."""
    node_points = points[members]
    node_sizes = sizes[members]
    node = _TreeNode(
        members,
        node_points.min(axis=0),
        node_points.max(axis=0),
        int(node_sizes.min()),
        int(node_sizes.max()),
        [],
    )
    if len(members) > POINTS_PER_LEAF:
        widths = node.high - node.low
        sort_key = (
            node_sizes
            if node.largest - node.smallest > int(widths.max())
            else node_points[:, widths.argmax()]
        )
        parts = np.array_split(
            members[np.argsort(sort_key)],
            min(FAN_OUT, -(-len(members) // POINTS_PER_LEAF)),
        )
        node.children.extend(_bulk_load(points, sizes, part) for part in parts)
    return node


def _may_be_similar(left: _TreeNode, right: _TreeNode, threshold: Fraction) -> bool:
    """Check whether any pair of sets from the two nodes could meet ``threshold``.

    Tightens the sum-of-minima bound: any excess of one node's lower bound over the other's upper bound cannot overlap.
    """
    max_overlap = int(np.minimum(left.high, right.high).sum())
    for node, other in ((left, right), (right, left)):
        max_overlap = min(
            max_overlap,
            node.largest - int((node.low - np.minimum(node.low, other.high)).sum()),
        )
    return is_similar(max_overlap, left.smallest + right.smallest, threshold)
