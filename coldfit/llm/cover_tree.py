"""Cover trees over unit vectors, with a dual-tree traversal that finds all close pairs between two trees.

Each node is a ball centred on one of its points. Its children cover it with balls of half the radius, whose centres
are further apart than that radius and include the parent's centre (Beygelzimer et al., 2006). Small balls cost more
to build and expand than they save, so their points are attached directly to the parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Safety margin on distance bounds, so borderline pairs are decided by their exact cosine rather than rounding error.
DISTANCE_TOLERANCE = 1e-6
_CENTRES_PER_STEP = 256
_PAIRS_PER_STEP = 2**19
_KEPT_PER_STEP = 2**15
_MIN_BALL_SIZE = 32
# float32 is accurate enough to form balls of at least this radius. Their radii are then computed in full precision.
_COARSE_RADIUS = 1 / 16


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def assign_centres(
    points: np.ndarray, radius: float, smallest_ball: int = 1
) -> np.ndarray:
    """Return the index of a centre within ``radius`` for each point.

    Centres are more than ``radius`` apart and include the first point. Once no centre in a block covers
    ``smallest_ball`` points, the search stops and each remaining point becomes its own centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    remaining = np.arange(len(points))
    points = points.astype(np.float32) if radius >= _COARSE_RADIUS else points
    while len(remaining):
        block, rest = np.split(points, [_CENTRES_PER_STEP])
        covers = np.triu(block @ block.T >= min_cosine, 1)
        is_centre = np.ones(len(block), bool)
        for index in np.flatnonzero(covers.any(axis=1)):
            if is_centre[index]:
                assignments[remaining[: len(block)][is_centre & covers[index]]] = (
                    remaining[index]
                )
                is_centre &= ~covers[index]
        centres = remaining[: len(block)][is_centre]
        remaining = remaining[len(block) :]
        cosines = block[is_centre] @ rest.T
        is_covered = cosines.max(axis=0) >= min_cosine
        assignments[remaining[is_covered]] = centres[
            cosines[:, is_covered].argmax(axis=0)
        ]
        if np.bincount(assignments)[centres].max() < smallest_ball:
            break
        remaining = remaining[~is_covered]
        points = rest[~is_covered]
    return assignments


class CoverTree:
    """A cover tree whose node ids number the points first, then the balls, which have ``members`` and ``children``."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.members: dict[int, np.ndarray] = {}
        self.children: dict[int, np.ndarray] = {}
        radii = [0.0] * len(points)
        # Shuffle the points so the first candidate centres sample the large clusters regardless of input order.
        self.root = self._grow(
            np.random.default_rng(0).permutation(len(points)), 2.0, radii
        )
        self.radii = np.array(radii)
        self.centres = np.append(
            np.arange(len(points)), [members[0] for members in self.members.values()]
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the points in each node."""
        return np.append(
            weights, [weights[members].sum() for members in self.members.values()]
        ).astype(np.int64)

    def _grow(self, members: np.ndarray, scale: float, radii: list[float]) -> int:
        """Build a subtree centred on the first of ``members`` and return its node id. Skips levels with no split."""
        node_points = self.points[members]
        radius = float(chord_distance((node_points @ node_points[0]).min()))
        children = members
        if radius > DISTANCE_TOLERANCE and len(members) > _MIN_BALL_SIZE:
            scale /= 2
            while scale >= radius:
                scale /= 2
            assignments = assign_centres(node_points, scale, _MIN_BALL_SIZE)
            sizes = np.bincount(assignments)
            balls = []
            for centre in np.flatnonzero(sizes >= _MIN_BALL_SIZE):
                other_members = members[
                    (assignments == centre) & (members != members[centre])
                ]
                balls.append(
                    self._grow(np.append(members[centre], other_members), scale, radii)
                )
            children = np.append(
                members[sizes[assignments] < _MIN_BALL_SIZE], np.array(balls, int)
            )
        node = len(radii)
        radii.append(radius + DISTANCE_TOLERANCE)
        self.members[node], self.children[node] = members, children
        return node


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover exactly the point pairs with cosine similarity at least ``threshold``, once each.

    A pair of balls is pruned if its minimum possible distance is out of range, and emitted whole if its maximum
    possible distance is in range. Otherwise the larger ball is expanded.
    """
    max_distance = chord_distance(threshold)
    left_factors, right_factors = _bounding_factors(left, right, max_distance)
    stack = [(np.array([left.root]), np.array([right.root]))]
    while stack:
        left_ids, right_ids = stack.pop()
        if len(left_ids) * len(right_ids) > _PAIRS_PER_STEP:
            stack += _split_pair_block(left_ids, right_ids)
            continue
        is_candidate = left_factors[left_ids] @ right_factors[right_ids].T >= 1
        if (n_candidates := np.count_nonzero(is_candidate)) > _KEPT_PER_STEP:
            stack += _split_pair_block(left_ids, right_ids)
            continue
        if not n_candidates:
            continue

        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right_ids))
        left_ids = left_ids[rows]
        right_ids = right_ids[columns]
        radius_sum = left.radii[left_ids] + right.radii[right_ids]
        is_match = radius_sum < max_distance
        if is_match.any():
            cosines = _exact_cosines(
                left, left_ids[is_match], right, right_ids[is_match]
            )
            all_in_range = (
                chord_distance(cosines) + radius_sum[is_match]
                < max_distance - DISTANCE_TOLERANCE
            )
            is_match[is_match] = np.where(
                radius_sum[is_match] == 0, cosines >= threshold, all_in_range
            )
            yield left_ids[is_match], right_ids[is_match]
        should_expand = ~is_match & (radius_sum > 0)
        left_is_larger = left.radii[left_ids] >= right.radii[right_ids]
        for node, neighbours in _group_neighbours(
            left_ids, right_ids, should_expand & left_is_larger
        ):
            stack.append((left.children[node], neighbours))
        for node, neighbours in _group_neighbours(
            right_ids, left_ids, should_expand & ~left_is_larger
        ):
            stack.append((neighbours, right.children[node]))


def _split_pair_block(
    left_ids: np.ndarray, right_ids: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Halve the longer side of a block of pairs, since square blocks need the fewest node lookups per pair."""
    if len(left_ids) >= len(right_ids):
        return [(half, right_ids) for half in np.array_split(left_ids, 2)]
    return [(left_ids, half) for half in np.array_split(right_ids, 2)]


def _bounding_factors(
    left: CoverTree, right: CoverTree, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one vector per node of each tree, such that a dot product below 1 means the two balls are out of range.

    Let ``a`` and ``b`` be the two radii, each plus ``max_distance / 2``. The centres may be at most ``a + b`` apart, so
    ``cosine + (a + b)**2 / 2 >= 1``. This sum is a single float32 dot product, padded by more than its rounding error.
    """
    a = left.radii + max_distance / 2
    b = right.radii + max_distance / 2
    padding = 16 * (left.points.shape[1] + 3) * np.finfo(np.float32).eps
    left_factors = np.column_stack(
        [left.points[left.centres], a, a * a / 2 + padding, np.ones(len(a))]
    )
    right_factors = np.column_stack(
        [right.points[right.centres], b, np.ones(len(b)), b * b / 2]
    )
    return left_factors.astype(np.float32), right_factors.astype(np.float32)


def _exact_cosines(
    left: CoverTree, left_ids: np.ndarray, right: CoverTree, right_ids: np.ndarray
) -> np.ndarray:
    (left_ids, rows), (right_ids, columns) = (
        np.unique(nodes, return_inverse=True) for nodes in (left_ids, right_ids)
    )
    return (
        left.points[left.centres[left_ids]] @ right.points[right.centres[right_ids]].T
    )[rows, columns]


def _group_neighbours(
    nodes: np.ndarray, neighbours: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if mask.any():
        order = np.flatnonzero(mask)[np.argsort(nodes[mask])]
        unique_nodes, starts = np.unique(nodes[order], return_index=True)
        yield from zip(unique_nodes.tolist(), np.split(neighbours[order], starts[1:]))
