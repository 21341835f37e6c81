"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coldfit.llm import embedding_dedup
from coldfit.llm.cover_tree import CoverTree, find_close_node_pairs, assign_centres
from coldfit.llm.embedding_dedup import embedding_groups
from tests.llm.corpora import collect_multiset, components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(seed, cluster_size=60, dim=6):
    """Generate clusters whose spread is far below, close to and far above the deduplication threshold distance."""
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal(size=dim) + rng.normal(0, noise, (cluster_size, dim))
            for noise in (1e-9, 0.02, 0.3, 9)
        ]
    )


def make_vector_rows():
    arc = [[math.cos(angle), math.sin(angle)] for angle in np.arange(0, 3, 0.25)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [3.0],
    ]
    # The cosine similarity of this pair is 19 / 20, exactly the threshold.
    boundary_pair = [[1.0, 0.0, 0.0, 0.0, 0.0], [19.0, 5.0, 3.0, 2.0, 1.0]]
    vectors = [
        *make_clustered_vectors(1).tolist(),
        *[[1.0, 2.0, 3.0, 4.0, 5.0, 6.0]] * 40,
        *arc,
        *edge_cases,
        *edge_cases[:6],
        *boundary_pair,
    ]
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    return [
        *zip(ids, vectors),
        (900, [0.0, -1.0]),
        (900, [0.0, -1.0]),
        (900, [-2.0]),
        (901, [-1.0]),
        (None, [3.0]),
    ]


def brute_force(rows):
    valid_vectors = [
        (i, np.array(vector) / 2.0 ** math.frexp(max(map(abs, vector)))[1])
        for i, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_vectors, 2)
        if len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.95
    ]
    degrees = Counter(i for pair in pairs for i in pair)
    ids = [vec_id for vec_id, _ in rows]
    component_ids = components(set(ids) - {None}, [(ids[i], ids[j]) for i, j in pairs])
    return Counter(
        (
            vec_id,
            degrees[i],
            component_ids.get(vec_id),
            vec_id == component_ids.get(vec_id),
        )
        for i, vec_id in enumerate(ids)
    )


def test_degrees_and_groups_match_brute_force(spark, either_path, monkeypatch):
    if either_path == "large":
        monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE", 9)
    rows = make_vector_rows()
    assert collect_multiset(
        embedding_groups(with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)))
    ) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_multiset(
        embedding_groups(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force(rows)


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.95, 0.9999])
@pytest.mark.parametrize("width", [2, 6, 64])
def test_dual_tree_traversal_reports_each_close_pair_once(threshold, width):
    points = l2_normalize(make_clustered_vectors(width, 150, width))
    left = CoverTree(points[::2])
    right = CoverTree(points[1::2])
    pair_counts = np.zeros((len(left.points), len(right.points)), int)
    for nodes in find_close_node_pairs(left, right, threshold):
        for left_node, right_node in zip(*nodes):
            pair_counts[
                np.ix_(
                    left.members.get(left_node, [left_node]),
                    right.members.get(right_node, [right_node]),
                )
            ] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= threshold)


def test_cover_tree_satisfies_covering_and_nesting_invariants():
    tree = CoverTree(l2_normalize(make_clustered_vectors(3, 100)))
    for node, members in tree.members.items():
        assert (
            np.linalg.norm(
                tree.points[members] - tree.points[tree.centres[node]], axis=1
            ).max()
            <= tree.radii[node]
        )
        children = tree.children[node]
        assert sorted(
            np.concatenate([tree.members.get(child, [child]) for child in children])
        ) == sorted(members)
        assert tree.centres[node] in tree.centres[children]


def test_dense_cluster_yields_single_node_pair():
    tree = CoverTree(
        l2_normalize(1 + np.random.default_rng(0).normal(0, 0.01, (3000, 16)))
    )
    assert (
        sum(
            len(left_nodes) for left_nodes, _ in find_close_node_pairs(tree, tree, 0.95)
        )
        == 1
    )


def test_scattered_near_duplicates_are_compared_in_batches():
    rng = np.random.default_rng(0)
    points = l2_normalize(
        np.repeat(rng.normal(size=(300, 64)), 3, axis=0) + rng.normal(0, 0.2, (900, 64))
    )
    tree = CoverTree(points)
    sizes = tree.totals(np.ones(len(points)))
    pairs_per_batch = [
        sizes[left_nodes] @ sizes[right_nodes]
        for left_nodes, right_nodes in find_close_node_pairs(tree, tree, 0.95)
    ]
    assert sum(pairs_per_batch) == (points @ points.T >= 0.95).sum()
    assert len(pairs_per_batch) <= 8


def test_dense_cluster_after_scattered_points_forms_single_node():
    rng = np.random.default_rng(0)
    tree = CoverTree(
        l2_normalize(
            np.vstack(
                [rng.normal(size=(3000, 128)), 1 + rng.normal(0, 0.01, (500, 128))]
            )
        )
    )
    assert (
        sum(
            len(left_nodes) for left_nodes, _ in find_close_node_pairs(tree, tree, 0.95)
        )
        == 3000 + 1
    )


def test_assign_centres_groups_all_duplicates_unless_min_ball_size_is_set():
    points = l2_normalize(
        np.repeat(np.random.default_rng(0).normal(size=(500, 64)), 2, axis=0)
    )
    full_cover = assign_centres(points, 0.1)
    partial_cover = assign_centres(points, 0.1, smallest_ball=3)
    assert len(set(full_cover)) == 500 < len(set(partial_cover))
    assert np.array_equal(points[full_cover], points) and np.array_equal(
        points[partial_cover], points
    )
