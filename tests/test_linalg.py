"""Property-based tests for the NumPy routines."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldfit.errors import ConvergenceError
from coldfit.linalg import elastic_net
from coldfit.linalg.moments import Moments, leave_one_out, pooled
from coldfit.linalg.ranking import magnitude_ranks
from coldfit.linalg.split_tree import SplitTree

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


@property_test_settings
@given(
    rng_strategy, st.lists(st.integers(0, 60), max_size=6), st.sampled_from([0, 1e9])
)
def test_merged_moments_match_full_dataset(rng, split_points, offset):
    values = rng.normal(size=(60, 3)) * [1, 100, 0] + offset + 0.1
    weights = rng.uniform(0.1, 2, 60)
    partials = [
        Moments.of("abc", values[idx], weights[idx])
        for idx in np.split(np.arange(60), sorted(split_points))
    ]
    total = Moments.from_bytes("abc", pooled(partials).to_bytes())
    assert (total.count, total.weight) == (60, pytest.approx(weights.sum()))
    np.testing.assert_allclose(
        total.scatter / total.weight,
        np.cov(values.T, aweights=weights, ddof=0),
        atol=1e-4,
    )
    assert total.varying.tolist() == [True, True, False]
    assert (total.mean[2], total.scatter[2, 2]) == (values[0, 2], 0)
    assert np.array_equal(
        [total.low, total.high], [values.min(axis=0), values.max(axis=0)]
    )


def test_each_training_set_excludes_one_fold():
    folds = [Moments.of("x", np.ones((size, 1))) for size in (1, 0, 4)]
    assert [training.count for training in leave_one_out(folds)] == [4, 5, 1]


def test_merging_moments_with_different_columns_raises():
    with pytest.raises(ValueError, match="different columns"):
        Moments.empty("ab") + Moments.empty("ba")


@property_test_settings
@given(
    rng_strategy,
    st.integers(2, 40),
    st.sampled_from([1e-6, 1e-3, 0.1, 2]),
    st.sampled_from([0, 1e-5, 1]),
    st.booleans(),
)
def test_elastic_net_is_optimal_with_collinear_features_and_few_rows(
    rng, n_rows, l1, l2, warm_start
):
    x = rng.normal(size=(n_rows, 3)) @ rng.normal(size=(3, 12)) + 0.01 * rng.normal(
        size=(n_rows, 12)
    )
    x = np.column_stack(
        [x, x[:, 0], -x[:, 1], x[:, 2] + x[:, 3], x[:, 0] + rng.normal(size=n_rows)]
    )
    correlation = np.corrcoef(x.T)
    gram = correlation[:-1, :-1]
    target = correlation[:-1, -1]
    weights = elastic_net.minimize_elastic_net(
        gram, target, l1, l2, rng.normal(size=15) if warm_start else None
    )
    negative_gradient = target - gram @ weights - l2 * weights
    assert np.abs(negative_gradient).max() <= l1 + 1e-9
    assert l2 or not weights[12:14].any()
    np.testing.assert_allclose(
        negative_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-9
    )


def test_elastic_net_raises_at_iteration_limit(monkeypatch):
    monkeypatch.setattr(elastic_net, "STEPS_PER_FEATURE", 0)
    with pytest.raises(ConvergenceError):
        elastic_net.minimize_elastic_net(np.eye(3), np.ones(3), 0.1, 0)


def test_ranks_break_ties_by_position_and_put_nan_last():
    values = np.array([np.nan, 0.5, 0, -0.5 - 1e-12, 0, 2])
    assert magnitude_ranks(values).tolist() == [6, 2, 4, 3, 5, 1]
    assert magnitude_ranks(values, decimals=None).tolist() == [6, 3, 4, 2, 5, 1]


@property_test_settings
@given(
    rng_strategy,
    st.integers(0, 6),
    st.integers(0, 80),
    st.sampled_from([0, 1, 2.5, np.inf]),
)
def test_tree_search_visits_every_leaf_with_a_point_within_radius(
    rng, depth, sample_size, radius
):
    points = rng.integers(-4, 5, (80, 3)).astype(float)
    query_points = rng.integers(-6, 7, (20, 3)).astype(float)
    tree = SplitTree.fit(points[:sample_size], depth)
    query_ids, leaf_ids = tree.enclosing(tree.home(points), points, points).reached(
        query_points, np.full(20, radius)
    )
    for i, (query_point, query_leaf) in enumerate(
        zip(query_points, tree.home(query_points))
    ):
        visited = [query_leaf, *leaf_ids[query_ids == i]]
        assert len(visited) == len(set(visited))
        assert set(
            tree.home(points[np.linalg.norm(points - query_point, axis=1) <= radius])
        ) <= set(visited)


def test_mean_preserves_precision_with_large_offset():
    values = 1e6 + np.random.default_rng(0).normal(size=(10_000, 4))
    expected = 1e6 + (values - 1e6).mean(axis=0)
    assert np.abs(Moments.of(list("abcd"), values).mean - expected).max() <= np.spacing(
        1e6
    )
