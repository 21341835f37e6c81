"""Elastic net solver for penalised least squares on a correlation matrix."""

from __future__ import annotations

import numpy as np

from coldfit.errors import ConvergenceError

STEPS_PER_FEATURE = 200

_TOLERANCE = 1e-13
# Keeps the system non-singular when active features are exactly collinear. The step then follows the
# null space, leaving predictions unchanged, until one of those features leaves the active set.
_DAMPING = 1e-12


def minimize_elastic_net(
    gram: np.ndarray,
    target: np.ndarray,
    l1: float | np.ndarray,
    l2: float | np.ndarray,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise ``w'Gw / 2 - t'w + l1 * |w|_1 + l2 * |w|^2 / 2``. Inactive weights are exactly 0.

    Each penalty is a scalar or an array with one value per feature.

    Gradient and coordinate descent converge slowly on strongly collinear features, so this uses an active-set
    method (Osborne, Presnell and Turlach, 2000). For fixed signs the minimum takes one linear solve, so only
    the signs must be searched. A warm ``start`` from a similar problem shortens that search.

    With exactly duplicated features, a pure lasso could select any of them. The first is always selected, so
    the choice never depends on ``start``, which may have been fitted on rows that are now held out.
    """
    l1 = np.full(len(target), l1)
    l2 = np.full(len(target), l2)
    hessian = gram + np.diag(l2)
    if not l1.any():
        return (
            np.linalg.solve(hessian, target)
            if (l2 > _DAMPING).all()
            else np.linalg.lstsq(hessian, target)[0]
        )

    eligible = (
        np.ones(len(target), dtype=bool) if l2.any() else ~_duplicate_feature_mask(gram)
    )
    weights = np.where(eligible, 0.0 if start is None else start, 0.0)
    damped_hessian = hessian + _DAMPING * np.eye(len(target))
    max_steps = STEPS_PER_FEATURE * len(target)
    for _ in range(max_steps + 1):
        neg_grad = target - hessian @ weights
        violation = eligible * np.where(
            weights == 0,
            np.abs(neg_grad) - l1,
            np.abs(neg_grad - l1 * np.sign(weights)),
        )
        violated = violation > _TOLERANCE * (1 + np.abs(weights).sum())
        if not violated.any():
            return weights
        if not violated[weights != 0].any():
            _activate_features(
                weights,
                hessian,
                neg_grad,
                l1,
                np.argsort(-violation, kind="stable")[: violated.sum()],
            )
        _update_active_weights(
            weights, damped_hessian, neg_grad - l1 * np.sign(weights)
        )
    raise ConvergenceError(
        f"The fit with L1 penalty {l1.max():g} did not converge in {max_steps} steps."
    )


def _duplicate_feature_mask(gram: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.diag(gram))
    return np.triu(np.abs(gram) > (1 - _TOLERANCE) * np.outer(norms, norms), k=1).any(
        axis=0
    )


def _activate_features(
    weights: np.ndarray,
    hessian: np.ndarray,
    neg_grad: np.ndarray,
    l1: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Apply a coordinate descent update to each candidate in turn, if its gradient still exceeds the L1 penalty."""
    for feature in candidates:
        if (excess := abs(neg_grad[feature]) - l1[feature]) > 0:
            weights[feature] = (
                np.copysign(excess, neg_grad[feature]) / hessian[feature, feature]
            )
            neg_grad -= hessian[feature] * weights[feature]


def _update_active_weights(
    weights: np.ndarray, hessian: np.ndarray, neg_grad: np.ndarray
) -> None:
    """Take a Newton step on the non-zero weights, in place, clamping any weight that would cross zero.

    Stepping to the first zero crossing always lowers the objective. A longer step that zeroes several
    weights at once often lowers it further.
    """
    active = np.flatnonzero(weights)
    active_weights = weights[active]
    active_hessian = hessian[active][:, active]
    step = np.linalg.solve(active_hessian, neg_grad[active])
    zero_crossings = np.divide(
        -active_weights,
        step,
        out=np.full(len(active), np.inf),
        where=step * active_weights < 0,
    )
    step_sizes = np.append(np.sort(zero_crossings[zero_crossings < 1]), 1.0)[:, None]
    updates = np.where(zero_crossings <= step_sizes, -active_weights, step_sizes * step)
    gains = (
        updates @ neg_grad[active]
        - (updates @ active_hessian * updates).sum(axis=1) / 2
    )
    weights[active] += updates[gains.argmax()]
