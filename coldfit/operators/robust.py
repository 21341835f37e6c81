"""Huber regression, which penalises outliers such as mistyped labels linearly instead of quadratically.

The fit minimises, over coefficients ``b``, an intercept and a scale ``sigma`` (Owen, 2007)::

    mean(sigma + sigma * H(residual / sigma)) / 2 + reg_param * sum((b * s)^2) / 2

``H(z)`` is ``z^2`` up to ``epsilon`` and ``2 * epsilon * |z| - epsilon^2`` beyond, and ``s`` is the
feature's sample standard deviation. This matches Spark ML's Huber objective, but Spark's quasi-Newton
solver converges slowly on collinear features. Here each pass computes the exact Hessian, and a damped
Newton method converges in about five passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldfit.errors import ConvergenceError
from coldfit.functions.numeric import pack_columns
from coldfit.linalg.arrays import finite_rows
from coldfit.linalg.moments import Moments
from coldfit.operators.moments import (
    Summaries,
    aggregate_summaries,
    collect_summaries,
    compute_moments,
)
from coldfit.operators.regression import LinearModel, Penalty, fit_moments

# Default convergence tolerance: the approximate gap to the minimum, relative to the objective.
TOLERANCE = 1e-5

_MIN_DAMPING = 1e-6


@dataclass(frozen=True, eq=False)
class HuberFit:
    """A robust linear model with its residual scale and final objective value."""

    model: LinearModel
    sigma: float
    objective: float


class _TaylorExpansion(NamedTuple):
    """Second-order expansion of the objective at ``point``, which holds the z-score weights, an offset and sigma."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    damper: np.ndarray


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    reg_param: float = 0.001,
    epsilon: float = 1.35,
    most_passes: int = 300,
    precise: bool = False,
) -> HuberFit:
    """Fit on the rows whose features and label are all finite, or raise :class:`ConvergenceError`.

    A ``precise`` fit runs a few more passes, until the coefficients converge as well as the objective.
    """
    if epsilon <= 1:
        raise ValueError(f"epsilon must be above 1, got {epsilon}.")
    moments = compute_moments(df, [*features, label])
    label_std = float(moments.population_std[-1])
    # For inliers the loss reduces to ridge, with a strength that grows with sigma. Estimate sigma as label_std / 4.
    initial_model = replace(
        fit_moments(moments, Penalty(reg_param * label_std**2 / 4)),
        penalty=Penalty(reg_param),
    )
    if not label_std:
        sigma = float(np.finfo(float).eps) if moments.count else np.nan
        return HuberFit(initial_model, sigma, sigma / 2)

    feature_idx = np.flatnonzero(moments.varying[:-1])
    std = moments.sample_std[feature_idx]
    sigma = max(
        0.5 * np.sqrt(initial_model.mean_squared_error(moments)), 1e-3 * label_std
    )
    packed_df = df.select(pack_columns(moments.columns).alias("values"))
    solution = _minimize(
        lambda point: _evaluate_objective(
            packed_df, moments, point, reg_param, epsilon
        ),
        np.append(initial_model.coefficients[feature_idx] * std, [0.0, sigma]),
        most_passes,
        precise,
    )
    coefficients = np.zeros(len(features))
    coefficients[feature_idx] = solution.point[:-2] / std
    model = LinearModel.through_mean(moments, coefficients, initial_model.penalty)
    offset, sigma = solution.point[-2:].tolist()
    return HuberFit(
        replace(model, intercept=model.intercept + offset), sigma, solution.value
    )


def _evaluate_objective(
    packed_df: DataFrame,
    moments: Moments,
    point: np.ndarray,
    reg_param: float,
    epsilon: float,
) -> _TaylorExpansion:
    """Compute the objective and its derivatives at ``point`` in a single pass.

    All are derived from the mean cross-products of ``[z-scores, 1, residual / sigma]``, aggregated separately
    for inliers and outliers. Outliers are weighted by ``epsilon / |residual / sigma|``.
    """
    feature_idx = np.flatnonzero(moments.varying[:-1])
    mean = moments.mean
    std = moments.sample_std
    term_names = [str(idx) for idx in range(len(point))]
    sigma = point[-1]

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Summaries:
        for batch in batches:
            centered = finite_rows(batch["values"], len(mean))[0] - mean
            terms = np.ones((len(centered), len(point)))
            terms[:, :-2] = centered[:, feature_idx] / std[feature_idx]
            terms[:, -1] = (centered[:, -1] - terms[:, :-1] @ point[:-1]) / sigma
            abs_residuals = np.abs(terms[:, -1])
            yield 0, Moments.of(term_names, terms[abs_residuals <= epsilon])
            yield 1, Moments.of(
                term_names,
                terms[abs_residuals > epsilon],
                epsilon / abs_residuals[abs_residuals > epsilon],
            )

    summaries = collect_summaries(
        aggregate_summaries(packed_df, summarize_partition, term_names), term_names, 2
    )
    inlier_gram, outlier_gram = (
        (s.scatter + s.weight * np.nan_to_num(np.outer(s.mean, s.mean))) / moments.count
        for s in summaries
    )
    outlier_offset = epsilon**2 * summaries[1].count / moments.count
    l2 = np.append(np.full(len(feature_idx), reg_param), [0.0, 0.0])
    objective = (
        sigma
        * (1 + inlier_gram[-1, -1] + 2 * outlier_gram[-1, -1] - outlier_offset)
        / 2
        + l2 @ point**2 / 2
    )
    gradient = (
        np.append(
            -(inlier_gram + outlier_gram)[:-1, -1],
            (1 - inlier_gram[-1, -1] - outlier_offset) / 2,
        )
        + l2 * point
    )
    # Outliers add nothing to the Hessian. Damp with their weighted cross-products, as in reweighted least squares.
    damping_matrix = np.zeros_like(outlier_gram)
    damping_matrix[:-1, :-1], damping_matrix[-1, -1] = outlier_gram[:-1, :-1], 1
    return _TaylorExpansion(
        point,
        float(objective),
        gradient,
        inlier_gram / sigma + np.diag(l2),
        damping_matrix / sigma,
    )


def _minimize(
    objective_fn: Callable[[np.ndarray], _TaylorExpansion],
    initial_point: np.ndarray,
    most_passes: int,
    precise: bool,
) -> _TaylorExpansion:
    """Minimise with damped Newton steps. A decaying log barrier keeps sigma from approaching 0 too early."""
    best, n_passes = objective_fn(initial_point), 1
    damping, barrier = 0.01, 0.01 * best.value
    while True:
        sigma = best.point[-1]
        gradient = best.gradient.copy()
        hessian = best.curvature.copy()
        gradient[-1] -= barrier / sigma
        hessian[-1, -1] += barrier / sigma**2
        # Reduce the barrier weight once it exceeds the predicted decrease from a full Newton step.
        predicted_decrease = (
            gradient
            @ np.linalg.lstsq(hessian + _MIN_DAMPING * best.damper, gradient)[0]
            / 2
        )
        if predicted_decrease < barrier:
            if barrier < TOLERANCE * max(
                0 if precise else best.value, TOLERANCE * initial_point[-1]
            ):
                return _take_final_newton_step(objective_fn, best) if precise else best
            barrier /= 10
            continue
        if n_passes >= most_passes:
            raise ConvergenceError(
                f"The Huber fit did not converge in {most_passes} passes."
            )
        step = -np.linalg.lstsq(hessian + damping * best.damper, gradient)[0]
        # Limit the step so that sigma decreases by at most 90%.
        step /= max(1.0, -step[-1] / (0.9 * sigma))
        trial = objective_fn(best.point + step)
        n_passes = n_passes + 1
        if trial.value - best.value < barrier * np.log(trial.point[-1] / sigma):
            best = trial
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = max(damping * 10, 0.01)


def _take_final_newton_step(
    objective_fn: Callable[[np.ndarray], _TaylorExpansion], best: _TaylorExpansion
) -> _TaylorExpansion:
    """Take a Newton step without damping or barrier, unless it more than halves sigma or increases the objective."""
    point = best.point - np.linalg.lstsq(best.curvature, best.gradient)[0]
    if point[-1] < best.point[-1] / 2:
        return best
    trial = objective_fn(point)
    return trial if trial.value <= best.value * (1 + TOLERANCE**2) else best
