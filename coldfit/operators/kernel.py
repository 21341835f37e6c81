"""Ridge regression with a Gaussian (RBF) kernel, for modelling nonlinear effects.

The exact model needs the full pairwise kernel matrix. The Nystroem approximation (Williams and Seeger, 2001)
instead represents each row by its similarity to a fixed number of landmarks. The resulting model is linear,
so a single pass over the training data fits it and cross-validates the regularisation parameter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from coldfit.functions.folds import DEFAULT_SEED, Folds, hashed_folds, seeded_uniform
from coldfit.functions.numeric import all_finite, pack_columns
from coldfit.linalg.arrays import (
    finite_rows,
    positions_by_code,
    row_products,
    to_matrix,
)
from coldfit.linalg.moments import Moments, leave_one_out, pooled
from coldfit.operators.moments import (
    Summaries,
    aggregate_summaries,
    collect_summaries,
    compute_moments,
)
from coldfit.operators.projection import map_feature_batches
from coldfit.operators.scaling import Scaler

DEFAULT_REG_PARAMS = (1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2)

_NUM_FOLDS = 3
# Added to the kernel diagonal so that near-duplicate landmarks do not make the system singular.
_JITTER = 1e-6


@dataclass(frozen=True, eq=False)
class KernelRidgeModel:
    """Predicts ``intercept + sum(weight * exp(-gamma * |z - landmark|^2))`` for a row's z-scores ``z``."""

    scaler: Scaler
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float
    reg_param: float

    @property
    def is_fitted(self) -> bool:
        """Whether the model was trained on at least one row."""
        return len(self.landmarks) > 0

    def similarities(self, values: np.ndarray) -> np.ndarray:
        """Compute the kernel between each row of finite feature values and each landmark."""
        return _rbf_kernel(
            self.scaler.z_scores(values),
            self.landmarks.reshape(-1, values.shape[1]),
            self.gamma,
        )

    def transform(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (default: all) and a ``prediction``, null unless all features are finite."""

        def predict(values: np.ndarray) -> np.ndarray:
            return (
                row_products(self.similarities(values), self.weights[None])
                + self.intercept
            )

        return map_feature_batches(
            df, self.scaler.features, predict, ["prediction"], keep
        )


def fit_kernel_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_landmarks: int = 256,
    gamma: float | None = None,
    reg_params: Sequence[float] = DEFAULT_REG_PARAMS,
    seed: int = DEFAULT_SEED,
) -> KernelRidgeModel:
    """Fit on rows with finite features and label, choosing among ``reg_params`` by cross-validation.

    A hash of ``key`` determines the landmarks and folds. ``gamma`` defaults to ``1 / len(features)``.
    """
    columns = [*features, label]
    moments = compute_moments(df, columns)
    scaler = Scaler.from_moments(moments.select(features))
    sample = _sample_rows(
        df, columns, seeded_uniform(key, seed), n_landmarks, moments.count
    )
    landmarks = np.unique(scaler.z_scores(sample[:, :-1]), axis=0)
    initial_model = KernelRidgeModel(
        scaler,
        landmarks,
        gamma or 1 / len(features),
        np.zeros(len(landmarks)),
        np.nan,
        np.nan,
    )
    if not moments.count:
        return initial_model
    fold_moments = _compute_kernel_moments(
        df, columns, initial_model, hashed_folds(key, _NUM_FOLDS, seed)
    )
    return _tune_reg_param(initial_model, fold_moments, reg_params)


def _sample_rows(
    df: DataFrame,
    columns: Sequence[str],
    random_col: Column,
    n_samples: int,
    n_rows: int,
) -> np.ndarray:
    """Collect the finite rows with the smallest ``random_col``, pre-filtering to about ``2 * n_samples`` rows."""
    candidates_df = df.filter(random_col * n_rows < 2 * n_samples).filter(
        all_finite(columns)
    )
    return to_matrix(
        candidates_df.orderBy(random_col)
        .limit(n_samples)
        .select(pack_columns(columns))
        .toArrow()[0],
        len(columns),
    )


def _compute_kernel_moments(
    df: DataFrame, columns: Sequence[str], model: KernelRidgeModel, folds: Folds
) -> list[Moments]:
    """Compute the moments of the landmark similarities and the label for each fold."""
    names = [*map(str, range(len(model.landmarks))), "label"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Summaries:
        for batch in batches:
            values, finite_mask = finite_rows(batch["values"], len(columns))
            for fold, indices in positions_by_code(
                batch["fold"].to_numpy()[finite_mask]
            ):
                fold_values = values[indices]
                yield fold, Moments.of(
                    names,
                    np.column_stack(
                        [model.similarities(fold_values[:, :-1]), fold_values[:, -1]]
                    ),
                )

    packed_df = df.select(
        folds.number.alias("fold"), pack_columns(columns).alias("values")
    )
    return collect_summaries(
        aggregate_summaries(packed_df, summarize, names), names, folds.count
    )


def _tune_reg_param(
    model: KernelRidgeModel,
    fold_moments: Sequence[Moments],
    reg_params: Sequence[float],
) -> KernelRidgeModel:
    """Select the regularisation parameter with the lowest validation error, then refit on all folds."""
    penalty = _rbf_kernel(
        model.landmarks, model.landmarks, model.gamma
    ) + _JITTER * np.eye(len(model.landmarks))
    splits = [
        (train, val)
        for train, val in zip(leave_one_out(fold_moments), fold_moments)
        if train.count and val.count
    ]

    def compute_validation_error(reg_param: float) -> float:
        return sum(
            _sum_squared_errors(val, *_solve_ridge(train, reg_param * penalty))
            for train, val in splits
        )

    best_reg_param = min(reg_params, key=compute_validation_error)
    weights, intercept = _solve_ridge(pooled(fold_moments), best_reg_param * penalty)
    return replace(
        model, weights=weights, intercept=intercept, reg_param=best_reg_param
    )


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    exponents = points @ (2 * gamma * landmarks.T)
    exponents -= gamma * (points**2).sum(axis=1)[:, None]
    exponents -= gamma * (landmarks**2).sum(axis=1)
    return np.exp(exponents, out=exponents)


def _solve_ridge(moments: Moments, penalty: np.ndarray) -> tuple[np.ndarray, float]:
    covariance = moments.scatter / moments.weight
    weights = np.linalg.solve(covariance[:-1, :-1] + penalty, covariance[:-1, -1])
    return weights, float(moments.mean[-1] - weights @ moments.mean[:-1])


def _sum_squared_errors(
    moments: Moments, weights: np.ndarray, intercept: float
) -> float:
    residual_coefs = np.append(-weights, 1.0)
    return (
        residual_coefs @ moments.scatter @ residual_coefs
        + moments.weight * (residual_coefs @ moments.mean - intercept) ** 2
    )
