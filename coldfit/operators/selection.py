"""Forward feature selection and principal component regression for least-squares models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from coldfit.functions.folds import Folds
from coldfit.operators.moments import fold_moments, compute_moments
from coldfit.operators.pca import PrincipalComponents, validate_component_count
from coldfit.operators.regression import LinearModel, Penalty
from coldfit.sources.local import create_report_df

# R^2 gains within this tolerance of each other are tied, and a gain at or below it counts as zero.
_MIN_GAIN = 1e-10
# A feature whose unexplained variance fraction is below this is collinear with those already selected.
_COLLINEARITY_TOLERANCE = 1e-12


def forward_selection(
    df: DataFrame, features: Sequence[str], label: str, steps: int = 10
) -> DataFrame:
    """Greedily select up to ``steps`` features by training R^2 gain, stopping early if none improves the fit.

    All steps share a single pass over the data: each selected feature is partialled out of the correlation
    matrix, and the residual matrix gives the gain of every remaining feature.
    """
    residual_cov = np.nan_to_num(compute_moments(df, [*features, label]).correlation())
    report_rows, r2 = [], 0.0
    for step in range(1, steps + 1):
        residual_var = np.diag(residual_cov)[:-1]
        gains = np.divide(
            residual_cov[:-1, -1] ** 2,
            residual_var,
            out=np.zeros(len(features)),
            where=residual_var > _COLLINEARITY_TOLERANCE,
        )
        if gains.max() <= _MIN_GAIN:
            break
        best_idx = int(np.argmax(gains >= gains.max() - _MIN_GAIN))
        r2 = min(r2 + gains[best_idx], 1.0)
        residual_cov = (
            residual_cov
            - np.outer(residual_cov[best_idx], residual_cov[best_idx])
            / residual_var[best_idx]
        )
        report_rows.append((step, features[best_idx], r2))
    return create_report_df(
        df.sparkSession, "step int, feature string, r2 double", report_rows
    )


def evaluate_component_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    is_holdout: Column,
    most_components: int,
) -> DataFrame:
    """Return the training and holdout R^2 of least-squares fits on the first 1, 2, ... principal components.

    Holdout rows are excluded from both the PCA and the regression. Component scores are uncorrelated, so each
    component adds one term to the model without changing the earlier ones.
    """
    validate_component_count(most_components, features)
    train_moments, holdout_moments = fold_moments(
        df, [*features, label], Folds(is_holdout.cast("int"), 2)
    )
    components = PrincipalComponents.from_moments(
        train_moments.select(features), most_components
    )
    coefficients = np.zeros(len(features))
    report_rows = []
    for n_components, (weights, eigenvalue) in enumerate(
        zip(components.input_weights, components.eigenvalues), 1
    ):
        if eigenvalue > 0:
            slope = (
                weights
                @ train_moments.scatter[:-1, -1]
                / (eigenvalue * (train_moments.weight - 1))
            )
            coefficients = coefficients + slope * weights
        model = LinearModel.through_mean(train_moments, coefficients, Penalty(0.0))
        report_rows.append(
            (n_components, model.r2(train_moments), model.r2(holdout_moments))
        )
    return create_report_df(
        df.sparkSession,
        "n_components int, train_r2 double, holdout_r2 double",
        report_rows,
    )
