"""Multicollinearity diagnostics. Each report scans the data once to compute the correlation matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from coldfit.linalg.ranking import magnitudes
from coldfit.operators.moments import compute_moments
from coldfit.sources.local import create_report_df

# An eigenvalue of the correlation matrix below this tolerance indicates an exact linear dependency.
_DEPENDENCE_TOLERANCE = 1e-12
# The VIF is not meaningful for a feature whose unexplained variance is below this tolerance.
_PERFECT_FIT_TOLERANCE = 1e-9


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``corr`` for every ordered column pair, over the ``n`` rows where all columns are finite.

    The correlation is null for any pair that includes a constant column.
    """
    moments = compute_moments(df, columns)
    report_rows = [
        (feature_a, feature_b, moments.count, corr)
        for feature_a, corr_row in zip(columns, moments.correlation().tolist())
        for feature_b, corr in zip(columns, corr_row)
    ]
    return create_report_df(
        df.sparkSession,
        "feature_a string, feature_b string, n bigint, corr double",
        report_rows,
    )


def collinear_groups(
    df: DataFrame, features: Sequence[str], label: str, threshold: float = 0.9
) -> DataFrame:
    """Group features into connected components, linking pairs with an absolute correlation of at least ``threshold``.

    A group's ``representative`` is the member that correlates most strongly with the label.
    """
    abs_corr = np.nan_to_num(
        magnitudes(compute_moments(df, [*features, label]).correlation(), decimals=12)
    )
    identity = np.eye(len(features), dtype=bool)
    adjacency = (abs_corr[:-1, :-1] >= threshold) & ~identity
    reachable = adjacency | identity
    for _ in range(len(features).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    representative_indices = np.where(reachable, abs_corr[-1, :-1], -1).argmax(axis=1)
    return create_report_df(
        df.sparkSession,
        "feature string, n_links int, group_size int, representative string",
        zip(
            features,
            adjacency.sum(axis=1),
            reachable.sum(axis=1),
            (features[i] for i in representative_indices),
        ),
    )


def variance_inflation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``r2`` against all others and its variance inflation factor, ``vif = 1 / (1 - r2)``.

    The VIFs are the diagonal of the inverse correlation matrix, so no regression is run. A perfectly
    collinear feature has an ``r2`` of 1 and a null ``vif``; both are null for a constant feature.
    """
    moments = compute_moments(df, features)
    varying_indices = np.flatnonzero(moments.varying)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlation()[np.ix_(varying_indices, varying_indices)]
    )
    is_nonzero = eigenvalues > _DEPENDENCE_TOLERANCE
    raw_vif = np.maximum(
        eigenvectors[:, is_nonzero] ** 2 @ (1 / eigenvalues[is_nonzero]), 1
    )
    is_collinear = (eigenvectors[:, ~is_nonzero] ** 2).sum(
        axis=1
    ) > _DEPENDENCE_TOLERANCE
    unexplained_variance = np.full(len(features), np.nan)
    unexplained_variance[varying_indices] = np.where(is_collinear, 0, 1 / raw_vif)
    vif = 1 / np.where(
        unexplained_variance >= _PERFECT_FIT_TOLERANCE, unexplained_variance, np.nan
    )
    schema = "feature string, r2 double, vif double"
    return create_report_df(
        df.sparkSession, schema, zip(features, 1 - unexplained_variance, vif)
    )
