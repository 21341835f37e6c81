"""Principal component analysis (PCA) of scaled features.

One pass computes the covariance matrix for any scaling method; its eigenvectors are the components. A second
pass projects the rows without a shuffle, passing keys and labels through alongside the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.functions.folds import Folds
from coldfit.functions.numeric import column, finite_or_null, pack_columns
from coldfit.linalg.arrays import row_products
from coldfit.linalg.moments import Moments
from coldfit.linalg.ranking import magnitude_ranks, magnitudes
from coldfit.operators.columns import require_numeric
from coldfit.operators.moments import fold_moments, compute_moments
from coldfit.operators.projection import map_feature_batches
from coldfit.operators.scaling import Scaler
from coldfit.sources.local import create_report_df

DEFAULT_COMPONENTS = 5

# Eigenvalues below this fraction of the total variance are treated as floating-point noise.
_ZERO_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """PCA model with a scaler, unit-length ``loadings`` (one row per component) and all eigenvalues, descending.

    Components are numbered from 0, and each one's largest loading is positive. Constant features have
    a loading of 0. If there are more components than non-constant features, the extra components are all 0
    under standard ``scaling``, and unit vectors along the constant features otherwise.
    """

    scaler: Scaler
    loadings: np.ndarray
    eigenvalues: np.ndarray
    scaling: str = "standard"

    @classmethod
    def from_moments(
        cls,
        moments: Moments,
        count: int = DEFAULT_COMPONENTS,
        scaling: str = "standard",
    ) -> PrincipalComponents:
        """Fit the top ``count`` components from precomputed moments. See :meth:`Scaler.scaled` for scaling methods."""
        validate_component_count(count, moments.columns)
        scaler = Scaler.from_moments(moments)
        varying_indices = np.flatnonzero(moments.varying)
        scaled_std = (scaler.std / scaler.units(scaling))[varying_indices]
        eigvals, eigvecs = np.linalg.eigh(
            moments.correlation()[np.ix_(varying_indices, varying_indices)]
            * np.outer(scaled_std, scaled_std)
        )
        eigenvalues = np.zeros(len(moments.columns))
        eigenvalues[: len(varying_indices)] = np.where(
            eigvals > _ZERO_TOLERANCE * (scaled_std @ scaled_std), eigvals, 0.0
        )[::-1]
        loadings = np.zeros((count, len(moments.columns)))
        for loading, vector in zip(loadings, eigvecs.T[::-1]):
            loading[varying_indices] = vector * np.sign(
                vector[magnitudes(vector).argmax()]
            )
        if scaling != "standard":
            for loading, constant_index in zip(
                loadings[len(varying_indices) :], np.flatnonzero(~moments.varying)
            ):
                loading[constant_index] = 1.0
        return cls(scaler, loadings, eigenvalues, scaling)

    @property
    def is_fitted(self) -> bool:
        """Whether the model was trained on at least two rows, the minimum needed for a covariance."""
        return not np.isnan(self.scaler.std).any()

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names, in the column order of ``loadings``."""
        return self.scaler.features

    @property
    def score_names(self) -> list[str]:
        """Names of the score columns added by :meth:`transform`."""
        return [score_column_name(component) for component in range(len(self.loadings))]

    @property
    def explained_ratios(self) -> np.ndarray:
        """Explained variance ratio of each fitted component; NaN if all features are constant."""
        return self.eigenvalues[: len(self.loadings)] / (
            self.eigenvalues.sum() or math.nan
        )

    @property
    def input_weights(self) -> np.ndarray:
        """Loadings expressed in the original, unscaled feature units."""
        return self.loadings / self.scaler.units(self.scaling)

    def transform(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (default: all) and the scores, which are null unless all features are finite.

        Features are matched by name and scaled with the training statistics.
        """
        return map_feature_batches(
            df, self.features, self._scores, self.score_names, keep
        )

    def scores(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like :meth:`transform`, but return only rows whose features are all finite."""
        return map_feature_batches(
            df, self.features, self._scores, self.score_names, keep, only_finite=True
        )

    def unusualness(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute two anomaly scores for each row whose features are all finite.

        ``squared_error`` is the squared reconstruction error. ``t_squared`` is Hotelling's T-squared,
        the squared Mahalanobis distance from the mean within the component subspace.
        """
        variances = self.eigenvalues[: len(self.loadings)]

        def compute_anomaly_scores(values: np.ndarray) -> np.ndarray:
            centered = (values - self.scaler.mean) / self.scaler.units(self.scaling)
            squared_scores = row_products(centered, self.loadings) ** 2
            squared_error = np.maximum(
                (centered**2).sum(axis=1) - squared_scores.sum(axis=1), 0
            )
            return np.column_stack(
                [
                    squared_error,
                    (squared_scores / np.where(variances > 0, variances, np.inf)).sum(
                        axis=1
                    ),
                ]
            )

        return map_feature_batches(
            df,
            self.features,
            compute_anomaly_scores,
            ["squared_error", "t_squared"],
            keep,
            only_finite=True,
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loading, its rank by magnitude and the scaling statistics for each component and feature."""
        ratios = self.explained_ratios
        return create_report_df(
            spark,
            "component int, feature string, loading double, rank int, feature_mean double, "
            "feature_stddev double, explained_ratio double, total_explained double",
            [
                (component, *feature_stats, ratios[component], ratios.sum())
                for component, loadings in enumerate(self.loadings)
                for feature_stats in zip(
                    self.features,
                    loadings,
                    magnitude_ranks(loadings),
                    self.scaler.mean,
                    self.scaler.std,
                )
            ],
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's eigenvalue, explained variance ratio and cumulative ratio."""
        ratios = self.explained_ratios
        schema = "component int, eigenvalue double, explained_ratio double, cumulative_ratio double"
        return create_report_df(
            spark,
            schema,
            zip(range(len(ratios)), self.eigenvalues, ratios, ratios.cumsum()),
        )

    def needed_table(self, spark: SparkSession, percents: Iterable[int]) -> DataFrame:
        """Return the number of components needed to explain each percentage of the variance, and the ratio reached."""
        cumulative_variance = self.eigenvalues.cumsum()

        def find_min_components(percent: int) -> tuple[int | None, float | None]:
            if not cumulative_variance[-1]:
                return None, None
            last_index = int(
                np.searchsorted(
                    cumulative_variance / cumulative_variance[-1],
                    percent / 100 - _ZERO_TOLERANCE,
                )
            )
            return (
                last_index + 1,
                cumulative_variance[last_index] / cumulative_variance[-1],
            )

        schema = "target_percent int, n_components int, reached_ratio double"
        return create_report_df(
            spark,
            schema,
            [(percent, *find_min_components(percent)) for percent in percents],
        )

    def family_table(
        self, spark: SparkSession, families: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Return each feature family's contribution to each component, as the sum of its squared loadings."""
        membership = np.array(
            [
                [name in members for members in families.values()]
                for name in self.features
            ]
        )
        report_rows = [
            (component, *family_stats)
            for component, shares in enumerate(self.loadings**2 @ membership)
            for family_stats in zip(
                families, shares, magnitude_ranks(shares, decimals=None)
            )
        ]
        return create_report_df(
            spark, "component int, family string, share double, rank int", report_rows
        )

    def label_correlation_table(
        self, spark: SparkSession, moments: Moments
    ) -> DataFrame:
        """Return each score's Pearson correlation with the label. ``moments`` must hold the features, then the label."""
        weights = self.input_weights
        score_scatter = np.einsum(
            "ki,ij,kj->k", weights, moments.scatter[:-1, :-1], weights
        )
        is_defined = moments.varying[-1] & (
            score_scatter > _ZERO_TOLERANCE * len(self.features) * moments.weight
        )
        denominators = np.sqrt(
            np.where(is_defined, score_scatter * moments.scatter[-1, -1], np.nan)
        )
        correlations = np.clip(weights @ moments.scatter[:-1, -1] / denominators, -1, 1)
        report_rows = [
            (component, moments.count, r, r * r)
            for component, r in enumerate(correlations)
        ]
        return create_report_df(
            spark, "component int, n bigint, corr double, r2 double", report_rows
        )

    def _scores(self, values: np.ndarray) -> np.ndarray:
        return row_products(self.scaler.apply(values, self.scaling), self.loadings)


def score_column_name(component: int) -> str:
    """Return the name of a component's score column."""
    return f"pc{component}"


def validate_component_count(count: int, features: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``count`` is between 1 and the number of features."""
    if not 1 <= count <= len(features):
        raise ValueError(
            f"{len(features)} features allow 1 to {len(features)} components, not {count}."
        )


def fit_components(
    df: DataFrame,
    features: Sequence[str],
    count: int = DEFAULT_COMPONENTS,
    scaling: str = "standard",
) -> PrincipalComponents:
    """Fit PCA on the rows whose features are all finite."""
    validate_component_count(count, features)
    return PrincipalComponents.from_moments(
        compute_moments(df, features), count, scaling
    )


def fit_components_with_label_moments(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    count: int = DEFAULT_COMPONENTS,
    scaling: str = "standard",
) -> tuple[PrincipalComponents, Moments]:
    """Like :func:`fit_components`, but also compute the moments of rows with a finite label in the same pass.

    The label has no effect on the components.
    """
    validate_component_count(count, features)
    require_numeric(df, [label])
    finite_label = finite_or_null(label)
    flagged_df = df.withColumns(
        {
            "_labelled": finite_label.isNotNull().cast("int"),
            label: F.coalesce(finite_label, F.lit(0)),
        }
    )
    unlabelled, labelled = fold_moments(
        flagged_df, [*features, label], Folds(F.col("_labelled"), 2)
    )
    return (
        PrincipalComponents.from_moments(
            (unlabelled + labelled).select(features), count, scaling
        ),
        labelled,
    )


def unpivot_scores(
    scores_df: DataFrame, keep: Sequence[str], score_names: Sequence[str]
) -> DataFrame:
    """Unpivot the score columns to long format, with ``component`` and ``score`` columns."""
    return scores_df.select(
        *map(column, keep),
        F.posexplode(pack_columns(score_names)).alias("component", "score"),
    )
