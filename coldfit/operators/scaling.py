"""Feature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import rescaled
from coldfit.linalg.moments import Moments
from coldfit.operators.columns import require_numeric, unique_column_name
from coldfit.operators.moments import compute_moments

SCALING_METHODS = ("standard", "centered", "scaled", "min_max")


@dataclass(frozen=True, eq=False)
class Scaler:
    """Fitted means, sample standard deviations and ranges for scaling named features in any dataset."""

    features: tuple[str, ...]
    mean: np.ndarray
    std: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments) -> Scaler:
        """Build a scaler from precomputed moments. With fewer than two rows, all features are treated as constant."""
        std = (
            moments.sample_std
            if moments.count > 1
            else np.full(len(moments.columns), np.nan)
        )
        return cls(moments.columns, moments.mean, std, moments.low, moments.high)

    def z_scores(self, values: np.ndarray) -> np.ndarray:
        """Standardise a matrix of feature values inside a task. Constant features become 0."""
        return (values - self.mean) / np.where(self.std > 0, self.std, np.inf)

    def scaled(self, method: str = "standard") -> Column:
        """Return the features as an array column, rescaled by one of four methods.

        ============  ================================  ================
        method        value                             constant feature
        ============  ================================  ================
        ``standard``  ``(x - mean) / std``              0
        ``centered``  ``x - mean``                      0
        ``scaled``    ``x / std``                       0
        ``min_max``   ``(x - low) / (high - low)``      0.5
        ============  ================================  ================
        """
        return rescaled(self.features, *self._rule(method))

    def units(self, method: str) -> np.ndarray:
        """Return each feature's divisor for ``method``. It is infinite for constant features, so they stay constant."""
        return np.where(self.std > 0, self._rule(method)[1], np.inf)

    def apply(self, values: np.ndarray, method: str) -> np.ndarray:
        """Scale a matrix of feature values inside a task. This is the NumPy equivalent of :meth:`scaled`."""
        offsets, _, constant_value = self._rule(method)
        return (values - offsets) / self.units(method) + np.where(
            self.std > 0, 0.0, constant_value
        )

    def transform(
        self, df: DataFrame, method: str = "standard", output: str = "scaled_features"
    ) -> DataFrame:
        """Add the result of :meth:`scaled` as a column. Features are matched by name."""
        require_numeric(df, self.features)
        return df.withColumn(output, self.scaled(method))

    def rescale_columns(self, df: DataFrame, method: str = "standard") -> DataFrame:
        """Replace each feature column with its scaled values."""
        array_col = unique_column_name("scaled", df)
        scaled_columns = {
            name: F.col(array_col)[position]
            for position, name in enumerate(self.features)
        }
        return (
            self.transform(df, method, array_col)
            .withColumns(scaled_columns)
            .drop(array_col)
        )

    def _rule(self, method: str) -> tuple[np.ndarray, np.ndarray, float]:
        params_by_method = {
            "standard": (self.mean, self.std, 0.0),
            "centered": (self.mean, np.ones(len(self.features)), 0.0),
            "scaled": (np.zeros(len(self.features)), self.std, 0.0),
            "min_max": (self.low, self.high - self.low, 0.5),
        }
        if method not in params_by_method:
            raise ValueError(
                f"Unknown scaling method {method!r}; choose one of {', '.join(SCALING_METHODS)}."
            )
        return params_by_method[method]


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler in a single pass over the rows in which all ``features`` are finite."""
    return Scaler.from_moments(compute_moments(df, features))
