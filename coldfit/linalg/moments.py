"""Mergeable sufficient statistics for scaling, correlation, PCA and least squares."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, total weight, means, centred cross-products (``scatter``) and ranges of named columns.

    The size depends only on the number of columns. ``a + b`` merges two instances using the pairwise update of
    Chan, Golub and LeVeque (1979), which is numerically stable when means are large relative to the spread.
    """

    columns: tuple[str, ...]
    count: int
    weight: float
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        """Return the moments of an empty dataset."""
        nans = np.full(len(columns), np.nan)
        return cls(
            tuple(columns), 0, 0.0, nans, np.zeros((len(columns),) * 2), nans, nans
        )

    @classmethod
    def of(
        cls,
        columns: Sequence[str],
        values: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> Moments:
        """Compute moments from a matrix of finite values, one row per observation. Weights must be positive."""
        if not len(values):
            return cls.empty(columns)
        low, high = values.min(axis=0), values.max(axis=0)
        # Clipping makes the mean of a constant column exact, so its scatter is exactly zero.
        mean = np.clip(np.average(values, axis=0, weights=weights), low, high)
        centered = values - mean
        # Summing large values loses precision; adding the mean residual corrects the error.
        mean = np.clip(mean + np.average(centered, axis=0, weights=weights), low, high)
        if weights is not None:
            centered *= np.sqrt(weights)[:, None]
        total_weight = len(values) if weights is None else weights.sum()
        return cls(
            tuple(columns),
            len(values),
            float(total_weight),
            mean,
            centered.T @ centered,
            low,
            high,
        )

    def __add__(self, other: Moments) -> Moments:
        if self.columns != other.columns:
            raise ValueError("Moments of different columns cannot be merged.")
        if not self.count or not other.count:
            return self if self.count else other
        total_weight = self.weight + other.weight
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            self.count + other.count,
            total_weight,
            self.mean + delta * (other.weight / total_weight),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.weight * other.weight / total_weight),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments of ``columns`` only, in the given order."""
        if tuple(columns) == self.columns:
            return self
        indices = [self.columns.index(name) for name in columns]
        mean = self.mean[indices]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.count,
            self.weight,
            mean,
            scatter,
            self.low[indices],
            self.high[indices],
        )

    @property
    def varying(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return (self.high > self.low) & (np.diag(self.scatter) > 0)

    @property
    def population_std(self) -> np.ndarray:
        """Population standard deviations (divisor ``weight``); 0 for constant columns."""
        return self._std(self.weight)

    @property
    def sample_std(self) -> np.ndarray:
        """Sample standard deviations (divisor ``weight - 1``); 0 for constant columns."""
        return self._std(self.weight - 1)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for every pair that involves a constant column."""
        norms = np.sqrt(np.where(self.varying, np.diag(self.scatter), np.nan))
        matrix = np.clip(self.scatter / np.outer(norms, norms), -1, 1)
        np.fill_diagonal(matrix, np.where(self.varying, 1.0, np.nan))
        return matrix

    def to_bytes(self) -> bytes:
        """Serialise the numeric fields into a single buffer so they can be shuffled."""
        parts = [
            [self.count, self.weight],
            self.mean,
            self.low,
            self.high,
            self.scatter.ravel(),
        ]
        return np.concatenate(parts).astype("<f8", copy=False).tobytes()

    @classmethod
    def from_bytes(cls, columns: Sequence[str], data: bytes) -> Moments:
        """Deserialise the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, "<f8")
        matrix = values[2:].reshape(-1, len(columns))
        mean, low, high = matrix[:3]
        return cls(
            tuple(columns),
            int(values[0]),
            float(values[1]),
            mean,
            matrix[3:],
            low,
            high,
        )

    def _std(self, divisor: float) -> np.ndarray:
        variance = np.zeros(len(self.columns))
        return np.sqrt(
            np.divide(np.diag(self.scatter), divisor, out=variance, where=self.varying)
        )


def pooled(parts: Iterable[Moments]) -> Moments:
    """Merge one or more :class:`Moments` into one."""
    return reduce(operator.add, parts)


def leave_one_out(parts: Sequence[Moments]) -> list[Moments]:
    """Return the training moments for each fold by merging all the other folds."""
    return [pooled([*parts[:i], *parts[i + 1 :]]) for i in range(len(parts))]
