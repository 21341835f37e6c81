"""Shared ranking logic for coefficients, loadings and correlations."""

from __future__ import annotations

import numpy as np

# Magnitudes equal to this many decimals are treated as ties, so floating-point noise cannot reorder a report.
TIE_DECIMALS = 9


def magnitudes(values: np.ndarray, decimals: int | None = TIE_DECIMALS) -> np.ndarray:
    """Return absolute values rounded for comparison; ``decimals=None`` disables rounding."""
    return np.abs(values) if decimals is None else np.round(np.abs(values), decimals)


def magnitude_ranks(
    values: np.ndarray, decimals: int | None = TIE_DECIMALS
) -> np.ndarray:
    """Return 1-based ranks by descending magnitude. Ties keep their input order, and NaN ranks last."""
    return np.argsort(np.argsort(-magnitudes(values, decimals), kind="stable")) + 1
