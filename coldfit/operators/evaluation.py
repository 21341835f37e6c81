"""Model evaluation: regression metrics, residual diagnostics and feature contributions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldfit.functions.numeric import (
    column,
    is_finite,
    name_at,
    pack_columns,
    positive_positions,
    r_squared,
)
from coldfit.linalg.arrays import finite_rows, row_products, smallest_per_row
from coldfit.linalg.ranking import magnitudes
from coldfit.operators.columns import require_numeric
from coldfit.operators.joins import sort_merge_join
from coldfit.operators.moments import compute_moments
from coldfit.operators.projection import map_feature_batches
from coldfit.operators.quantiles import exact_quantiles, value_counts
from coldfit.operators.regression import LinearModel, Penalty, fit_moments
from coldfit.sources.scratch import materialize, scratch_scope


def score_subsets(
    predictions_df: DataFrame,
    label: str,
    subsets: Mapping[str, Column],
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute ``n``, ``r2``, ``rmse`` and ``mae`` for each named subset in one pass. Empty subsets still get a row."""

    def build_metrics(name: str, condition: Column) -> Column:
        actual = F.when(condition, column(label))
        error = actual - column(prediction_col)
        return F.struct(
            F.lit(name).alias("subset"),
            F.count(actual).alias("n"),
            r_squared(actual, column(prediction_col)).alias("r2"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    metrics_df = predictions_df.agg(
        F.array(
            *(build_metrics(name, condition) for name, condition in subsets.items())
        ).alias("subsets")
    )
    return metrics_df.select(F.inline("subsets"))


class ResidualBounds(NamedTuple):
    """Prediction bin edges (``starts``), per-bin residual bounds (``below``, ``above``) and the minimum label."""

    starts: list[float]
    below: list[float]
    above: list[float]
    least_label: float | None

    def transform(self, predictions_df: DataFrame) -> DataFrame:
        """Add prediction interval bounds ``low`` and ``high``; null if ``prediction`` is null or there are no bins."""
        prediction = F.col("prediction")
        bin_edges, lower_offsets, upper_offsets = (
            F.lit(values).cast("array<double>") for values in self[:3]
        )
        bin_index = F.greatest(
            F.size(F.filter(bin_edges, lambda edge: edge <= prediction)) - 1, F.lit(0)
        )

        def compute_bound(offsets: Column) -> Column:
            bound = prediction + F.get(offsets, bin_index)
            return F.when(bound < self.least_label, self.least_label).otherwise(bound)

        return predictions_df.withColumns(
            {"low": compute_bound(lower_offsets), "high": compute_bound(upper_offsets)}
        )


@scratch_scope()
def residual_bounds(
    held_out: DataFrame, coverage: float, bands: int = 20
) -> ResidualBounds:
    """Compute the central ``residual`` interval with the given ``coverage`` per equal-frequency ``prediction`` bin.

    Errors grow with the prediction, so a single interval would be too wide for low predictions and too narrow for high
    ones. Quantiles of held-out residuals do not assume normality. Intervals are clipped at the minimum observed label.
    """
    prediction = F.col("prediction")
    valid_df = materialize(
        held_out.filter(is_finite("residual")).select(prediction, "residual")
    )
    edge_probs = {f"cut_{i}": i / bands for i in range(bands)}
    _, *bin_edges = exact_quantiles(
        value_counts(valid_df, [], "prediction"), [], edge_probs
    ).first()
    bin_start = F.array_max(
        F.filter(
            F.lit(bin_edges).cast("array<double>"), lambda edge: edge <= prediction
        )
    )

    min_label = F.min(prediction + F.col("residual")).alias("least")
    counts_df = value_counts(
        valid_df.withColumn("start", bin_start), ["start"], "residual", min_label
    )
    bound_probs = {"below": (1 - coverage) / 2, "above": (1 + coverage) / 2}
    bin_rows = sorted(
        exact_quantiles(
            counts_df, ["start"], bound_probs, F.min("least").alias("least")
        ).collect()
    )
    bin_fields = ([row[name] for row in bin_rows] for name in ("start", *bound_probs))
    return ResidualBounds(
        *bin_fields, min((row.least for row in bin_rows), default=None)
    )


def compute_influence(
    df: DataFrame, features: Sequence[str], label: str, key: str, reg_param: float
) -> DataFrame:
    """Compute the ``residual``, ``leverage`` and ``cooks_distance`` of each finite row under a ridge fit.

    The hat matrix is never materialized: its diagonal and trace are derived from the feature correlations. Returns
    no rows if the label is constant.
    """
    moments = compute_moments(df, [*features, label])
    model = fit_moments(moments, Penalty(reg_param))
    n = moments.count
    varying_indices = np.flatnonzero(moments.varying[:-1])
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlation()[np.ix_(varying_indices, varying_indices)]
    )
    ridge_eigenvalues = np.maximum(eigenvalues, 0) + reg_param / (model.label_std or 1)
    whitening = (eigenvectors / np.sqrt(ridge_eigenvalues)).T / model.feature_std[
        varying_indices
    ]
    dof = 1 + (np.maximum(eigenvalues, 0) / ridge_eigenvalues).sum()
    residual_var = (
        model.mean_squared_error(moments) * n / (n - dof)
        if model.label_std
        else math.nan
    )

    def compute_batch_influence(values: np.ndarray) -> np.ndarray:
        residual = (
            values[:, -1]
            - row_products(values[:, :-1], model.coefficients[None])[:, 0]
            - model.intercept
        )
        whitened = row_products(
            (values[:, :-1] - model.feature_mean).take(varying_indices, axis=1),
            whitening,
        )
        leverage = (1 + (whitened**2).sum(axis=1)) / n
        return np.column_stack(
            [
                residual,
                leverage,
                residual**2 * leverage / (dof * residual_var * (1 - leverage) ** 2),
            ]
        )

    output_cols = ["residual", "leverage", "cooks_distance"]
    input_df = df if model.label_std else df.limit(0)
    return map_feature_batches(
        input_df,
        [*features, label],
        compute_batch_influence,
        output_cols,
        [key],
        only_finite=True,
    )


def summarize_residuals_by_presence(
    residuals_df: DataFrame, quantities_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Summarize ``residual`` for each of the ``features`` over the rows where that feature is positive.

    Both inputs have one row per ``key``. Columns are pruned before the join, and rows are exploded to one
    per feature only afterwards, feeding directly into a partial aggregate.
    """
    require_numeric(quantities_df, features)
    presence_df = quantities_df.select(
        column(key), positive_positions(features).alias("present")
    )
    residual = F.col("residual")
    return (
        sort_merge_join(residuals_df.select(column(key), residual), presence_df, key)
        .select(F.explode_outer("present").alias("position"), residual)
        .filter(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg(residual).alias("mean_residual"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.max(F.abs(residual)).alias("max_abs_residual"),
        )
        .select(name_at(features, F.col("position")).alias("feature"), "*")
        .drop("position")
    )


def get_top_contributions(
    df: DataFrame, model: LinearModel, key: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` features by absolute contribution to each finite row's prediction, relative to the mean label.

    A contribution is the coefficient times the value's deviation from its training mean, so an absent
    element also contributes. Selecting from a matrix per batch avoids a per-row sort of all features in Spark.
    """
    require_numeric(df, model.features)
    top = min(top, len(model.features))
    contribution_schema = StructType.fromDDL(
        "rank int, feature string, contribution double, prediction double"
    )
    schema = StructType([df.schema[key], *contribution_schema])

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, finite_mask = finite_rows(batch["_values"], len(model.features))
            contributions = (values - model.feature_mean) * model.coefficients
            predictions = (
                contributions.sum(axis=1)
                + model.intercept
                + model.coefficients @ model.feature_mean
            )
            top_indices = smallest_per_row(-magnitudes(contributions), top)
            yield pa.record_batch(
                [
                    batch[key].take(np.flatnonzero(finite_mask).repeat(top)),
                    np.tile(np.arange(1, top + 1, dtype=np.int32), len(values)),
                    pa.array(model.features).take(top_indices.ravel()),
                    np.take_along_axis(contributions, top_indices, axis=1).ravel(),
                    predictions.repeat(top),
                ],
                names=schema.names,
            )

    return df.select(
        column(key), pack_columns(model.features).alias("_values")
    ).mapInArrow(explain_batches, schema)
