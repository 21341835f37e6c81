"""Cross-validation of custom pipeline stages and regressors, for models the single-pass search does not support."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.base import Estimator, Predictor, Transformer
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.errors import FoldError, NoRowsError
from coldfit.functions.folds import Folds
from coldfit.functions.numeric import all_finite, column, r_squared
from coldfit.linalg.ranking import magnitude_ranks
from coldfit.operators.columns import require_numeric, select_columns
from coldfit.operators.moments import fold_moments
from coldfit.operators.regression import LinearModel
from coldfit.operators.scaling import Scaler, fit_scaler
from coldfit.operators.tuning import validate_folds
from coldfit.operators.vectors import fit_pipeline
from coldfit.session import run_concurrently
from coldfit.sources.local import from_local, create_report_df
from coldfit.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True, eq=False)
class EstimatorSearchResult:
    """Validation R2 per grid point (rows of ``fold_r2``) and fold, and the best model refitted on all rows."""

    grid: Sequence[Mapping[Param, Any]]
    fold_r2: np.ndarray
    model: PipelineModel

    def score_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point, with a typed column per parameter and the mean, min and max fold R2."""
        named_grid = [
            {param.name: value for param, value in params.items()}
            for params in self.grid
        ]
        return _build_score_table(spark, named_grid, self.fold_r2)

    def coefficient_table(
        self, spark: SparkSession, features: Sequence[str]
    ) -> DataFrame:
        """Return the best model's linear coefficients on the preprocessed ``features``, ranked by magnitude."""
        best_model = self.model.stages[-1]
        if len(getattr(best_model, "coefficients", ())) != len(features):
            raise ValueError(
                f"{type(best_model).__name__} does not have one coefficient for each of the features."
            )
        coefficients = best_model.coefficients.toArray()
        ranked_rows = zip(
            features, coefficients, magnitude_ranks(coefficients, decimals=None)
        )
        schema = "feature string, coefficient double, rank int, intercept double"
        return create_report_df(
            spark, schema, [(*row, best_model.intercept) for row in ranked_rows]
        )


@dataclass(frozen=True, eq=False)
class ScaledModel:
    """A linear model whose features are first scaled by a :class:`Scaler` using the ``scaling`` method."""

    scaler: Scaler
    scaling: str
    linear: LinearModel

    def transform(self, rows: DataFrame) -> DataFrame:
        """Scale the features and add a ``prediction`` column."""
        return self.linear.transform(self.scaler.rescale_columns(rows, self.scaling))


class RegressorSearchResult(NamedTuple):
    """Validation R2 per grid point (rows of ``fold_r2``) and fold, and the best model refitted on all rows."""

    grid: Sequence[Mapping[str, Any]]
    fold_r2: np.ndarray
    model: ScaledModel

    def score_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point, with a typed column per parameter and the mean, min and max fold R2."""
        return _build_score_table(spark, self.grid, self.fold_r2)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the best model's parameters, score and coefficients on the scaled features, ranked by magnitude."""
        mean_r2 = self.fold_r2.mean(axis=1)
        model_metadata = {
            **self.grid[mean_r2.argmax()],
            "mean_r2": float(mean_r2.max()),
        }
        coefficients_df = self.model.linear.coefficient_table(spark, tie_decimals=None)
        ranked_df = coefficients_df.select(
            "feature", "coefficient", F.col("raw_rank").alias("rank"), "intercept"
        )
        return ranked_df.withColumns(
            {name: F.lit(value) for name, value in model_metadata.items()}
        )


@scratch_scope()
def cross_validate_regressor(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    scaling: str,
    regressor: Callable[..., LinearModel],
    grid: Sequence[Mapping[str, Any]],
    folds: Folds,
    parallelism: int = 8,
) -> RegressorSearchResult:
    """Tune a function ``regressor(rows, features, label, **params)`` on scaled features, breaking ties by grid order.

    Rows with finite features and label are scaled and materialized once, with only the required columns, and
    reused by every fit. Raises :class:`NoRowsError` if there are no such rows.
    """
    require_numeric(rows, [*features, label])
    valid_df = rows.filter(all_finite([*features, label])).withColumn(
        "_fold", folds.number
    )
    scaler = fit_scaler(valid_df, features)
    scaled_df = materialize(
        scaler.rescale_columns(
            select_columns(valid_df, [*features, label, "_fold"]), scaling
        )
    )
    validation_moments = fold_moments(
        scaled_df, [*features, label], Folds(F.col("_fold"), folds.count)
    )
    if not any(moments.count for moments in validation_moments):
        raise NoRowsError("No row has finite features and a finite label.")
    validate_folds(validation_moments)

    def score_trial(trial: tuple[Mapping[str, Any], int]) -> float:
        params, fold = trial
        return regressor(
            scaled_df.filter(F.col("_fold") != fold), features, label, **params
        ).r2(validation_moments[fold])

    scores = run_concurrently(
        rows.sparkSession, score_trial, product(grid, range(folds.count)), parallelism
    )
    fold_r2 = np.reshape(scores, (len(grid), folds.count))
    best_model = regressor(
        scaled_df, features, label, **grid[fold_r2.mean(axis=1).argmax()]
    )
    return RegressorSearchResult(
        grid, fold_r2, ScaledModel(scaler, scaling, best_model)
    )


@scratch_scope()
def cross_validate_estimator(
    rows: DataFrame,
    preparation: Sequence[Estimator | Transformer],
    regressor: Predictor,
    grid: Sequence[Mapping[Param, Any]],
    label: str,
    folds: Folds,
    parallelism: int = 1,
) -> EstimatorSearchResult:
    """Tune a Spark ML regressor preceded by ``preparation`` stages, such as an assembler and a scaler.

    ``grid`` holds the regressor's parameter maps, and ties are broken by grid order. Spark's
    ``CrossValidator`` would fit the preprocessing stages and run an evaluation for every grid point. Here the
    stages are fitted once per fold, on its training rows only, and all of its models are scored in one pass.
    The input is materialized once and shared by all folds, so pass only the required columns. Up to
    ``parallelism`` folds run concurrently.
    """
    require_numeric(rows, [label])
    if not grid or any(
        param.parent != regressor.uid for params in grid for param in params
    ):
        raise ValueError(
            "The grid must hold at least one point, and parameters of the regressor only."
        )
    regressor = regressor.copy().setLabelCol(label)
    folds_df = materialize(rows.withColumn("_fold", folds.number))

    def score_fold(fold: int) -> list[float]:
        train_df, validation_df = (
            folds_df.filter(cond)
            for cond in (F.col("_fold") != fold, F.col("_fold") == fold)
        )
        preprocessor = fit_pipeline(train_df, *preparation)
        models = [
            regressor.copy(params).fit(preprocessor.transform(train_df))
            for params in grid
        ]
        predictions_df = preprocessor.transform(validation_df)
        for i, model in enumerate(models):
            predictions_df = model.setPredictionCol(f"_prediction{i}").transform(
                predictions_df
            )
        r2_exprs = [
            r_squared(column(label), F.col(model.getPredictionCol()))
            for model in models
        ]
        return list(predictions_df.agg(*r2_exprs).first())

    _validate_folds(folds_df, label, folds.count)
    fold_r2 = np.array(
        run_concurrently(
            rows.sparkSession, score_fold, range(folds.count), parallelism
        ),
        float,
    ).T
    best_regressor = regressor.copy(grid[fold_r2.mean(axis=1).argmax()])
    return EstimatorSearchResult(
        grid, fold_r2, fit_pipeline(folds_df, *preparation, best_regressor)
    )


def _validate_folds(folds_df: DataFrame, label: str, n_folds: int) -> None:
    fold_labels = [
        F.when(F.col("_fold") == fold, column(label)) for fold in range(n_folds)
    ]
    for fold, has_variance in enumerate(
        folds_df.agg(*(F.min(col) < F.max(col) for col in fold_labels)).first()
    ):
        if not has_variance:
            raise FoldError(
                f"Fold {fold} of {n_folds} is empty or has a constant label, so its R2 is undefined."
            )


def _build_score_table(
    spark: SparkSession, grid: Sequence[Mapping[str, Any]], fold_r2: np.ndarray
) -> DataFrame:
    param_values = {
        name: [params.get(name) for params in grid]
        for param_map in grid
        for name in param_map
    }
    mean_r2 = fold_r2.mean(axis=1)
    scores = {
        "mean_r2": mean_r2,
        "min_r2": fold_r2.min(axis=1),
        "max_r2": fold_r2.max(axis=1),
    }
    return from_local(
        spark,
        {**param_values, **scores, "is_best": np.arange(len(grid)) == mean_r2.argmax()},
    )
