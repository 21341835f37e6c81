"""Single-pass cross-validation of linear models.

Moments are aggregated once per fold. Each training set is built by merging the moments of the other folds, and
models are scored on the held-out fold's moments. More folds or a larger grid require no additional scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.errors import FoldError
from coldfit.functions.folds import Folds
from coldfit.functions.numeric import all_finite, column, is_finite, literal_or_null
from coldfit.linalg.arrays import row_products
from coldfit.linalg.moments import Moments, leave_one_out, pooled
from coldfit.operators.moments import fold_moments
from coldfit.operators.projection import map_feature_batches
from coldfit.operators.regression import LinearModel, Penalty, fit_moments
from coldfit.sources.local import create_report_df

# Default regularization strengths and L1 ratios, plus the extended list of strengths used by the study.
DEFAULT_REG_PARAMS = (0.001, 0.01, 0.1)
DEFAULT_ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
STUDY_REG_PARAMS = (0.001, 0.01, 0.1, 0.5, 1.0)


def build_penalty_grid(
    reg_params: Iterable[float] = DEFAULT_REG_PARAMS,
    elastic_net_params: Sequence[float] = DEFAULT_ELASTIC_NET_PARAMS,
    fit_intercept: bool = True,
    standardization: bool = True,
) -> tuple[Penalty, ...]:
    """Return a penalty for every combination of regularization strength and L1 ratio."""
    param_pairs = product(reg_params, elastic_net_params)
    return tuple(
        Penalty(float(reg_param), float(l1_ratio), fit_intercept, standardization)
        for reg_param, l1_ratio in param_pairs
    )


@dataclass(frozen=True, eq=False)
class GridSearchResult:
    """Validation R2 per penalty (rows of ``fold_r2``) and fold, and the best model refitted on all rows."""

    grid: tuple[Penalty, ...]
    fold_r2: np.ndarray
    model: LinearModel

    @property
    def mean_r2(self) -> float:
        """Mean R2 of the best penalty. Slightly optimistic, since it was also used for model selection."""
        return float(self.fold_r2.mean(axis=1).max())

    def score_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per penalty with its mean, min and max R2 across folds."""
        best_penalty = self.model.penalty if self.model.is_fitted else None
        return create_report_df(
            spark,
            "reg_param double, elastic_net_param double, mean_r2 double, min_r2 double, max_r2 double, "
            "is_best boolean",
            [
                (
                    penalty.reg_param,
                    penalty.elastic_net_param,
                    r2.mean(),
                    r2.min(),
                    r2.max(),
                    penalty == best_penalty,
                )
                for penalty, r2 in zip(self.grid, self.fold_r2)
            ],
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the best model's coefficients with their ``rank`` by magnitude, its penalty and its ``mean_r2``."""
        coefficients_df = self.model.coefficient_table(
            spark, tie_decimals=None
        ).withColumnRenamed("raw_rank", "rank")
        # Empty input produces no scores, so there is no best penalty to report.
        null_params = dict.fromkeys(
            ["reg_param", "elastic_net_param"], literal_or_null(np.nan)
        )
        coefficients_df = (
            coefficients_df
            if self.model.is_fitted
            else coefficients_df.withColumns(null_params)
        )
        return coefficients_df.withColumn("mean_r2", literal_or_null(self.mean_r2))


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: Folds,
    grid: Sequence[Penalty] = build_penalty_grid(),
    weight: str | Column | None = None,
    allow_no_rows: bool = False,
) -> GridSearchResult:
    """Tune a linear model on the rows whose features and label are all finite.

    Raises :class:`FoldError` if a fold is empty or has a constant label. With ``allow_no_rows``, input with no
    valid rows instead returns NaN scores and a model that predicts null, consistent with a single fit.
    """
    moments_by_fold = fold_moments(df, [*features, label], folds, weight)
    validate_folds(moments_by_fold, allow_no_rows)
    return search_grid(moments_by_fold, grid)


def validate_folds(
    moments_by_fold: Sequence[Moments], allow_no_rows: bool = False
) -> None:
    """Raise :class:`FoldError` unless R2 is defined on every fold."""
    if allow_no_rows and not any(moments.count for moments in moments_by_fold):
        return
    for fold, moments in enumerate(moments_by_fold):
        if not moments.varying[-1]:
            reason = (
                "has a constant label"
                if moments.count
                else "has no row with finite features and label"
            )
            raise FoldError(
                f"Fold {fold} of {len(moments_by_fold)} {reason}, so its R2 is undefined."
            )


def search_grid(
    moments_by_fold: Sequence[Moments], grid: Sequence[Penalty]
) -> GridSearchResult:
    """Run a grid search on per-fold moments, weighting folds equally.

    Ties are broken by the lowest regularization strength, then the lowest L1 ratio.
    """
    penalties = tuple(sorted(set(grid)))
    if not penalties:
        raise ValueError("The grid holds no penalty.")
    training_sets = leave_one_out(moments_by_fold)
    scores, models, model = {}, {}, None
    # Fit from sparsest to densest so that each warm start is close to its solution.
    for penalty in sorted(
        penalties, key=lambda penalty: -penalty.reg_param * penalty.elastic_net_param
    ):
        scores[penalty] = []
        for train_moments, holdout_moments in zip(training_sets, moments_by_fold):
            models[penalty] = model = fit_moments(train_moments, penalty, start=model)
            scores[penalty].append(model.r2(holdout_moments))
    fold_r2 = np.array([scores[penalty] for penalty in penalties])
    best_penalty = penalties[fold_r2.mean(axis=1).argmax()]
    return GridSearchResult(
        penalties,
        fold_r2,
        fit_moments(pooled(moments_by_fold), best_penalty, start=models[best_penalty]),
    )


def nested_cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: Folds,
    grid: Sequence[Penalty] = build_penalty_grid(),
) -> DataFrame:
    """Score each fold with a model tuned and fitted only on the other folds."""
    if folds.count < 3:
        raise ValueError(
            f"Nested validation needs at least three folds, got {folds.count}."
        )
    moments_by_fold = fold_moments(df, [*features, label], folds)
    validate_folds(moments_by_fold, allow_no_rows=True)
    report_rows = []
    for fold, outer_moments in enumerate(moments_by_fold):
        inner_cv = search_grid(
            [*moments_by_fold[:fold], *moments_by_fold[fold + 1 :]], grid
        )
        best_penalty = inner_cv.model.penalty
        report_rows.append(
            (
                fold,
                best_penalty.reg_param,
                best_penalty.elastic_net_param,
                inner_cv.mean_r2,
                inner_cv.model.r2(outer_moments),
            )
        )
    schema = "fold int, reg_param double, elastic_net_param double, inner_r2 double, outer_r2 double"
    return create_report_df(df.sparkSession, schema, report_rows)


def run_feature_group_ablation(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    feature_groups: Mapping[str, Sequence[str]],
    folds: Folds,
    penalty: Penalty,
) -> DataFrame:
    """Compute cross-validated R2 with all features, without each feature group, and with only that group."""
    moments_by_fold = fold_moments(df, [*features, label], folds)
    validate_folds(moments_by_fold)

    def score_subset(feature_subset: Iterable[str]) -> float:
        columns = [*feature_subset, label]
        return search_grid(
            [moments.select(columns) for moments in moments_by_fold], [penalty]
        ).mean_r2

    baseline_r2 = score_subset(features)
    report_rows = [
        (
            group,
            baseline_r2,
            score_subset(name for name in features if name not in group_features),
            score_subset(group_features),
        )
        for group, group_features in feature_groups.items()
    ]
    return create_report_df(
        df.sparkSession,
        "family string, r2_all double, r2_without double, r2_alone double",
        report_rows,
    )


def learning_curve(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    is_holdout: Column,
    train_folds: Folds,
    penalty: Penalty,
) -> DataFrame:
    """Compute training and holdout R2 as ``train_folds`` are added to the training set one at a time."""
    all_folds = Folds(
        F.when(is_holdout, 0).otherwise(train_folds.number + 1), train_folds.count + 1
    )
    holdout_moments, *moments_by_fold = fold_moments(df, [*features, label], all_folds)
    report_rows = []
    for step, train_moments in enumerate(accumulate(moments_by_fold), 1):
        model = fit_moments(train_moments, penalty)
        report_rows.append(
            (
                step,
                train_moments.count,
                model.r2(train_moments),
                model.r2(holdout_moments),
            )
        )
    return create_report_df(
        df.sparkSession,
        "step int, n_rows bigint, train_r2 double, holdout_r2 double",
        report_rows,
    )


class OutOfFoldResult(NamedTuple):
    """A model fitted on all rows, and the out-of-fold prediction for each row."""

    model: LinearModel
    predictions: DataFrame


def fit_out_of_fold(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: Folds,
    penalty: Penalty,
    keep: Sequence[str] = (),
) -> OutOfFoldResult:
    """Fit a model on all valid rows and compute their out-of-fold predictions.

    Each output row has the ``keep`` columns, ``fold``, the label, ``prediction`` and ``residual``.
    """
    moments_by_fold = fold_moments(df, [*features, label], folds)
    models = [
        fit_moments(train_moments, penalty)
        for train_moments in leave_one_out(moments_by_fold)
    ]
    coefficients = np.array([model.coefficients for model in models])
    intercepts = np.array([model.intercept for model in models])

    def predict(batch: np.ndarray) -> np.ndarray:
        predictions_by_model = row_products(batch[:, :-1], coefficients) + intercepts
        return np.take_along_axis(
            predictions_by_model, batch[:, -1:].astype(int), axis=1
        )

    with_fold_df = df.filter(is_finite(label)).withColumn("fold", folds.number)
    predictions_df = map_feature_batches(
        with_fold_df,
        [*features, "fold"],
        predict,
        ["prediction"],
        [*keep, "fold", label],
        only_finite=True,
    )
    residuals_df = predictions_df.withColumn(
        "residual", column(label) - F.col("prediction")
    )
    return OutOfFoldResult(fit_moments(pooled(moments_by_fold), penalty), residuals_df)


def compare_fold_schemes(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_col: str,
    schemes: Mapping[str, Folds],
    penalty: Penalty,
) -> DataFrame:
    """Return the row count ``n``, validation ``r2`` and ``n_leaked`` for each scheme and non-empty fold.

    A row counts as leaked if its ``group_col`` value also occurs in another fold, and so in the training set.
    Rows with a null group are excluded. One pass aggregates moments for every combination of the schemes'
    folds, and a second counts leaked rows for all schemes.
    """
    columns = [*features, label]
    shape = [folds.count for folds in schemes.values()]
    with_group_df = df.filter(column(group_col).isNotNull())
    # Encode each fold combination as a row-major flat index, matching the order of np.ndindex.
    flat_index = F.lit(0)
    for folds in schemes.values():
        flat_index = flat_index * folds.count + folds.number
    moments_by_combination = fold_moments(
        with_group_df, columns, Folds(flat_index, int(np.prod(shape)))
    )
    leak_counts = _count_leaked_rows(
        with_group_df.filter(all_finite(columns)), group_col, list(schemes.values())
    )

    report_rows = []
    for axis, scheme in enumerate(schemes):
        moments_by_fold = [
            pooled(
                moments
                for moments, index in zip(moments_by_combination, np.ndindex(*shape))
                if index[axis] == fold
            )
            for fold in range(shape[axis])
        ]
        report_rows += [
            (
                scheme,
                fold,
                holdout_moments.count,
                leak_counts[axis][fold],
                fit_moments(train_moments, penalty).r2(holdout_moments),
            )
            for fold, (holdout_moments, train_moments) in enumerate(
                zip(moments_by_fold, leave_one_out(moments_by_fold))
            )
            if holdout_moments.count
        ]
    return create_report_df(
        df.sparkSession,
        "scheme string, fold int, n bigint, n_leaked bigint, r2 double",
        report_rows,
    )


def _count_leaked_rows(
    df: DataFrame, group_col: str, schemes: Sequence[Folds]
) -> Sequence[Sequence[int]]:
    """Count the rows whose group spans multiple folds, per scheme and fold."""
    count_cols = [
        [f"_in_{axis}_{fold}" for fold in range(folds.count)]
        for axis, folds in enumerate(schemes)
    ]
    count_exprs = [
        F.count_if(folds.number == fold).alias(name)
        for folds, scheme_cols in zip(schemes, count_cols)
        for fold, name in enumerate(scheme_cols)
    ]
    group_counts_df = df.groupBy(column(group_col)).agg(
        F.count("*").alias("_size"), *count_exprs
    )
    leak_exprs = [
        F.array(
            *(F.expr(f"sum(IF({name} < _size, {name}, 0))") for name in scheme_cols)
        )
        for scheme_cols in count_cols
    ]
    return group_counts_df.agg(*leak_exprs).first()
