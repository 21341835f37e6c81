"""Single-pass ridge, lasso and elastic-net regression.

A fit minimises, with an unpenalised intercept, the objective of Spark ML's ``LinearRegression``::

    MSE / 2 + reg_param * (alpha * sum|b * s| + (1 - alpha) * sum((b * s)^2) / (2 * sy))

``b`` is a coefficient, ``s`` and ``sy`` are the population standard deviations of its feature and of
the label, and ``alpha`` is the ``elastic_net_param``. The objective depends only on the data's moments,
so one distributed aggregation is enough to solve any number of penalties to full precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldfit.functions.numeric import (
    all_finite,
    column,
    count_outside,
    finite_or_null,
    weighted_sum,
)
from coldfit.linalg.elastic_net import minimize_elastic_net
from coldfit.linalg.moments import Moments
from coldfit.linalg.ranking import TIE_DECIMALS, magnitude_ranks
from coldfit.operators.columns import require_numeric
from coldfit.operators.joins import lookup_join
from coldfit.operators.moments import (
    compute_grouped_moments,
    deserialize_summaries,
    compute_moments,
)
from coldfit.sources.local import create_report_df


@dataclass(frozen=True, order=True)
class Penalty:
    """Regularisation strength and L1 ratio, where a ratio of 0 is ridge and 1 is lasso.

    If ``fit_intercept`` is false, the intercept is fixed at 0. If ``standardization`` is false, coefficients are
    penalised in input units, so ``s`` is 1.
    """

    reg_param: float
    elastic_net_param: float = 0.0
    fit_intercept: bool = True
    standardization: bool = True

    def __post_init__(self) -> None:
        if not (0 <= self.reg_param < math.inf and 0 <= self.elastic_net_param <= 1):
            raise ValueError(
                f"A penalty needs a strength of at least 0 and an L1 share from 0 to 1: {self}"
            )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model over named features, with coefficients in input units and training set statistics.

    Constant features have a coefficient of 0. If the training set is empty, the intercept is NaN and all
    predictions are null.
    """

    features: tuple[str, ...]
    label: str
    coefficients: np.ndarray
    intercept: float
    penalty: Penalty
    n_rows: int
    total_weight: float
    label_std: float
    feature_mean: np.ndarray
    feature_std: np.ndarray
    feature_low: np.ndarray
    feature_high: np.ndarray

    @classmethod
    def through_mean(
        cls, train_moments: Moments, coefficients: np.ndarray, penalty: Penalty
    ) -> LinearModel:
        """Build a model from coefficients, choosing the intercept so that the mean training residual is 0."""
        std = train_moments.population_std
        return cls(
            features=train_moments.columns[:-1],
            label=train_moments.columns[-1],
            coefficients=coefficients,
            intercept=float(
                train_moments.mean[-1] - coefficients @ train_moments.mean[:-1]
            ),
            penalty=penalty,
            n_rows=train_moments.count,
            total_weight=train_moments.weight,
            label_std=float(std[-1]),
            feature_mean=train_moments.mean[:-1],
            feature_std=std[:-1],
            feature_low=train_moments.low[:-1],
            feature_high=train_moments.high[:-1],
        )

    @property
    def is_fitted(self) -> bool:
        """Whether the model was trained on at least one row."""
        return self.n_rows > 0

    @property
    def std_coefficients(self) -> np.ndarray:
        """Standardised coefficients, in label standard deviations per feature standard deviation."""
        return self.coefficients * self.feature_std / (self.label_std or 1.0)

    def formula(self) -> Column:
        """Return the prediction as a column expression. It is NaN or infinite unless all features are finite."""
        return weighted_sum(self.features, self.coefficients) + self.intercept

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null unless all features are finite. Features are matched by name."""
        require_numeric(df, self.features)
        return df.withColumn(output, self.formula()).withColumn(
            output, finite_or_null(output)
        )

    def features_outside_training(self) -> Column:
        """Count the features in each row that are outside their training range, where the model extrapolates."""
        return count_outside(self.features, self.feature_low, self.feature_high)

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the MSE on a dataset from its moments, without rescanning it."""
        selected_moments = moments.select([*self.features, self.label])
        residual_coefs = np.append(-self.coefficients, 1.0)
        variance = max(
            residual_coefs @ selected_moments.scatter @ residual_coefs, 0.0
        ) / (selected_moments.weight or math.nan)
        return float(
            variance + (residual_coefs @ selected_moments.mean - self.intercept) ** 2
        )

    def r2(self, moments: Moments) -> float:
        """Compute ``1 - SSE / SST`` from a dataset's moments, using its own mean. NaN if its label is constant."""
        label_std = moments.population_std[moments.columns.index(self.label)]
        return (
            float(1 - self.mean_squared_error(moments) / label_std**2)
            if label_std
            else math.nan
        )

    def objective(self, moments: Moments) -> float:
        """Compute the penalised loss on a dataset from its moments."""
        weights = (
            self.std_coefficients
            if self.penalty.standardization
            else self.coefficients / (self.label_std or 1.0)
        )
        l1_ratio = self.penalty.elastic_net_param
        penalty_term = (
            l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * (weights @ weights) / 2
        )
        return float(
            self.mean_squared_error(moments) / 2
            + self.penalty.reg_param * self.label_std * penalty_term
        )

    def coefficient_table(
        self, spark: SparkSession, tie_decimals: int | None = TIE_DECIMALS
    ) -> DataFrame:
        """Return one row per feature, with its raw and standardised coefficients and their ranks by magnitude."""
        feature_rows = zip(
            self.features,
            self.coefficients,
            self.std_coefficients,
            magnitude_ranks(self.coefficients, tie_decimals),
            magnitude_ranks(self.std_coefficients, tie_decimals),
        )
        model_stats = (self.intercept, self.n_rows, self.total_weight)
        return create_report_df(
            spark,
            "feature string, coefficient double, std_coefficient double, raw_rank int, std_rank int, "
            "intercept double, n_rows bigint, total_weight double, reg_param double, elastic_net_param double",
            [
                (
                    *row,
                    *model_stats,
                    self.penalty.reg_param,
                    self.penalty.elastic_net_param,
                )
                for row in feature_rows
            ],
        )


def fit_moments(
    moments: Moments, penalty: Penalty, start: LinearModel | None = None
) -> LinearModel:
    """Regress the last column of ``moments`` on the others. ``start`` is a warm start and only affects speed."""
    std = moments.population_std
    is_varying = moments.varying
    label_std = float(std[-1])
    coefficients = np.zeros(len(std) - 1)
    if label_std and is_varying[:-1].any():
        feature_idx = np.flatnonzero(is_varying[:-1])
        # The solver expects unit-norm columns, which are centred only when fitting an intercept.
        column_idx = np.append(feature_idx, -1)
        gram = moments.correlation()[np.ix_(column_idx, column_idx)]
        norms = std[column_idx]
        if not penalty.fit_intercept:
            mean = moments.mean[column_idx]
            norms = np.hypot(std[column_idx], moments.mean[column_idx])
            gram = (
                gram * np.outer(std[column_idx], std[column_idx]) + np.outer(mean, mean)
            ) / np.outer(norms, norms)
        scale = (std[feature_idx] if penalty.standardization else 1.0) / norms[:-1]
        l1 = penalty.reg_param * penalty.elastic_net_param * scale / norms[-1]
        l2 = penalty.reg_param * (1 - penalty.elastic_net_param) * scale**2 / label_std
        initial_weights = (
            None
            if start is None
            else start.coefficients[feature_idx] * norms[:-1] / norms[-1]
        )
        weights = minimize_elastic_net(
            gram[:-1, :-1], gram[:-1, -1], l1, l2, initial_weights
        )
        coefficients[feature_idx] = weights * norms[-1] / norms[:-1]
    model = LinearModel.through_mean(moments, coefficients, penalty)
    return (
        model
        if penalty.fit_intercept or not moments.count
        else replace(model, intercept=0.0)
    )


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty,
    weight: str | Column | None = None,
) -> LinearModel:
    """Fit on the rows whose features and label are all finite. Means and variances are weighted by ``weight``."""
    return fit_moments(compute_moments(df, [*features, label], weight), penalty)


def fit_regularization_path(
    df: DataFrame, features: Sequence[str], label: str, penalties: Sequence[Penalty]
) -> DataFrame:
    """Return the coefficients and minimised objective for each penalty, using a single pass over the data."""
    moments = compute_moments(df, [*features, label])
    report_rows, model = [], None
    for penalty in sorted(penalties, reverse=True):
        model = fit_moments(moments, penalty, start=model)
        model_stats = (model.intercept, model.objective(moments))
        report_rows += [
            (
                penalty.reg_param,
                penalty.elastic_net_param,
                feature,
                coefficient,
                *model_stats,
            )
            for feature, coefficient in zip(features, model.coefficients)
        ]
    return create_report_df(
        df.sparkSession,
        "reg_param double, elastic_net_param double, feature string, coefficient double, intercept double, "
        "objective double",
        report_rows,
    )


def fit_per_group(
    df: DataFrame, group: str, features: Sequence[str], label: str, penalty: Penalty
) -> DataFrame:
    """Fit one model per group and return one row per group and feature. ``group`` should have low cardinality."""
    columns = [*features, label]
    summaries_df = compute_grouped_moments(df, columns, column(group))
    return fit_summaries(summaries_df, columns, penalty).withColumnRenamed(
        "group", group
    )


def fit_summaries(
    summaries_df: DataFrame, columns: Sequence[str], penalty: Penalty
) -> DataFrame:
    """Fit one model per group on the executors. Tasks read only the aggregated moments, never the input rows."""
    model_schema = StructType.fromDDL(
        "feature string, coefficient double, intercept double, n_rows bigint, r2 double"
    )
    schema = StructType([summaries_df.schema["group"], *model_schema])
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, moments in deserialize_summaries(batch, columns):
                model = fit_moments(moments, penalty)
                model_stats = (
                    model.intercept,
                    model.n_rows,
                    model.r2(moments) if model.label_std else None,
                )
                report_rows = [
                    (group, *row, *model_stats)
                    for row in zip(model.features, model.coefficients)
                ]
                yield pa.record_batch(list(zip(*report_rows)), schema=arrow_schema)

    return summaries_df.mapInArrow(fit_partition, schema)


def with_balancing_weight(
    df: DataFrame, columns: Sequence[str], group: str, output: str = "weight"
) -> DataFrame:
    """Filter to rows that are finite in ``columns`` and add a weight column that sums to 1 within each ``group``.

    Rows with a null group each get a weight of 1. The lookup table only includes groups with more than one row.
    """
    valid_df = df.where(all_finite(columns))
    sizes_df = (
        valid_df.where(column(group).isNotNull())
        .groupBy(column(group))
        .agg(F.count("*").alias("_size"))
    )
    joined_df = lookup_join(
        valid_df, sizes_df.where(F.col("_size") > 1), group, how="left", size="_size"
    )
    return joined_df.withColumn(output, 1 / F.coalesce("_size", F.lit(1))).drop("_size")
