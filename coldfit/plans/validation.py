"""Model selection and out-of-sample evaluation.

Folds are ``sample_id`` modulo 5 unless stated otherwise, and the holdout is fold 0.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    ELEMENT_COUNT,
    KEY,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
    read_samples,
)
from coldfit.errors import NoRowsError
from coldfit.functions.folds import hashed_folds, modulo_folds
from coldfit.functions.numeric import all_finite
from coldfit.jobs.screening import PROPERTY_PENALTY
from coldfit.operators import estimators, evaluation, tuning
from coldfit.operators.columns import select_columns
from coldfit.operators.forest import fit_forest
from coldfit.operators.joins import sort_merge_join
from coldfit.operators.kernel import fit_kernel_ridge
from coldfit.operators.moments import fold_moments
from coldfit.operators.regression import fit_linear
from coldfit.operators.selection import evaluate_component_regression
from coldfit.sources.outputs import Output


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to one of five pseudo-random folds, deterministically across runs and clusters."""
    return read_samples(spark, data_dir, PROPERTIES).rows.select(
        KEY, hashed_folds(KEY).number.alias("fold")
    )


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the property model's R-squared, RMSE and MAE on the training and holdout sets."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    model = fit_linear(df.filter(~_is_holdout()), features, LABEL, PROPERTY_PENALTY)
    scored_df = model.transform(df.filter(all_finite([*features, LABEL])))
    return evaluation.score_subsets(
        scored_df, LABEL, {"train": ~_is_holdout(), "holdout": _is_holdout()}
    )


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the property model's cross-validated R-squared for each of the nine default penalties."""
    search = tuning.cross_validate(
        *read_samples(spark, data_dir, PROPERTIES), LABEL, modulo_folds(KEY)
    )
    return search.score_table(spark)


def cv_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune, refit and save one model on both atomic properties and element quantities."""
    properties, property_features = read_samples(spark, data_dir, PROPERTIES)
    compositions, elements = read_samples(spark, data_dir, COMPOSITIONS)
    joined_df = sort_merge_join(
        properties, select_columns(compositions, [KEY, *elements]), KEY
    )
    features = [*property_features, *elements]
    search = tuning.cross_validate(
        joined_df, features, LABEL, modulo_folds(KEY), allow_no_rows=True
    )
    with Output.at(spark, output, "combined-model").publish() as version:
        version.save("model", search.model)
        version.write_table("grid_scores", search.score_table(spark))
    return search.coefficient_table(spark).select(
        "feature",
        "coefficient",
        "intercept",
        "n_rows",
        "reg_param",
        "elastic_net_param",
        "mean_r2",
    )


def cv_regressor_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save the composition model for each combination of ``fit_intercept`` and ``standardization``.

    All four grid searches share a single pass over the data.
    """
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    moments = fold_moments(df, [*features, LABEL], modulo_folds(KEY))
    folder = Output.at(spark, output, "fit-options")
    tuning.validate_folds(moments, allow_no_rows=True)
    tables = []
    for fit_intercept, standardization in product((True, False), repeat=2):
        options = {"fit_intercept": fit_intercept, "standardization": standardization}
        search = tuning.search_grid(moments, tuning.build_penalty_grid(**options))
        (
            folder
            / "-".join(
                name if enabled else f"no_{name}" for name, enabled in options.items()
            )
        ).publish_model(search.model)
        table = search.coefficient_table(spark).filter(F.lit(search.model.is_fitted))
        output_cols = [
            "feature",
            "coefficient",
            "intercept",
            "reg_param",
            "elastic_net_param",
            "mean_r2",
        ]
        tables.append(
            table.select(
                *(F.lit(enabled).alias(name) for name, enabled in options.items()),
                *output_cols,
            )
        )
    return reduce(DataFrame.union, tables)


def cv_custom_estimator(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune, refit and save a pipeline of built-in Spark ML stages; return one row of R-squared scores per penalty.

    The custom pipeline assembles the nine charted columns, min-max scales them and fits a regressor.
    The best model's ranked ``coefficients`` are saved alongside it.
    """
    features = [*CHARTED_FEATURES, ELEMENT_COUNT]
    df = read_samples(spark, data_dir, PROPERTIES).rows
    valid_df = select_columns(df, [KEY, *features, LABEL]).filter(
        all_finite([*features, LABEL])
    )
    preprocessing = [
        VectorAssembler(inputCols=features, outputCol="unscaled"),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
    ]
    regressor = LinearRegression()
    grid = (
        ParamGridBuilder()
        .addGrid(regressor.regParam, [0.01, 1.0])
        .addGrid(regressor.elasticNetParam, [0.0, 1.0])
        .build()
    )
    search = estimators.cross_validate_estimator(
        valid_df, preprocessing, regressor, grid, LABEL, modulo_folds(KEY), 2
    )
    with Output.at(spark, output, "custom-estimator").publish() as version:
        search.model.save(f"{version.path}/model")
        version.write_table("coefficients", search.coefficient_table(spark, features))
        return version.write_table("grid_scores", search.score_table(spark))


def nested_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned composition model's R-squared on outer folds that were not used to select its penalty."""
    return tuning.nested_cross_validate(
        *read_samples(spark, data_dir, COMPOSITIONS), LABEL, modulo_folds(KEY)
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the property model's R-squared as training data grows in random 10% steps, to see if more would help."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return tuning.learning_curve(
        df, features, LABEL, _is_holdout(), hashed_folds(KEY, 10), PROPERTY_PENALTY
    )


def grouped_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare folds split by sample with folds grouped by material, to measure leakage from repeated materials."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    schemes = {"sample": modulo_folds(KEY), "material": modulo_folds("material_id")}
    return tuning.compare_fold_schemes(
        df, features, LABEL, "material_id", schemes, PROPERTY_PENALTY
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample with a model trained on the other folds. Large residuals suggest incorrect labels."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return tuning.fit_out_of_fold(
        df, features, LABEL, modulo_folds(KEY), PROPERTY_PENALTY, keep=[KEY]
    ).predictions


def property_family_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated R-squared without each atomic property's columns, and with only those columns."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return tuning.run_feature_group_ablation(
        df, features, LABEL, PROPERTY_FAMILIES, modulo_folds(KEY), PROPERTY_PENALTY
    )


def residuals_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the property model's residuals over materials containing each element, to find systematic errors."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    compositions, elements = read_samples(spark, data_dir, COMPOSITIONS)
    model = fit_linear(df, features, LABEL, PROPERTY_PENALTY)
    residuals = df.filter(all_finite([*features, LABEL])).withColumn(
        "residual", F.col(LABEL) - model.formula()
    )
    return evaluation.summarize_residuals_by_presence(
        residuals, compositions, KEY, elements
    )


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress critical temperature on the first 1 to 20 property components; return training and holdout R-squared."""
    return evaluate_component_regression(
        *read_samples(spark, data_dir, PROPERTIES),
        LABEL,
        _is_holdout(),
        most_components=20,
    )


def kernel_ridge_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a Gaussian kernel ridge model to capture nonlinear effects; return its holdout predictions."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    model = fit_kernel_ridge(df.filter(~_is_holdout()), features, LABEL, KEY)
    holdout = df.filter(_is_holdout() & all_finite([*features, LABEL]))
    if not model.is_fitted:
        return _with_null_predictions(holdout)
    Output.at(spark, output, "kernel-ridge").publish_model(model)
    return model.transform(holdout, keep=[KEY, LABEL])


def tree_ensemble_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a random forest as a benchmark for the interpretable linear model; return holdout predictions."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    holdout = df.filter(_is_holdout() & all_finite([*features, LABEL]))
    forest = fit_forest(df.filter(~_is_holdout()), features, LABEL, KEY)
    if forest is None:
        return _with_null_predictions(holdout)
    with Output.at(spark, output, "forest").publish() as version:
        forest.save(f"{version.path}/model")
    return forest.transform(holdout).select(KEY, LABEL, "prediction")


def _is_holdout() -> Column:
    return modulo_folds(KEY).number == 0


def _with_null_predictions(holdout: DataFrame) -> DataFrame:
    if not holdout.isEmpty():
        raise NoRowsError(
            "There are held-out samples to predict, but no other samples to train on."
        )
    return holdout.select(KEY, LABEL, F.lit(None).cast("double").alias("prediction"))
