"""End-to-end analyses, from raw input files to saved models and reports. Each returns its main table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    DATASETS,
    ELEMENT_COUNT,
    KEY,
    LABEL,
    PROPERTIES,
    Dataset,
    read_raw_lines,
)
from coldfit.errors import NoRowsError
from coldfit.functions.folds import modulo_folds
from coldfit.jobs.analyses import (
    Settings,
    run_components,
    run_exploration,
    run_own_regression,
    run_regression,
)
from coldfit.jobs.screening import run_retraining
from coldfit.jobs.study import run_study
from coldfit.operators.charts import Chart
from coldfit.operators.regression import LinearModel
from coldfit.operators.robust import fit_huber
from coldfit.operators.tuning import DEFAULT_REG_PARAMS
from coldfit.sources.local import create_report_df
from coldfit.sources.outputs import Output, Version
from coldfit.sources.tables import read_table, table_path


def property_regression_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune a linear model of critical temperature on atomic properties and return its ranked coefficients."""
    return _tune_and_get_coefficients(spark, data_dir, PROPERTIES, output)


def composition_regression_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune a linear model of critical temperature on element quantities and return its ranked coefficients."""
    return _tune_and_get_coefficients(spark, data_dir, COMPOSITIONS, output)


def property_pca_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five principal components to the raw properties and return each row's scores and label."""
    return _components(spark, data_dir, PROPERTIES, output).table("scores")


def composition_pca_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit five principal components to the raw compositions; return ranked loadings, which show material families."""
    loadings = _components(spark, data_dir, COMPOSITIONS, output).table("loadings")
    return loadings.select(
        "component", "feature", "loading", "rank", "explained_ratio", "total_explained"
    )


def exploration_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables for the exploratory charts and return the two correlation matrices."""
    lines = read_raw_lines(spark, data_dir, PROPERTIES)
    return run_exploration(
        lines, PROPERTIES.layout, Output.at(spark, output, "exploration")
    ).table("correlations")


def full_study_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run regression and PCA on both raw datasets as one resumable job and return a combined summary."""
    sources = {
        dataset: table_path(data_dir, dataset.lines_table) for dataset in DATASETS
    }
    return run_study(sources, Output.at(spark, output, "study"))


def custom_regression_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save a Huber model on nine min-max scaled features and return its ranked coefficients."""

    def fit_huber_model(
        df: DataFrame, features: Sequence[str], label: str, reg_param: float
    ) -> LinearModel:
        return fit_huber(df, features, label, reg_param, precise=True).model

    samples = read_table(spark, data_dir, PROPERTIES.table)
    feature_cols = [ELEMENT_COUNT, *CHARTED_FEATURES]
    grid = [{"reg_param": reg_param} for reg_param in DEFAULT_REG_PARAMS]
    folder = Output.at(spark, output, "own-model")
    try:
        version = run_own_regression(
            samples,
            feature_cols,
            LABEL,
            "min_max",
            fit_huber_model,
            grid,
            modulo_folds(KEY),
            folder,
        )
    except NoRowsError:
        schema = "feature string, coefficient double, rank int, intercept double, reg_param double, mean_r2 double"
        return create_report_df(spark, schema, [])
    return version.table("coefficients")


def custom_pca_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run PCA on the min-max scaled input properties; return chart points on custom axes, coloured by atomic mass."""
    settings = Settings(
        scaling="min_max",
        charts=(Chart((4, 0, 2), "wtd_mean_atomic_mass"), Chart((3, 1))),
    )
    lines = read_raw_lines(spark, data_dir, PROPERTIES)
    version = run_components(
        lines, PROPERTIES.layout, Output.at(spark, output, "own-components"), settings
    )
    points = version.table("component_charts")
    return points if version.has("model") else points.limit(0)


def model_retraining_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the property model with new data and promote it only if it beats the previous one on the holdout."""
    stored_df = read_table(spark, data_dir, PROPERTIES.table)
    lines = read_raw_lines(spark, data_dir, PROPERTIES)
    return run_retraining(
        stored_df, lines, PROPERTIES.layout, Output.at(spark, output, "retraining")
    )


def _tune_and_get_coefficients(
    spark: SparkSession, data_dir: str, dataset: Dataset, output: str | None
) -> DataFrame:
    lines = read_raw_lines(spark, data_dir, dataset)
    version = run_regression(
        lines, dataset.layout, Output.at(spark, output, f"{dataset.name}-regression")
    )
    return version.table("coefficients").select(
        "feature",
        "coefficient",
        "rank",
        "intercept",
        "reg_param",
        "elastic_net_param",
        "mean_r2",
    )


def _components(
    spark: SparkSession, data_dir: str, dataset: Dataset, output: str | None
) -> Version:
    lines = read_raw_lines(spark, data_dir, dataset)
    return run_components(
        lines, dataset.layout, Output.at(spark, output, f"{dataset.name}-components")
    )
