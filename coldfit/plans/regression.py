"""Linear models of critical temperature, fitted on the stored tables.

Training uses only rows whose features and label are all finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    COMPOSITIONS,
    ELEMENT_COUNT,
    KEY,
    LABEL,
    PROPERTIES,
    Dataset,
    read_samples,
)
from coldfit.functions.numeric import finite_or_null, is_finite, literal_or_null
from coldfit.jobs.screening import COMPOSITION_PENALTY, PROPERTY_PENALTY
from coldfit.operators.bootstrap import bootstrap_errors
from coldfit.operators.evaluation import compute_influence, get_top_contributions
from coldfit.operators.regression import (
    Penalty,
    fit_linear,
    fit_per_group,
    fit_regularization_path,
    with_balancing_weight,
)
from coldfit.operators.robust import fit_huber
from coldfit.operators.selection import forward_selection
from coldfit.operators.tuning import STUDY_REG_PARAMS
from coldfit.sources.outputs import Output

# When interpreting individual coefficients, a stronger L2 penalty keeps collinear features from cancelling out.
INTERPRETABLE_RIDGE = Penalty(0.1)


def ridge_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the property model. A small L2 penalty stabilises the coefficients of collinear features."""
    return _fit_and_save(
        spark, data_dir, PROPERTIES, PROPERTY_PENALTY, Output.at(spark, output, "ridge")
    )


def lasso_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the composition model. An L1 penalty sets the coefficients of irrelevant elements to exactly 0."""
    return _fit_and_save(
        spark,
        data_dir,
        COMPOSITIONS,
        COMPOSITION_PENALTY,
        Output.at(spark, output, "lasso"),
    )


def elastic_net_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a property model with an equal mix of L1 and L2 penalties."""
    return _fit_and_save(
        spark,
        data_dir,
        PROPERTIES,
        Penalty(0.1, 0.5),
        Output.at(spark, output, "elastic-net"),
    )


def weighted_ridge_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a property model that weights every material equally, regardless of its sample count."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    weighted_df = with_balancing_weight(df, [*features, LABEL], "material_id")
    model = fit_linear(weighted_df, features, LABEL, PROPERTY_PENALTY, weight="weight")
    Output.at(spark, output, "weighted-ridge").publish_model(model)
    return model.coefficient_table(spark).select(
        "feature", "coefficient", "intercept", "total_weight"
    )


def huber_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a property model with Huber loss, which reduces the influence of mistyped labels."""
    fit = fit_huber(*read_samples(spark, data_dir, PROPERTIES), LABEL)
    Output.at(spark, output, "huber").publish_model(fit.model)
    coefficients = fit.model.coefficient_table(spark).select(
        "feature", "coefficient", "intercept"
    )
    return coefficients.withColumns(
        {
            "sigma": literal_or_null(fit.sigma),
            "objective": literal_or_null(fit.objective),
        }
    )


def ridge_per_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate property model per element count, to compare simple materials with complex ones."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    predictors = [name for name in features if name != ELEMENT_COUNT]
    return fit_per_group(
        df.filter(is_finite(ELEMENT_COUNT)),
        ELEMENT_COUNT,
        predictors,
        LABEL,
        INTERPRETABLE_RIDGE,
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path: the active property features and their coefficients as the L1 penalty decreases."""
    penalties = [Penalty(reg_param, 1.0) for reg_param in STUDY_REG_PARAMS]
    return fit_regularization_path(
        *read_samples(spark, data_dir, PROPERTIES), LABEL, penalties
    ).drop("elastic_net_param")


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose ten property features by forward selection and report the R-squared reached."""
    return forward_selection(
        *read_samples(spark, data_dir, PROPERTIES), LABEL, steps=10
    )


def lr_coefficients_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank elements by raw and by standardised coefficient, to show where feature scale distorts the ranking."""
    model = fit_linear(
        *read_samples(spark, data_dir, COMPOSITIONS), LABEL, INTERPRETABLE_RIDGE
    )
    return model.coefficient_table(spark).select(
        "feature", "coefficient", "std_coefficient", "raw_rank", "std_rank"
    )


def bootstrap_coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap standard errors and 95% intervals of the property coefficients, to separate effects from noise."""
    return bootstrap_errors(
        *read_samples(spark, data_dir, PROPERTIES), LABEL, KEY, INTERPRETABLE_RIDGE
    )


def lr_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the composition model's prediction and residual for every stored sample, labelled or not."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    scored_df = fit_linear(df, features, LABEL, COMPOSITION_PENALTY).transform(df)
    residual = (finite_or_null(LABEL) - F.col("prediction")).alias("residual")
    predictions = scored_df.select(
        KEY, "material", finite_or_null(LABEL), "prediction", residual
    )
    return Output.at(spark, output, "predictions").publish_table(
        "predictions", predictions
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three elements that contribute most to each labelled sample's prediction."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    model = fit_linear(df, features, LABEL, INTERPRETABLE_RIDGE)
    return get_top_contributions(df.filter(is_finite(LABEL)), model, KEY, top=3)


def sample_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's influence on the property model: residual, leverage and Cook's distance."""
    return compute_influence(
        *read_samples(spark, data_dir, PROPERTIES),
        LABEL,
        KEY,
        PROPERTY_PENALTY.reg_param,
    )


def _fit_and_save(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    penalty: Penalty,
    output: Output,
) -> DataFrame:
    model = fit_linear(*read_samples(spark, data_dir, dataset), LABEL, penalty)
    output.publish_model(model)
    return model.coefficient_table(spark).select(
        "feature", "coefficient", "std_coefficient", "intercept", "n_rows"
    )
