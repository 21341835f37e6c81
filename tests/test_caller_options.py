"""Tests for user-specified scaling, regressors, fit options, charts and columns."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import PCA, MinMaxScaler, StandardScaler
from pyspark.ml.regression import LinearRegression

from coldfit import cli
from coldfit.datasets import CHARTED_FEATURES, COMPOSITIONS, LABEL, PROPERTIES
from coldfit.errors import ColumnError
from coldfit.operators.estimators import ScaledModel
from coldfit.operators.pca import PrincipalComponents, fit_components
from coldfit.operators.regression import Penalty, fit_linear
from coldfit.operators.vectors import assemble, fit_pipeline
from coldfit.plans import components, studies, validation
from coldfit.sources.local import from_local
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas

FEATURE_NAMES = ["size", "age", "rooms"]


@pytest.fixture(scope="module")
def homes():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(2, 1, (80, 3)) @ [[9, 2, 0], [0, 3, 0.2], [0, 0, 0.5]],
        columns=FEATURE_NAMES,
    )
    return pdf.assign(
        floor=np.arange(80) % 3, price=20 + pdf @ [3, -1, 2] + rng.normal(size=80)
    )


def eigenvectors(scaled):
    _, singular_values, vectors = np.linalg.svd(
        scaled - scaled.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vectors[range(5), np.abs(vectors[:5]).argmax(axis=1)])
    return vectors[:5] * signs[:, None], singular_values**2 / (len(scaled) - 1)


def min_max_scale(values):
    ranges = np.ptp(values, axis=0)
    return np.where(
        ranges > 0, (values - values.min(axis=0)) / np.where(ranges > 0, ranges, 1), 0.5
    )


@pytest.mark.parametrize("scaling", ["centered", "scaled", "min_max"])
def test_pca_matches_spark_ml_for_each_scaling_method(spark, homes, scaling):
    scaler_options = {"centered": {"withMean": True, "withStd": False}, "scaled": {}}
    scaler = (
        StandardScaler(**scaler_options[scaling])
        if scaling in scaler_options
        else MinMaxScaler()
    )
    df = from_local(spark, homes)
    pca = PCA(k=2, inputCol="scaled", outputCol="scores")
    spark_model = fit_pipeline(
        assemble(df, FEATURE_NAMES),
        scaler.setInputCol("features").setOutputCol("scaled"),
        pca,
    )
    model = fit_components(df, FEATURE_NAMES, 2, scaling)
    loadings = spark_model.stages[1].pc.toArray().T
    signs = np.sign((model.loadings * loadings).sum(axis=1))
    np.testing.assert_allclose(model.loadings, loadings * signs[:, None], atol=1e-9)
    np.testing.assert_allclose(
        model.explained_ratios, spark_model.stages[1].explainedVariance
    )
    scores = np.array(
        [
            row.scores
            for row in spark_model.transform(assemble(df, FEATURE_NAMES)).collect()
        ]
    )
    np.testing.assert_allclose(
        model.scores(df, []).collect(), scores * signs, atol=1e-9
    )


@pytest.mark.parametrize(
    ("fit_intercept", "standardization"), [(True, False), (False, True), (False, False)]
)
def test_fit_options_match_spark_ml(spark, homes, fit_intercept, standardization):
    df = from_local(spark, homes)
    estimator = LinearRegression(
        labelCol="price", regParam=0.5, elasticNetParam=0.5, tol=1e-14, maxIter=1000
    )
    spark_model = (
        estimator.setFitIntercept(fit_intercept)
        .setStandardization(standardization)
        .fit(assemble(df, FEATURE_NAMES))
    )
    model = fit_linear(
        df, FEATURE_NAMES, "price", Penalty(0.5, 0.5, fit_intercept, standardization)
    )
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-4
    )


def test_each_option_combination_minimizes_its_objective(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, COMPOSITIONS)
    result = to_pandas(validation.cv_regressor_options(spark, data_dir))
    x = rows[COMPOSITIONS.features].to_numpy()
    y = rows[LABEL].to_numpy()
    fits_by_options = result.groupby(["fit_intercept", "standardization"])
    for fit_intercept, standardization in product((True, False), repeat=2):
        fit = (
            fits_by_options.get_group((fit_intercept, standardization))
            .set_index("feature")
            .loc[COMPOSITIONS.features]
        )
        coef, (intercept, reg_param, l1_ratio) = (
            fit["coefficient"],
            fit[["intercept", "reg_param", "elastic_net_param"]].max(),
        )
        residuals = y - x @ coef - intercept
        scale = brute.column_std(x) if standardization else 1
        neg_gradient = (
            x.T @ residuals / len(y)
            - reg_param * (1 - l1_ratio) * coef * scale**2 / y.std()
        )
        l1 = reg_param * l1_ratio * scale
        assert (
            np.where(
                coef == 0,
                abs(neg_gradient) - l1,
                abs(neg_gradient - l1 * np.sign(coef)),
            )[brute.column_std(x) > 0].max()
            < 1e-7
        )
        assert abs(residuals.mean() if fit_intercept else intercept) < 1e-9


def test_composition_pca_with_centered_and_min_max_scaling(spark, data_dir, tmp_path):
    values = brute.complete(data_dir, COMPOSITIONS)[COMPOSITIONS.features].to_numpy()
    expected = []
    for scaling, scaled in (("centered", values), ("min_max", min_max_scale(values))):
        loadings, variances = eigenvectors(scaled)
        expected += [
            (
                scaling,
                component,
                *feature_fields,
                variances[component],
                variances[component] / variances.sum(),
            )
            for component, loading in enumerate(loadings)
            for feature_fields in zip(
                COMPOSITIONS.features, loading, brute.ranks(loading)
            )
        ]
    result = components.pca_custom_scaling(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["scaling", "component", "feature"],
    )
    assert (
        Output(spark, f"{tmp_path}/min_max")
        .current()
        .load("model", PrincipalComponents)
        .scaling
        == "min_max"
    )


def test_custom_pca_charts_for_ingested_data(spark, awkward_dir):
    rows = brute.read_ingested_rows(awkward_dir, PROPERTIES).dropna(
        subset=PROPERTIES.features
    )
    scaled = min_max_scale(rows[PROPERTIES.features].to_numpy(float))
    scores = eigenvectors(scaled)[0] @ scaled.T
    chart_3d = rows.assign(
        chart="4_0_2",
        x=scores[4],
        y=scores[0],
        z=scores[2],
        color=rows["wtd_mean_atomic_mass"] / 100,
    )
    chart_2d = rows.assign(
        chart="3_1", x=scores[3], y=scores[1], z=np.nan, color=np.nan
    )
    assert_rows_equal(
        studies.custom_pca_job(spark, awkward_dir),
        pd.concat([chart_3d, chart_2d]),
        ["chart", "sample_id", "x"],
    )


def test_custom_huber_model_is_tuned_and_saved(spark, supplied_dir, tmp_path):
    features = ["number_of_elements", *CHARTED_FEATURES]
    rows = brute.finite_rows(
        brute.table(supplied_dir, PROPERTIES.table), [*features, LABEL]
    )
    x = min_max_scale(rows[features].to_numpy(float))
    y = rows[LABEL].to_numpy()
    folds = rows["sample_id"] % 5

    def score_fold(reg_param, fold):
        coefficients, intercept, _ = brute.huber_fit(
            x[folds != fold], y[folds != fold], reg_param
        )
        return brute.r2(y[folds == fold], x[folds == fold] @ coefficients + intercept)

    scores = {
        reg_param: np.mean([score_fold(reg_param, fold) for fold in range(5)])
        for reg_param in (0.001, 0.01, 0.1)
    }
    best_reg_param = max(scores, key=scores.get)
    coefficients, intercept, _ = brute.huber_fit(x, y, best_reg_param)
    expected = {
        "feature": features,
        "coefficient": coefficients,
        "rank": brute.ranks(coefficients),
    }
    model_fields = {
        "intercept": intercept,
        "reg_param": best_reg_param,
        "mean_r2": scores[best_reg_param],
    }
    assert_rows_equal(
        studies.custom_regression_job(spark, supplied_dir, str(tmp_path)),
        expected | model_fields,
        tolerance=1e-6,
    )

    version = Output(spark, str(tmp_path)).current()
    assert dict(
        version.table("grid_scores").select("reg_param", "mean_r2").collect()
    ) == pytest.approx(scores)
    predictions = to_pandas(
        version.load("model", ScaledModel).transform(from_local(spark, rows[features]))
    )
    np.testing.assert_allclose(
        predictions["prediction"], x @ coefficients + intercept, atol=1e-4
    )


def test_cli_accepts_custom_columns_and_charts(spark, homes, tmp_path):
    homes.to_csv(tmp_path / "homes.csv", index=False)
    output = Output(spark, f"{tmp_path}/out")

    def run_cli(arguments):
        cli.main(
            [
                *arguments.split(),
                "--input",
                f"{tmp_path}/homes.csv",
                "--label",
                "price",
                "--output",
                output.path,
            ]
        )

    run_cli("explore --group floor --scatter size age --family house=size,age,rooms")
    row_counts = [
        output.current().table(name).count()
        for name in ("correlations", "box_stats", "scatters")
    ]
    assert row_counts == [9, 3, 160]

    run_cli("components --components 3 --scaling min_max --charts 2,0,1:floor 1,0")
    chart_points = to_pandas(output.current().table("component_charts"))
    assert chart_points.groupby("chart")["color"].nunique().to_dict() == {
        "1_0": 0,
        "2_0_1": 3,
    }
    for chart, expected_error in (
        ("0,1:colour", ColumnError),
        ("0,3", ValueError),
        ("0", ValueError),
    ):
        with pytest.raises(expected_error):
            run_cli(f"components --components 3 --charts {chart}")
