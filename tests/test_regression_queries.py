"""Test the linear model queries against reference models fitted directly on row-level data."""

import numpy as np
import pandas as pd
import pytest

from coldfit.datasets import COMPOSITIONS, LABEL, PROPERTIES
from coldfit.operators.regression import LinearModel
from coldfit.plans import regression
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas


def coefficient_table(pdf, model):
    feature_stds = brute.column_std(pdf[model.features].to_numpy(float))
    std_coefficients = model.coefficients * feature_stds / (pdf[LABEL].std(ddof=0) or 1)
    return pd.DataFrame(
        {
            "feature": model.features,
            "coefficient": model.coefficients,
            "std_coefficient": std_coefficients,
            "raw_rank": brute.ranks(model.coefficients),
            "std_rank": brute.ranks(std_coefficients),
            "intercept": model.intercept,
            "n_rows": len(pdf),
            "r2": model.r2(pdf),
        }
    )


@pytest.mark.parametrize(
    ("query", "dataset", "penalty"),
    [
        (regression.ridge_fit, PROPERTIES, (0.001, 0)),
        (regression.lasso_fit, COMPOSITIONS, (1, 1)),
        (regression.elastic_net_fit, PROPERTIES, (0.1, 0.5)),
    ],
    ids=["ridge", "lasso", "elastic_net"],
)
def test_fit_matches_reference_and_saves_model(
    spark, data_dir, tmp_path, query, dataset, penalty
):
    pdf = brute.read_labelled_rows(data_dir, dataset)
    reference_model = brute.fit(pdf, dataset.features, *penalty)
    assert_rows_equal(
        query(spark, data_dir, str(tmp_path)), coefficient_table(pdf, reference_model)
    )
    saved_model = Output(spark, str(tmp_path)).current().load("model", LinearModel)
    assert list(saved_model.features) == dataset.features
    assert np.array_equal(
        saved_model.coefficients == 0, reference_model.coefficients == 0
    )


def test_ranked_coefficients(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, COMPOSITIONS)
    expected = coefficient_table(pdf, brute.fit(pdf, COMPOSITIONS.features, 0.1))
    assert_rows_equal(regression.lr_coefficients_ranked(spark, data_dir), expected)


def test_weighted_fit_gives_each_material_equal_weight(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    weights = 1 / pdf.groupby("material_id")[LABEL].transform("size").fillna(1)
    expected = coefficient_table(
        pdf, brute.fit(pdf, PROPERTIES.features, 0.001, weights=weights)
    )
    assert_rows_equal(
        regression.weighted_ridge_fit(spark, data_dir),
        expected.assign(total_weight=weights.sum()),
    )


def test_fit_per_element_count(spark, data_dir):
    expected = pd.concat(
        coefficient_table(pdf, brute.fit(pdf, PROPERTIES.features[1:], 0.1)).assign(
            number_of_elements=count
        )
        for count, pdf in brute.read_labelled_rows(data_dir, PROPERTIES).groupby(
            "number_of_elements"
        )
    )
    assert_rows_equal(
        regression.ridge_per_element_count(spark, data_dir),
        expected,
        ["number_of_elements", "feature"],
    )


def test_lasso_path(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    expected = []
    for reg_param in (1, 0.5, 0.1, 0.01, 0.001):
        model = brute.fit(pdf, PROPERTIES.features, reg_param, 1)
        l1_norm = np.abs(model.coefficients) @ brute.column_std(
            pdf[model.features].to_numpy(float)
        )
        objective = (
            np.mean((pdf[LABEL] - model.predict(pdf)) ** 2) / 2 + reg_param * l1_norm
        )
        expected.append(
            coefficient_table(pdf, model).assign(
                reg_param=reg_param, objective=objective
            )
        )
    assert_rows_equal(
        regression.lasso_path(spark, data_dir),
        pd.concat(expected),
        ["reg_param", "feature"],
    )


def test_forward_selection(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    selected = []
    best_scores = []
    for _ in range(10):
        remaining = [name for name in PROPERTIES.features if name not in selected]
        scores = [brute.fit(pdf, [*selected, name], 0).r2(pdf) for name in remaining]
        selected.append(remaining[np.argmax(scores)])
        best_scores.append(max(scores))
    expected = {"step": range(1, 11), "feature": selected, "r2": best_scores}
    assert_rows_equal(regression.forward_feature_selection(spark, data_dir), expected)


def test_huber_objective_matches_iteratively_reweighted_reference(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    x = pdf[PROPERTIES.features].to_numpy(float)
    y = pdf[LABEL].to_numpy()
    fit = to_pandas(regression.huber_fit(spark, data_dir))
    assert fit["feature"].tolist() == PROPERTIES.features
    objective = brute.huber_objective(
        x, y, fit["coefficient"].to_numpy(), fit["intercept"][0], fit["sigma"][0]
    )
    assert fit["objective"][0] == pytest.approx(objective, rel=1e-8)
    assert objective == pytest.approx(brute.huber_minimum(x, y), rel=1e-4)


def test_bootstrap_errors_match_row_resampling(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    rng = np.random.default_rng(1)
    resamples = (pdf.sample(frac=1, replace=True, random_state=rng) for _ in range(400))
    models = [brute.fit(resample, PROPERTIES.features, 0.1) for resample in resamples]
    std_errors = np.std([model.coefficients for model in models], axis=0, ddof=1)
    result = regression.bootstrap_coefficient_errors(spark, data_dir)
    actual = to_pandas(result).set_index("feature").loc[PROPERTIES.features]
    np.testing.assert_allclose(
        actual["coefficient"],
        brute.fit(pdf, PROPERTIES.features, 0.1).coefficients,
        rtol=1e-6,
    )
    np.testing.assert_allclose(actual["std_error"], std_errors, rtol=0.25)
    np.testing.assert_allclose(
        actual["ci_low"], actual["coefficient"] - 1.96 * actual["std_error"]
    )
    np.testing.assert_allclose(
        actual["ci_high"], actual["coefficient"] + 1.96 * actual["std_error"]
    )


def test_predictions_cover_every_row(spark, data_dir):
    pdf = brute.table(data_dir, COMPOSITIONS.table)
    predictions = brute.fit(
        brute.read_labelled_rows(data_dir, COMPOSITIONS), COMPOSITIONS.features, 1, 1
    ).predict(pdf)
    labels = brute.finite_or_nan(pdf[LABEL])
    expected = pdf.assign(
        critical_temp=labels, prediction=predictions, residual=labels - predictions
    )
    assert_rows_equal(regression.lr_predict(spark, data_dir), expected)


def test_prediction_contributions(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, COMPOSITIONS)
    features = COMPOSITIONS.features
    model = brute.fit(pdf, features, 0.1)
    contributions = (
        (pdf[features] - pdf[features].mean()) * model.coefficients
    ).to_numpy()
    expected = [
        (sample_id, rank, features[index], row_contributions[index], prediction)
        for sample_id, row_contributions, prediction in zip(
            pdf["sample_id"], contributions, model.predict(pdf)
        )
        for rank, index in enumerate(
            np.argsort(-np.abs(row_contributions).round(9), kind="stable")[:3], 1
        )
    ]
    result = regression.prediction_contributions(spark, data_dir)
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["sample_id", "rank"]
    )


def test_influence_matches_hat_matrix_reference(spark, data_dir):
    pdf = brute.read_labelled_rows(data_dir, PROPERTIES)
    x = pdf[PROPERTIES.features].to_numpy(float)
    y = pdf[LABEL].to_numpy()
    z = (x - x.mean(axis=0))[:, brute.column_std(x) > 0] / brute.column_std(x)[
        brute.column_std(x) > 0
    ]
    hat_matrix = 1 / len(y) + z @ np.linalg.solve(
        z.T @ z + len(y) * 0.001 / y.std() * np.eye(z.shape[1]), z.T
    )
    residual = y - hat_matrix @ y
    leverage = np.diag(hat_matrix)
    dof = np.trace(hat_matrix)
    cooks_distance = (
        residual**2
        * leverage
        / (dof * (residual @ residual) / (len(y) - dof) * (1 - leverage) ** 2)
    )
    expected = pdf.assign(
        residual=residual, leverage=leverage, cooks_distance=cooks_distance
    )
    assert_rows_equal(
        regression.sample_influence(spark, data_dir), expected, tolerance=1e-5
    )
