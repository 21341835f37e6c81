"""Compare the validation queries with reference models refitted on each split."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
)
from coldfit.functions.folds import hashed_folds
from coldfit.operators.kernel import KernelRidgeModel
from coldfit.operators.regression import LinearModel
from coldfit.plans import validation
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_table
from tests import brute_force as brute
from tests.awkward_data import write_files
from tests.comparing import assert_rows_equal, to_pandas

FEATURES = PROPERTIES.features
REG_PARAMS = (0.001, 0.01, 0.1)


def split_train_holdout(data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)
    return rows[rows["sample_id"] % 5 != 0], rows[rows["sample_id"] % 5 == 0]


def test_random_folds_are_balanced_overall_and_within_subsets(spark, data_dir):
    rows = brute.table(data_dir, PROPERTIES.table)
    folds = to_pandas(validation.kfold_split(spark, data_dir)).merge(
        rows, on="sample_id", validate="one_to_one"
    )
    assert len(folds) == len(rows)
    top_material_rows = folds[folds["material_id"] == rows["material_id"].mode()[0]]
    for subset in (folds, top_material_rows, folds[folds["sample_id"] % 5 == 0]):
        assert np.abs(
            np.bincount(subset["fold"], minlength=5) - len(subset) / 5
        ).max() <= 2 * np.sqrt(len(subset))


def test_r2_score(spark, data_dir):
    subsets = split_train_holdout(data_dir)
    model = brute.fit(subsets[0], FEATURES, 0.001)
    errors = [rows[LABEL] - model.predict(rows) for rows in subsets]
    expected = {
        "subset": ["train", "holdout"],
        "n": map(len, subsets),
        "r2": map(model.r2, subsets),
        "rmse": [np.sqrt(np.mean(error**2)) for error in errors],
        "mae": [np.mean(np.abs(error)) for error in errors],
    }
    assert_rows_equal(validation.r2_score(spark, data_dir), expected)


def test_grid_search(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)
    grid = pd.DataFrame(
        [(a, b) for a in REG_PARAMS for b in (0, 0.5, 1)],
        columns=["reg_param", "elastic_net_param"],
    )
    scores = np.array(
        [brute.fold_scores(rows, FEATURES, *params) for params in grid.to_numpy()]
    )
    mean_scores = scores.mean(axis=1)
    expected = grid.assign(
        mean_r2=mean_scores, min_r2=scores.min(axis=1), max_r2=scores.max(axis=1)
    )
    expected["is_best"] = mean_scores == mean_scores.max()
    assert_rows_equal(validation.cv_grid_search(spark, data_dir), expected, list(grid))


def test_best_model_on_joined_tables(spark, data_dir, tmp_path):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES).merge(
        brute.complete(data_dir, COMPOSITIONS).drop(columns=LABEL)
    )
    features = [*FEATURES, *COMPOSITIONS.features]
    reg_param, elastic_net_param, mean_r2 = brute.tune(rows, features, REG_PARAMS)
    model = brute.fit(rows, features, reg_param, elastic_net_param)
    expected = {
        "feature": features,
        "coefficient": model.coefficients,
        "intercept": model.intercept,
        "n_rows": len(rows),
        "reg_param": reg_param,
        "elastic_net_param": elastic_net_param,
        "mean_r2": mean_r2,
    }
    assert_rows_equal(
        validation.cv_best_model(spark, data_dir, str(tmp_path)), expected
    )
    version = Output(spark, str(tmp_path)).current()
    assert version.table("grid_scores").count() == 9
    assert version.load("model", LinearModel).features == tuple(features)


def test_custom_estimator_is_tuned_refitted_and_saved(spark, supplied_dir, tmp_path):
    features = [*CHARTED_FEATURES, "number_of_elements"]
    rows = brute.finite_rows(
        brute.table(supplied_dir, PROPERTIES.table), [*features, LABEL]
    )
    scores = to_pandas(
        validation.cv_custom_estimator(spark, supplied_dir, str(tmp_path))
    )
    grid = scores[["regParam", "elasticNetParam"]].values.tolist()
    expected = [np.mean(brute.fold_scores(rows, features, *params)) for params in grid]
    np.testing.assert_allclose(scores["mean_r2"], expected, atol=1e-4)
    assert (
        scores["is_best"].tolist()
        == (scores["mean_r2"] == scores["mean_r2"].max()).tolist()
    )

    assembler, _, regressor = PipelineModel.load(
        f"{Output(spark, str(tmp_path)).current().path}/model"
    ).stages
    assert assembler.getInputCols() == features
    assert [regressor.getRegParam(), regressor.getElasticNetParam()] == grid[
        scores["mean_r2"].argmax()
    ]
    coefficients = regressor.coefficients.toArray()
    ranked = {
        "feature": features,
        "coefficient": coefficients,
        "rank": brute.ranks(coefficients),
    }
    assert_rows_equal(
        Output(spark, str(tmp_path)).current().table("coefficients").drop("intercept"),
        ranked,
    )


def test_nested_cv(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, COMPOSITIONS)
    expected = []
    for fold, holdout in rows.groupby(rows["sample_id"] % 5):
        training = rows.drop(holdout.index)
        reg_param, elastic_net_param, inner_r2 = brute.tune(
            training, COMPOSITIONS.features, REG_PARAMS
        )
        outer_r2 = brute.fit(
            training, COMPOSITIONS.features, reg_param, elastic_net_param
        ).r2(holdout)
        expected.append((fold, reg_param, elastic_net_param, inner_r2, outer_r2))
    result = validation.nested_cv(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_learning_curve(spark, data_dir):
    training, holdout = split_train_holdout(data_dir)
    folds = read_table(spark, data_dir, PROPERTIES.table).select(
        "sample_id", hashed_folds("sample_id", 10).number
    )
    fold_ids = training["sample_id"].map(dict(folds.collect()))
    expected = []
    for step in range(1, 11):
        subset = training[fold_ids < step]
        model = brute.fit(subset, FEATURES, 0.001)
        expected.append((step, len(subset), model.r2(subset), model.r2(holdout)))
    result = validation.learning_curve(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_grouped_cv_by_sample_and_by_material(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES).dropna(subset="material_id")
    expected = []
    for scheme in ("sample", "material"):
        for fold, holdout in rows.groupby(rows[f"{scheme}_id"] % 5):
            training = rows.drop(holdout.index)
            n_leaked = holdout["material_id"].isin(training["material_id"]).sum()
            expected.append(
                (
                    scheme,
                    fold,
                    len(holdout),
                    n_leaked,
                    brute.fit(training, FEATURES, 0.001).r2(holdout),
                )
            )
    result = validation.grouped_cv(spark, data_dir)
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["scheme", "fold"]
    )


def test_out_of_fold_predictions(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)
    expected = pd.concat(
        holdout.assign(
            fold=fold,
            prediction=brute.fit(rows.drop(holdout.index), FEATURES, 0.001).predict(
                holdout
            ),
        )
        for fold, holdout in rows.groupby(rows["sample_id"] % 5)
    )
    expected["residual"] = expected[LABEL] - expected["prediction"]
    assert_rows_equal(validation.out_of_fold_predictions(spark, data_dir), expected)


def test_family_ablation(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)

    def score(features):
        return np.mean(brute.fold_scores(rows, features, 0.001))

    expected = {
        "family": list(PROPERTY_FAMILIES),
        "r2_all": score(FEATURES),
        "r2_without": [
            score([name for name in FEATURES if name not in cols])
            for cols in PROPERTY_FAMILIES.values()
        ],
        "r2_alone": [score(cols) for cols in PROPERTY_FAMILIES.values()],
    }
    assert_rows_equal(validation.property_family_ablation(spark, data_dir), expected)


def test_residuals_by_element(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)
    residuals = rows[["sample_id"]].assign(
        residual=rows[LABEL] - brute.fit(rows, FEATURES, 0.001).predict(rows)
    )
    joined = residuals.merge(brute.table(data_dir, COMPOSITIONS.table))
    expected = []
    for element in COMPOSITIONS.features:
        errors = joined["residual"][brute.finite_or_nan(joined[element]) > 0]
        if len(errors):
            expected.append(
                (
                    element,
                    len(errors),
                    errors.mean(),
                    np.sqrt(np.mean(errors**2)),
                    errors.abs().max(),
                )
            )
    result = validation.residuals_by_element(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_principal_component_regression(spark, data_dir):
    training, holdout = split_train_holdout(data_dir)
    pca = brute.pca(training, FEATURES, count=20)
    training, holdout = pca.with_scores(training), pca.with_scores(holdout)
    models = [
        brute.fit(training, [f"pc{i}" for i in range(n_components)], 0)
        for n_components in range(1, 21)
    ]
    expected = {
        "n_components": range(1, 21),
        "train_r2": [model.r2(training) for model in models],
        "holdout_r2": [model.r2(holdout) for model in models],
    }
    assert_rows_equal(
        validation.principal_component_regression(spark, data_dir), expected
    )


@pytest.mark.parametrize(
    "query", [validation.kernel_ridge_holdout, validation.tree_ensemble_holdout]
)
def test_nonlinear_models_outperform_linear_baseline_on_holdout(
    spark, supplied_dir, query
):
    training, holdout = split_train_holdout(supplied_dir)
    predictions = holdout.merge(
        to_pandas(query(spark, supplied_dir)), how="outer", validate="one_to_one"
    )
    assert len(predictions) == len(holdout)
    linear_r2 = brute.fit(training, FEATURES, 0).r2(holdout)
    assert (
        brute.r2(predictions[LABEL], predictions["prediction"].to_numpy())
        > linear_r2 + 0.05
    )
    assert predictions.groupby(FEATURES)["prediction"].nunique().max() == 1


@pytest.mark.parametrize(
    "query", [validation.kernel_ridge_holdout, validation.tree_ensemble_holdout]
)
def test_nonlinear_models_are_independent_of_holdout_rows_and_file_layout(
    spark, awkward_dir, tmp_path, query
):
    rows = [
        list(row.values())
        for row in pq.read_table(
            f"{awkward_dir}/{PROPERTIES.table}.parquet"
        ).to_pylist()
    ]
    modified_rows = [
        row if row[0] % 5 else [*row[:-1], row[-1] and -row[-1]]
        for row in reversed(rows)
        if row[0] % 10
    ]
    write_files(
        tmp_path, PROPERTIES.table, PROPERTIES.layout.schema, modified_rows, files=2
    )
    expected = to_pandas(query(spark, awkward_dir)).query("sample_id % 10 != 0")
    assert_rows_equal(query(spark, str(tmp_path)).drop(LABEL), expected)


def test_saved_kernel_model_reproduces_predictions(spark, awkward_dir, tmp_path):
    result = to_pandas(
        validation.kernel_ridge_holdout(spark, awkward_dir, str(tmp_path))
    )
    assert set(result["sample_id"]) == set(
        split_train_holdout(awkward_dir)[1]["sample_id"]
    )
    model = Output(spark, str(tmp_path)).current().load("model", KernelRidgeModel)
    rescored = to_pandas(
        model.transform(read_table(spark, awkward_dir, PROPERTIES.table))
    ).set_index("sample_id")
    np.testing.assert_allclose(
        rescored["prediction"][result["sample_id"]],
        result["prediction"],
        equal_nan=False,
    )
    assert rescored["prediction"].count() == len(
        brute.complete(awkward_dir, PROPERTIES)
    )


def test_saved_forest_preserves_feature_names(spark, awkward_dir, tmp_path):
    result = to_pandas(
        validation.tree_ensemble_holdout(spark, awkward_dir, str(tmp_path))
    )
    assert set(result["sample_id"]) == set(
        split_train_holdout(awkward_dir)[1]["sample_id"]
    )
    assert np.isfinite(result["prediction"]).all()
    saved_model = PipelineModel.load(
        f"{Output(spark, str(tmp_path)).current().path}/model"
    )
    assert saved_model.stages[0].getInputCols() == FEATURES
