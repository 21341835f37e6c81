"""Test linear model fitting and tuning against known results and Spark ML."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from coldfit.errors import ColumnError, ConvergenceError, FoldError
from coldfit.functions.folds import Folds, modulo_folds
from coldfit.operators import moments
from coldfit.operators.bootstrap import bootstrap_errors
from coldfit.operators.collinearity import collinear_groups, variance_inflation
from coldfit.operators.estimators import cross_validate_estimator
from coldfit.operators.evaluation import score_subsets
from coldfit.operators.regression import (
    Penalty,
    fit_linear,
    fit_per_group,
    with_balancing_weight,
)
from coldfit.operators.robust import fit_huber
from coldfit.operators.selection import forward_selection
from coldfit.operators.tuning import cross_validate, build_penalty_grid
from coldfit.operators.vectors import assemble
from coldfit.sources.local import from_local
from tests.comparing import assert_rows_equal, to_pandas

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def tiny(spark):
    """Return five rows where ``y = 1 + 2a + 3b``, ``c`` is constant and the label is the first column."""
    return from_local(
        spark,
        {
            "y": [9.0, 8, 19, 18, 26],
            "a": [1, 2, 3, 4, 5],
            "b": [2.0, 1, 4, 3, 5],
            "c": [7.0] * 5,
        },
    )


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)) @ [[1, 5, 0], [0, 9, 0], [0, 0, 0.1]],
        columns=FEATURE_NAMES,
    )
    labels = 2 * pdf["a"] - 0.3 * pdf["b"] + rng.standard_t(2, 300)
    pdf = pdf.assign(id=range(300), y=labels, w=rng.uniform(0, 3, 300))
    return from_local(spark, pdf).repartition(3, "id")


@pytest.mark.parametrize(
    ("penalty", "expected"),
    [
        (Penalty(0), [2, 3, 0, 1]),
        (Penalty(1), [2.022437, 2.595929, 0, 2.144901]),
        (Penalty(1, 0.5), [1.847710, 2.576652, 0, 2.726915]),
        (Penalty(1, 1), [1.607163, 2.607163, 0, 3.357023]),
        (Penalty(10, 1), [0, 0, 0, 16]),
    ],
)
def test_known_coefficients(tiny, penalty, expected):
    model = fit_linear(tiny, FEATURE_NAMES, "y", penalty)
    assert [*model.coefficients, model.intercept] == pytest.approx(expected, abs=2e-6)


def test_weighted_elastic_net_matches_spark_ml(noisy):
    lr = LinearRegression(
        labelCol="y", weightCol="w", regParam=0.3, elasticNetParam=0.5, tol=1e-12
    )
    expected = lr.fit(assemble(noisy, FEATURE_NAMES))
    actual = fit_linear(noisy, FEATURE_NAMES, "y", Penalty(0.3, 0.5), weight="w")
    assert [*actual.coefficients, actual.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-6
    )


def test_huber_fit_matches_spark_ml(noisy):
    lr = LinearRegression(labelCol="y", loss="huber", regParam=0.01, tol=1e-10)
    expected = lr.fit(assemble(noisy, FEATURE_NAMES))
    result = fit_huber(noisy, FEATURE_NAMES, "y", reg_param=0.01)
    actual = [*result.model.coefficients, result.model.intercept, result.sigma]
    assert actual == pytest.approx(
        [*expected.coefficients, expected.intercept, expected.scale], abs=0.02
    )


def test_huber_fit_raises_when_not_converged(noisy):
    with pytest.raises(ConvergenceError):
        fit_huber(noisy, FEATURE_NAMES, "y", most_passes=1)


def test_huber_fit_handles_noiseless_and_constant_labels(tiny):
    exact_fit = fit_huber(tiny, FEATURE_NAMES, "y")
    assert (
        exact_fit.model.coefficients == pytest.approx([2, 3, 0], abs=1e-4)
        and 0 < exact_fit.sigma < 1e-4
    )
    constant_fit = fit_huber(tiny, ["a", "b"], "c")
    assert (constant_fit.model.coefficients.tolist(), constant_fit.model.intercept) == (
        [0, 0],
        7,
    ) and constant_fit.sigma > 0


def test_grid_searches_match_spark_cross_validator(noisy):
    folds = modulo_folds("id", 3)
    lr = LinearRegression(labelCol="y", tol=1e-12)
    grid = build_penalty_grid([0.01, 1], [0, 1])
    param_maps = [
        {lr.regParam: penalty.reg_param, lr.elasticNetParam: penalty.elastic_net_param}
        for penalty in grid
    ]
    evaluator = RegressionEvaluator(labelCol="y", metricName="r2")
    validator = CrossValidator(
        estimator=lr, estimatorParamMaps=param_maps, evaluator=evaluator, numFolds=3
    )
    validator.setFoldCol("fold").setParallelism(4)
    expected = validator.fit(
        assemble(noisy, FEATURE_NAMES).withColumn("fold", folds.number)
    )

    linear_result = cross_validate(noisy, FEATURE_NAMES, "y", folds, grid)
    assert linear_result.fold_r2.mean(axis=1) == pytest.approx(
        expected.avgMetrics, abs=1e-6
    )
    assert linear_result.model.coefficients == pytest.approx(
        expected.bestModel.coefficients.toArray(), abs=1e-5
    )
    stages = [
        VectorAssembler(inputCols=FEATURE_NAMES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
    ]
    estimator_result = cross_validate_estimator(
        noisy, stages, lr, param_maps, "y", folds
    )
    assert estimator_result.fold_r2.mean(axis=1) == pytest.approx(
        expected.avgMetrics, abs=1e-6
    )
    with pytest.raises(ValueError, match="regressor only"):
        cross_validate_estimator(
            noisy, stages, lr, [{stages[1].withMean: True}], "y", folds
        )
    with pytest.raises(FoldError):
        cross_validate_estimator(
            noisy.where("id % 3 > 0"), stages, lr, param_maps, "y", folds
        )


def test_cross_validation_breaks_ties_by_weakest_penalty(noisy):
    result = cross_validate(
        noisy,
        FEATURE_NAMES,
        "y",
        modulo_folds("id"),
        build_penalty_grid([900, 500], [1, 0.5]),
    )
    assert result.model.penalty == Penalty(500, 0.5)


def test_cross_validation_rejects_invalid_folds(noisy):
    with pytest.raises(FoldError, match="Fold 2 of 5 has no row"):
        cross_validate(
            noisy.where("id % 5 != 2"),
            FEATURE_NAMES,
            "y",
            modulo_folds("id"),
            allow_no_rows=True,
        )
    with pytest.raises(FoldError, match="Fold 1 of 5 has a constant label"):
        cross_validate(
            noisy.withColumn("y", F.expr("IF(id % 5 = 1, 0.1, y)")),
            FEATURE_NAMES,
            "y",
            modulo_folds("id"),
        )
    with pytest.raises(Exception, match="outside 0 to 1"):
        cross_validate(noisy, FEATURE_NAMES, "y", Folds(F.col("id") % 3, 2))


@pytest.mark.parametrize("values", [(-1, 0), (1, 1.5), (math.nan, 0)])
def test_penalty_rejects_invalid_values(values):
    with pytest.raises(ValueError):
        Penalty(*values)


def test_constant_label_gives_zero_coefficients(tiny):
    model = fit_linear(tiny, ["a", "b"], "c", Penalty(0.1, 0.5))
    assert (
        model.coefficients.tolist(),
        model.std_coefficients.tolist(),
        model.intercept,
    ) == ([0, 0], [0, 0], 7)


def test_prediction_resolves_features_by_name_and_requires_finite_values(spark, tiny):
    model = fit_linear(tiny, FEATURE_NAMES, "y", Penalty(0))
    df = from_local(
        spark, {"c": [0, math.inf, None, 0], "b": [1.0, 1, 1, math.nan], "a": [10] * 4}
    )
    assert [row.prediction for row in model.transform(df).collect()] == [
        pytest.approx(24),
        None,
        None,
        None,
    ]
    with pytest.raises(ColumnError, match="c"):
        model.transform(df.drop("c"))


def test_score_subsets_handles_empty_subset_constant_label_and_negative_r2(tiny):
    subsets = {"all": F.lit(True), "one": F.col("a") == 1, "none": F.lit(False)}
    scores = score_subsets(
        tiny.withColumn("prediction", F.lit(6.0)), "y", subsets
    ).collect()
    assert tuple(scores[0]) == pytest.approx(("all", 5, -100 / 45.2, 145.2**0.5, 10))
    assert scores[1:] == [("one", 1, None, 3, 3), ("none", 0, None, None, None)]


def test_duplicating_a_group_does_not_change_balanced_fit(noisy):
    def fit_balanced(df):
        return fit_linear(
            with_balancing_weight(df, FEATURE_NAMES, "group"),
            FEATURE_NAMES,
            "y",
            Penalty(0.1),
            "weight",
        )

    input_df = noisy.withColumn("group", F.expr("nullif(id % 7, 6)"))
    baseline_fit = fit_balanced(input_df)
    duplicated_fit = fit_balanced(input_df.union(input_df.where("group = 0")))
    assert duplicated_fit.coefficients == pytest.approx(baseline_fit.coefficients)
    assert baseline_fit.total_weight == pytest.approx(6 + 42)


def test_fit_per_group_is_unchanged_by_partial_flushes_and_multilevel_merge(
    noisy, monkeypatch
):
    df = noisy.withColumn("kind", F.expr("nullif(concat('k', id % 11), 'k0')"))
    expected = to_pandas(fit_per_group(df, "kind", FEATURE_NAMES, "y", Penalty(0.1)))
    assert expected["n_rows"].sum() == 300 * len(FEATURE_NAMES)
    monkeypatch.setattr(moments, "GROUPS_PER_TASK", 2)
    monkeypatch.setattr(moments, "merge_levels", lambda cores: [5, 2, 1])
    actual = fit_per_group(
        df.repartition(7, "id"), "kind", FEATURE_NAMES, "y", Penalty(0.1)
    )
    assert_rows_equal(actual, expected, ["kind", "feature"])


def test_nan_keys_form_a_single_group(noisy):
    result = fit_per_group(
        noisy.withColumn("kind", F.lit(math.nan)),
        "kind",
        FEATURE_NAMES,
        "y",
        Penalty(0.1),
    )
    assert [row.n_rows for row in result.collect()] == [300] * len(FEATURE_NAMES)


def test_merge_tree_depth_grows_with_core_count():
    assert [moments.merge_levels(cores) for cores in (8, 200, 8000)] == [
        [1],
        [32, 1],
        [1024, 32, 1],
    ]


def test_bootstrap_does_not_depend_on_partitioning(noisy):
    def run_bootstrap(df):
        return bootstrap_errors(
            df, FEATURE_NAMES, "y", "id", Penalty(0.1), replicates=30
        )

    assert_rows_equal(
        run_bootstrap(noisy.repartition(5, "a")), to_pandas(run_bootstrap(noisy))
    )


def test_handles_perfectly_collinear_features(noisy):
    df = noisy.selectExpr("*", "a + w AS total", "-2 * c AS mirror", "1 AS one")
    features = ["a", "w", "total", "c", "mirror", "one", "b"]
    vif_stats = {
        row.feature: (row.r2, row.vif)
        for row in variance_inflation(df, features).collect()
    }
    assert [vif_stats[name] for name in features[:6]] == [
        *[(1, None)] * 5,
        (None, None),
    ]
    assert vif_stats["b"] == pytest.approx(
        variance_inflation(df, ["b", "a", "w", "c"]).first()[1:]
    )
    assert forward_selection(df, features, "y").count() == 4
    groups = collinear_groups(df, features, "y").collect()
    assert groups[3:6] == [
        ("c", 1, 2, "c"),
        ("mirror", 1, 2, "c"),
        ("one", 0, 1, "one"),
    ]
