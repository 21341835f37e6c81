"""Test PCA and its chart data against known results and Spark ML."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import PCA, StandardScaler

from coldfit.errors import ColumnError
from coldfit.operators import charts
from coldfit.operators.clustering import cluster_points
from coldfit.operators.pca import fit_components
from coldfit.operators.vectors import assemble, fit_pipeline
from coldfit.sources.local import from_local

SQRT_HALF = 0.5**0.5


@pytest.fixture(scope="module")
def tiny(spark):
    features = {"a": [1, 2, 3, 4, 5], "b": [2.0, 1, 4, 3, 5], "c": [7.0] * 5}
    return from_local(spark, {**features, "y": [150.0, None, 0, 50, 50]})


def test_known_components_with_tied_loadings(tiny):
    components = fit_components(tiny, ["a", "b", "c"], 3)
    np.testing.assert_allclose(
        components.loadings,
        [[SQRT_HALF, SQRT_HALF, 0], [SQRT_HALF, -SQRT_HALF, 0], [0, 0, 0]],
    )
    np.testing.assert_allclose(components.explained_ratios, [0.9, 0.1, 0])
    assert components.transform(tiny).first()[4:] == pytest.approx(
        (-1.341641, -0.447214, 0), abs=1e-6
    )
    assert tuple(components.unusualness(tiny, []).first()) == pytest.approx(
        (0, 2), abs=1e-9
    )
    assert components.needed_table(tiny.sparkSession, [90, 91]).select(
        "n_components"
    ).collect() == [(1,), (2,)]


def test_components_match_spark_ml_up_to_sign_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    df = from_local(
        spark,
        pd.DataFrame(
            rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)), columns=[*"abcdef"]
        ),
    )
    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True)
    expected = fit_pipeline(
        assemble(df), scaler, PCA(k=3, inputCol="z", outputCol="scores")
    ).stages[-1]
    actual = fit_components(df, df.columns, 3)
    np.testing.assert_allclose(
        np.abs(actual.loadings @ expected.pc.toArray()), np.eye(3), atol=1e-9
    )
    np.testing.assert_allclose(actual.explained_ratios, expected.explainedVariance)
    np.testing.assert_allclose(
        fit_components(df.repartition(5, "c"), df.columns, 3).loadings, actual.loadings
    )


def test_rejects_invalid_components_and_missing_columns(tiny):
    with pytest.raises(ValueError, match="not 4"):
        fit_components(tiny, ["a", "b", "c"], 4)
    components = fit_components(tiny, ["a", "b", "c"], 2)
    with pytest.raises(ColumnError, match="b"):
        components.transform(tiny.drop("b"))
    for axes in [(0,), (0, 1, 0, 1), (0, 2), (-1, 0)]:
        with pytest.raises(ValueError, match="two or three fitted components"):
            charts.component_points(components.transform(tiny), [axes], [])


def test_chart_colour_scaling(tiny):
    scores_df = tiny.selectExpr("CAST(a AS DOUBLE) AS pc0", "c AS pc1", "y", "c")

    def collect_colours(points_df):
        return [row.color for row in points_df.collect()]

    assert collect_colours(charts.component_points(scores_df, [(0, 1)], [], "y")) == [
        1.5,
        None,
        0,
        0.5,
        0.5,
    ]
    assert (
        collect_colours(charts.component_points(scores_df, [(0, 1)], [])) == [None] * 5
    )
    assert collect_colours(charts.component_label_points(scores_df, 0, "y", [])) == [
        1,
        0,
        1 / 3,
        1 / 3,
    ]
    assert (
        collect_colours(charts.component_label_points(scores_df, 0, "c", [])) == [0] * 5
    )
    density_df = charts.component_density(scores_df, (0, 1), 2, "y", (0, 50))
    assert sorted(density_df.collect()) == [(1, 1, 2, 3), (2, 1, 3, 2 / 3)]


def test_fewer_distinct_points_than_clusters(tiny):
    for feature_cols, expected in ((["c"], 1), (["a", "c"], 5)):
        assignments_df, clusters_df = cluster_points(tiny, feature_cols, 6, "y")
        assert clusters_df.count() == expected
        assert [row.squared_distance for row in assignments_df.collect()] == [0] * 5
