"""Compare the end-to-end analysis jobs and all their saved outputs with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    DATASETS,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
)
from coldfit.operators.pca import PrincipalComponents
from coldfit.operators.regression import LinearModel
from coldfit.plans import studies
from coldfit.sources.csv_ingest import IngestResult
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal

REG_PARAMS = (0.001, 0.01, 0.1, 0.5, 1.0)


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (studies.property_regression_job, PROPERTIES),
        (studies.composition_regression_job, COMPOSITIONS),
    ],
    ids=["properties", "compositions"],
)
def test_regression_job(spark, data_dir, tmp_path, job, dataset):
    rows, reg_param, elastic_net_param, mean_r2 = brute.tune_delivery(
        data_dir, dataset, REG_PARAMS
    )
    model = brute.fit(rows, dataset.features, reg_param, elastic_net_param)
    expected = {
        "feature": dataset.features,
        "coefficient": model.coefficients,
        "rank": brute.ranks(model.coefficients, decimals=30),
        "intercept": model.intercept,
        "reg_param": reg_param,
        "elastic_net_param": elastic_net_param,
        "mean_r2": mean_r2,
    }
    assert_rows_equal(job(spark, data_dir, str(tmp_path)), expected)

    version = Output(spark, str(tmp_path)).current()
    assert version.load("model", LinearModel).features == tuple(dataset.features)
    assert version.table("grid_scores").count() == 15
    assert (
        IngestResult(version.table("lines")).rejected().count()
        == version.load("tally")["rejected"]
        > 0
    )


def test_property_pca_job(spark, data_dir, tmp_path):
    rows = brute.finite_rows(
        brute.read_ingested_rows(data_dir, PROPERTIES), PROPERTIES.features
    )
    pca = brute.pca(rows, PROPERTIES.features)
    result = studies.property_pca_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, pca.with_scores(rows), ["sample_id", LABEL, "pc0"])

    version = Output(spark, str(tmp_path)).current()
    np.testing.assert_allclose(
        version.load("model", PrincipalComponents).loadings, pca.loadings, atol=1e-9
    )
    assert_rows_equal(
        version.table("loadings"), brute.loading_table(pca), ["component", "feature"]
    )
    assert version.table("variance").count() == 5
    point_counts = dict(
        version.table("component_charts").groupBy("chart").count().collect()
    )
    assert point_counts == dict.fromkeys(["0_1_2", "2_3_4", "0_1"], len(rows))
    color_stats = (
        version.table("label_chart")
        .selectExpr("count(*)", "min(color)", "max(color)")
        .first()
    )
    assert tuple(color_stats) == (rows[LABEL].count(), 0, 1)


def test_composition_pca_job(spark, data_dir):
    rows = brute.finite_rows(
        brute.read_ingested_rows(data_dir, COMPOSITIONS), COMPOSITIONS.features
    )
    expected = brute.loading_table(brute.pca(rows, COMPOSITIONS.features))
    assert_rows_equal(
        studies.composition_pca_job(spark, data_dir), expected, ["component", "feature"]
    )


def test_exploration_job(spark, data_dir, tmp_path):
    rows = brute.read_ingested_rows(data_dir, PROPERTIES)
    expected = []
    for family in ("atomic_mass", "electronaffinity"):
        family_rows = rows[PROPERTY_FAMILIES[family]].dropna()
        expected += [
            (family, *pair, len(family_rows), corr)
            for pair, corr in family_rows.corr().unstack().items()
        ]
    result = studies.exploration_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["feature_a", "feature_b"],
    )

    version = Output(spark, str(tmp_path)).current()
    medians = (
        rows.dropna(subset=LABEL)
        .groupby("number_of_elements")[LABEL]
        .agg(["median"])
        .reset_index()
    )
    stats = version.table("box_stats")
    assert_rows_equal(stats.select("number_of_elements", "median"), medians)
    assert (
        version.table("box_outliers").count()
        == stats.selectExpr("sum(n_outliers)").first()[0]
        > 0
    )
    point_counts = dict(version.table("scatters").groupBy("feature").count().collect())
    assert point_counts == {
        name: len(rows[[name, LABEL]].dropna()) for name in CHARTED_FEATURES
    }


def test_full_study_job(spark, data_dir):
    expected = []
    for dataset in DATASETS:
        rows, *best_cv_result = brute.tune_delivery(data_dir, dataset, REG_PARAMS)
        complete_rows = brute.finite_rows(
            brute.read_ingested_rows(data_dir, dataset), dataset.features
        )
        eigenvalues = brute.pca(complete_rows, dataset.features).eigenvalues
        expected.append(
            (
                dataset.name,
                len(rows),
                *best_cv_result,
                eigenvalues[:5].sum() / eigenvalues.sum(),
            )
        )
    result = studies.full_study_job(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))
