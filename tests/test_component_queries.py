"""Test the PCA queries and charts against a reference PCA computed directly from the rows."""

import numpy as np
import pandas as pd

from coldfit.datasets import (
    COMPOSITIONS,
    DATASETS,
    ELEMENTS_TABLE,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
    READINGS_TABLE,
)
from coldfit.plans import components, exploration
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas

SCORE_COLUMNS = ["pc0", "pc1", "pc2", "pc3", "pc4"]


def fit_reference_pca(data_dir, dataset):
    """Return the reference PCA and its input rows, with scores added and non-finite labels set to NaN."""
    rows = brute.complete(data_dir, dataset)
    pca = brute.pca(rows, dataset.features)
    return pca, pca.with_scores(rows).assign(
        critical_temp=brute.finite_or_nan(rows[LABEL])
    )


def test_ranked_loadings(spark, data_dir):
    expected = brute.loading_table(fit_reference_pca(data_dir, PROPERTIES)[0])
    assert_rows_equal(
        components.pca_loadings_ranked(spark, data_dir),
        expected,
        ["component", "feature"],
    )


def test_constant_features_have_zero_loadings(spark, data_dir):
    result = components.pca_fit(spark, data_dir)
    assert_rows_equal(
        result,
        brute.loading_table(fit_reference_pca(data_dir, COMPOSITIONS)[0]),
        ["component", "feature"],
    )
    assert set(to_pandas(result).query("feature_stddev == 0")["loading"]) == {0}


def test_scores(spark, data_dir):
    assert_rows_equal(
        components.pca_scores(spark, data_dir),
        fit_reference_pca(data_dir, COMPOSITIONS)[1],
    )


def test_scores_are_partitioned_by_component(spark, data_dir, tmp_path):
    _, rows = fit_reference_pca(data_dir, PROPERTIES)
    expected = pd.concat(
        rows.assign(component=i, score=rows[name])
        for i, name in enumerate(SCORE_COLUMNS)
    )
    assert_rows_equal(
        components.pca_scores_long(spark, data_dir, str(tmp_path)),
        expected,
        ["sample_id", "component"],
    )
    assert len(list(tmp_path.glob("*/scores/component=*"))) == 5


def test_readings_join_scores_on_sample_id(spark, data_dir):
    readings = brute.table(data_dir, READINGS_TABLE).drop_duplicates("reading_id")
    expected = readings.merge(
        fit_reference_pca(data_dir, PROPERTIES)[1][["sample_id", "pc0", "pc1"]]
    )
    expected[LABEL] = brute.finite_or_nan(expected[LABEL])
    assert_rows_equal(components.attach_label(spark, data_dir), expected)


def test_variance_reports(spark, data_dir):
    explained, needed = [], []
    for dataset in DATASETS:
        values = fit_reference_pca(data_dir, dataset)[0].eigenvalues
        cumulative_ratio = values.cumsum() / values.sum()
        explained += [
            (dataset.name, i, values[i], values[i] / values.sum(), cumulative_ratio[i])
            for i in range(5)
        ]
        for percent in (80, 90, 95, 99):
            cutoff_index = np.argmax(cumulative_ratio >= percent / 100)
            needed.append(
                (
                    dataset.name,
                    percent,
                    cutoff_index + 1,
                    cumulative_ratio[cutoff_index],
                )
            )
    for query, expected in (
        (components.pca_explained_variance, explained),
        (components.pca_components_needed, needed),
    ):
        result = query(spark, data_dir)
        assert_rows_equal(
            result, pd.DataFrame(expected, columns=result.columns), result.columns[:2]
        )


def test_label_correlation(spark, data_dir):
    expected = []
    for dataset in DATASETS:
        _, rows = fit_reference_pca(data_dir, dataset)
        for i, correlation in enumerate(rows[SCORE_COLUMNS].corrwith(rows[LABEL])):
            expected.append(
                (dataset.name, i, rows[LABEL].count(), correlation, correlation**2)
            )
    result = components.pca_label_correlation(spark, data_dir)
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["dataset", "component"]
    )


def test_top_elements(spark, data_dir):
    pca, rows = fit_reference_pca(data_dir, COMPOSITIONS)
    expected = (
        brute.loading_table(pca)
        .query("rank <= 5")
        .merge(brute.table(data_dir, ELEMENTS_TABLE), how="left")
    )
    expected["n_samples"] = [(rows[name] > 0).sum() for name in expected["feature"]]
    assert_rows_equal(
        components.pca_top_elements(spark, data_dir), expected, ["component", "rank"]
    )


def test_property_shares(spark, data_dir):
    families = {"number_of_elements": ["number_of_elements"], **PROPERTY_FAMILIES}
    expected = []
    for i, loadings in enumerate(fit_reference_pca(data_dir, PROPERTIES)[0].loadings):
        shares = [
            np.sum(pd.Series(loadings, PROPERTIES.features)[features] ** 2)
            for features in families.values()
        ]
        ranked = {
            "family": list(families),
            "share": shares,
            "rank": brute.ranks(shares),
        }
        expected.append(pd.DataFrame(ranked).assign(component=i))
    assert_rows_equal(
        components.pca_property_shares(spark, data_dir),
        pd.concat(expected),
        ["component", "family"],
    )


def test_reconstruction_error(spark, data_dir):
    pca, rows = fit_reference_pca(data_dir, PROPERTIES)
    expected = rows.assign(
        squared_error=((pca.z_scores(rows) - pca.scores(rows) @ pca.loadings) ** 2).sum(
            axis=1
        ),
        t_squared=(pca.scores(rows) ** 2 / pca.eigenvalues[:5]).sum(axis=1),
    )
    assert_rows_equal(components.pca_reconstruction_error(spark, data_dir), expected)


def test_clusters_are_compact_and_match_summary_table(spark, data_dir, tmp_path):
    _, rows = fit_reference_pca(data_dir, COMPOSITIONS)
    members = rows.merge(
        to_pandas(components.pca_clusters(spark, data_dir, str(tmp_path))), how="outer"
    )
    assert len(members) == len(rows)
    groups = members.groupby("cluster_no")
    centers = groups[SCORE_COLUMNS].mean()
    assert centers.index.tolist() == list(range(6))
    distances = (
        (members[SCORE_COLUMNS].to_numpy()[:, None] - centers.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(members)), members["cluster_no"]]
    np.testing.assert_allclose(
        members["squared_distance"], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= (rows[SCORE_COLUMNS] ** 2).to_numpy().sum() / 2

    summary = (
        groups[LABEL]
        .agg(n="size", mean_critical_temp="mean")
        .assign(center=centers.to_numpy().tolist())
    )
    assert_rows_equal(
        Output(spark, str(tmp_path)).current().table("clusters"), summary.reset_index()
    )


def test_component_charts(spark, data_dir):
    _, rows = fit_reference_pca(data_dir, PROPERTIES)
    charts = {
        "0_1_2": ["pc0", "pc1", "pc2"],
        "2_3_4": ["pc2", "pc3", "pc4"],
        "0_1": ["pc0", "pc1"],
    }
    expected = pd.concat(
        rows.rename(columns=dict(zip(axes, "xyz"))).assign(
            chart=chart, color=rows[LABEL] / 100
        )
        for chart, axes in charts.items()
    )
    assert_rows_equal(
        exploration.pca_scatter(spark, data_dir), expected, ["chart", "sample_id"]
    )


def test_binned_component_chart(spark, data_dir):
    _, rows = fit_reference_pca(data_dir, PROPERTIES)
    scores = rows[SCORE_COLUMNS[:3]].to_numpy()
    bin_columns = ["x_bin", "y_bin", "z_bin"]
    bins = np.minimum(
        np.floor(20 * (scores - scores.min(axis=0)) / np.ptp(scores, axis=0)) + 1, 20
    )
    colors = (
        pd.DataFrame(bins, columns=bin_columns)
        .assign(color=rows[LABEL] / 100)
        .groupby(bin_columns)["color"]
    )
    expected = colors.agg(n="size", mean_color="mean").reset_index()
    assert_rows_equal(
        exploration.pca_scatter_density(spark, data_dir), expected, bin_columns
    )


def test_first_component_label_scatter(spark, data_dir):
    rows = fit_reference_pca(data_dir, COMPOSITIONS)[1].dropna(subset=LABEL)
    expected = rows.assign(
        color=(rows[LABEL] - rows[LABEL].min()) / np.ptp(rows[LABEL])
    )
    assert_rows_equal(exploration.pc_label_scatter(spark, data_dir), expected)
