"""Test descriptive queries that have no reference SQL against brute-force results or error bounds."""

import numpy as np
import pandas as pd
import pytest

from coldfit.datasets import CHARTED_FEATURES, ELEMENT_COUNT, LABEL, PROPERTIES
from coldfit.operators.scaling import Scaler
from coldfit.plans import exploration, preparation
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas

FEATURES = PROPERTIES.features


def assert_near_quantile(value, values, probability):
    assert value in values
    assert np.sum(values < value) <= (probability + 0.001) * len(values) + 1
    assert np.sum(values <= value) >= (probability - 0.001) * len(values) - 1


def test_scaled_features(spark, data_dir, tmp_path):
    rows = brute.complete(data_dir, PROPERTIES)
    pca = brute.pca(rows, FEATURES)
    expected = rows.assign(scaled_features=pca.z_scores(rows).tolist())
    assert_rows_equal(
        preparation.scale_features(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-6,
    )
    np.testing.assert_allclose(
        Output(spark, str(tmp_path)).current().load("model", Scaler).std, pca.std
    )


def test_pearson_and_spearman_correlation(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)[[*FEATURES, LABEL]]
    pearson, spearman = (
        pdf.corr()[LABEL][FEATURES].to_numpy() for pdf in (rows, rows.rank())
    )
    expected = {
        "feature": FEATURES,
        "pearson": pearson,
        "spearman": spearman,
        "rank": brute.ranks(spearman),
    }
    assert_rows_equal(exploration.feature_label_correlation(spark, data_dir), expected)


def test_collinear_groups(spark, data_dir):
    abs_corr = (
        brute.read_labelled_rows(data_dir, PROPERTIES)[[*FEATURES, LABEL]].corr().abs()
    )
    graph = {
        name: {
            other
            for other in FEATURES
            if other != name and abs_corr[name][other] >= 0.9
        }
        for name in FEATURES
    }
    expected = []
    for name in FEATURES:
        group = {name}
        while frontier := set().union(*(graph[member] for member in group)) - group:
            group |= frontier
        representative = max(sorted(group, key=FEATURES.index), key=abs_corr[LABEL].get)
        expected.append((name, len(graph[name]), len(group), representative))
    result = exploration.collinear_feature_groups(spark, data_dir)
    assert_rows_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_variance_inflation(spark, data_dir):
    rows = brute.complete(data_dir, PROPERTIES)
    r2_scores = []
    for name in FEATURES:
        train_rows = rows.assign(critical_temp=rows[name])
        r2_scores.append(
            brute.fit(train_rows, [other for other in FEATURES if other != name], 0).r2(
                train_rows
            )
        )
    expected = {
        "feature": FEATURES,
        "r2": r2_scores,
        "vif": 1 / (1 - np.array(r2_scores)),
    }
    assert_rows_equal(exploration.variance_inflation(spark, data_dir), expected)


def test_approximate_feature_quantiles(spark, data_dir):
    rows = brute.table(data_dir, PROPERTIES.table)
    result = to_pandas(preparation.feature_quantiles_approx(spark, data_dir))
    assert set(result["feature"]) == set(FEATURES)
    for name, quantiles in result.sort_values("percent_point").groupby("feature"):
        values = brute.finite_rows(rows, [name])[name].to_numpy()
        assert quantiles["percent_point"].tolist() == [1, 25, 50, 75, 99]
        assert (
            set(quantiles["n"]) == {len(values)}
            and quantiles["quantile_value"].is_monotonic_increasing
        )
        for percent, value in zip(
            quantiles["percent_point"], quantiles["quantile_value"]
        ):
            assert_near_quantile(value, values, percent / 100)


def test_approximate_box_plot(spark, data_dir):
    groups = brute.finite_rows(
        brute.table(data_dir, PROPERTIES.table), [ELEMENT_COUNT, LABEL]
    ).groupby(ELEMENT_COUNT)
    boxes = exploration.box_stats_approx(spark, data_dir).collect()
    assert len(boxes) == len(groups)
    for box in boxes:
        values = groups.get_group(box.number_of_elements)[LABEL].to_numpy()
        for value, probability in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert_near_quantile(value, values, probability)
        iqr_margin = 1.5 * (box.q3 - box.q1) + 1e-9
        inliers = values[
            (values >= box.q1 - iqr_margin) & (values <= box.q3 + iqr_margin)
        ]
        assert (box.n, box.n_outliers) == (len(values), len(values) - len(inliers))
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())


def test_stratified_sample(spark, data_dir):
    rows = brute.finite_rows(
        brute.table(data_dir, PROPERTIES.table),
        [ELEMENT_COUNT, *CHARTED_FEATURES, LABEL],
    )
    sample = to_pandas(exploration.scatter_sample(spark, data_dir))
    assert len(sample.merge(rows, validate="one_to_one")) == len(sample)
    for element_count, labels in rows.groupby(ELEMENT_COUNT)[LABEL]:
        stratum = sample[sample[ELEMENT_COUNT] == element_count]
        assert len(stratum) == min(len(labels), 200)
        assert stratum["weight"].sum() == pytest.approx(len(labels))
        assert (
            abs(stratum[LABEL].mean() - labels.mean())
            <= 5 * labels.std(ddof=0) / np.sqrt(len(stratum)) + 1e-12
        )
