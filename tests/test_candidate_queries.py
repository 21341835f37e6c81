"""Tests for the candidate queries against brute-force reference implementations."""

from pathlib import Path

import numpy as np
import pandas as pd

from coldfit.datasets import CANDIDATES_TABLE, LABEL, PROPERTIES
from coldfit.operators.evaluation import residual_bounds
from coldfit.plans import candidates
from coldfit.sources.local import from_local
from coldfit.sources.outputs import Output
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas

FEATURES = PROPERTIES.features


def read_candidates(data_dir):
    return brute.table(data_dir, CANDIDATES_TABLE).drop_duplicates("candidate_id")


def test_screening_returns_shortlist_and_writes_predictions_and_quarantine(
    spark, data_dir, tmp_path
):
    training = brute.read_labelled_rows(data_dir, PROPERTIES)
    scorable = brute.finite_rows(read_candidates(data_dir), FEATURES)
    out_of_range = (scorable[FEATURES] < training[FEATURES].min()) | (
        scorable[FEATURES] > training[FEATURES].max()
    )
    predictions = brute.fit(training, FEATURES, 0.001).predict(scorable)
    scored = scorable.assign(
        prediction=predictions,
        n_outside=out_of_range.sum(axis=1),
        order=-predictions.round(6),
    )
    shortlist = (
        scored.sort_values(["order", "candidate_id"])
        .assign(rank=range(1, len(scored) + 1))
        .head(100)
    )
    assert_rows_equal(
        candidates.candidate_screening_job(spark, data_dir, str(tmp_path)), shortlist
    )

    version = Output(spark, f"{tmp_path}/candidates").current()
    assert_rows_equal(version.table("predictions"), scored)
    quarantined_ids = sorted(
        set(read_candidates(data_dir)["candidate_id"]) - set(scored["candidate_id"])
    )
    assert_rows_equal(
        version.table("quarantine").select("candidate_id"),
        {"candidate_id": quarantined_ids},
    )


def test_each_scorable_candidate_has_a_prediction_interval(spark, data_dir):
    rows = brute.read_labelled_rows(data_dir, PROPERTIES)
    result = candidates.candidate_prediction_intervals(spark, data_dir)
    expected = read_candidates(data_dir).assign(
        prediction=brute.fit(rows, FEATURES, 0.001).predict(read_candidates(data_dir))
    )
    assert_rows_equal(result.select("candidate_id", "prediction"), expected)
    intervals = to_pandas(result)
    assert (
        intervals["low"]
        .between(rows[LABEL].min() - 1e-9, intervals["high"])
        .equals(intervals["prediction"].notna())
    )


def test_interval_coverage_holds_per_quintile_and_bounds_scale_with_residuals(
    spark, supplied_dir
):
    rows = brute.read_labelled_rows(Path(supplied_dir).with_name("sf0.1"), PROPERTIES)
    scored = pd.concat(
        fold_rows[["sample_id", LABEL]].assign(
            prediction=brute.fit(rows.drop(fold_rows.index), FEATURES, 0.001).predict(
                fold_rows
            )
        )
        for _, fold_rows in rows.groupby(rows["sample_id"] % 5)
    )
    calibration = scored.assign(residual=scored[LABEL] - scored["prediction"]).sample(
        frac=0.5, random_state=0
    )
    bounds = residual_bounds(from_local(spark, calibration), 0.9)
    holdout = to_pandas(
        bounds.transform(from_local(spark, scored.drop(calibration.index)))
    )
    quintile = pd.qcut(holdout["prediction"].rank(method="first"), 5, labels=False)
    covered = holdout[LABEL].between(holdout["low"], holdout["high"])
    assert covered.groupby(quintile).mean().between(0.85, 0.95).all()
    assert 0.85 <= covered[holdout["prediction"].rank(pct=True) > 0.95].mean() <= 0.95

    scaled_bounds = residual_bounds(
        from_local(spark, calibration.assign(residual=calibration["residual"] / 1000)),
        0.9,
    )
    np.testing.assert_allclose(
        [scaled_bounds.below, scaled_bounds.above],
        np.divide([bounds.below, bounds.above], 1000),
    )


def test_candidates_are_projected_with_training_data_scaling(spark, data_dir):
    expected = brute.pca(brute.complete(data_dir, PROPERTIES), FEATURES).with_scores(
        read_candidates(data_dir)
    )
    assert expected["pc0"].isna().any()
    assert_rows_equal(candidates.pca_project_candidates(spark, data_dir), expected)


def test_nearest_materials_match_brute_force(spark, data_dir):
    rows = brute.complete(data_dir, PROPERTIES)
    scorable = brute.finite_rows(read_candidates(data_dir), FEATURES)
    pca = brute.pca(rows, FEATURES)
    materials = (
        rows.dropna(subset="material_id")
        .sort_values("sample_id")
        .drop_duplicates("material_id")
    )
    material_points = pca.scores(materials)
    material_ids = materials["material_id"].to_numpy()
    expected = []
    for candidate_id, query_point in zip(
        scorable["candidate_id"], pca.scores(scorable)
    ):
        distances = np.linalg.norm(material_points - query_point, axis=1)
        nearest_indices = np.lexsort((material_ids, distances.round(10)))[:5]
        expected += [
            (candidate_id, rank, material_ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    result = candidates.candidate_nearest_materials(spark, data_dir)
    assert_rows_equal(
        result, pd.DataFrame(expected, columns=result.columns), ["candidate_id", "rank"]
    )
