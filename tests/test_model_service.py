"""Test model promotion and check that invalid fits raise instead of returning misleading results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from coldfit.datasets import CANDIDATES_TABLE, LABEL, PROPERTIES
from coldfit.errors import ConvergenceError, NoRowsError
from coldfit.jobs import screening
from coldfit.jobs.screening import run_retraining, run_training
from coldfit.operators import clustering, forest, joins
from coldfit.operators.moments import fold_moments
from coldfit.operators.regression import LinearModel
from coldfit.plans import regression, streams, studies, validation
from coldfit.sources.csv_ingest import CsvLayout
from coldfit.sources.csv_lines import read_lines
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_table, table_path
from tests import brute_force as brute
from tests.awkward_data import write_files
from tests.comparing import assert_rows_equal

FEATURES = PROPERTIES.features


def test_retraining_promotes_best_model_and_cleans_up_scratch_tables(
    spark, data_dir, tmp_path
):
    existing = brute.table(data_dir, PROPERTIES.table)
    incoming = brute.read_ingested_rows(data_dir, PROPERTIES).sort_values(
        ["exported_at", "line_id"]
    )
    merged = pd.concat([existing, incoming[existing.columns]]).drop_duplicates(
        "sample_id", keep="last"
    )
    tables = [
        brute.finite_rows(table, [*FEATURES, LABEL]) for table in (existing, merged)
    ]
    holdout = tables[1].query("sample_id % 5 == 0")
    train_sets = [table.query("sample_id % 5 != 0") for table in tables]
    errors = [
        brute.fit(train_set, FEATURES, 0.001).predict(holdout) - holdout[LABEL]
        for train_set in train_sets
    ]
    rmse = np.sqrt(np.mean(np.square(errors), axis=1))
    expected = {
        "model": ["earlier", "retrained"],
        "n_train": list(map(len, train_sets)),
        "n_holdout": len(holdout),
    }

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("coldfit/scratch-*"))
    result = studies.model_retraining_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result,
        {**expected, "rmse": rmse, "is_current": np.arange(2) == np.argmin(rmse)},
    )
    current_model = (
        Output(spark, f"{tmp_path}/model").current().load("model", LinearModel)
    )
    assert (
        current_model.n_rows == len(train_sets[np.argmin(rmse)])
        and set(checkpoint_dir.glob("coldfit/scratch-*")) == paths_before
    )


def test_retraining_aggregates_unchanged_rows_once(
    spark, supplied_dir, tmp_path, monkeypatch
):
    row_counts = []

    def spy_fold_moments(df, *args):
        row_counts.append(df.count())
        return fold_moments(df, *args)

    monkeypatch.setattr(screening, "fold_moments", spy_fold_moments)
    studies.model_retraining_job(spark, supplied_dir, str(tmp_path))
    existing = brute.table(supplied_dir, PROPERTIES.table)
    incoming = brute.read_ingested_rows(supplied_dir, PROPERTIES)
    assert row_counts == [len(existing) + incoming["sample_id"].nunique()]


@pytest.mark.parametrize("most_broadcast", [-1, 10, 1000])
def test_retraining_with_duplicate_ids_and_missing_values(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_broadcast)
    layout = CsvLayout(
        StructType.fromDDL(f"sample_id long, x double, {LABEL} double"), "sample_id"
    )
    unchanged = [
        (-4, 0.0, 1.0),
        (1, 1.0, 3.5),
        (1, 1.0, 3.5),
        (5, 2.0, 5.0),
        (6, None, 2.0),
        (7, 4.0, 8.0),
    ]
    replaced = [
        (2, 3.0, 0.0),
        (2, 3.5, 1.0),
        (3, 5.0, 11.0),
        (4, np.nan, 1.0),
        (10, 1.0, 9.0),
    ]
    incoming = [
        (2, 3.0, 7.0),
        (3, 5.0, None),
        (4, 6.0, 13.0),
        (10, 1.0, 3.0),
        (11, 7.0, 15.5),
        (15, 8.0, 17.0),
    ]
    lines = [layout.schema.names, *[(11, 0.0, 0.0)] * 30, *incoming]
    (tmp_path / "delivery.csv").write_text(
        "\n".join(",".join(map(str, line)).replace("None", "") for line in lines)
    )

    # An update is written once for each existing row that it replaces.
    tables = [
        pd.DataFrame([*unchanged, *rows], columns=layout.schema.names)
        for rows in (replaced, incoming + incoming[:1])
    ]
    train_sets = [table.dropna().query("sample_id % 5 != 0") for table in tables]
    holdout = tables[1].query("sample_id % 5 == 0")
    errors = [
        brute.fit(train_set, ["x"], 0.001).predict(holdout) - holdout[LABEL]
        for train_set in train_sets
    ]
    expected = {
        "model": ["earlier", "retrained"],
        "n_train": [7, 8],
        "n_holdout": 3,
        "is_current": [False, True],
    }

    existing_df = spark.createDataFrame(unchanged + replaced, layout.schema)
    output = Output(spark, f"{tmp_path}/output")
    result = run_retraining(
        existing_df, read_lines(spark, f"{tmp_path}/delivery.csv"), layout, output
    )
    assert_rows_equal(
        result, {**expected, "rmse": np.sqrt(np.mean(np.square(errors), axis=1))}
    )


def test_model_without_training_rows_is_never_promoted(spark, supplied_dir, tmp_path):
    write_files(tmp_path, PROPERTIES.table, PROPERTIES.layout.schema, [])
    Path(table_path(tmp_path, CANDIDATES_TABLE)).symlink_to(
        table_path(supplied_dir, CANDIDATES_TABLE)
    )
    model_output = Output(spark, f"{tmp_path}/model")
    regression.ridge_fit(spark, supplied_dir, model_output.path)
    regression.ridge_fit(spark, str(tmp_path), model_output.path)
    with pytest.raises(NoRowsError):
        run_training(read_table(spark, str(tmp_path), PROPERTIES.table), model_output)
    assert model_output.current().load("model", LinearModel).is_fitted

    assert (
        streams.stream_candidate_scoring(spark, str(tmp_path), f"{tmp_path}/stream")
        .dropna()
        .isEmpty()
    )
    scored_df = streams.stream_candidate_scoring(
        spark, supplied_dir, f"{tmp_path}/stream"
    ).dropna(subset="prediction")
    valid_candidates = brute.finite_rows(
        brute.table(supplied_dir, CANDIDATES_TABLE), FEATURES
    )
    assert scored_df.count() == valid_candidates["candidate_id"].nunique()


@pytest.mark.parametrize(
    "query", [validation.kernel_ridge_holdout, validation.tree_ensemble_holdout]
)
def test_holdout_raises_without_training_rows(spark, tmp_path, query):
    write_files(
        tmp_path,
        PROPERTIES.table,
        PROPERTIES.layout.schema,
        [[5, 1, *[1] * len(FEATURES), 1.0]],
    )
    with pytest.raises(NoRowsError):
        query(spark, str(tmp_path))


def test_forest_ignores_rows_with_null_labels(spark, monkeypatch):
    monkeypatch.setattr(forest, "_ROWS_PER_TASK", 20)
    df = spark.range(300).selectExpr(
        "id", "sin(id) AS x", "IF(id < 200, sin(id) + cos(id * id), NULL) AS y"
    )
    actual, expected = (
        forest.fit_forest(train_df, ["x"], "y", "id", trees=2, depth=2)
        for train_df in (df, df.dropna())
    )
    assert actual.transform(df).collect() == expected.transform(df).collect()


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MOST_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "MOST_STARTS", 2)
    with pytest.raises(ConvergenceError):
        clustering.cluster_points(
            spark.range(99).selectExpr("sin(id) AS x", "id AS y"), ["x"], 6, "y"
        )
