"""Compare streaming queries with brute-force results under incremental, out-of-order file arrival and restarts."""

import shutil
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from coldfit.datasets import (
    CANDIDATES_TABLE,
    COMPOSITIONS,
    LABEL,
    PROPERTIES,
    READINGS_SCHEMA,
    READINGS_TABLE,
)
from coldfit.operators.regression import LinearModel, Penalty
from coldfit.plans import streams
from coldfit.sources.csv_lines import LINES_SCHEMA
from coldfit.sources.outputs import Output, Version
from coldfit.sources.tables import stream_parquet, table_path
from coldfit.streaming import deliveries, models, sinks
from tests import brute_force as brute
from tests.awkward_data import START_TIME, write_files
from tests.comparing import assert_rows_equal, get_physical_plan


def expected_account(data_dir):
    lines = brute.classified_lines(data_dir, COMPOSITIONS)
    flags = {
        "n_loaded": lines["status"] == "loaded",
        "n_complete": [
            bool(values) and None not in values[:-1] for values in lines["values"]
        ],
        "n_rejected": lines["status"] == "rejected",
        "n_skipped": lines["status"].isin(["header", "blank"]),
    }
    return pd.DataFrame(flags).groupby(lines["file_name"]).sum().reset_index()


def fit_reference_model(data_dir):
    return brute.fit(
        brute.read_labelled_rows(data_dir, PROPERTIES), PROPERTIES.features, 0.001
    )


def expected_predictions(data_dir):
    candidates = brute.table(data_dir, CANDIDATES_TABLE).drop_duplicates("candidate_id")
    return candidates.assign(
        prediction=fit_reference_model(data_dir).predict(candidates)
    )


def read_valid_readings(data_dir):
    readings = brute.finite_rows(brute.table(data_dir, READINGS_TABLE), [LABEL])
    return readings.dropna(subset=["sample_id", "measured_at"]).drop_duplicates(
        "reading_id"
    )


def expected_labels(data_dir):
    readings = read_valid_readings(data_dir).sort_values(["measured_at", "reading_id"])
    with_counts = readings.assign(
        n_readings=readings.groupby("sample_id")[LABEL].transform("size")
    )
    return with_counts.drop_duplicates("sample_id", keep="last")


def expected_daily_error(data_dir):
    samples = brute.complete(data_dir, PROPERTIES)
    predictions = samples[["sample_id"]].assign(
        guess=fit_reference_model(data_dir).predict(samples)
    )
    rows = read_valid_readings(data_dir).merge(predictions)
    rows = rows.assign(
        measured_day=rows["measured_at"].dt.date,
        late=rows["received_at"] - rows["measured_at"] > pd.Timedelta(hours=24),
        error=rows[LABEL] - rows["guess"],
    )
    return rows.groupby("measured_day", as_index=False).agg(
        n_readings=("error", "size"),
        n_late=("late", "sum"),
        mean_error=("error", "mean"),
        rmse=("error", lambda errors: np.sqrt(np.mean(errors**2))),
    )


def expected_ridge(data_dir):
    rows = brute.read_labelled_rows(data_dir, COMPOSITIONS)
    model = brute.fit(rows, COMPOSITIONS.features, 0.1)
    model_summary = {
        "intercept": model.intercept,
        "n_rows": len(rows),
        "r2": model.r2(rows),
    }
    return {
        "feature": model.features,
        "coefficient": model.coefficients,
        **model_summary,
    }


def expected_components(data_dir):
    return brute.loading_table(
        brute.pca(brute.complete(data_dir, PROPERTIES), PROPERTIES.features)
    )


STREAMS = [
    (
        streams.stream_csv_ingest,
        COMPOSITIONS.lines_table,
        expected_account,
        ["file_name"],
    ),
    (
        streams.stream_candidate_scoring,
        CANDIDATES_TABLE,
        expected_predictions,
        ["candidate_id"],
    ),
    (streams.stream_label_upsert, READINGS_TABLE, expected_labels, ["sample_id"]),
    (
        streams.stream_daily_model_error,
        READINGS_TABLE,
        expected_daily_error,
        ["measured_day"],
    ),
    (streams.stream_ridge_refresh, COMPOSITIONS.table, expected_ridge, ["feature"]),
    (
        streams.stream_pca_refresh,
        PROPERTIES.table,
        expected_components,
        ["component", "feature"],
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("query", "table", "expected", "keys"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)


@parametrize_streams
def test_stream_over_a_single_file(spark, supplied_dir, query, table, expected, keys):
    assert_rows_equal(query(spark, supplied_dir), expected(supplied_dir), keys)


@parametrize_streams
def test_stream_handles_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, query, table, expected, keys
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    source_dir = Path(table_path(data_dir, table))
    source_dir.mkdir()
    third_file, second_file, first_file = sorted(
        Path(table_path(awkward_dir, table)).iterdir()
    )

    shutil.copy(first_file, source_dir)
    query(spark, str(data_dir), str(output_dir))

    # Simulate a failure after the sink write but before the checkpoint commit, so Spark replays the batch.
    shutil.copy(second_file, source_dir)
    query(spark, str(data_dir), str(output_dir))
    for commit_file in [
        *output_dir.rglob("commits/1"),
        *output_dir.rglob("commits/.1.crc"),
    ]:
        commit_file.unlink()

    shutil.copy(third_file, source_dir)
    assert_rows_equal(
        query(spark, str(data_dir), str(output_dir)), expected(awkward_dir), keys
    )


def test_partial_write_is_retried_and_each_batch_publishes_a_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output = Output(spark, str(tmp_path))
    original_save = Version.save
    samples = stream_parquet(
        spark,
        table_path(awkward_dir, COMPOSITIONS.table),
        COMPOSITIONS.layout.schema,
        1,
    )

    def run_refresh():
        models.start_linear_refresh(
            samples, COMPOSITIONS.features, LABEL, Penalty(0.1), output
        ).awaitTermination()

    def fail_in_second_batch(version, name, value):
        if name == "batch" and value["id"] == 1:
            raise InterruptedError("stopped for the test")
        original_save(version, name, value)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Version, "save", fail_in_second_batch)
        run_refresh()
    run_refresh()
    n_newest, n_middle, n_oldest = (
        version.load("model", LinearModel).n_rows for version in output.versions()
    )
    assert (
        0
        < n_oldest
        < n_middle
        < n_newest
        == len(brute.read_labelled_rows(awkward_dir, COMPOSITIONS))
    )


def test_running_ingest_starts_from_empty_directory_and_stats_match_tables(
    spark, awkward_dir, tmp_path
):
    source_dir = tmp_path / "inbox"
    output = Output(spark, f"{tmp_path}/output")
    source_dir.mkdir()
    lines = stream_parquet(spark, str(source_dir), LINES_SCHEMA)
    required_columns = [*COMPOSITIONS.features, LABEL]
    queries = deliveries.start_ingest(
        lines,
        COMPOSITIONS.layout,
        required_columns,
        output,
        interval="100 milliseconds",
    )
    try:
        time.sleep(0.3)
        for part_file in Path(
            table_path(awkward_dir, COMPOSITIONS.lines_table)
        ).iterdir():
            (source_dir / part_file.name).hardlink_to(part_file)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = expected_account(awkward_dir)
    ingested = deliveries.read_delivery(output)
    assert_rows_equal(deliveries.read_ingest_stats(output), expected)
    assert [ingested.rows().count(), ingested.rejected().count()] == expected[
        ["n_loaded", "n_rejected"]
    ].sum().tolist()


def test_small_batches_do_not_rewrite_snapshot_until_compaction_threshold(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sinks, "MOST_LAYERS", 1)
    output = Output(spark, f"{tmp_path}/labels")
    layer_sizes = []
    for batch, sample_ids in enumerate(
        [range(100), range(3), range(2, 5), range(90, 130)]
    ):
        readings = [
            [1000 * batch + key, key, 1, START_TIME, START_TIME, float(batch), None]
            for key in sample_ids
        ]
        write_files(tmp_path, READINGS_TABLE, READINGS_SCHEMA, readings, files=1)
        labels = streams.stream_label_upsert(spark, str(tmp_path), output.path)
        assert ") Exchange" not in get_physical_plan(labels, capsys)
        assert_rows_equal(labels, expected_labels(tmp_path))
        layer_sizes.append(list(output.current().load("layers").values()))
    assert layer_sizes == [[100], [100, 3], [100, 5], [130]]


def test_restart_does_not_rescore_unchanged_samples(
    spark, supplied_dir, tmp_path, monkeypatch
):
    streams.stream_daily_model_error(spark, supplied_dir, str(tmp_path))
    monkeypatch.delattr(LinearModel, "transform")
    result = streams.stream_daily_model_error(spark, supplied_dir, str(tmp_path))
    assert_rows_equal(result, expected_daily_error(supplied_dir))
