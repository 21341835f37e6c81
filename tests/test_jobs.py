"""Test output publishing, job interruption and recovery, and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from coldfit import cli, session
from coldfit.datasets import CANDIDATES_TABLE, DATASETS, PROPERTIES, read_raw_lines
from coldfit.errors import ColumnError, HeaderError
from coldfit.jobs import study
from coldfit.jobs.analyses import Settings, run_exploration
from coldfit.jobs.deliveries import run_upsert
from coldfit.jobs.screening import run_screening
from coldfit.operators.pca import PrincipalComponents
from coldfit.operators.regression import LinearModel, Penalty
from coldfit.sources.outputs import Output
from coldfit.sources.scratch import write_scratch
from coldfit.sources.tables import read_table, table_path
from tests import brute_force as brute


def run(*args):
    cli.main([str(arg) for arg in args])


def test_interrupted_version_is_not_published(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    output.publish_table("numbers", spark.range(1))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.write_table("numbers", spark.range(2))
        raise InterruptedError
    assert output.current().table("numbers").count() == 1
    output.publish_table("numbers", spark.range(3))
    assert [version.table("numbers").count() for version in output.versions()] == [3, 1]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    df = spark.range(0).selectExpr("id AS part", "'x' AS text")
    assert (
        Output(spark, str(tmp_path))
        .publish_table("rows", df, partition_by=["part"])
        .dtypes
        == df.dtypes
    )


def test_scratch_table_uses_checkpoint_dir_reports_size_and_can_be_deleted(spark):
    scratch = write_scratch(spark.range(1000))
    files = [Path(urlparse(uri).path) for uri in scratch.table.inputFiles()]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert (scratch.n_rows, scratch.n_bytes) == (
        1000,
        sum(file.stat().st_size for file in files),
    )
    scratch.discard()
    assert not any(file.exists() for file in files)


def test_load_rejects_saved_object_of_wrong_type(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.publish_model(Penalty(0.1, 1))
    assert output.current().load("model", Penalty) == Penalty(0.1, 1)
    with pytest.raises(ValueError, match="Expected a saved LinearModel"):
        output.current().load("model", LinearModel)


def test_shared_dir_uses_checkpoint_dir_and_is_required_on_cluster(spark):
    assert session.new_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_defaults_do_not_override_session_config(spark):
    with session.temporary_defaults(
        spark, {"spark.sql.shuffle.partitions": "1", "coldfit.trial": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("coldfit.trial"),
        ) == ("8", "on")
    assert spark.conf.get("coldfit.trial", None) is None


def test_upsert_is_idempotent_except_for_outcome_column(spark, awkward_dir, tmp_path):
    lines = read_raw_lines(spark, awkward_dir, PROPERTIES)
    output = Output(spark, str(tmp_path))
    first = run_upsert(
        read_table(spark, awkward_dir, PROPERTIES.table),
        lines,
        PROPERTIES.layout,
        output,
    )
    second = run_upsert(first, lines, PROPERTIES.layout, output)
    assert first.columns == [*PROPERTIES.layout.schema.names, "outcome"]
    assert sorted(map(repr, second.drop("outcome").collect())) == sorted(
        map(repr, first.drop("outcome").collect())
    )
    assert {row.outcome for row in second.select("outcome").collect()} == {
        "kept",
        "updated",
    }


def test_interrupted_study_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = {
        dataset: table_path(awkward_dir, dataset.lines_table) for dataset in DATASETS
    }
    output = Output(spark, str(tmp_path))
    settings = Settings(reg_params=(0.1,))

    def count_completed(stage):
        return len(list(tmp_path.glob(f"*/{stage}/*/_COMPLETE")))

    def fail_after_partial_write(delivery, layout, version, settings):
        version.save("summary", {"explained_variance": -1.0})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_components", fail_after_partial_write)
        study.run_study(sources, output, settings)
    assert [
        count_completed(stage) for stage in ("ingest", "regression", "components")
    ] == [2, 2, 0]
    assert (output / "comparison").latest() is None

    resumed = study.run_study(sources, output, settings).collect()
    assert [
        count_completed(stage) for stage in ("ingest", "regression", "components")
    ] == [2, 2, 2]
    assert all(0 < row.explained_variance < 1 for row in resumed)
    study.run_study(sources, output, Settings(reg_params=(0.2,)))
    assert [
        count_completed(stage) for stage in ("ingest", "regression", "components")
    ] == [2, 4, 2]


def test_study_detects_changed_input_files(spark, supplied_dir, tmp_path):
    lines = brute.table(supplied_dir, PROPERTIES.lines_table)["raw_line"]
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    row_counts = []
    for name, chunk in (("first.csv", lines[:700]), ("second.csv", lines[700:])):
        (csv_dir / name).write_bytes("\n".join(chunk).encode())
        result = study.run_study(
            {PROPERTIES: str(csv_dir)},
            Output(spark, f"{tmp_path}/out"),
            Settings(components=2),
        )
        row_counts.append(result.first().n_rows)
    valid = brute.read_ingested_rows(supplied_dir, PROPERTIES).dropna(
        subset=[*PROPERTIES.features, "critical_temp"]
    )
    assert row_counts[0] < row_counts[1] == len(valid)


def test_exploration_rejects_unknown_column(spark, awkward_dir, tmp_path):
    lines = read_raw_lines(spark, awkward_dir, PROPERTIES)
    output = Output(spark, str(tmp_path))
    with pytest.raises(ColumnError, match="mean_charm"):
        run_exploration(lines, PROPERTIES.layout, output, {"charm": ["mean_charm"]})
    assert output.latest() is None


def test_cli_analyses_arbitrary_csv_file(spark, tmp_path):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(80, 3)),
        columns=["Size m.2", "age", "noise"],
    )
    pdf.assign(town="A, B", price=3 * pdf["Size m.2"] - pdf["age"]).to_csv(
        tmp_path / "homes.csv", index=False
    )
    common_args = [
        "--input",
        tmp_path / "homes.csv",
        "--label",
        "price",
        "--ignore",
        "town",
    ]

    tuning_args = ["--folds", 3, "--reg-params", 1e-9, 1, "--elastic-net-params", 0]
    run("regression", *common_args, *tuning_args, "--output", tmp_path / "fit")
    model = Output(spark, f"{tmp_path}/fit").current().load("model", LinearModel)
    assert dict(zip(model.features, model.coefficients.round(6))) == {
        "Size m.2": 3,
        "age": -1,
        "noise": 0,
    }

    run(
        "components",
        *common_args,
        "--text",
        "town",
        "--output",
        tmp_path / "axes",
        "--components",
        2,
    )
    version = Output(spark, f"{tmp_path}/axes").current()
    assert version.load("model", PrincipalComponents).loadings.shape == (2, 3)
    assert version.table("component_charts").count() == 80


def test_cli_rejects_swapped_columns_unless_strict_headers_disabled(spark, tmp_path):
    first, second, third, *rest = PROPERTIES.layout.spelled
    (tmp_path / "swapped.csv").write_text(",".join([first, third, second, *rest]))
    args = [
        "ingest",
        "--input",
        tmp_path / "swapped.csv",
        "--layout",
        "properties",
        "--output",
        tmp_path / "out",
    ]
    with pytest.raises(HeaderError, match="material_id"):
        run(*args)
    run(*args, "--no-strict-headers")
    assert Output(spark, f"{tmp_path}/out").current().load("tally")["bad_headers"] == 1


def test_cli_trains_and_screens_separately(spark, supplied_dir, tmp_path, capsys):
    run(
        "train",
        "--input",
        table_path(supplied_dir, PROPERTIES.table),
        "--output",
        tmp_path / "model",
    )
    input_path = table_path(supplied_dir, CANDIDATES_TABLE)
    run(
        "screen",
        "--input",
        input_path,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "list",
        "--length",
        7,
    )
    assert "n_outside" in capsys.readouterr().out
    assert Output(spark, f"{tmp_path}/list").current().table("shortlist").count() == 7

    incomplete = read_table(spark, supplied_dir, CANDIDATES_TABLE).drop("std_fie")
    with pytest.raises(ColumnError, match="std_fie"):
        run_screening(
            incomplete,
            Output(spark, f"{tmp_path}/model"),
            Output(spark, f"{tmp_path}/list"),
        )


def test_cli_runs_query_by_name(spark, supplied_dir, tmp_path):
    output = Output(spark, str(tmp_path))
    run("query", "ridge_fit", "--data", supplied_dir, "--output", tmp_path)
    assert output.current().has("model")
    run("query", "preview", "--data", supplied_dir, "--output", tmp_path)
    assert output.current().table("preview").count() == 20


def test_cli_explore_accepts_mixed_case_headers_without_id_columns(
    spark, supplied_dir, tmp_path
):
    rows = brute.read_labelled_rows(supplied_dir, PROPERTIES).drop(
        columns=["sample_id", "material_id"]
    )
    rows.rename(columns=str.title).to_csv(tmp_path / "samples.csv", index=False)
    run("explore", "--input", tmp_path / "samples.csv", "--output", tmp_path / "charts")
    assert Output(spark, f"{tmp_path}/charts").current().table(
        "correlations"
    ).first().n == len(rows)
