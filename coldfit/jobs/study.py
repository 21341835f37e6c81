"""Resumable job that runs regression and PCA on both datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coldfit.datasets import Dataset
from coldfit.jobs.analyses import Settings, write_components, write_regression
from coldfit.session import run_concurrently
from coldfit.sources.csv_ingest import IngestResult, ingest
from coldfit.sources.csv_lines import fingerprint, read_lines
from coldfit.sources.local import create_report_df
from coldfit.sources.outputs import Output

_FIT_OPTIONS = ("fit_intercept", "standardization")
_SUMMARY_COLUMNS = {
    "dataset": "string",
    "n_rows": "bigint",
    "reg_param": "double",
    "elastic_net_param": "double",
    "mean_r2": "double",
    "explained_variance": "double",
}


def run_study(
    sources: Mapping[Dataset, str],
    output: Output,
    settings: Settings = Settings(),
    resume: bool = True,
) -> DataFrame:
    """Ingest and analyse each dataset in ``sources``, then publish and return a ``comparison`` of the results.

    Each dataset gets a folder with the stages ``ingest``, ``regression`` and ``components``. With
    ``resume``, stages already completed with the same input files and settings are skipped.
    """
    spark = output.spark
    results = run_concurrently(
        spark,
        lambda dataset: _run_dataset_study(
            dataset, sources[dataset], output / dataset.name, settings, resume
        ),
        sources,
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_COLUMNS.items()
    )
    comparison_df = create_report_df(
        spark,
        schema,
        [[result[name] for name in _SUMMARY_COLUMNS] for result in results],
    )
    return (output / "comparison").publish_table("comparison", comparison_df)


def _run_dataset_study(
    dataset: Dataset, path: str, output: Output, settings: Settings, resume: bool
) -> dict[str, object]:
    spark, layout = output.spark, dataset.layout
    ingest_version = (output / "ingest").stage(
        {**fingerprint(spark, path), "strict_headers": settings.strict_headers},
        lambda version: ingest(
            read_lines(spark, path), layout, version, settings.strict_headers
        ),
        resume,
    )
    delivery = IngestResult(ingest_version.table("lines"))
    stages = {
        "regression": (
            write_regression,
            ["folds", "reg_params", "elastic_net_params", *_FIT_OPTIONS],
        ),
        "components": (write_components, ["components", "scaling", "charts"]),
    }

    def run_stage(stage: str) -> dict[str, object]:
        write_fn, setting_names = stages[stage]
        inputs = {
            name: getattr(settings, name)
            for name in ["label", "ignore", *setting_names]
        }
        stage_version = (output / stage).stage(
            {"delivery": ingest_version.name, **inputs},
            lambda version: write_fn(delivery, layout, version, settings),
            resume,
        )
        return stage_version.load("summary")

    regression, components = run_concurrently(spark, run_stage, stages)
    return {"dataset": dataset.name, **regression, **components}
