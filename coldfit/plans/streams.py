"""Streaming jobs that process the files available in the data directory and return a snapshot of their result.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldfit.datasets import (
    CANDIDATES_SCHEMA,
    CANDIDATES_TABLE,
    COMPOSITIONS,
    LABEL,
    PROPERTIES,
    READINGS_SCHEMA,
    READINGS_TABLE,
    read_samples,
)
from coldfit.functions.numeric import literal_or_null
from coldfit.jobs.screening import PROPERTY_PENALTY
from coldfit.linalg.moments import Moments
from coldfit.operators.pca import DEFAULT_COMPONENTS, PrincipalComponents
from coldfit.operators.regression import LinearModel, fit_linear
from coldfit.plans.regression import INTERPRETABLE_RIDGE
from coldfit.sources.csv_lines import LINES_SCHEMA
from coldfit.sources.outputs import Output
from coldfit.sources.tables import stream_parquet, table_path
from coldfit.streaming import deliveries, models, readings


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming composition lines; return per-file counts of loaded, complete, rejected and skipped lines."""
    folder = Output.at(spark, output, "stream-ingest")
    lines = _read_stream(spark, data_dir, COMPOSITIONS.lines_table, LINES_SCHEMA)
    for query in deliveries.start_ingest(
        lines, COMPOSITIONS.layout, [*COMPOSITIONS.features, LABEL], folder
    ):
        query.awaitTermination()
    return deliveries.read_ingest_stats(folder)


def stream_candidate_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming candidate exactly once with the saved property model, which is trained on the first run."""
    model, folder = _load_or_train_model(
        spark, data_dir, Output.at(spark, output, "stream-scoring")
    )
    candidates = _read_stream(spark, data_dir, CANDIDATES_TABLE, CANDIDATES_SCHEMA)
    models.start_scoring(candidates, model, folder).awaitTermination()
    return models.read_predictions(folder)


def stream_label_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each sample's latest critical temperature, handling late and duplicate readings."""
    folder = Output.at(spark, output, "stream-labels")
    readings.start_label_upsert(
        _read_stream(spark, data_dir, READINGS_TABLE, READINGS_SCHEMA), folder
    ).awaitTermination()
    return readings.read_labels(folder)


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the property model's daily error on incoming readings. The first run trains and freezes the model."""
    model, folder = _load_or_train_model(
        spark, data_dir, Output.at(spark, output, "stream-errors")
    )
    predictions = readings.cache_predictions(
        model, table_path(data_dir, PROPERTIES.table), folder / "predictions"
    )
    readings_stream = _read_stream(spark, data_dir, READINGS_TABLE, READINGS_SCHEMA)
    readings.start_daily_error(readings_stream, predictions, folder).awaitTermination()
    return readings.read_daily_error(folder)


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit a ridge model of the compositions after each micro-batch, without rereading earlier samples."""
    folder = Output.at(spark, output, "stream-ridge")
    samples = _read_stream(
        spark, data_dir, COMPOSITIONS.table, COMPOSITIONS.layout.schema
    )
    models.start_linear_refresh(
        samples, COMPOSITIONS.features, LABEL, INTERPRETABLE_RIDGE, folder
    ).awaitTermination()
    version = folder.current()
    model = version.load("model", LinearModel)
    r2 = literal_or_null(model.r2(version.load("moments", Moments))).alias("r2")
    return model.coefficient_table(spark).select(
        "feature", "coefficient", "intercept", "n_rows", r2
    )


def stream_pca_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the property scaling and PCA after each micro-batch, without rereading earlier samples."""
    folder = Output.at(spark, output, "stream-components")
    samples = _read_stream(spark, data_dir, PROPERTIES.table, PROPERTIES.layout.schema)
    models.start_component_refresh(
        samples, PROPERTIES.features, DEFAULT_COMPONENTS, folder
    ).awaitTermination()
    loadings = folder.current().load("model", PrincipalComponents).loading_table(spark)
    return loadings.select(
        "component",
        "feature",
        "feature_mean",
        "feature_stddev",
        "loading",
        "explained_ratio",
    )


def _load_or_train_model(
    spark: SparkSession, data_dir: str, folder: Output
) -> tuple[LinearModel, Output]:
    """Load a stream's saved model, training it first if needed, and return it with the output folder to use.

    If there are no training samples, the run uses a temporary folder. This leaves the stream's checkpoint unchanged,
    so a later run that can train a model scores the whole backlog.
    """
    model_output = folder / "model"
    if model_output.latest() is None:
        model = fit_linear(
            *read_samples(spark, data_dir, PROPERTIES), LABEL, PROPERTY_PENALTY
        )
        model_output.publish_model(model)
        if not model.is_fitted:
            return model, Output.at(spark, None, "stream-without-model")
    return model_output.current().load("model", LinearModel), folder


def _read_stream(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), schema)
