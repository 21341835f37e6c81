"""Queries that evaluate candidate materials, which have no measured temperature yet, against measured samples.

A candidate may have been submitted more than once. Duplicate submissions are identical and are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    CANDIDATES_TABLE,
    COMPOSITIONS,
    KEY,
    LABEL,
    PROPERTIES,
    read_samples,
)
from coldfit.functions.folds import modulo_folds
from coldfit.functions.numeric import pack_columns
from coldfit.jobs.screening import PROPERTY_PENALTY, run_novelty, run_screening
from coldfit.operators.columns import select_columns
from coldfit.operators.drift import feature_drift
from coldfit.operators.evaluation import residual_bounds
from coldfit.operators.merging import get_first_row_per_key
from coldfit.operators.neighbours import find_nearest_neighbours
from coldfit.operators.pca import PrincipalComponents, fit_components
from coldfit.operators.regression import fit_linear
from coldfit.operators.tuning import fit_out_of_fold
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_table


def candidate_screening_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the property model, then load it to shortlist the top 100 candidates.

    With no training samples, fall back to a previous model in ``output``. If there is none, the shortlist is empty.
    """
    job_output = Output.at(spark, output, "screening")
    model_output = job_output / "model"
    model = fit_linear(
        *read_samples(spark, data_dir, PROPERTIES), LABEL, PROPERTY_PENALTY
    )
    model_output.publish_model(model)
    candidates_df = read_table(spark, data_dir, CANDIDATES_TABLE)
    return run_screening(
        candidates_df,
        model_output if model_output.latest() else model,
        job_output / "candidates",
    )


def candidate_novelty_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each candidate's formula and count measured samples matching its element set and its exact composition."""
    candidates_df, measured_df = (
        read_table(spark, data_dir, name)
        for name in (CANDIDATES_TABLE, COMPOSITIONS.table)
    )
    return run_novelty(
        candidates_df, measured_df, Output.at(spark, output, "novelty")
    ).table("comparison")


def candidate_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's prediction with a 90% prediction interval from ``low`` to ``high``.

    The interval is based on the property model's out-of-fold residuals for samples with a similar prediction. The
    prediction and both bounds are null unless every feature is finite.
    """
    df, features = read_samples(spark, data_dir, PROPERTIES)
    oof_result = fit_out_of_fold(
        df, features, LABEL, modulo_folds(KEY), PROPERTY_PENALTY
    )
    predictions_df = oof_result.model.transform(
        read_table(spark, data_dir, CANDIDATES_TABLE)
    ).select("candidate_id", "prediction")
    return residual_bounds(oof_result.predictions, coverage=0.9).transform(
        predictions_df.dropDuplicates(["candidate_id"])
    )


def pca_project_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project candidates into the measured samples' PCA space using the saved scaling and components."""
    model_output = Output.at(spark, output, "component-map")
    fitted_pca = fit_components(*read_samples(spark, data_dir, PROPERTIES))
    model_output.publish_model(fitted_pca)
    pca = (
        model_output.current().load("model", PrincipalComponents)
        if model_output.latest()
        else fitted_pca
    )
    projected_df = pca.transform(
        read_table(spark, data_dir, CANDIDATES_TABLE), keep=["candidate_id"]
    )
    return projected_df.dropDuplicates(["candidate_id"])


def candidate_nearest_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's five nearest measured materials in PCA space, as context for its prediction.

    Each material is represented by its lowest-key sample with finite features.
    """
    df, features = read_samples(spark, data_dir, PROPERTIES)
    pca = fit_components(df, features)
    score_cols = pca.score_names
    sample_scores_df = pca.scores(
        df.filter(F.col("material_id").isNotNull()), [KEY, "material_id"]
    )
    material_scores_df = sample_scores_df.groupBy("material_id").agg(
        *(F.min_by(name, KEY).alias(name) for name in score_cols)
    )
    candidate_scores_df = pca.scores(
        read_table(spark, data_dir, CANDIDATES_TABLE), ["candidate_id"]
    )
    neighbours_df = find_nearest_neighbours(
        candidate_scores_df.dropDuplicates(["candidate_id"])
        .select("candidate_id", pack_columns(score_cols))
        .toDF("id", "point"),
        material_scores_df.select("material_id", pack_columns(score_cols)).toDF(
            "id", "point"
        ),
        count=5,
    )
    return neighbours_df.withColumnsRenamed(
        {"id": "candidate_id", "neighbour": "material_id"}
    )


def candidate_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between measured samples and candidates to assess prediction reliability."""
    measured_df, features = read_samples(spark, data_dir, PROPERTIES)
    candidates_df = select_columns(
        read_table(spark, data_dir, CANDIDATES_TABLE), ["candidate_id", *features]
    )
    drift_df = feature_drift(
        measured_df,
        get_first_row_per_key(candidates_df, "candidate_id", [F.col("candidate_id")]),
        features,
    )
    return drift_df.withColumnsRenamed(
        {"n_baseline": "n_measured", "n_other": "n_candidates"}
    )
