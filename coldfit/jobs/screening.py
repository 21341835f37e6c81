"""Jobs that train and retrain the property model and screen unmeasured candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldfit.datasets import COMPOSITIONS, ELEMENT_SYMBOLS, KEY, LABEL, feature_names
from coldfit.errors import NoRowsError
from coldfit.functions.folds import Folds, modulo_folds
from coldfit.functions.formulas import READ, parse_formula
from coldfit.functions.numeric import all_finite, column
from coldfit.jobs.deliveries import run_upsert
from coldfit.linalg.moments import Moments, pooled
from coldfit.operators.columns import select_columns
from coldfit.operators.elements import compare_with_measured
from coldfit.operators.joins import can_broadcast_keys
from coldfit.operators.merging import get_first_row_per_key
from coldfit.operators.moments import fold_moments
from coldfit.operators.regression import LinearModel, Penalty, fit_linear, fit_moments
from coldfit.sources.csv_ingest import CsvLayout
from coldfit.sources.local import create_report_df
from coldfit.sources.outputs import Output, Version
from coldfit.sources.scratch import materialize

# Default penalties per dataset: weak ridge for the collinear property features, lasso for the element features.
PROPERTY_PENALTY = Penalty(0.001)
COMPOSITION_PENALTY = Penalty(1.0, 1.0)
SHORTLIST_LENGTH = 100


def run_training(
    samples_df: DataFrame, output: Output, penalty: Penalty = PROPERTY_PENALTY
) -> LinearModel:
    """Fit a linear model on all features and publish it as ``model``, with its feature names and training ranges.

    Raises :class:`NoRowsError` if there are no valid samples, in which case any previous model remains current.
    """
    model = fit_linear(samples_df, feature_names(samples_df.columns), LABEL, penalty)
    if not model.is_fitted:
        raise NoRowsError(
            "No sample has finite features and a finite label, so there is nothing to train on."
        )
    output.publish_model(model)
    return model


def run_retraining(
    stored: DataFrame,
    lines_df: DataFrame,
    layout: CsvLayout,
    output: Output,
    penalty: Penalty = PROPERTY_PENALTY,
    strict_headers: bool = False,
) -> DataFrame:
    """Upsert a delivery, retrain, and promote the new model only if it beats a baseline trained on ``stored``.

    Both models hold out ids divisible by five and are evaluated on those rows of the merged table. Three folders are
    written to ``output``: ``delivery``, ``trial`` (both models and the returned ``comparison``), and finally
    ``model``, which is loaded for scoring.
    """
    merged_df = run_upsert(
        stored, lines_df, layout, output / "delivery", strict_headers
    )
    columns = [*feature_names(layout.schema.names), LABEL]
    folds = modulo_folds(KEY)
    if can_broadcast_keys((output / "delivery").current().load("replaced")["rows"]):
        (_, *stored_train), (holdout, *merged_train) = _compute_merge_moments(
            stored, merged_df, layout, columns, folds
        )
    else:
        # Identifying unchanged rows would shuffle the stored table, which costs more than aggregating them twice.
        (_, *stored_train), (holdout, *merged_train) = (
            fold_moments(df, columns, folds) for df in (stored, merged_df)
        )
    models = {
        "earlier": fit_moments(pooled(stored_train), penalty),
        "retrained": fit_moments(pooled(merged_train), penalty),
    }
    rmse = {
        name: model.mean_squared_error(holdout) ** 0.5 for name, model in models.items()
    }
    fitted_names = [name for name, model in models.items() if model.is_fitted]
    best_name = (
        "retrained"
        if rmse["retrained"] < rmse["earlier"]
        else next(iter(fitted_names), None)
    )

    report_rows = [
        (name, model.n_rows, holdout.count, rmse[name], name == best_name)
        for name, model in models.items()
    ]
    schema = "model string, n_train bigint, n_holdout bigint, rmse double, is_current boolean"
    with (output / "trial").publish() as trial:
        for name in fitted_names:
            trial.save(name, models[name])
        comparison_df = trial.write_table(
            "comparison", create_report_df(output.spark, schema, report_rows)
        )
    if best_name:
        (output / "model").publish_model(models[best_name])
    return comparison_df


def run_novelty(
    candidates_df: DataFrame, measured_df: DataFrame, output: Output
) -> Version:
    """Parse candidate formulas and publish their element ``quantities`` and a ``comparison`` with measured samples.

    Candidates with a missing, unparseable or ambiguous formula go to ``quarantine`` and get null comparison values.
    """
    elements = COMPOSITIONS.features
    with output.publish() as version:
        distinct_df = candidates_df.select("candidate_id", "material").distinct()
        parsed_df = materialize(
            distinct_df.withColumn(
                "reading", parse_formula(F.col("material"), ELEMENT_SYMBOLS)
            )
        )
        is_parsed = F.col("reading.status") == READ
        quantity_exprs = (
            f"reading.quantities[{index}] AS {name}"
            for index, name in enumerate(elements)
        )
        version.write_tables(
            quantities=parsed_df.filter(is_parsed).selectExpr(
                "candidate_id", *quantity_exprs
            ),
            quarantine=parsed_df.filter(~is_parsed).select(
                "candidate_id", "material", "reading.status"
            ),
        )
        compared_df = compare_with_measured(
            version.table("quantities"), measured_df, elements, LABEL, "candidate_id"
        )
        result_df = compared_df.unionByName(
            version.table("quarantine").select("candidate_id"), allowMissingColumns=True
        )
        version.write_table(
            "comparison", result_df.withColumnRenamed("best_label", "best_temp")
        )
    return version


def run_screening(
    candidates_df: DataFrame,
    model_source: Output | LinearModel,
    output: Output,
    length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Score each candidate once and return the ``shortlist`` of highest predictions.

    ``model_source`` is a model or the output it was published to. Also publishes all ``predictions`` and a
    ``quarantine`` of candidates with non-finite features. ``n_outside`` counts features outside the training range.
    """
    model = (
        model_source.current().load("model", LinearModel)
        if isinstance(model_source, Output)
        else model_source
    )
    is_valid = all_finite(model.features)
    scored_df = (
        model.transform(candidates_df)
        .filter(is_valid)
        .withColumn("n_outside", model.features_outside_training())
    )
    detail_cols = ["material", "prediction", "n_outside"]
    sort_order = [F.desc("prediction"), F.col("candidate_id")]
    with output.publish() as version:
        version.write_tables(
            predictions=scored_df.select("candidate_id", *detail_cols).distinct(),
            quarantine=get_first_row_per_key(
                candidates_df.filter(~is_valid), "candidate_id", [F.col("candidate_id")]
            ),
        )
        top_df = (
            version.table("predictions")
            .dropna(subset="prediction")
            .orderBy(*sort_order)
            .limit(length)
        )
        # Each task keeps only its top rows, so this unpartitioned window processes at most `length` rows.
        rank = F.row_number().over(Window.orderBy(*sort_order)).alias("rank")
        return version.write_table(
            "shortlist", top_df.select("candidate_id", rank, *detail_cols)
        )


def _compute_merge_moments(
    stored: DataFrame,
    merged_df: DataFrame,
    layout: CsvLayout,
    columns: Sequence[str],
    folds: Folds,
) -> tuple[list[Moments], list[Moments]]:
    """Compute per-fold moments for the stored and merged tables in a single pass.

    Unchanged rows appear in both tables and are aggregated once, so only upserted rows are read from the merged table.
    """
    column_names = layout.schema.names
    key = column(layout.key)
    outcome = F.col("outcome")
    is_replaced = key.isin(
        F.broadcast(merged_df.filter(outcome == "updated").select(key))
    )
    # Offset the fold numbers by _part: 0 for upserted rows, 1 for unchanged rows and 2 for replaced rows.
    new_df = select_columns(
        merged_df.filter(outcome != "kept"), column_names
    ).withColumn("_part", F.lit(0))
    old_df = select_columns(stored, column_names).withColumn(
        "_part", F.when(is_replaced, 2).otherwise(1)
    )
    offset_folds = Folds(F.col("_part") * folds.count + folds.number, 3 * folds.count)
    moments = fold_moments(old_df.unionByName(new_df), columns, offset_folds)
    upserted, unchanged, replaced = (
        moments[i : i + folds.count] for i in range(0, len(moments), folds.count)
    )
    return list(map(pooled, zip(unchanged, replaced))), list(
        map(pooled, zip(unchanged, upserted))
    )
