"""Jobs that publish a cleaned copy of a table with an audit trail of changes. The source table is not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.datasets import KEY, LABEL, feature_names
from coldfit.operators.repair import (
    apply_replacements,
    compute_median_replacements,
    reconcile_labels,
)
from coldfit.sources.outputs import Output, Version


def run_imputation(samples_df: DataFrame, output: Output) -> Version:
    """Impute invalid features with per-material or global medians; publish ``replacements`` and ``completed`` rows."""
    features = feature_names(samples_df.columns)
    with output.publish() as version:
        imputed_values_df = compute_median_replacements(
            samples_df, features, KEY, "material_id"
        ).replace("group", "material", ["source"])
        replacements_df = version.write_table("replacements", imputed_values_df)
        version.write_table(
            "completed", apply_replacements(samples_df, replacements_df, features, KEY)
        )
    return version


def run_label_repair(
    samples_df: DataFrame, readings_df: DataFrame, output: Output
) -> Version:
    """Reconcile labels with lab readings; publish the full ``review``, the ``changes`` and the ``repaired`` rows."""
    with output.publish() as version:
        reconciled_df = reconcile_labels(
            samples_df,
            readings_df.select("reading_id", KEY, LABEL).distinct(),
            KEY,
            LABEL,
        )
        review_df = reconciled_df.withColumnsRenamed(
            {"stored": "stored_temp", "median": "lab_temp"}
        )
        updated_labels_df = version.write_table("review", review_df).filter(
            F.col("outcome").isin("filled", "corrected")
        )
        changes_df = version.write_table(
            "changes", updated_labels_df.select(KEY, "outcome", "stored_temp", LABEL)
        )
        replacements_df = changes_df.select(
            KEY, F.lit(LABEL).alias("feature"), F.col(LABEL).alias("value")
        )
        version.write_table(
            "repaired", apply_replacements(samples_df, replacements_df, [LABEL], KEY)
        )
    return version
