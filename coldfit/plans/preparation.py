"""Queries that preview the stored tables and prepare features for modelling."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    ELEMENT_COUNT,
    ELEMENTS_TABLE,
    KEY,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
    read_samples,
)
from coldfit.functions.numeric import all_finite, finite_or_null, name_at, pack_columns
from coldfit.operators import columns, profiling
from coldfit.operators.elements import derive_property_statistics
from coldfit.operators.scaling import fit_scaler
from coldfit.operators.vectors import assemble, unpack_sparse_vector
from coldfit.sources.outputs import Output
from coldfit.sources.tables import read_table


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 property samples with the lowest IDs, with their stored values unchanged."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return columns.preview(df, [KEY]).select(
        KEY, "material_id", pack_columns(features).alias("features"), LABEL
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text formula from the composition table, leaving only numeric columns."""
    return columns.drop_columns(
        read_samples(spark, data_dir, COMPOSITIONS).rows, ["material"]
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sample ID and the ten atomic mass statistics."""
    df = read_samples(spark, data_dir, PROPERTIES).rows
    return columns.select_columns(df, [KEY, *PROPERTY_FAMILIES["atomic_mass"]])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sample ID and all of the property model's feature columns, in schema order."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return columns.select_columns(df, [KEY, *features])


def split_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the compositions as ``predictors`` and ``labels`` tables sharing a join key, and return the predictors."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    predictors_df, labels_df = columns.split_label(
        df, LABEL, keys=[KEY], drop=["material"]
    )
    with Output.at(spark, output, "split").publish() as version:
        version.write_tables(predictors=predictors_df, labels=labels_df)
    return version.table("predictors").select(
        KEY, pack_columns(features).alias("features")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composition with finite features as a sparse vector of element indices and quantities."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    vectors_df = assemble(df, features, skip_invalid=True)
    return vectors_df.select(KEY, *unpack_sparse_vector("features")).toDF(
        KEY, "vector_size", "indices", "quantities"
    )


def assemble_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the charted features and element count into vectors, skipping only rows invalid in those columns."""
    df = read_samples(spark, data_dir, PROPERTIES).rows
    vectors_df = assemble(df, [*CHARTED_FEATURES, ELEMENT_COUNT], skip_invalid=True)
    return vectors_df.select(
        KEY, vector_to_array("features").alias("features"), finite_or_null(LABEL)
    )


def scale_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return z-scores for property samples with finite features, and save the fitted scaler for use on new data."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    scaler = fit_scaler(df, features)
    Output.at(spark, output, "scaler").publish_model(scaler)
    return scaler.transform(df.filter(all_finite(features))).select(
        KEY, "scaled_features"
    )


def scale_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centred-only, scaled-only and min-max scaled values for each sample and charted feature."""
    valid_df = read_samples(spark, data_dir, PROPERTIES).rows.filter(
        all_finite(CHARTED_FEATURES)
    )
    scaler = fit_scaler(valid_df, CHARTED_FEATURES)
    methods = ["centered", "scaled", "min_max"]
    return (
        valid_df.select(
            KEY, *(scaler.scaled(method).alias(method) for method in methods)
        )
        .select(KEY, F.posexplode(F.arrays_zip(*methods)).alias("position", "values"))
        .select(
            KEY,
            name_at(CHARTED_FEATURES, F.col("position")).alias("feature"),
            "values.*",
        )
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each property feature's quartiles and 1st/99th percentiles, for robust scaling and chart ranges."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return profiling.approximate_quantiles(df, features, percents=[1, 25, 50, 75, 99])


def derive_element_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive and write a new property feature group: ten atomic number statistics over each sample's elements."""
    df, element_cols = read_samples(spark, data_dir, COMPOSITIONS)
    stats_df = derive_property_statistics(
        df,
        element_cols,
        read_table(spark, data_dir, ELEMENTS_TABLE),
        "atomic_number",
        [KEY],
    )
    return Output.at(spark, output, "element-statistics").publish_table(
        "features", stats_df
    )
