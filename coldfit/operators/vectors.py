"""Assemble Spark ML feature vectors and convert them back to arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import all_finite, column, quoted
from coldfit.operators.columns import require_numeric

_FEATURE_NAMES_KEY = "feature_names"


def assemble(
    df: DataFrame,
    features: Sequence[str] | None = None,
    output_col: str = "features",
    skip_invalid: bool = False,
) -> DataFrame:
    """Add a vector column of ``features`` (all columns by default). Mostly zero vectors are stored as sparse.

    A null or NaN feature fails the job unless ``skip_invalid`` is set, which drops rows with non-finite
    features. Feature names are stored in the column metadata; see :func:`get_feature_names`.
    """
    features = list(features or df.columns)
    require_numeric(df, features)
    input_df = df.filter(all_finite(features)) if skip_invalid else df
    # Alias the inputs because VectorAssembler treats a dot in a column name as nested field access.
    aliases = [f"_input{index}" for index in range(len(features))]
    aliased_df = input_df.selectExpr(
        "*", *(f"{quoted(name)} AS {alias}" for name, alias in zip(features, aliases))
    )
    assembled_df = VectorAssembler(inputCols=aliases, outputCol=output_col).transform(
        aliased_df
    )
    numeric_attrs = [
        {"idx": index, "name": name} for index, name in enumerate(features)
    ]
    metadata = {
        _FEATURE_NAMES_KEY: features,
        "ml_attr": {"attrs": {"numeric": numeric_attrs}, "num_attrs": len(features)},
    }
    return assembled_df.selectExpr(
        *map(quoted, [*df.columns, output_col])
    ).withMetadata(output_col, metadata)


def get_feature_names(df: DataFrame, vector_col: str = "features") -> list[str]:
    """Return the feature names, in index order, of a vector column created by :func:`assemble`."""
    return df.schema[vector_col].metadata[_FEATURE_NAMES_KEY]


def fit_pipeline(df: DataFrame, *stages: Estimator | Transformer) -> PipelineModel:
    """Fit a reusable Spark ML pipeline from the given stages, such as an assembler and a scaler, in order."""
    return Pipeline(stages=list(stages)).fit(df)


def unpack_sparse_vector(vector_col: str) -> tuple[Column, Column, Column]:
    """Return a vector's size, the ascending indices of its non-zero entries, and their values."""
    vector_struct = F.unwrap_udt(column(vector_col))
    values = vector_struct["values"]
    is_sparse = vector_struct["indices"].isNotNull()
    dense_indices = F.array_compact(
        F.transform(values, lambda value, index: F.when(value != 0, index))
    )
    return (
        F.coalesce(vector_struct["size"], F.array_size(values)),
        F.when(is_sparse, vector_struct["indices"]).otherwise(dense_indices),
        F.when(is_sparse, values).otherwise(F.filter(values, lambda value: value != 0)),
    )
