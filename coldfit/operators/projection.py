"""Batch inference for models that need a matrix product.

A single weighted sum is best written as a column expression. Several produce a query plan with hundreds
of terms, which takes longer to compile than a NumPy product per Arrow batch takes to run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from coldfit.functions.numeric import column, pack_columns
from coldfit.linalg.arrays import finite_rows
from coldfit.operators.columns import require_columns, require_numeric


def map_feature_batches(
    df: DataFrame,
    features: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    output_cols: Sequence[str],
    keep: Sequence[str] | None = None,
    only_finite: bool = False,
) -> DataFrame:
    """Apply ``func`` to each batch's feature matrix and return the ``keep`` columns (default: all) and ``output_cols``.

    ``func`` receives only rows whose features are all finite. Other rows get null outputs, or are dropped if
    ``only_finite`` is set. Spark cannot prune columns through this step, so keep only what is needed.
    """
    keep = df.columns if keep is None else list(keep)
    require_columns(df, keep)
    require_numeric(df, features)
    schema = StructType(
        [
            *(df.schema[name] for name in keep),
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, finite_mask = finite_rows(batch["_values"], len(features))
            results = np.full((len(output_cols), batch.num_rows), np.nan)
            results[:, finite_mask] = func(values).T
            output_arrays = [pa.array(result, from_pandas=True) for result in results]
            output_batch = pa.record_batch(
                [*batch.columns[:-1], *output_arrays], names=schema.names
            )
            yield output_batch.filter(finite_mask) if only_finite else output_batch

    return df.select(
        *map(column, keep), pack_columns(features).alias("_values")
    ).mapInArrow(transform_batches, schema)
