"""Approximate quantiles of many columns in a single pass, with a guaranteed error bound.

A sketch holds evenly spaced values from a sorted batch, each representing an equal-frequency bucket.
Tasks sketch their batches, executors merge and compress the sketches, and each column's quantiles are
computed from the result. On wide tables this is several times faster than ``percentile_approx``, which
inserts one value at a time and merges all of a column's sketches in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from coldfit.linalg.arrays import coalesce_batches, matrix_columns

# The rank error of an estimated quantile is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500

_LANES = 1024
_SKETCH_SCHEMA = pa.schema(
    {
        "position": pa.int32(),
        "lane": pa.int32(),
        "n": pa.int64(),
        "values": pa.list_(pa.float64()),
    }
)


def estimate_quantiles(
    packed_df: DataFrame,
    n_columns: int,
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the finite value count ``n`` and approximate ``quantiles`` per ``position`` in the ``values`` array.

    Quantiles are always observed values, never interpolated.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % _LANES
        for batch in coalesce_batches(batches):
            for position, values in enumerate(
                matrix_columns(batch["values"], n_columns)
            ):
                sorted_values = np.sort(values[np.isfinite(values)])
                if count := len(sorted_values):
                    samples = sorted_values[
                        (_bucket_midpoints(min(count, accuracy)) * count).astype(int)
                    ]
                    yield pa.record_batch(
                        [[position], [salt], [count], [samples]], schema=_SKETCH_SCHEMA
                    )

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        return (
            sketches
            if sketches.num_rows == 1
            else _query_sketches(sketches, _bucket_midpoints(accuracy))
        )

    def compute_quantiles(sketches: pa.Table) -> pa.Table:
        return _query_sketches(sketches, np.asarray(probabilities))

    schema = from_arrow_schema(_SKETCH_SCHEMA)
    merged_df = (
        packed_df.select("values")
        .mapInArrow(build_sketches, schema)
        .groupBy("position", "lane")
        .applyInArrow(merge_sketches, schema)
    )
    return (
        merged_df.groupBy("position")
        .applyInArrow(compute_quantiles, schema)
        .selectExpr("position", "n", "values AS quantiles")
    )


def _bucket_midpoints(n_buckets: int) -> np.ndarray:
    """Return the midpoints of equal buckets over [0, 1]. Sampling at these limits rank error to half a bucket."""
    return (np.arange(n_buckets) + 0.5) / n_buckets


def _query_sketches(sketches: pa.Table, probabilities: np.ndarray) -> pa.Table:
    """Return a single row with the requested quantiles of the combined sketches."""
    sample_lists = sketches["values"].combine_chunks()
    counts = sketches["n"].to_numpy()
    values = sample_lists.flatten().to_numpy()
    sizes = sample_lists.value_lengths().to_numpy()
    order = np.argsort(values, kind="stable")
    cumulative_weights = np.repeat(counts / sizes, sizes)[order].cumsum()
    quantiles = values[
        order[
            np.searchsorted(cumulative_weights, probabilities * cumulative_weights[-1])
        ]
    ]
    return pa.table(
        [sketches["position"][:1], sketches["lane"][:1], [counts.sum()], [quantiles]],
        schema=_SKETCH_SCHEMA,
    )
