"""Distributed sorting of many columns at once, for statistics that need each column's exact order.

Melting would shuffle one row per value, several times over. Instead, each task sorts each column
locally, aggregates duplicate values and emits slices as arrays, in a single shuffle. Slices are range
partitions bounded by quantiles, so each holds about :data:`VALUES_PER_SLICE` values regardless of the
distribution. The dominant value of a skewed column is shuffled once per batch instead of once per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldfit.linalg.arrays import coalesce_batches, matrix_columns, to_matrix
from coldfit.operators.sketches import estimate_quantiles

VALUES_PER_SLICE = 4_000_000
# Caps the size of the broadcast range bounds. Beyond this limit, slices get larger instead.
MAX_SLICES = 2**14

_SAMPLES_PER_SLICE = 100


class SortedRun(NamedTuple):
    """Distinct values in ascending order, with the row count and total amount for each."""

    values: np.ndarray
    counts: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, counts: np.ndarray, amounts: np.ndarray
    ) -> SortedRun:
        """Sort and deduplicate ``values``, summing the counts and amounts of duplicates."""
        if not np.ptp(counts) and not np.ptp(amounts):
            # Constant counts and amounts need no inverse index, so a plain sort suffices and is many times faster.
            unique_values, frequencies = np.unique(values, return_counts=True)
            return cls(unique_values, frequencies * counts[0], frequencies * amounts[0])
        unique_values, inverse_idx = np.unique(values, return_inverse=True)
        return cls(
            unique_values,
            np.bincount(inverse_idx, counts),
            np.bincount(inverse_idx, amounts),
        )


def summarize_sorted_slices(
    packed_df: DataFrame,
    n_columns: int,
    n_rows: int,
    summarize_fn: Callable[[int, SortedRun], Sequence[float]],
    result_columns: Sequence[str],
) -> DataFrame:
    """Compute summary statistics for each sorted slice of each column.

    ``packed_df`` has about ``n_rows`` rows, each with a ``values`` array of length ``n_columns`` and a double
    ``amount``. ``summarize_fn`` takes a column's position and one slice of its finite values, and returns one
    number per name in ``result_columns``. The output also includes ``position`` and ``slice``, with slices
    numbered in ascending value order.
    """
    broadcast_bounds = packed_df.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(packed_df, n_columns, n_rows)
    )
    schema = StructType.fromDDL(
        ", ".join(
            ["position int, slice int", *(f"{name} double" for name in result_columns)]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            amounts = batch["amount"].to_numpy()
            for position, values in enumerate(
                matrix_columns(batch["values"], n_columns)
            ):
                is_finite = np.isfinite(values)
                if is_finite.any():
                    run = SortedRun.of(
                        values[is_finite], np.ones(is_finite.sum()), amounts[is_finite]
                    )
                    yield _split_run(position, run, broadcast_bounds.value[position])

    def reduce_slice(partial_runs: pa.Table) -> pa.Table:
        position = partial_runs["position"][0].as_py()
        slice_id = partial_runs["slice"][0].as_py()
        run = SortedRun.of(
            *(
                partial_runs[name].combine_chunks().flatten().to_numpy()
                for name in SortedRun._fields
            )
        )
        return pa.table(
            [[result] for result in (position, slice_id, *summarize_fn(position, run))],
            schema=arrow_schema,
        )

    run_schema = ", ".join(
        [
            "position int, slice int",
            *(f"{name} array<double>" for name in SortedRun._fields),
        ]
    )
    return (
        packed_df.mapInArrow(sort_and_split, run_schema)
        .groupBy("position", "slice")
        .applyInArrow(reduce_slice, schema)
    )


def sum_preceding_slices(result_column: str) -> Column:
    """Sum ``result_column`` over the preceding slices of each column. Columns have few slices, so the window is small."""
    window = (
        Window.partitionBy("position")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(result_column).over(window), F.lit(0.0))


def _sample_range_bounds(
    packed_df: DataFrame, n_columns: int, n_rows: int
) -> np.ndarray:
    """Estimate ascending range bounds per column from a sample. Sampling affects only slice balance, never results."""
    n_slices = min(max(math.ceil(n_rows / VALUES_PER_SLICE), 1), MAX_SLICES)
    bounds = np.zeros((n_columns, n_slices - 1))
    if n_slices > 1:
        sample_df = packed_df.sample(
            min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0
        )
        estimates = estimate_quantiles(
            sample_df,
            n_columns,
            np.arange(1, n_slices) / n_slices,
            accuracy=20 * n_slices,
        ).toArrow()
        bounds[estimates["position"].to_numpy()] = to_matrix(
            estimates["quantiles"], n_slices - 1
        )
    return bounds


def _split_run(position: int, run: SortedRun, bounds: np.ndarray) -> pa.RecordBatch:
    """Split a sorted run at ``bounds`` and return one row per non-empty slice."""
    end_offsets = np.append(np.searchsorted(run.values, bounds), len(run.values))
    slice_ids = np.flatnonzero(np.diff(end_offsets, prepend=0)).astype(np.int32)
    offsets = np.append(0, end_offsets[slice_ids]).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(offsets, field_values) for field_values in run]
    return pa.record_batch(
        [np.full_like(slice_ids, position), slice_ids, *arrays],
        ["position", "slice", *SortedRun._fields],
    )
