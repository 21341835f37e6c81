"""Helpers for processing Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_BLOCK = 100_000


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger tables, for operations that benefit from more rows per call."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert a column of equal-length lists of doubles to a read-only matrix. Null entries become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)


def matrix_columns(list_array: pa.ChunkedArray, n_cols: int) -> Iterator[np.ndarray]:
    """Iterate over the columns of :func:`to_matrix` without copying the whole block at once."""
    matrices = [to_matrix(chunk, n_cols) for chunk in list_array.chunks]
    return (
        np.concatenate([matrix[:, index] for matrix in matrices])
        for index in range(n_cols)
    )


def finite_rows(list_array: pa.Array, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of :func:`to_matrix` that contain only finite values, and the mask that selects them."""
    values = to_matrix(list_array, n_cols)
    is_finite = np.isfinite(values).all(axis=1)
    return values[is_finite], is_finite


def row_products(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``values @ weights.T`` with a fixed summation order, so equal rows give equal results in any batch."""
    return np.einsum("rf,wf->rw", values, np.ascontiguousarray(weights))


def positions_by_code(codes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct integer in ``codes`` with the sorted indices at which it occurs."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return list(zip(unique_codes.tolist(), np.split(order, starts[1:])))


def smallest_per_row(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, smallest first. Ties go to the lowest index."""
    remaining = matrix.copy()
    indices = np.empty((len(matrix), k), dtype=np.intp)
    for rank in range(k):
        indices[:, rank] = remaining.argmin(axis=1)
        remaining[np.arange(len(matrix)), indices[:, rank]] = np.inf
    return indices
