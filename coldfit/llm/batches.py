"""Wrappers around ``mapInArrow`` that release unused Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory to the OS before and after each task.

    Python workers are reused across tasks, and their allocators retain freed memory. In a multi-stage job, a worker
    would otherwise hold on to the peak allocation of every stage, outside the executor's heap.
    """

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def release_memory() -> None:
    """Release unused pages from Arrow's allocator and from the system allocator used by NumPy and tokenizers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply a function that yields tuples with :func:`map_batches`, streaming its output in small batches."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))

    return map_batches(df, generate_batches, schema)
