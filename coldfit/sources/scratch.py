"""Intermediate tables, materialized in the shared directory so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coldfit.session import new_temp_path
from coldfit.sources.files import HadoopFileSystem

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


class ScratchTable(NamedTuple):
    """A materialized table, its measured size, and a ``discard`` callback to delete it once it is no longer needed."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    discard: Callable[[], object]


def write_scratch(df: DataFrame) -> ScratchTable:
    """Write a DataFrame to a scratch directory and read it back, so it is computed only once.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = df.sparkSession
    scratch_dir = new_temp_path(spark, "scratch")
    fs = HadoopFileSystem(spark, scratch_dir)
    discard = fs.create_scratch_folder(scratch_dir)
    if (scope := _current_scope.get()) is not None:
        scope.callback(discard)
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(
        f"{scratch_dir}/table"
    )
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/table")
    return ScratchTable(
        materialized_df, observation.get["rows"], fs.size(scratch_dir), discard
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with :func:`write_scratch` and return only the DataFrame."""
    return write_scratch(df).table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block or decorated function when it exits, even on error."""
    with ExitStack() as scope, _use_scope(scope):
        yield


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> ScratchTable:
    """Materialize the DataFrame returned by ``build``, then delete its intermediate scratch tables."""
    with ExitStack() as scope:
        with _use_scope(scope):
            df = build()
        return write_scratch(df)


@contextmanager
def _use_scope(owner: ExitStack) -> Iterator[None]:
    token = _current_scope.set(owner)
    try:
        yield
    finally:
        _current_scope.reset(token)
