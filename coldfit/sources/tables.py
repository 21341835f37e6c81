"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldfit.session import estimate_parallelism, tune_for_wide_rows
from coldfit.sources.files import HadoopFileSystem

_BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema from the files."""
    tune_for_wide_rows(spark)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name."""
    return read_parquet(spark, table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file, using an explicit schema.

    A backlog is processed in micro-batches sized for the cluster, so an interruption loses little work.
    """
    tune_for_wide_rows(spark)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    batch_bytes = estimate_parallelism(spark) * _BATCH_BYTES_PER_CORE
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)
