"""Create DataFrames from small in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldfit.errors import ColumnError


def from_local(
    spark: SparkSession,
    table: pd.DataFrame | pa.Table | Mapping[str, Sequence[Any]],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a Spark DataFrame from a pandas DataFrame, an Arrow table or a dict of columns.

    Row order, column order and types are preserved, and a pandas index is dropped. NaN in a
    pandas DataFrame marks a missing value and becomes null. If given, ``schema`` must have the same
    columns, which are matched by name.
    """
    is_pandas = isinstance(table, pd.DataFrame)
    arrow_table = (
        pa.Table.from_pandas(table, preserve_index=False)
        if is_pandas
        else pa.table(table)
    )
    if schema is None:
        return spark.createDataFrame(arrow_table)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if mismatched_columns := set(spark_schema.names) ^ set(arrow_table.column_names):
        raise ColumnError(
            f"The schema and the table differ in these columns: {sorted(mismatched_columns)}"
        )
    return spark.createDataFrame(arrow_table.select(spark_schema.names), spark_schema)


def create_report_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small local DataFrame that can be collected without a Spark job. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)
