"""Column validation, selection and reshaping. Unlike Spark's ``drop``, these helpers reject unknown column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from coldfit.errors import ColumnError
from coldfit.functions.numeric import column, pack_columns, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`ColumnError` if any of the given columns is missing."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise ColumnError(f"Unknown columns: {', '.join(missing_cols)}")


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise :class:`ColumnError` unless every given column exists and has a numeric or boolean type."""
    require_columns(df, columns)
    numeric_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    }
    if non_numeric_cols := [name for name in columns if name not in numeric_cols]:
        raise ColumnError(
            f"Columns that are not numeric: {', '.join(non_numeric_cols)}"
        )


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return all column names except the excluded ones, in schema order."""
    require_columns(df, excluded)
    return [name for name in df.columns if name not in excluded]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames, ignoring case."""
    existing_cols = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_cols:
        name += "_"
    return name


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in the specified order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    return select_columns(df, other_columns(df, columns))


def split_label(
    df: DataFrame, label: str, keys: Sequence[str], drop: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into features and labels. Both retain the key columns so they can be rejoined."""
    features = other_columns(df, [label, *keys, *drop])
    return select_columns(df, [*keys, *features]), select_columns(df, [*keys, label])


def preview(df: DataFrame, keys: Sequence[str], n_rows: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``n_rows`` rows in key order.

    The leading key is scanned first to find a cutoff, which lets Parquet skip row groups of the wide table.
    """
    require_columns(df, keys)
    leading_key = column(keys[0])
    smallest_keys = df.select(leading_key).orderBy(leading_key).take(n_rows)
    filtered_df = (
        df.filter(leading_key.isNull() | (leading_key <= smallest_keys[-1][0]))
        if smallest_keys
        else df
    )
    return filtered_df.orderBy(*map(column, keys)).limit(n_rows)


def union_tables(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``source_col`` to identify each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()),
    )


def melt(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to long format, returning the ``keep`` columns, ``position`` (index in ``columns``) and ``value``.

    A few aggregates grouped by position compile and run far faster than the same aggregates repeated
    for each of eighty columns, and a position is cheaper to shuffle than a name.
    """
    require_numeric(df, columns)
    packed_df = df.select(*map(column, keep), pack_columns(columns).alias("_values"))
    return packed_df.select(
        "*", F.posexplode("_values").alias("position", "value")
    ).drop("_values")
