"""Schema inference for CSV files. Scans every line rather than sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from coldfit.errors import ColumnError, HeaderError
from coldfit.functions import csv_syntax
from coldfit.sources.csv_ingest import CsvLayout, IngestResult, classify_lines
from coldfit.sources.csv_lines import read_lines
from coldfit.sources.scratch import materialize

# Field types, ordered from narrowest to widest. A column takes the widest type among its fields.
_INTEGER, _MISSING, _NUMBER, _TEXT = range(4)
_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read the well-formed rows of CSV files with headers, inferring ``layout`` if it is not given.

    The files are parsed once, and a mismatched header raises :class:`HeaderError`. Use
    :func:`coldfit.sources.csv_ingest.ingest` to keep rejected and skipped lines as well.
    """
    lines = read_lines(spark, path)
    result = IngestResult(
        materialize(classify_lines(lines, layout or infer_layout(lines)))
    )
    result.check_headers(strict=True)
    return result.rows()


def infer_layout(
    lines: DataFrame, key: str | None = None, string_cols: Sequence[str] | None = None
) -> CsvLayout:
    """Infer one layout for all files, using the first non-blank line as the header.

    A single non-numeric value widens a numeric column to string. To reject such lines instead, pass
    ``string_cols``: type inference is then skipped, the key is an integer and all other columns are doubles.
    """
    header = (
        _select_non_blank_lines(lines)
        .orderBy("line_id")
        .limit(1)
        .selectExpr(csv_syntax.split_fields("text"))
        .first()
    )
    names = header[0] if header else None
    if not names:
        raise HeaderError("The files do not start with a readable header.")
    if string_cols is None:
        types_df = _infer_column_types(lines, [], names[0], len(names)).select(
            "field_index", "inferred_type"
        )
        types_by_index = dict(types_df.collect())
        types = [types_by_index.get(index, "double") for index in range(len(names))]
    elif unknown_cols := sorted(set(string_cols) - set(names)):
        raise ColumnError(f"Unknown columns: {', '.join(unknown_cols)}")
    else:
        types = [
            "bigint" if name == key else "string" if name in string_cols else "double"
            for name in names
        ]
    return CsvLayout(
        StructType(
            [
                StructField(name, _SPARK_TYPES[dtype])
                for name, dtype in zip(names, types)
            ]
        ),
        key,
    )


def infer_file_columns(lines: DataFrame, first_name: str, width: int) -> DataFrame:
    """Infer column names and types per file, with counts of total and missing values.

    Headers are the lines whose first field is ``first_name``; each file's earliest header provides its column names.
    Only data lines with valid quoting and ``width`` fields are counted. As in pandas, integer columns
    with missing values become doubles.
    """
    column_names_df = (
        _select_non_blank_lines(lines)
        .where(csv_syntax.starts_with_field("text", first_name))
        .groupBy("file_name")
        .agg(F.min_by("text", "line_id").alias("header"))
        .selectExpr(
            "file_name",
            f"posexplode({csv_syntax.split_fields('header')}) AS (field_index, column_name)",
        )
    )
    return (
        _infer_column_types(lines, ["file_name"], first_name, width)
        .join(column_names_df, ["file_name", "field_index"], "left")
        .select(
            "file_name",
            "field_index",
            "column_name",
            "n_values",
            "n_missing",
            "inferred_type",
        )
    )


def _select_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines, with their cleaned content in ``text``."""
    return lines.selectExpr(
        "line_id", "file_name", f"{csv_syntax.clean_line('raw_line')} AS text"
    ).where("text != ''")


def _infer_column_types(
    lines: DataFrame, group_cols: list[str], first_name: str, width: int
) -> DataFrame:
    # Sparse tables are mostly zeros, so check for '0' first to skip pattern matching.
    field_type_expr = f"""CASE
        WHEN field = '0' OR {csv_syntax.to_value("field", "bigint")} IS NOT NULL THEN {_INTEGER}
        WHEN {csv_syntax.is_missing("field")} THEN {_MISSING}
        WHEN {csv_syntax.to_value("field", "double")} IS NOT NULL THEN {_NUMBER}
        ELSE {_TEXT}
    END"""
    column_type_expr = f"CASE max(kind) WHEN {_INTEGER} THEN 'bigint' WHEN {_TEXT} THEN 'string' ELSE 'double' END"
    return (
        _select_non_blank_lines(lines)
        .where(f"NOT {csv_syntax.starts_with_field('text', first_name)}")
        .selectExpr(*group_cols, f"{csv_syntax.split_fields('text')} AS fields")
        .selectExpr(
            *group_cols,
            f"posexplode(IF(array_size(fields) = {width}, fields, NULL)) AS (field_index, field)",
        )
        .selectExpr(*group_cols, "field_index", f"{field_type_expr} AS kind")
        .groupBy(*group_cols, "field_index")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(F.col("kind") == _MISSING).alias("n_missing"),
            F.expr(column_type_expr).alias("inferred_type"),
        )
    )
