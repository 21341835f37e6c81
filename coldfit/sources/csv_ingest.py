"""Parse raw CSV lines into typed rows using a declared layout, and quarantine invalid lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coldfit.errors import ColumnError, HeaderError
from coldfit.functions import csv_syntax
from coldfit.functions.numeric import quoted, text_array, text_literal
from coldfit.sources.csv_lines import LINES_SCHEMA, is_from_files, add_line_numbers
from coldfit.sources.outputs import Version

logger = logging.getLogger(__name__)

STATUS_COLUMN = "line_status"
LOADED = "loaded"
REJECTED = "rejected"
HEADER = "header"
BLANK = "blank"

_LINEAGE_COLUMNS = ["line_id", "file_name", "line_no", "exported_at"]
_VALIDATION_COLUMNS = ["raw_line", "line_reason", "line_bad_column", STATUS_COLUMN]
_RESERVED_COLUMNS = [*_LINEAGE_COLUMNS, *_VALIDATION_COLUMNS]


@dataclass(frozen=True)
class CsvLayout:
    """The expected CSV columns, in file order. Integer, double and string types are supported.

    ``key`` names a required integer column. ``header`` gives the column names used in the files,
    if they differ from the schema by more than case.
    """

    schema: StructType
    key: str | None = None
    header: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if not set(self.types) <= {*csv_syntax.INTEGER_DIGITS, "double", "string"}:
            raise ColumnError(
                "A CSV layout takes integer, double and string columns only."
            )
        if conflicts := [
            name for name in self.schema.names if name.lower() in _RESERVED_COLUMNS
        ]:
            raise ColumnError(
                f"These column names describe a line and cannot name a field: {conflicts}"
            )
        if (
            self.key
            and dict(zip(self.schema.names, self.types)).get(self.key)
            not in csv_syntax.INTEGER_DIGITS
        ):
            raise ColumnError(f"The key {self.key} is no integer column of the layout.")

    @property
    def spelled(self) -> tuple[str, ...]:
        """The column names expected in a header line."""
        return self.header or tuple(self.schema.names)

    @property
    def types(self) -> list[str]:
        """The SQL type of each column."""
        return [field.dataType.simpleString() for field in self.schema]

    def in_lower_case(self) -> CsvLayout:
        """Return a layout that loads the same files with lowercase column names."""
        schema = StructType(
            [StructField(field.name.lower(), field.dataType) for field in self.schema]
        )
        return CsvLayout(schema, self.key and self.key.lower(), self.spelled)


@dataclass(frozen=True, eq=False)
class IngestResult:
    """The output of :func:`classify_lines`, with accessors for valid rows, rejected lines and bad headers."""

    lines: DataFrame

    def rows(self, with_origin: bool = False) -> DataFrame:
        """Return valid rows with one typed column per field. ``with_origin`` prepends the lineage columns."""
        data_columns = [
            name for name in self.lines.columns if name not in _RESERVED_COLUMNS
        ]
        columns = [*_LINEAGE_COLUMNS, *data_columns] if with_origin else data_columns
        return self.lines.filter(F.col(STATUS_COLUMN) == LOADED).selectExpr(
            *map(quoted, columns)
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined data lines, unmodified, with a ``reason`` and the first ``bad_column``."""
        return self._problems(REJECTED)

    def bad_headers(self) -> DataFrame:
        """Return header lines that do not match the layout, with the same schema as :meth:`rejected`."""
        return self._problems(HEADER)

    def check_headers(self, strict: bool) -> None:
        """Log a warning if a header does not match the layout, or raise :class:`HeaderError` if ``strict``.

        CSV files read directly must also start with a header, or their column order cannot be verified.
        """
        if example := self.bad_headers().orderBy("line_id").first():
            location = f"line {example.line_no} of {example.file_name} ({example.bad_column or 'wrong shape'})"
        elif is_from_files(self.lines) and (
            example := self._headless_files().orderBy("file_name").first()
        ):
            location = f"the opening line of {example.file_name}"
        else:
            return
        message = f"There are headers that do not match the declared columns, first {location}."
        if strict:
            raise HeaderError(message)
        logger.warning(message)

    def _headless_files(self) -> DataFrame:
        by_file = self.lines.filter(F.col(STATUS_COLUMN) != BLANK).groupBy("file_name")
        return by_file.agg(
            F.min_by(F.col(STATUS_COLUMN) == HEADER, "line_id").alias("headed")
        ).filter(~F.col("headed"))

    def _problems(self, status: str) -> DataFrame:
        invalid_df = self.lines.filter(
            (F.col(STATUS_COLUMN) == status) & F.col("line_reason").isNotNull()
        )
        errors_df = invalid_df.selectExpr(
            *_LINEAGE_COLUMNS,
            "line_reason AS reason",
            "line_bad_column AS bad_column",
            "raw_line",
        )
        return add_line_numbers(errors_df, self.lines)


def ingest(
    lines: DataFrame, layout: CsvLayout, version: Version, strict_headers: bool = False
) -> IngestResult:
    """Classify the lines in one pass, write them to ``version`` partitioned by status, and save the counts.

    Typed rows go to ``lines/line_status=loaded`` and quarantined lines to ``lines/line_status=rejected``.
    A header that does not match the layout is recorded and logged, or raises an error with ``strict_headers``.
    For CSV files read directly, only rejected lines get line numbers, in a separate ``quarantine`` table.
    """
    observation = Observation()
    is_bad_header = (F.col(STATUS_COLUMN) == HEADER) & F.col("line_reason").isNotNull()
    classified_df = classify_lines(lines, layout).observe(
        observation,
        *(
            F.count_if(F.col(STATUS_COLUMN) == status).alias(status)
            for status in (LOADED, REJECTED, HEADER, BLANK)
        ),
        F.count_if(is_bad_header).alias("bad_headers"),
    )
    result = IngestResult(
        version.write_table("lines", classified_df, partition_by=[STATUS_COLUMN])
    )
    counts = observation.get
    version.save("tally", counts)
    logger.info(
        "Loaded %d lines and rejected %d in %s/lines",
        counts[LOADED],
        counts[REJECTED],
        version.path,
    )
    if counts["bad_headers"] or is_from_files(lines):
        result.check_headers(strict_headers)
    if counts[REJECTED] and is_from_files(lines):
        version.write_table("quarantine", result.rejected())
    return result


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse and classify each line independently. This is a projection, so it works in batch and streaming.

    ``line_status`` is loaded, rejected, header or blank. Loaded lines have typed fields; all others
    keep their ``raw_line``. ``line_reason`` is the first match among bad_shape (malformed quoting or
    wrong field count), bad_header, bad_id and bad_number, and ``line_bad_column`` is the leftmost
    invalid column.
    """
    is_header = csv_syntax.starts_with_field("_text", layout.spelled[0])
    passes_fast_check = csv_syntax.passes_fast_validation(
        "_text", layout.schema, layout.key
    )
    is_loaded = f"{STATUS_COLUMN} = '{LOADED}'"
    typed_columns = [
        f"{csv_syntax.record_value('_record', index, sql_type)} AS {quoted(name)}"
        for index, (name, sql_type) in enumerate(zip(layout.schema.names, layout.types))
    ]
    return (
        lines.selectExpr(
            *LINES_SCHEMA.names, f"{csv_syntax.clean_line('raw_line')} AS _text"
        )
        .selectExpr(
            "*",
            f"{is_header} AS _is_header",
            f"{passes_fast_check} AND NOT {is_header} AS _passed",
        )
        .selectExpr(
            "*", f"IF(_passed, NULL, {csv_syntax.split_fields('_text')}) AS _fields"
        )
        .selectExpr("*", f"{_first_invalid_position_sql(layout)} AS _fault")
        # The inline generator blocks predicate pushdown of status filters, which would duplicate the checks.
        .selectExpr(
            "*",
            f"inline(array({_classification_sql(layout)})) AS ({STATUS_COLUMN}, line_reason, _bad_position)",
        )
        .selectExpr(
            *_LINEAGE_COLUMNS,
            f"{csv_syntax.to_record(f'IF({is_loaded}, _text, NULL)', layout.schema)} AS _record",
            f"IF({is_loaded}, NULL, raw_line) AS raw_line",
            "line_reason",
            f"get({text_array(layout.schema.names)}, _bad_position) AS line_bad_column",
            STATUS_COLUMN,
        )
        .selectExpr(*_LINEAGE_COLUMNS, *typed_columns, *_VALIDATION_COLUMNS)
    )


def _first_invalid_position_sql(layout: CsvLayout) -> str:
    """Build SQL for the position of the first mismatched header name or invalid value, or null if there is none."""
    schema_names, header_names = (
        text_array(name.lower() for name in names)
        for names in (layout.schema.names, layout.spelled)
    )
    is_valid_name = (
        f"lower(field) IN (get({schema_names}, place), get({header_names}, place))"
    )
    sql_types = sorted(set(layout.types))
    type_checks = (
        f"WHEN '{sql_type}' THEN {csv_syntax.to_value('field', sql_type)} IS NOT NULL"
        for sql_type in sql_types
    )
    is_valid_value = f"{csv_syntax.is_missing('field')} OR CASE get({text_array(layout.types)}, place) {' '.join(type_checks)} END"
    return f"array_min(transform(_fields, (field, place) -> IF(IF(_is_header, {is_valid_name}, {is_valid_value}), NULL, place)))"


def _classification_sql(layout: CsvLayout) -> str:
    """Build SQL for a line's status, reason and invalid field position, using the first matching rule."""
    is_malformed = f"array_size(_fields) IS DISTINCT FROM {len(layout.schema)}"
    key_index = layout.schema.names.index(layout.key) if layout.key else None
    has_invalid_key = (
        f"{csv_syntax.to_value(f'get(_fields, {key_index})', layout.types[key_index])} IS NULL"
        if layout.key
        else "false"
    )
    return f"""CASE
        WHEN _text = '' THEN {_status_struct_sql(BLANK)}
        WHEN _passed THEN {_status_struct_sql(LOADED)}
        WHEN _is_header AND {is_malformed} THEN {_status_struct_sql(HEADER, "bad_shape")}
        WHEN _is_header AND _fault IS NOT NULL THEN {_status_struct_sql(HEADER, "bad_header", "_fault")}
        WHEN _is_header THEN {_status_struct_sql(HEADER)}
        WHEN {is_malformed} THEN {_status_struct_sql(REJECTED, "bad_shape")}
        WHEN {has_invalid_key} THEN {_status_struct_sql(REJECTED, "bad_id", key_index)}
        WHEN _fault IS NOT NULL THEN {_status_struct_sql(REJECTED, "bad_number", "_fault")}
        ELSE {_status_struct_sql(LOADED)}
    END"""


def _status_struct_sql(
    status: str, reason: str | None = None, position: int | str | None = None
) -> str:
    reason_sql = text_literal(reason) if reason else "NULL"
    position_sql = "NULL" if position is None else position
    return f"named_struct('status', '{status}', 'reason', {reason_sql}, 'position', {position_sql})"
