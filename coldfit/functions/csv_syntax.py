"""SQL expressions for validating and parsing the input CSV format. Every function takes and returns SQL strings.

* A leading byte-order mark and a trailing carriage return are not part of a line.
* Fields are comma-delimited. Double quotes may enclose a whole field; inside them a comma is literal and
  ``""`` is an escaped quote. Any other quote makes the line malformed. Multiline fields are not supported.
* Numbers are written in ASCII, and surrounding spaces are ignored.

Spark's CSV parser accepts input that this format rejects (stray quotes, ``1d``, ``Infinity``) and cannot report
which field was invalid. Lines are therefore validated here first, and only valid ones are passed to the parser.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql.types import StructType

from coldfit.functions.numeric import text_literal

# Strings that represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL")
# The maximum number of digits guaranteed not to overflow each integer type.
INTEGER_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}

_BYTE_ORDER_MARK = text_literal("\N{BYTE ORDER MARK}")
_CARRIAGE_RETURN = text_literal("\r")
_QUOTE = text_literal('"')
_DOUBLED_QUOTE = text_literal('""')
_QUOTED_FIELD_SEPARATOR = text_literal('","')
# from_csv drops U+0000 and ends a line at U+FFFF, so both are escaped with placeholders that no line can contain.
_CHAR_PLACEHOLDERS = [
    (text_literal(chr(code_point)), text_literal(f"\n{code_point:04X}"))
    for code_point in (0, 0xFFFF)
]

_INTEGER = text_literal(r"\A *[+-]?[0-9]+ *\z")
_NUMBER = text_literal(
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)

# Possessive quantifiers keep the regex engine from recursing once per character of a long field.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WELL_QUOTED_LINE = text_literal(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_NEXT_FIELD = text_literal(rf"\G({_FIELD}),")


def clean_line(raw_line: str) -> str:
    """Strip the leading byte-order mark and trailing carriage return from a raw line."""
    line = f"IF(startswith({raw_line}, {_BYTE_ORDER_MARK}), substr({raw_line}, 2), {raw_line})"
    return f"IF(endswith({raw_line}, {_CARRIAGE_RETURN}), left({line}, length({line}) - 1), {line})"


def starts_with_field(line: str, name: str) -> str:
    """Check whether the line's first field is ``name``, quoted or not."""
    variants = [name, '"' + name.replace('"', '""') + '"']
    conditions = (
        f"{line} = {text_literal(variant)} OR startswith({line}, {text_literal(variant + ',')})"
        for variant in variants
    )
    return f"({' OR '.join(conditions)})"


def passes_fast_validation(line: str, schema: StructType, key: str | None) -> str:
    """Run a fast check that rejects all invalid lines, but may also reject numbers near their type's limits.

    The whole line is matched by regex, trying the simplest format first. Only lines that fail need to
    be split and validated field by field. The ``key`` column must have a value.
    """
    plain_patterns = [
        _plain_field_pattern(field.dataType.simpleString()) for field in schema
    ]
    general_patterns = [
        _general_field_pattern(
            field.dataType.simpleString(), required=field.name == key
        )
        for field in schema
    ]
    return f"({line} RLIKE {_line_pattern(plain_patterns)} OR {line} RLIKE {_line_pattern(general_patterns)})"


def to_record(line: str, schema: StructType) -> str:
    """Parse a well-formed line into a struct, to be read with :func:`record_value`."""
    type_names = [field.dataType.simpleString() for field in schema]
    schema_ddl = ", ".join(
        f"f{index} {'double' if type_name == 'double' else 'string'}"
        for index, type_name in enumerate(type_names)
    )
    for character, placeholder in _CHAR_PLACEHOLDERS if "string" in type_names else ():
        line = f"replace({line}, {character}, {placeholder})"
    return f"from_csv({line}, '{schema_ddl}', map('escape', {_QUOTE}, 'nullValue', 'NaN', 'emptyValue', 'NaN'))"


def record_value(record: str, position: int, type_name: str) -> str:
    """Extract the typed value of one field from a :func:`to_record` struct."""
    field = f"{record}.f{position}"
    value = field if type_name == "double" else to_value(field, type_name)
    for character, placeholder in _CHAR_PLACEHOLDERS if type_name == "string" else ():
        value = f"replace({value}, {placeholder}, {character})"
    return value


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Lines with no quotes, or with every field quoted and no embedded quotes, are split directly on the delimiter.
    """
    inner = _strip_outer_chars(line)
    unquoted = f"IF(startswith(token, {_QUOTE}), replace({_strip_outer_chars('token')}, {_DOUBLED_QUOTE}, {_QUOTE}), token)"
    return f"""CASE
        WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',')
        WHEN {line} LIKE '"%"' AND NOT contains(replace({inner}, {_QUOTED_FIELD_SEPARATOR}), {_QUOTE})
            THEN split({inner}, {_QUOTED_FIELD_SEPARATOR})
        WHEN {line} RLIKE {_WELL_QUOTED_LINE}
            THEN transform(regexp_extract_all({line} || ',', {_NEXT_FIELD}), token -> {unquoted})
    END"""


def is_missing(field: str) -> str:
    """Check whether a field exactly matches one of :data:`MISSING_MARKERS`."""
    return f"({field} IN ({', '.join(map(text_literal, MISSING_MARKERS))}))"


def to_value(field: str, type_name: str) -> str:
    """Cast a field to ``type_name``, or return null if it is missing, malformed or out of range."""
    if type_name == "string":
        return f"IF({is_missing(field)}, NULL, {field})"
    value = f"try_cast({field} AS {type_name})"
    if type_name == "double":
        return f"IF({field} RLIKE {_NUMBER} AND abs({value}) < CAST('inf' AS DOUBLE), {value}, NULL)"
    return f"IF({field} RLIKE {_INTEGER}, {value}, NULL)"


def _strip_outer_chars(text: str) -> str:
    return f"substr({text}, 2, length({text}) - 2)"


def _plain_field_pattern(type_name: str) -> str:
    if type_name == "string":
        return '[^",]*+'
    if type_name == "double":
        return r"[0-9]{1,99}+(?:\.[0-9]+)?"
    return f"[0-9]{{1,{INTEGER_DIGITS[type_name]}}}+"


def _general_field_pattern(type_name: str, required: bool) -> str:
    if type_name == "string":
        return f"(?:{_FIELD})"
    exponent = "(?:[eE][+-]?[0-9]{1,2})?" if type_name == "double" else ""
    number = f" *[+-]?{_plain_field_pattern(type_name)}{exponent} *"
    content = number if required else "|".join([number, *MISSING_MARKERS])
    return f'(?:"(?:{content})"|{content})'


def _line_pattern(field_patterns: list[str]) -> str:
    *leading, last = field_patterns
    prefix_pattern = "".join(
        f"(?:{pattern},){{{len(list(group))}}}+" for pattern, group in groupby(leading)
    )
    return text_literal(rf"\A{prefix_pattern}{last}\z")
