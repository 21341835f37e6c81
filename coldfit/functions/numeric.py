"""Arithmetic over many numeric columns at once.

*Finite* means not null, NaN or infinite. Wide expressions are built as SQL strings, which need a single
JVM call, whereas composing ``Column`` objects takes several per term.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS_PER_GROUP = 10


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(texts: Iterable[str]) -> str:
    """Format ``texts`` as an SQL array literal."""
    return f"array({', '.join(map(text_literal, texts))})"


def column(name: str | Column) -> Column:
    """Return the top-level column named exactly ``name``. A ``Column`` is passed through."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def is_finite(value: str | Column) -> Column:
    """Return a predicate for finite values. Spark orders NaN above infinity, so two comparisons suffice."""
    double_value = column(value).cast("double")
    return (double_value > -math.inf) & (double_value < math.inf)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null, preserving the column name."""
    return F.when(is_finite(name), column(name)).alias(name)


def literal_or_null(value: float) -> Column:
    """Return a double literal, converting NaN to null."""
    return F.lit(None if math.isnan(value) else float(value)).cast("double")


def all_finite(names: Iterable[str]) -> Column:
    """Return true if all the columns are finite, otherwise false. Only a finite number times 0 equals 0."""
    return F.expr(
        f"{_nested_sum([f'{_cast_double(name)} * 0D' for name in names])} <=> 0D"
    )


def pack_columns(names: Iterable[str]) -> Column:
    """Pack the columns into one ``array<double>``, preserving their order and any nulls."""
    return F.expr(f"array({', '.join(map(_cast_double, names))})")


def name_at(names: Sequence[str], position: Column) -> Column:
    """Map a zero-based position in a packed array back to its column name."""
    return F.get(F.expr(text_array(names)), position)


def rescaled(
    names: Sequence[str],
    offsets: Iterable[float],
    scales: Iterable[float],
    fallback: float,
) -> Column:
    """Return an array of ``(value - offset) / scale`` per column. If the scale is 0, finite values become ``fallback``."""
    scaled_exprs = (
        (
            f"({_cast_double(name)} - {_double_literal(offset)}) / {_double_literal(scale)}"
            if scale > 0
            else f"{_cast_double(name)} * 0D + {_double_literal(fallback)}"
        )
        for name, offset, scale in zip(names, offsets, scales, strict=True)
    )
    return F.expr(f"array({', '.join(scaled_exprs)})")


def weighted_sum(names: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the columns. The result is NaN or infinite unless all the columns are finite.

    Nulls are converted to NaN, which also propagates through the sum but avoids a null check after every term.
    """
    terms = [
        f"coalesce({_cast_double(name)}, {_double_literal(math.nan)}) * {_double_literal(weight)}"
        for name, weight in zip(names, weights, strict=True)
    ]
    return F.expr(_nested_sum(terms))


def count_outside(
    names: Sequence[str], lower_bounds: Iterable[float], upper_bounds: Iterable[float]
) -> Column:
    """Count the columns whose values are strictly outside their respective bounds."""
    indicators = [
        f"IF({_cast_double(name)} < {_double_literal(low)} OR {_cast_double(name)} > {_double_literal(high)}, 1, 0)"
        for name, low, high in zip(names, lower_bounds, upper_bounds, strict=True)
    ]
    return F.expr(_nested_sum(indicators))


def positive_positions(names: Iterable[str]) -> Column:
    """Return an array of the zero-based positions of the columns that are finite and positive."""
    return _true_positions(
        f"{_cast_double(name)} > 0D AND {_cast_double(name)} < {_double_literal(math.inf)}"
        for name in names
    )


def nonzero_positions(names: Iterable[str]) -> Column:
    """Return an array of the zero-based positions of the columns that are nonzero or null."""
    return _true_positions(
        f"{_cast_double(name)} IS DISTINCT FROM 0D" for name in names
    )


def bin_number(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the equal-width bin of a value, from 1 to ``n_bins``. The last bin includes ``high``."""
    bin_index = F.least(
        F.floor(n_bins * (value - low) / (high - low)) + 1, F.lit(n_bins)
    )
    return F.when(high > low, bin_index).otherwise(1).cast("int")


def exact_stddev(value: Column) -> Column:
    """Return the sample standard deviation aggregate: exactly 0 for equal values and null for fewer than two."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def r_squared(label: Column, prediction: Column) -> Column:
    """Return the aggregate ``1 - SSE / SST``, using the group's mean label, or null if the label is constant."""
    residual = label - prediction
    return F.when(
        F.min(label) < F.max(label),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop(label)),
    )


def _true_positions(conditions: Iterable[str]) -> Column:
    position_exprs = (
        f"IF({condition}, {position}, -1)"
        for position, condition in enumerate(conditions)
    )
    return F.expr(f"array_remove(array({', '.join(position_exprs)}), -1)")


def _cast_double(name: str) -> str:
    return f"CAST({quoted(name)} AS DOUBLE)"


def _double_literal(value: float) -> str:
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def _nested_sum(terms: list[str]) -> str:
    """Sum terms in parenthesized groups, so expression tree depth does not grow linearly with the column count."""
    while len(terms) > _TERMS_PER_GROUP:
        starts = range(0, len(terms), _TERMS_PER_GROUP)
        terms = [
            f"({' + '.join(terms[start:start + _TERMS_PER_GROUP])})" for start in starts
        ]
    return " + ".join(terms) or "0D"
