"""Parse free-text chemical formulas, such as ``YBa2Cu3O7-x``, ``Ba(OH)2`` or ``dy₀.₅ba₁, "annealed"``."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

READ = "read"
MISSING = "missing"
UNREADABLE = "unreadable"
AMBIGUOUS = "ambiguous"

_PLAIN_DIGITS = str.maketrans("₀₁₂₃₄₅₆₇₈₉", "0123456789")
# A variable (non-stoichiometric) suffix after the last quantity, as in O7-δ.
_VARIABLE_SUFFIX = r"(?<=[0-9])[+-][δxyzXYZ]\Z"
_TOKEN_PATTERN = r"\(|([A-Za-z]+|\))([0-9]+(?:\.[0-9]+)?)?"
_PARSE_RESULT_TYPE = pa.struct(
    {"status": pa.string(), "quantities": pa.list_(pa.float64())}
)


def parse_formula(text: Column, symbols: Sequence[str]) -> Column:
    """Parse a formula into a ``status`` and, if it has exactly one valid parse, the ``quantities`` of the ``symbols``.

    Only an annotation (after a comma, or in parentheses after a space) and a variable suffix are stripped. The rest
    must consist of symbols and parenthesized groups, each with an optional multiplier, or it is unreadable. Case is
    ignored only for all-lowercase input, which can make a formula ambiguous: ``yb6`` may be Yb₆ or YB₆.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode(null_encoding="encode")
        parse_results = [
            _parse_formula_text(formula, symbols)
            for formula in encoded.dictionary.to_pylist()
        ]
        return pa.array(parse_results, _PARSE_RESULT_TYPE).take(encoded.indices)

    return F.arrow_udf(parse_batch, from_arrow_type(_PARSE_RESULT_TYPE))(
        F.make_valid_utf8(text)
    )


def _parse_formula_text(
    text: str | None, symbols: Sequence[str]
) -> tuple[str, np.ndarray | None]:
    if text is None:
        return MISSING, None
    formula = _strip_annotations(text)
    tokens = list(re.finditer(_TOKEN_PATTERN, formula))
    if (
        not tokens
        or sum(len(token[0]) for token in tokens) < len(formula)
        or "()" in formula
    ):
        return UNREADABLE, None
    symbol_to_index = {
        symbol.lower() if formula.islower() else symbol: index
        for index, symbol in enumerate(symbols)
    }
    group_stack = [np.zeros(len(symbols))]
    is_ambiguous = False
    for token in tokens:
        multiplier = float(token[2] or 1)
        if token[0] == "(":
            group_stack.append(np.zeros(len(symbols)))
        elif token[1] == ")" and len(group_stack) > 1:
            group_quantities = group_stack.pop()
            group_stack[-1] += group_quantities * multiplier
        elif splits := _find_symbol_splits(token[1], symbol_to_index):
            np.add.at(
                group_stack[-1], splits[0], [1.0] * (len(splits[0]) - 1) + [multiplier]
            )
            is_ambiguous |= len(splits) > 1
        else:
            return UNREADABLE, None
    if len(group_stack) > 1 or not np.isfinite(group_stack[0]).all():
        return UNREADABLE, None
    return (AMBIGUOUS, None) if is_ambiguous else (READ, group_stack[0])


def _strip_annotations(text: str) -> str:
    text = text.translate(_PLAIN_DIGITS).strip(" ")
    if text.endswith(")"):
        text = text.partition(" (")[0]
    return re.sub(_VARIABLE_SUFFIX, "", text.partition(", ")[0].strip(" "))


def _find_symbol_splits(
    letters: str, symbol_to_index: Mapping[str, int]
) -> list[list[int]]:
    """Return up to two splits of ``letters`` into one- or two-letter symbols, which is enough to detect ambiguity."""
    previous_splits, current_splits = [], [[]]
    for end in range(1, len(letters) + 1):
        candidates = (
            (current_splits, letters[end - 1 : end]),
            (previous_splits, letters[end - 2 : end]),
        )
        next_splits = [
            [*split, symbol_to_index[symbol]]
            for splits, symbol in candidates
            if symbol in symbol_to_index
            for split in splits
        ]
        previous_splits = current_splits
        current_splits = next_splits[:2]
    return current_splits
