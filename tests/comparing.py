"""Helpers for comparing actual and expected results."""

import math
import numbers

import numpy as np
import pandas as pd
import pyarrow as pa


def assert_rows_equal(actual_df, expected, sort_keys=None, tolerance=1e-7):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``.

    An Arrow table is compared as is, treating NaN and null as distinct. In a pandas DataFrame or a dict of
    columns, NaN represents null, so ``actual_df`` must then contain no NaN. Rows are aligned by ``sort_keys``,
    which defaults to the first column. ``expected`` must include every column of ``actual_df``.
    """
    actual = actual_df.toArrow()
    if not isinstance(expected, pa.Table):
        expected = pa.Table.from_pandas(
            pd.DataFrame(expected)[actual.column_names], preserve_index=False
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_order = [(key, "ascending") for key in sort_keys or actual.column_names[:1]]
    actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
    for name in actual.column_names:
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value, tolerance
            ), f"{name} in row {i}: {actual_value} instead of {expected_value}"


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_physical_plan(df, capsys):
    """Return the physical plan of a DataFrame as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, numbers.Real):
        is_close = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
        return is_close or bool(np.isnan(actual) and np.isnan(expected))
    return actual == expected
