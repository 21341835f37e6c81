"""Tests for column operations, local data loading, vector assembly, scaling and fold assignment."""

import math
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import MaxAbsScaler, VectorAssembler
from pyspark.sql import functions as F

from coldfit.datasets import ELEMENTS_TABLE
from coldfit.errors import ColumnError
from coldfit.functions.folds import hashed_folds, modulo_folds
from coldfit.functions.numeric import all_finite, name_at, weighted_sum
from coldfit.operators import columns
from coldfit.operators.scaling import fit_scaler
from coldfit.operators.vectors import assemble, fit_pipeline, get_feature_names
from coldfit.sources.local import from_local
from coldfit.sources.tables import read_table
from tests import brute_force as brute


@pytest.fixture
def table(spark):
    numeric_data = {
        "y": [5.0, None, 7.0, 8.0],
        "a.b": [1.0, 3.0, math.nan, None],
        "id": [4, 3, 2, 1],
        "c": [2] * 4,
    }
    return from_local(spark, {**numeric_data, "note": [*"wxyz"]})


def test_from_local_preserves_rows_order_and_types(spark, supplied_dir):
    actual = from_local(spark, brute.table(supplied_dir, ELEMENTS_TABLE))
    expected = read_table(spark, supplied_dir, ELEMENTS_TABLE)
    assert (actual.dtypes, actual.collect()) == (expected.dtypes, expected.collect())


@pytest.mark.parametrize(
    "convert", [dict, pa.table, lambda data: pd.DataFrame(data, index=["p", "q"])]
)
def test_from_local_enforces_explicit_schema(spark, convert):
    data = convert({"name": [" Ça ", None], "n": [2, 1]})
    df = from_local(spark, data, "n int, name string")
    assert (df.dtypes, df.collect()) == (
        [("n", "int"), ("name", "string")],
        [(2, " Ça "), (1, None)],
    )
    with pytest.raises(ColumnError):
        from_local(spark, data, "n int")


@pytest.mark.parametrize(
    "operate",
    [
        lambda df: columns.drop_columns(df, ["nope"]),
        lambda df: columns.select_columns(df, ["nope"]),
        lambda df: columns.preview(df, ["nope"]),
        lambda df: columns.split_label(df, "nope", ["id"]),
        lambda df: columns.split_label(df, "y", ["nope"]),
        lambda df: columns.split_label(df, "y", ["id"], drop=["nope"]),
        lambda df: assemble(df, ["c", "nope"]),
        lambda df: fit_scaler(df, ["nope"]),
    ],
)
def test_rejects_unknown_columns(table, operate):
    with pytest.raises(ColumnError, match="nope"):
        operate(table)


def test_split_label_outputs_rejoin_on_key(table):
    predictors, labels = columns.split_label(table, "y", ["id"], drop=["note"])
    assert (predictors.columns, labels.columns) == (["id", "a.b", "c"], ["id", "y"])
    joined = columns.select_columns(predictors.join(labels, "id"), table.columns[:-1])
    assert joined.count() == 4 and joined.exceptAll(table.drop("note")).isEmpty()


def test_assemble_preserves_feature_names_and_skips_invalid_rows_only_on_request(table):
    vectors = assemble(table.drop("y", "note"), skip_invalid=True)
    assert get_feature_names(vectors) == ["a.b", "id", "c"]
    assert [row.features.toArray().tolist() for row in vectors.collect()] == [
        [1, 4, 2],
        [3, 3, 2],
    ]
    with pytest.raises(ColumnError, match="not numeric: note"):
        assemble(table)
    for row_id, invalid_value in ((2, "NaN"), (1, "null")):
        with pytest.raises(Exception, match=f"Encountered {invalid_value}"):
            assemble(table.where(F.col("id") == row_id), ["a.b"]).collect()


def test_pipeline_accepts_custom_assembler_and_scaler(table):
    assembler = VectorAssembler(
        inputCols=["y", "id"], outputCol="raw", handleInvalid="skip"
    )
    scaled = fit_pipeline(
        table, assembler, MaxAbsScaler(inputCol="raw", outputCol="scaled")
    ).transform(table)
    assert [row.scaled.toArray().tolist() for row in scaled.collect()] == [
        [5 / 8, 1],
        [7 / 8, 0.5],
        [1, 0.25],
    ]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("standard", [-(0.5**0.5), 0]),
        ("centered", [-1, 0]),
        ("scaled", [0.5**0.5, 0]),
        ("min_max", [0, 0.5]),
    ],
)
def test_scaling_methods(table, method, expected):
    assert fit_scaler(table, ["a.b", "c"]).transform(
        table, method
    ).first().scaled_features == pytest.approx(expected)


def test_scaler_maps_single_row_to_zero_and_rejects_unknown_methods(table):
    scaler = fit_scaler(table.where("id = 4"), ["a.b", "y"])
    assert scaler.transform(table).first().scaled_features == [0, 0]
    with pytest.raises(ValueError, match="robust"):
        scaler.scaled("robust")


def test_expressions_support_special_column_names_mixed_types_and_wide_schemas(spark):
    edge_case_df = spark.createDataFrame(
        [(True, Decimal("1.5"), 1e308), (None, Decimal(1), 1.0)],
        ["it`s", "a b", "x'\\"],
    )
    result = edge_case_df.select(
        all_finite(edge_case_df.columns),
        weighted_sum(edge_case_df.columns, [2, -1, 0]),
        name_at(edge_case_df.columns, F.lit(2)),
    )
    first, second = result.collect()
    assert (
        tuple(first) == (True, 0.5, "x'\\")
        and second[0] is False
        and math.isnan(second[1])
    )
    wide_df = spark.range(1, 2).selectExpr(*(f"id AS c{i}" for i in range(1200)))
    assert (
        wide_df.select(weighted_sum(wide_df.columns, [1.0] * 1200)).first()[0] == 1200
    )


def test_folds_depend_on_key_and_seed_only(spark):
    def assign_folds(keys_df, **options):
        return dict(
            keys_df.select("id", hashed_folds("id", **options).number).collect()
        )

    baseline = assign_folds(spark.range(-200, 200))
    assert (
        assign_folds(spark.range(199, 0, -3).repartition(5)).items() <= baseline.items()
    )
    assert assign_folds(spark.range(-200, 200), seed=1) != baseline
    assert [
        row[0] for row in spark.range(-2, 1).select(modulo_folds("id").number).collect()
    ] == [3, 4, 0]


@pytest.mark.parametrize("make", [hashed_folds, modulo_folds])
def test_rejects_fewer_than_two_folds(spark, make):
    with pytest.raises(ValueError, match="at least two folds"):
        make("id", 1)
