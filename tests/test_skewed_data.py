"""Test sort, join and nearest-neighbour operators on their large-data code paths and with heavily skewed keys."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coldfit.operators import boxplot, joins
from coldfit.operators.charts import stratified_sample
from coldfit.operators.drift import feature_drift
from coldfit.operators.joins import lookup_join
from coldfit.operators.merging import deduplicate_within_batches, upsert
from coldfit.operators.neighbours import find_nearest_neighbours
from coldfit.operators.quantiles import exact_quantiles, value_counts
from coldfit.operators.rank_correlation import compute_label_correlations
from coldfit.operators.sketches import estimate_quantiles
from coldfit.operators.sorted_columns import summarize_sorted_slices
from coldfit.sources.local import from_local
from tests.comparing import assert_rows_equal, get_physical_plan, to_pandas


def max_partition_fraction(df, partition_col):
    sizes = [row[1] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_balances_hot_and_null_keys_without_losing_rows(
    spark, as_if_large, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    df = spark.range(6000, numPartitions=60).selectExpr(key_expr)
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS found")
    joined_df = lookup_join(df, lookup_df, "key", how=how)
    assert_rows_equal(joined_df, to_pandas(df.join(lookup_df, "key", how)), ["key"])
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_small_lookup_is_broadcast_to_avoid_shuffle(spark, capsys):
    joined_df = lookup_join(
        spark.range(100), spark.range(3).withColumn("found", F.lit(1)), "id"
    )
    plan = get_physical_plan(joined_df, capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_upsert_with_many_inserts_does_not_shuffle_existing_rows(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    merged_df = upsert(spark.range(100), spark.range(95, 500), "id")
    assert "hashpartitioning" not in get_physical_plan(merged_df, capsys)
    assert Counter(row.outcome for row in merged_df.collect()) == {
        "kept": 95,
        "updated": 5,
        "inserted": 400,
    }


@pytest.mark.parametrize("most_broadcast", [-1, 100])
def test_upsert_with_null_and_duplicate_keys_and_empty_tables(
    spark, monkeypatch, most_broadcast
):
    def run_upsert(existing, incoming):
        dfs = (
            spark.createDataFrame(rows, "id long, text string")
            for rows in (existing, incoming)
        )
        return Counter(map(tuple, upsert(*dfs, "id").collect()))

    def with_outcome(rows, outcome):
        return Counter((*row, outcome) for row in rows)

    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_broadcast)
    old = [(None, "old"), (1, None), (1, None)]
    new = [(None, "new"), (3, "new")]
    expected = (
        with_outcome(old, "kept")
        + with_outcome([(2, None)] * 2, "updated")
        + with_outcome(new, "inserted")
    )
    assert run_upsert([*old, (2, "one"), (2, "other")], [*new, (2, None)]) == expected
    assert run_upsert(old, []) == with_outcome(old, "kept") and run_upsert(
        [], new
    ) == with_outcome(new, "inserted")


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id", "'same' AS text"
    )
    deduplicated_df = deduplicate_within_batches(df, "id")
    assert (deduplicated_df.count(), deduplicated_df.where("id = -1").count()) == (
        6003,
        3,
    )


def test_exact_quantiles_for_group_spanning_many_partitions(spark, as_if_large):
    rng = np.random.default_rng(2)
    values = np.concatenate(
        [1e9 + rng.lognormal(size=3000), np.full(1500, 1e9 + 1), [-0.0, 0.0, 1e300, 4]]
    )
    pdf = pd.DataFrame({"group": ["hot"] * 4500 + ["few"] * 3 + ["one"], "x": values})
    counts_df = value_counts(from_local(spark, pdf), ["group"], "x")
    assert max_partition_fraction(counts_df, "range") < 0.25
    probabilities = {
        "lowest": 0,
        "low": 0.013,
        "middle": 0.5,
        "high": 0.99,
        "highest": 1,
    }
    groups = pdf.groupby("group")["x"]
    expected = pd.DataFrame(
        {
            "n": groups.size(),
            **{name: groups.quantile(p) for name, p in probabilities.items()},
        }
    )
    assert_rows_equal(
        exact_quantiles(counts_df, ["group"], probabilities),
        expected.reset_index(),
        tolerance=1e-15,
    )


def test_box_plot_stats_and_outliers(spark):
    groups = {
        "spread": [1, 2, 3, 4, 5, 100],
        "gap": [-50, 9, 9, 9],
        "fence": [0.1, 0.4, 0.5, 0.6, 0.9],
        None: [1],
    }
    rows = [
        (name, float(x)) for name, values in groups.items() for x in [*values, math.nan]
    ]
    df = spark.createDataFrame(rows, "g string, x double")
    stats = {row.g: row[1:] for row in boxplot.box_stats(df, "g", "x").collect()}
    assert stats == {
        "spread": (6, 2.25, 3.5, 4.75, 1, 5, 1),
        "gap": (4, -5.75, 9, 9, -5.75, 9, 1),
        "fence": (5, 0.4, 0.5, 0.6, 0.1, 0.9, 0),
    }
    outliers = boxplot.box_outliers(df, "g", "x").collect()
    assert sorted(outliers) == [
        ("gap", -50, "low", -27.875),
        ("spread", 100, "high", 8.5),
    ]


def test_sorted_slices_are_bounded_in_size_and_ordered(spark, as_if_large):
    packed_df = spark.range(3000).selectExpr(
        "array(exp(id / 10), IF(id % 2 = 0, 5, -id)) AS values", "1D AS amount"
    )

    def summarize_slice(_, run):
        return len(run.values), run.counts.sum(), run.values[0], run.values[-1]

    slices = to_pandas(
        summarize_sorted_slices(
            packed_df, 2, 3000, summarize_slice, ["kinds", "n", "low", "high"]
        )
    )
    for _, column_slices in slices.sort_values("slice").groupby("position"):
        assert column_slices["n"].sum() == 3000 and column_slices["kinds"].max() < 300
        assert (
            column_slices["high"].to_numpy()[:-1] < column_slices["low"].to_numpy()[1:]
        ).all()


def test_quantile_sketch_meets_error_bound_after_both_compaction_stages(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("coldfit.linalg.arrays.ROWS_PER_BLOCK", 700)
    monkeypatch.setattr("coldfit.operators.sketches._LANES", 3)
    column_exprs = [
        "CAST(id AS DOUBLE)",
        "IF(id % 3 = 0, 0, sin(id))",
        "IF(id % 50 = 0, -exp(id / 999), NULL)",
    ]
    packed_df = spark.range(0, 30_000, 1, 7).selectExpr(
        f"array({', '.join(column_exprs)}) AS values"
    )
    probabilities = np.linspace(0, 1, 41)
    values = np.array(to_pandas(packed_df)["values"].tolist())
    actual = sorted(
        estimate_quantiles(packed_df, 3, probabilities, accuracy=100).collect()
    )
    for (_, count, quantiles), column in zip(actual, values.T, strict=True):
        column = np.sort(column[np.isfinite(column)])
        assert (
            count == len(column)
            and np.isin(quantiles, column).all()
            and quantiles == sorted(quantiles)
        )
        assert (
            np.searchsorted(column, quantiles, "left") <= (probabilities + 0.01) * count
        ).all()
        assert (
            np.searchsorted(column, quantiles, "right")
            >= (probabilities - 0.01) * count
        ).all()


def test_rank_correlation_is_perfect_for_monotonic_transforms(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "id % 301 AS y", "exp(y) AS rising", "-cbrt(y) AS falling", "2 AS flat"
    )
    actual = (
        compute_label_correlations(df, ["flat", "falling", "rising"], "y")
        .select("spearman", "rank")
        .collect()
    )
    assert actual == [(None, 3), (pytest.approx(-1), 1), (pytest.approx(1), 2)]


def test_drift_of_constant_disjoint_and_missing_features(spark):
    baseline_df = from_local(
        spark, {"constant": [1.0, 1], "apart": [0.0, 2], "absent": [1.0, 2]}
    )
    comparison_df = from_local(
        spark,
        {"constant": [1.0, 3], "apart": [4.0, math.inf], "absent": [math.nan, None]},
    )
    assert feature_drift(baseline_df, comparison_df, baseline_df.columns).collect() == [
        ("constant", 2, 2, None, 1, 0.5),
        ("apart", 2, 1, pytest.approx(3 / 2**0.5), 1, 1),
        ("absent", 2, 0, None, None, None),
    ]


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(20_000).withColumn("group", F.least("id", F.lit(2)))

    def collect_sample(source_df, **options):
        return sorted(
            stratified_sample(source_df, "group", "id", 10, **options).collect()
        )

    baseline = collect_sample(df)
    assert [row.weight for row in baseline] == [1, 1, *[1999.8] * 10]
    assert (
        collect_sample(df.orderBy(F.desc("id")).repartition(3))
        == baseline
        != collect_sample(df, seed=1)
    )


@pytest.mark.parametrize(
    ("size", "large"), [(0, False), (2, False), (6000, False), (900, True)]
)
def test_nearest_neighbours_are_exact_with_ties_duplicates_and_outlier_queries(
    spark, request, size, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(size)
    references = rng.integers(0, 40, (size, 3)).astype(float)
    queries = rng.integers(-5, 45, (240, 3)).astype(float)
    references[::3], queries[::3], queries[1::12] = 20, 21, queries[1::12] * 1000
    expected = [
        (query_id, rank, neighbour_id, np.linalg.norm(references[neighbour_id] - query))
        for query_id, query in enumerate(queries)
        for rank, neighbour_id in enumerate(
            np.argsort(((references - query) ** 2).sum(axis=1), kind="stable")[:4], 1
        )
    ]
    schema = "id long, point array<double>"
    dfs = [
        spark.createDataFrame(list(enumerate(points.tolist())), schema)
        for points in (queries, references)
    ]
    assert (
        sorted(map(tuple, find_nearest_neighbours(*dfs, count=4).collect())) == expected
    )
