"""Exact quantiles and ranks of one column, for groups of any size.

Spark's ``percentile`` buffers a group's distinct values in a single task, and a window over the group
sorts them in a single task. This module instead counts each distinct value and range-partitions the
counts across the cluster. A value's position in its group is its position within its partition plus
the group's row counts in the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldfit.functions.numeric import column, is_finite, name_at, quoted
from coldfit.sources.scratch import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the count ``n``, extra aggregates and partition id ``range`` for each group and distinct ``value``.

    Keys and values must not be null. The result is materialised because Spark samples the data to choose
    range boundaries, and every consumer must see the same ones.
    """
    grouped = df.groupBy(
        *map(column, keys), column(value_col).cast("double").alias("value")
    )
    counts_df = grouped.agg(F.count("*").alias("n"), *aggregates).repartitionByRange(
        *map(column, keys), "value"
    )
    return materialize(counts_df.withColumn("range", F.spark_partition_id()))


def with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend :func:`value_counts` output with the group's row count ``below`` each value and its ``total`` row count."""
    # This window sees one row per range, so it stays small even without keys.
    group_window = Window.partitionBy(*map(column, keys))
    offsets_df = (
        counts_df.groupBy(*map(column, keys), "range")
        .agg(F.sum("n").alias("in_range"))
        .withColumns(
            {
                "earlier": F.sum("in_range").over(group_window.orderBy("range"))
                - F.col("in_range"),
                "total": F.sum("in_range").over(group_window),
            }
        )
    )
    range_window = Window.partitionBy(*map(column, keys), "range").orderBy("value")
    return (
        counts_df.join(offsets_df, [*keys, "range"])
        .withColumn(
            "below", F.col("earlier") + F.sum("n").over(range_window) - F.col("n")
        )
        .drop("in_range", "earlier")
    )


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``n``, the named quantiles and any extra aggregates per group from :func:`value_counts` output.

    Quantile ``p`` lies at position ``p * (n - 1)`` among the sorted values, linearly interpolated.
    """

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(F.col("below"), F.col("below") + F.col("n") - 1),
                F.col("value"),
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    quantile_exprs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        with_cumulative_counts(counts_df, keys)
        .groupBy(*map(column, keys))
        .agg(F.sum("n").alias("n"), *quantile_exprs, *aggregates)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count ``n`` and ``median`` of each group's finite values, excluding null keys."""
    valid_df = df.filter(is_finite(value_col)).dropna(
        subset=[quoted(key) for key in keys]
    )
    return exact_quantiles(
        value_counts(valid_df, keys, value_col), keys, {"median": 0.5}
    )


def compute_class_auc(
    df: DataFrame, keys: Sequence[str], value_col: str, classes: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n_members``, their ``mean`` value and the exact one-vs-rest ``auc`` per group and ``class``.

    AUC is the fraction of (member, non-member) pairs in which the member has the higher value, with ties counting
    half. It is derived from ranks via the Mann-Whitney U statistic. ``mean`` and ``auc`` are null if there are no pairs.
    """
    class_counts = F.array(
        *(F.count_if(condition) for condition in classes.values())
    ).alias("members")
    cumulative_df = with_cumulative_counts(
        value_counts(df, keys, value_col, class_counts), keys
    )
    class_counts_df = cumulative_df.select(
        "*", F.posexplode("members").alias("position", "own")
    )
    n_members = F.sum("own")
    n_pairs = n_members.cast("double") * (F.max("total") - n_members)
    u_statistic = F.sum(
        F.col("own") * (F.col("below") + F.col("n") / 2)
    ) - n_members * (n_members / 2)
    return class_counts_df.groupBy(
        *map(column, keys), name_at(list(classes), F.col("position")).alias("class")
    ).agg(
        n_members.alias("n_members"),
        F.when(n_pairs > 0, F.sum(F.col("own") * F.col("value")) / n_members).alias(
            "mean"
        ),
        F.try_divide(u_statistic, n_pairs).alias("auc"),
    )


def compute_centered_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct ``value`` with its count ``n`` and its average ``rank`` minus the overall mean rank."""
    centered_rank = F.col("below") + (F.col("n") - F.col("total")) / 2
    return with_cumulative_counts(value_counts(df, [], value_col), []).select(
        "value", "n", centered_rank.alias("rank")
    )
