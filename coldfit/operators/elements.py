"""Derived features, frequent itemsets and lookups for DataFrames with one quantity column per chemical element."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.errors import ColumnError
from coldfit.functions.numeric import (
    all_finite,
    column,
    finite_or_null,
    is_finite,
    name_at,
    nonzero_positions,
    pack_columns,
    positive_positions,
)
from coldfit.operators.columns import require_numeric
from coldfit.operators.joins import lookup_join
from coldfit.operators.projection import map_feature_batches
from coldfit.sources.scratch import materialize, write_scratch

_STATISTICS = ("mean", "gmean", "entropy", "range", "std")


def derive_property_statistics(
    df: DataFrame,
    quantity_cols: Sequence[str],
    properties_df: DataFrame,
    property_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Compute ``n_elements`` and ten unweighted and quantity-weighted statistics of an element property per row.

    ``properties_df`` has one row per ``feature``, with the property in ``property_col``. An element is included only if
    its property value and quantity are both positive. The statistics are null if no element qualifies. If any quantity
    is non-finite, both the statistics and ``n_elements`` are null.
    """
    require_numeric(properties_df, [property_col])
    valid_df = properties_df.filter(
        F.col("feature").isin(*quantity_cols)
        & is_finite(property_col)
        & (column(property_col) > 0)
    )
    property_rows = (
        valid_df.select("feature", column(property_col))
        .distinct()
        .take(len(quantity_cols) + 1)
    )
    if len(dict(property_rows)) < len(property_rows):
        raise ColumnError(f"An element has more than one value of {property_col}.")
    property_values = np.array(
        [dict(property_rows).get(feature, 0) for feature in quantity_cols], float
    )

    def compute_batch_statistics(quantities: np.ndarray) -> np.ndarray:
        is_present = (quantities > 0) & (property_values > 0)
        stats = np.full((len(quantities), 1 + 2 * len(_STATISTICS)), np.nan)
        stats[:, 0], non_empty = is_present.sum(axis=1), is_present.any(axis=1)
        stats[non_empty, 1::2] = _compute_statistics(
            property_values, is_present[non_empty].astype(float), weighted=False
        )
        stats[non_empty, 2::2] = _compute_statistics(
            property_values, (quantities * is_present)[non_empty], weighted=True
        )
        return stats

    output_cols = [
        "n_elements",
        *(
            f"{prefix}{stat}_{property_col}"
            for stat in _STATISTICS
            for prefix in ("", "wtd_")
        ),
    ]
    return map_feature_batches(
        df, quantity_cols, compute_batch_statistics, output_cols, keep
    ).withColumn("n_elements", F.col("n_elements").cast("int"))


def find_frequent_itemsets(
    df: DataFrame,
    quantity_cols: Sequence[str],
    label: str,
    percent: float,
    largest: int,
) -> DataFrame:
    """Find itemsets of 2 to ``largest`` elements with a minimum support of ``percent`` percent of the finite rows.

    Returns ``elements``, ``n_elements``, ``n_samples``, ``lift`` relative to independence, and ``mean_label``. Rows
    with the same elements are pre-aggregated, and only frequent itemsets are extended (Agrawal and Srikant, 1994).
    """
    require_numeric(df, [*quantity_cols, label])
    finite_label = finite_or_null(label)
    baskets_df = materialize(
        df.filter(all_finite(quantity_cols))
        .groupBy(positive_positions(quantity_cols).alias("present"))
        .agg(
            F.count("*").alias("n"),
            F.count(finite_label).alias("n_labels"),
            F.sum(finite_label).alias("label_sum"),
        )
    )
    n_rows = baskets_df.agg(F.sum("n")).first()[0] or 1

    itemsets_df = baskets_df.withColumn("members", F.array().cast("array<int>"))
    level_dfs = []
    next_items = F.filter(
        "present",
        lambda position: position > F.coalesce(F.array_max("members"), F.lit(-1)),
    )
    mean_label = F.try_divide(F.sum("label_sum"), F.sum("n_labels")).alias("mean_label")
    for _ in range(largest):
        exploded_df = itemsets_df.withColumn("added", F.explode(next_items))
        candidates_df = exploded_df.withColumn(
            "members", F.array_append("members", F.col("added"))
        ).drop("added")
        support_df = candidates_df.groupBy("members").agg(
            F.sum("n").alias("n_samples"), mean_label
        )
        frequent_itemsets = write_scratch(
            support_df.filter(F.col("n_samples") * 100 >= percent * n_rows)
        )
        level_dfs.append(frequent_itemsets.table)
        itemsets_df = lookup_join(candidates_df, frequent_itemsets, "members").select(
            *candidates_df.columns
        )

    support_by_item = {
        row.members[0]: row.n_samples / n_rows for row in level_dfs[0].collect()
    }
    supports = F.lit(
        [support_by_item.get(position, 0.0) for position in range(len(quantity_cols))]
    )
    expected_count = F.aggregate(
        "members",
        F.lit(float(n_rows)),
        lambda acc, position: acc * F.get(supports, position),
    )
    return (
        reduce(DataFrame.union, level_dfs)
        .filter(F.size("members") > 1)
        .select(
            F.array_join(
                F.transform(
                    "members", lambda position: name_at(quantity_cols, position)
                ),
                ",",
            ).alias("elements"),
            F.size("members").alias("n_elements"),
            "n_samples",
            (F.col("n_samples") / expected_count).alias("lift"),
            "mean_label",
        )
    )


def compare_with_measured(
    proposed_df: DataFrame,
    measured_df: DataFrame,
    quantity_cols: Sequence[str],
    label: str,
    key: str,
    decimals: int = 6,
) -> DataFrame:
    """Return each proposed row's ``key``, ``quantities`` array and match statistics against the finite measured rows.

    ``n_same_elements`` counts the measured rows with exactly the same positive-quantity elements, and ``best_label`` is
    their maximum finite label. ``n_identical`` counts those whose quantities also match to ``decimals`` decimal places.
    """

    def build_join_keys(df: DataFrame, *keep: str) -> DataFrame:
        require_numeric(df, quantity_cols)
        elements_key = F.array_join(
            positive_positions(quantity_cols).cast("array<string>"), ","
        ).alias("elements")
        packed_df = df.select(
            *keep,
            pack_columns(quantity_cols).alias("quantities"),
            elements_key,
            nonzero_positions(quantity_cols),
        )
        sparse_df = packed_df.toDF(*keep, "quantities", "elements", "filled")
        entries = F.transform(
            "filled", lambda i: F.array(i, F.round(F.col("quantities")[i], decimals))
        )
        composition_key = F.concat(
            "elements", F.filter(entries, lambda entry: entry[1] != 0).cast("string")
        )
        return sparse_df.withColumn("recipe", composition_key)

    valid_df = build_join_keys(measured_df.filter(all_finite(quantity_cols)), label)
    max_label = F.max(finite_or_null(label)).alias("best")
    compositions = write_scratch(
        valid_df.groupBy("elements", "recipe").agg(F.count("*").alias("n"), max_label)
    )
    element_sets_df = compositions.table.groupBy("elements").agg(
        F.sum("n").alias("n_same_elements"), F.max("best").alias("best_label")
    )
    enriched_df = lookup_join(
        build_join_keys(proposed_df, key), element_sets_df, "elements", "left"
    )
    joined_df = lookup_join(
        enriched_df,
        compositions._replace(table=compositions.table.select("recipe", "n")),
        "recipe",
        "left",
    )
    result_df = joined_df.fillna(0, ["n_same_elements", "n"])
    return result_df.select(
        key,
        "quantities",
        "n_same_elements",
        "best_label",
        F.col("n").alias("n_identical"),
    )


def _compute_statistics(
    values: np.ndarray, quantities: np.ndarray, weighted: bool
) -> np.ndarray:
    weights = quantities / quantities.sum(axis=1, keepdims=True)
    terms = (weights if weighted else quantities) * values
    mean = (weights * values).sum(axis=1, keepdims=True)
    proportions = terms / terms.sum(axis=1, keepdims=True)
    return np.column_stack(
        [
            mean,
            np.exp((weights * np.log(np.where(values > 0, values, 1))).sum(axis=1)),
            0.0
            - (proportions * np.log(np.where(proportions > 0, proportions, 1))).sum(
                axis=1
            ),
            terms.max(axis=1) - terms.min(axis=1, where=quantities > 0, initial=np.inf),
            np.sqrt((weights * (values - mean) ** 2).sum(axis=1)),
        ]
    )
