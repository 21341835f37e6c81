"""Exact Spearman correlation of many features with one label.

Ranking every column and joining the ranks back together would take two shuffles per column. Instead, only
the label rank is joined to each row, and the feature ranks are computed in a single sort of all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import all_finite, column, pack_columns
from coldfit.linalg.ranking import magnitude_ranks
from coldfit.operators.joins import lookup_join
from coldfit.operators.moments import compute_moments
from coldfit.operators.quantiles import compute_centered_ranks
from coldfit.operators.sorted_columns import (
    SortedRun,
    summarize_sorted_slices,
    sum_preceding_slices,
)
from coldfit.sources.local import create_report_df


def compute_label_correlations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's ``pearson`` and ``spearman`` label correlation, and its ``rank`` by Spearman magnitude.

    Only rows with finite features and label are used. Tied values get their average rank. Both
    correlations are null if the feature or the label is constant.
    """
    columns = [*features, label]
    moments = compute_moments(df, columns)
    spearman = np.full(len(features), np.nan)
    if moments.varying[-1]:
        spearman = _compute_spearman_correlations(
            df.filter(all_finite(columns)), columns, moments.count
        )
    return create_report_df(
        df.sparkSession,
        "feature string, pearson double, spearman double, rank int",
        zip(
            features,
            moments.correlation()[:-1, -1],
            spearman,
            magnitude_ranks(spearman),
        ),
    )


def _compute_spearman_correlations(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> np.ndarray:
    """Compute Spearman correlations with the last column from the squares and cross-products of centred ranks."""
    keyed_df = df.select(
        column(columns[-1]).cast("double").alias("value"),
        pack_columns(columns).alias("values"),
    )
    ranked_df = lookup_join(
        keyed_df, compute_centered_ranks(df, columns[-1]), "value", size="n"
    )
    packed_df = ranked_df.select("values", F.col("rank").alias("amount"))
    slices_df = summarize_sorted_slices(
        packed_df,
        len(columns),
        n_rows,
        _compute_partial_rank_sums,
        ["size", "label_ranks", "squares", "products"],
    )
    # Global centred rank = centred rank within the slice + global centred rank of the slice's midpoint.
    midpoint_rank = F.col("middle")
    sums_df = (
        slices_df.withColumn(
            "middle", sum_preceding_slices("size") + (F.col("size") - n_rows) / 2
        )
        .groupBy("position")
        .agg(
            F.sum(F.col("squares") + F.col("size") * midpoint_rank * midpoint_rank),
            F.sum(F.col("products") + F.col("label_ranks") * midpoint_rank),
        )
    )
    _, sums_of_squares, cross_products = np.array(sorted(sums_df.collect())).T
    norms = np.sqrt(np.where(sums_of_squares > 0, sums_of_squares, np.nan))
    return np.clip(cross_products[:-1] / (norms[:-1] * norms[-1]), -1, 1)


def _compute_partial_rank_sums(
    position: int, run: SortedRun
) -> tuple[float, float, float, float]:
    """Return a slice's row count and its sums of label ranks, squared local ranks and local-label rank products."""
    n_rows = run.counts.sum()
    local_ranks = run.counts.cumsum() - (run.counts + n_rows) / 2
    return (
        n_rows,
        run.amounts.sum(),
        run.counts @ local_ranks**2,
        run.amounts @ local_ranks,
    )
