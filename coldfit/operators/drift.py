"""Feature drift metrics between two DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coldfit.functions.numeric import pack_columns
from coldfit.operators.profiling import profile_columns
from coldfit.operators.sorted_columns import (
    SortedRun,
    summarize_sorted_slices,
    sum_preceding_slices,
)
from coldfit.session import run_concurrently
from coldfit.sources.local import create_report_df


def feature_drift(
    baseline_df: DataFrame, other_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each feature's finite values between two DataFrames.

    ``mean_shift`` is measured in baseline standard deviations, ``n_outside`` counts the values in ``other_df``
    outside the baseline range, and ``max_cdf_gap`` is the exact Kolmogorov-Smirnov statistic. All
    three are null if either side has no finite values.
    """
    spark = baseline_df.sparkSession
    profiles = list(
        zip(
            *run_concurrently(
                spark,
                lambda df: _profile_features(df, features),
                [baseline_df, other_df],
            )
        )
    )
    cdf_stats = {
        row.position: row
        for row in _compare_cdfs(baseline_df, other_df, features, profiles).collect()
    }
    report_rows = []
    for position, (baseline, other) in enumerate(profiles):
        metrics = (None, None, None)
        if baseline.n_finite and other.n_finite:
            shift = (
                (other.mean_value - baseline.mean_value) / baseline.stddev_value
                if baseline.stddev_value
                else None
            )
            metrics = (
                shift,
                cdf_stats[position].n_outside,
                cdf_stats[position].max_gap,
            )
        report_rows.append(
            (features[position], baseline.n_finite, other.n_finite, *metrics)
        )
    return create_report_df(
        spark,
        "feature string, n_baseline bigint, n_other bigint, mean_shift double, n_outside bigint, max_cdf_gap double",
        report_rows,
    )


def _profile_features(df: DataFrame, features: Sequence[str]) -> list[Row]:
    profiles_by_name = {
        row.column_name: row for row in profile_columns(df, features).collect()
    }
    return [profiles_by_name[name] for name in features]


def _compare_cdfs(
    baseline_df: DataFrame,
    other_df: DataFrame,
    features: Sequence[str],
    profiles: Sequence[tuple[Row, Row]],
) -> DataFrame:
    """Sort both inputs together to compute each feature's maximum empirical CDF gap and out-of-range count.

    Rows from ``other_df`` are flagged with an ``amount`` of 1. Each slice reports its net, minimum and maximum
    change in the gap; the cumulative change over the preceding slices gives its starting offset.
    """

    def summarize_slice(
        position: int, run: SortedRun
    ) -> tuple[float, float, float, float]:
        baseline, other = profiles[position]
        if not baseline.n_finite or not other.n_finite:
            return 0.0, 0.0, 0.0, 0.0
        cdf_gap = (
            run.counts - run.amounts
        ).cumsum() / baseline.n_finite - run.amounts.cumsum() / other.n_finite
        out_of_range = (run.values < baseline.min_value) | (
            run.values > baseline.max_value
        )
        return (
            cdf_gap[-1],
            cdf_gap.min(),
            cdf_gap.max(),
            run.amounts[out_of_range].sum(),
        )

    values = pack_columns(features).alias("values")
    packed_df = baseline_df.select(values, F.lit(0.0).alias("amount")).union(
        other_df.select(values, F.lit(1.0))
    )
    n_rows = max(baseline.n_finite + other.n_finite for baseline, other in profiles)
    slices_df = summarize_sorted_slices(
        packed_df,
        len(features),
        n_rows,
        summarize_slice,
        ["change", "dip", "peak", "outside"],
    )
    offset = sum_preceding_slices("change")
    return (
        slices_df.withColumn(
            "gap",
            F.greatest(F.abs(offset + F.col("dip")), F.abs(offset + F.col("peak"))),
        )
        .groupBy("position")
        .agg(
            F.sum("outside").cast("long").alias("n_outside"),
            F.max("gap").alias("max_gap"),
        )
    )
