"""Box plot statistics. Only rows with a non-null group and a finite value are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import column, is_finite
from coldfit.operators.columns import require_columns, require_numeric
from coldfit.operators.joins import lookup_join
from coldfit.operators.quantiles import exact_quantiles, value_counts
from coldfit.operators.sketches import SKETCH_ACCURACY

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Values within this distance of a fence count as inliers, so floating-point error does not create outliers.
FENCE_TOLERANCE = 1e-9


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and ``n_outliers`` per group in a single scan of the input.

    Whiskers extend to the most extreme values within the fences, but never end inside the box.
    """
    counts = value_counts(_filter_valid_rows(df, group, value), [group], value)
    return _compute_whiskers(
        counts.withColumnRenamed("n", "copies"),
        exact_quantiles(counts, [group], QUARTILES),
        group,
    )


def approximate_box_stats(
    df: DataFrame, group: str, value: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate :func:`box_stats` with mergeable sketches, in two passes and without shuffling raw values.

    Each quartile is an observed value with a rank error of at most ``n / accuracy``. Whiskers
    and outliers are computed exactly from those quartiles.
    """
    values = _filter_valid_rows(df, group, value).select(
        column(group), column(value).cast("double").alias("value")
    )
    percentiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartile_cols = [percentiles[i].alias(name) for i, name in enumerate(QUARTILES)]
    quartiles = values.groupBy(column(group)).agg(
        F.count("*").alias("n"), *quartile_cols
    )
    return _compute_whiskers(values.withColumn("copies", F.lit(1)), quartiles, group)


def box_outliers(
    df: DataFrame, group: str, value: str, stats: DataFrame | None = None
) -> DataFrame:
    """Return the rows outside their group's fences, with the ``side`` (low or high) and the ``fence`` they crossed.

    Pass ``stats`` to reuse precomputed quartiles.
    """
    valid_df = _filter_valid_rows(df, group, value)
    if stats is None:
        stats = exact_quantiles(
            value_counts(valid_df, [group], value), [group], QUARTILES
        )
    fences = stats.select(column(group), F.col("n").alias("_size"), *_fences())
    is_low = column(value) < F.col("_low")
    return (
        lookup_join(valid_df, fences, group, size="_size")
        .filter(~_within_fences(column(value)))
        .select(
            *map(column, df.columns),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("_low")).otherwise(F.col("_high")).alias("fence"),
        )
    )


def _filter_valid_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    require_columns(df, [group])
    require_numeric(df, [value])
    return df.filter(column(group).isNotNull() & is_finite(value))


def _fences() -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return (F.col("q1") - margin).alias("_low"), (F.col("q3") + margin).alias("_high")


def _within_fences(value: Column) -> Column:
    return value.between(
        F.col("_low") - FENCE_TOLERANCE, F.col("_high") + FENCE_TOLERANCE
    )


def _compute_whiskers(values: DataFrame, quartiles: DataFrame, group: str) -> DataFrame:
    is_inlier = _within_fences(F.col("value"))
    return (
        lookup_join(values, quartiles.select("*", *_fences()), group, size="n")
        .groupBy(column(group), "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(is_inlier, F.col("value"))), "q1").alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col("value"))), "q3").alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("n_outliers"),
        )
    )
