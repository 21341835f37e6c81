"""Column-level profiling. An invalid value affects only its own column and does not exclude the row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import (
    column,
    exact_stddev,
    is_finite,
    name_at,
    pack_columns,
)
from coldfit.operators.columns import melt, require_numeric
from coldfit.operators.quantiles import exact_quantiles, value_counts
from coldfit.operators.sketches import SKETCH_ACCURACY, estimate_quantiles
from coldfit.sources.local import create_report_df


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, NaN, infinite, finite and zero values per column, and compute summary statistics of finite values."""
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    count_exprs = {
        "n_null": F.count_if(value.isNull()),
        "n_nan": F.count_if(F.isnan(value)),
        "n_infinite": F.count_if(F.abs(value) == math.inf),
        "n_finite": F.count(finite_value),
        "n_zero": F.count_if(value == 0),
    }
    profile_df = (
        melt(df, columns)
        .groupBy("position")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            exact_stddev(finite_value).alias("stddev_value"),
        )
    )
    return _join_column_names(profile_df, columns, "column_name").fillna(
        0, list(count_exprs)
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate a quantile (always an observed value) per feature and ``percent_point`` from its ``n`` finite values."""
    require_numeric(df, features)
    packed_df = df.select(pack_columns(features).alias("values"))
    quantiles_df = estimate_quantiles(
        packed_df, len(features), [percent / 100 for percent in percents], accuracy
    )
    return (
        _join_column_names(quantiles_df, features, "feature")
        .select("*", F.posexplode(F.lit(list(percents))).alias("at", "percent_point"))
        .selectExpr(
            "feature",
            "percent_point",
            "coalesce(n, 0) AS n",
            "quantiles[at] AS quantile_value",
        )
    )


def summarize_label_by_presence(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute label statistics, including an exact median, over the rows where each feature is positive.

    Features with no positive values are omitted.
    """
    require_numeric(df, [*features, label])
    positive_df = (
        df.filter(is_finite(label))
        .select(column(label), pack_columns(features).alias("_values"))
        .select(column(label), F.posexplode("_values").alias("position", "quantity"))
        .filter((F.col("quantity") > 0) & is_finite("quantity"))
    )
    counts_df = value_counts(
        positive_df, ["position"], label, F.sum("quantity").alias("quantity")
    )
    stats_df = exact_quantiles(
        counts_df,
        ["position"],
        {"median_label": 0.5},
        (F.sum("quantity") / F.sum("n")).alias("mean_quantity"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_label"),
        F.max("value").alias("max_label"),
    )
    return stats_df.select(
        name_at(features, F.col("position")).alias("feature"), "*"
    ).drop("position")


def compute_within_group_variance(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute dispersion statistics for each group with at least two finite values.

    ``variance_share`` is the group's sum of squared deviations from its own mean, divided by the total
    sum of squared deviations of all grouped rows from the overall mean.
    """
    valid_df = df.filter(column(group_col).isNotNull() & is_finite(value_col))
    value = column(value_col)
    sum_of_squares = F.var_pop(value) * F.count("*")
    total_sum_of_squares = valid_df.agg(sum_of_squares).first()[0]
    variance_share = F.try_divide(
        sum_of_squares, F.lit(total_sum_of_squares).cast("double")
    )
    return (
        valid_df.groupBy(column(group_col))
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            exact_stddev(value).alias("stddev"),
            F.when(F.min(value) < F.max(value), variance_share)
            .otherwise(0.0)
            .alias("variance_share"),
        )
        .filter(F.col("n") > 1)
    )


def _join_column_names(
    stats_df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Replace column positions with names. Columns missing from ``stats_df`` get a row of nulls."""
    names_df = create_report_df(
        stats_df.sparkSession, f"position int, {name_col} string", enumerate(columns)
    )
    return names_df.join(stats_df, "position", "left").drop("position")
