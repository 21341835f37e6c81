"""Imputation and label correction using exact medians. Only the small set of replacements is joined to the wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import (
    all_finite,
    column,
    finite_or_null,
    name_at,
    pack_columns,
    quoted,
    text_literal,
)
from coldfit.operators.columns import melt, select_columns, unique_column_name
from coldfit.operators.joins import sort_merge_join, lookup_join
from coldfit.operators.quantiles import exact_medians
from coldfit.sources.scratch import materialize

# A stored label above this multiple of its readings' median is assumed to have a misplaced decimal point.
OUTLIER_RATIO = 5


def compute_median_replacements(
    df: DataFrame, features: Sequence[str], key: str, group: str
) -> DataFrame:
    """Return the ``key``, ``feature``, replacement ``value`` and ``source`` for each missing or non-finite value.

    The replacement is the median of the feature's finite values in the row's group (source ``group``), falling back
    to the global median (``table``) and then to null (``none``). Rows with a null group are treated as ungrouped.
    Only the medians needed for imputation are computed.
    """
    incomplete_df = melt(df.filter(~all_finite(features)), features, [key, group])
    missing_df = materialize(
        incomplete_df.filter(finite_or_null("value").isNull()).drop("value")
    )

    required_df = (
        missing_df.filter(column(group).isNotNull())
        .groupBy(column(group))
        .agg(F.collect_set("position").alias("asked"))
    )
    group_values_df = lookup_join(
        df.select(column(group), pack_columns(features).alias("values")),
        required_df,
        group,
    )
    entries = F.transform(
        "asked",
        lambda idx: F.struct(
            idx.alias("position"), F.col("values")[idx].alias("value")
        ),
    )
    group_medians_df = exact_medians(
        group_values_df.select(column(group), F.inline(entries)),
        [group, "position"],
        "value",
    )
    median_map = F.map_from_entries(
        F.collect_list(F.struct("position", "median"))
    ).alias("medians")
    joined_df = lookup_join(
        missing_df,
        group_medians_df.groupBy(column(group)).agg(median_map),
        group,
        "left",
    )
    group_imputed_df = materialize(
        joined_df.select(
            column(key), "position", F.col("medians")[F.col("position")].alias("own")
        )
    )

    unfilled_df = (
        group_imputed_df.filter(F.col("own").isNull()).select("position").distinct()
    )
    fallback_positions = [row.position for row in unfilled_df.collect()]
    result_df = group_imputed_df.withColumn(
        "feature", name_at(features, F.col("position"))
    )
    if fallback_features := [features[position] for position in fallback_positions]:
        global_medians_df = exact_medians(
            melt(df, fallback_features), ["position"], "value"
        )
        lookup_df = global_medians_df.select(
            name_at(fallback_features, F.col("position")).alias("feature"), "median"
        )
        result_df = lookup_join(result_df, lookup_df, "feature", "left")
    else:
        result_df = result_df.withColumn("median", F.lit(None).cast("double"))
    source = (
        F.when(F.col("own").isNotNull(), "group")
        .when(F.col("median").isNotNull(), "table")
        .otherwise("none")
    )
    return result_df.select(
        column(key),
        "feature",
        F.coalesce("own", "median").alias("value"),
        source.alias("source"),
    )


def apply_replacements(
    df: DataFrame, replacements_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Cast ``columns`` to double and apply replacements by ``key`` and ``feature``, preserving all rows and columns."""
    map_col = unique_column_name("fills", df)
    lookup_df = replacements_df.groupBy(column(key)).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value")))
    )

    def build_fill_expr(name: str) -> str:
        identifier = quoted(name)
        map_key = text_literal(name)
        return f"IF(map_contains_key({map_col}, {map_key}), {map_col}[{map_key}], CAST({identifier} AS DOUBLE)) AS {identifier}"

    joined_df = lookup_join(df, lookup_df.toDF(key, map_col), key, "left")
    return joined_df.selectExpr(
        *(
            build_fill_expr(name) if name in columns else quoted(name)
            for name in df.columns
        )
    )


def reconcile_labels(
    df: DataFrame, readings_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Return each row's ``stored`` label, the ``median`` of its ``n_readings``, the ``outcome`` and the final label.

    Non-finite labels and readings are treated as missing. The outcome is ``unread`` if there are no readings,
    ``filled`` if the stored label is missing, ``corrected`` if it is implausibly large, and otherwise ``kept``.
    """
    medians_df = exact_medians(select_columns(readings_df, [key, label]), [key], label)
    stored, median = F.col("stored"), F.col("median")
    outcome = (
        F.when(median.isNull(), "unread")
        .when(stored.isNull(), "filled")
        .when(
            (median > 0) & (F.round(F.try_divide(stored, median), 9) > OUTLIER_RATIO),
            "corrected",
        )
        .otherwise("kept")
    )
    return sort_merge_join(
        df.select(column(key), finite_or_null(label).alias("stored")),
        medians_df,
        key,
        "left",
    ).select(
        column(key),
        F.coalesce("n", F.lit(0)).alias("n_readings"),
        stored,
        median,
        outcome.alias("outcome"),
        F.when(outcome.isin("filled", "corrected"), median)
        .otherwise(stored)
        .alias(label),
    )
