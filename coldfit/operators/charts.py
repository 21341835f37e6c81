"""Data for scatter charts: individual points, binned counts, or a stratified sample.

Point tables grow with the input. Binned counts and samples do not, so they can be plotted at any data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldfit.functions.folds import DEFAULT_SEED, seeded_uniform
from coldfit.functions.numeric import (
    bin_number,
    column,
    finite_or_null,
    is_finite,
    name_at,
)
from coldfit.operators.columns import melt, require_numeric
from coldfit.operators.joins import lookup_join
from coldfit.operators.pca import score_column_name

AXES = ("x", "y", "z")
# The values that map to colours 0 and 1 in component charts. A fixed range keeps charts comparable.
COLOR_RANGE = (0.0, 100.0)
# The principal components plotted in each of the study's charts.
STUDY_CHARTS = ((0, 1, 2), (2, 3, 4), (0, 1))

# Pre-filtering leaves a group with too few rows for its sample with probability below exp(-_SHORTFALL_EXPONENT).
_SHORTFALL_EXPONENT = 60


@dataclass(frozen=True)
class Chart:
    """Chart specification: two or three components in axis order, and an optional column to colour by."""

    axes: tuple[int, ...]
    color_by: str | None = None


def feature_points(
    rows: DataFrame, features: Sequence[str], label: str, keep: Sequence[str]
) -> DataFrame:
    """Return one point per row and feature where both the feature value and the label are finite."""
    return _feature_label_pairs(rows, features, label, keep).select(
        *map(column, keep),
        name_at(features, F.col("position")).alias("feature"),
        F.col("value").alias("feature_value"),
        column(label),
    )


def feature_density(
    rows: DataFrame, features: Sequence[str], label: str, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of :func:`feature_points` per feature, over the range of that feature's points."""
    pairs = _feature_label_pairs(rows, features, label, [])
    axes = {"x": F.col("value"), "y": column(label)}
    bounds = pairs.groupBy("position").agg(
        *(
            F.array(F.min(value), F.max(value)).alias(f"{axis}_range")
            for axis, value in axes.items()
        )
    )
    bin_cols = [
        bin_number(
            value, F.col(f"{axis}_range")[0], F.col(f"{axis}_range")[1], bins
        ).alias(f"{axis}_bin")
        for axis, value in axes.items()
    ]
    # Safe to broadcast: there is one row of bounds per feature, regardless of input size.
    counts = (
        pairs.join(F.broadcast(bounds), "position")
        .groupBy("position", *bin_cols)
        .agg(F.count("*").alias("n"))
    )
    return counts.select(
        name_at(features, F.col("position")).alias("feature"), "x_bin", "y_bin", "n"
    )


def component_points(
    scores: DataFrame,
    charts: Sequence[Chart | Sequence[int]],
    keep: Sequence[str],
    color_by: str | None = None,
    color_range: tuple[float, float] = COLOR_RANGE,
) -> DataFrame:
    """Return one point per row and chart in a single pass. Each chart specifies two or three components.

    ``z`` is null for 2D charts. ``color`` is the ``color_by`` column normalised by ``color_range``, without clipping.
    A :class:`Chart` uses its own ``color_by`` instead of the argument.
    """

    def build_point(chart: Chart) -> Column:
        coordinates = [*_chart_axes(scores, chart.axes), F.lit(None).cast("double")]
        name = F.lit("_".join(map(str, chart.axes))).alias("chart")
        color = _color(scores, chart.color_by, color_range).alias("color")
        return F.struct(
            name, *(value.alias(axis) for value, axis in zip(coordinates, AXES)), color
        )

    chart_specs = (
        chart if isinstance(chart, Chart) else Chart(tuple(chart), color_by)
        for chart in charts
    )
    points = scores.select(
        *map(column, keep), F.inline(F.array(*map(build_point, chart_specs)))
    )
    return points.select("chart", *map(column, keep), *AXES, "color")


def component_density(
    scores: DataFrame,
    components: Sequence[int],
    bins: int = 20,
    color_by: str | None = None,
    color_range: tuple[float, float] = COLOR_RANGE,
) -> DataFrame:
    """Return the row count ``n`` and ``mean_color`` for each non-empty bin of a chart. Scans ``scores`` twice."""
    axes = _chart_axes(scores, components)
    bounds = scores.agg(
        *(F.array(F.min(value), F.max(value)) for value in axes)
    ).first()
    bin_cols = [
        bin_number(
            value, F.lit(low).cast("double"), F.lit(high).cast("double"), bins
        ).alias(f"{axis}_bin")
        for axis, value, (low, high) in zip(AXES, axes, bounds)
    ]
    mean_color = F.avg(_color(scores, color_by, color_range)).alias("mean_color")
    return scores.groupBy(*bin_cols).agg(F.count("*").alias("n"), mean_color)


def component_label_points(
    scores: DataFrame,
    component: int,
    label: str,
    keep: Sequence[str],
    label_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Return points of one component's score against each finite label, coloured by the min-max scaled label.

    Pass ``label_range`` when the minimum and maximum are known to avoid an extra scan.
    """
    require_numeric(scores, [score_column_name(component), label])
    labelled_df = scores.filter(is_finite(label))
    low, high = (
        label_range
        or labelled_df.agg(F.min(column(label)), F.max(column(label))).fillna(0).first()
    )
    color = _color(scores, label, (float(low), float(high))).alias("color")
    return labelled_df.select(
        *map(column, keep), score_column_name(component), column(label), color
    )


def stratified_sample(
    rows: DataFrame, group: str, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows per non-null group, adding ``weight``, the number of rows that each represents.

    Selects the rows with the smallest seeded hash of their unique ``key``, so the result is independent of row order.
    Rows whose hash is too large to plausibly be selected are filtered out before the shuffle (Meng, 2013), which
    leaves only a few hundred rows to sort per group, regardless of group size.
    """
    margin = _SHORTFALL_EXPONENT + math.sqrt(
        _SHORTFALL_EXPONENT * (_SHORTFALL_EXPONENT + 2 * size)
    )
    sort_key = seeded_uniform(key, seed)
    group_size = F.col("_size")
    group_counts = rows.groupBy(column(group)).agg(F.count("*").alias("_size"))
    return (
        lookup_join(rows, group_counts, group, size="_size")
        .filter(sort_key * group_size < size + margin)
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(column(group)).orderBy(sort_key, column(key))
            ),
        )
        .filter(F.col("_place") <= size)
        .select(
            *map(column, rows.columns),
            (group_size / F.least(group_size, F.lit(size))).alias("weight"),
        )
    )


def _feature_label_pairs(
    rows: DataFrame, features: Sequence[str], label: str, keep: Sequence[str]
) -> DataFrame:
    require_numeric(rows, [label])
    return melt(rows.filter(is_finite(label)), features, [*keep, label]).filter(
        is_finite("value")
    )


def _chart_axes(scores: DataFrame, components: Sequence[int]) -> list[Column]:
    names = [score_column_name(component) for component in components]
    if len(names) not in (2, 3) or not set(names) <= set(scores.columns):
        raise ValueError(
            f"A chart needs two or three fitted components, not {tuple(components)}."
        )
    return [F.col(name) for name in names]


def _color(
    rows: DataFrame, color_col: str | None, value_range: tuple[float, float]
) -> Column:
    if color_col is None:
        return F.lit(None).cast("double")
    require_numeric(rows, [color_col])
    low, high = value_range
    return (
        (finite_or_null(color_col) - low) / (high - low)
        if high > low
        else F.when(is_finite(color_col), 0.0)
    )
