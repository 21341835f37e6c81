"""Exploratory data analysis queries: correlations, distributions and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    ELEMENT_COUNT,
    ELEMENTS_TABLE,
    KEY,
    LABEL,
    PROPERTIES,
    read_samples,
)
from coldfit.functions.numeric import all_finite
from coldfit.operators import boxplot, charts, collinearity, profiling
from coldfit.operators.columns import select_columns
from coldfit.operators.elements import find_frequent_itemsets
from coldfit.operators.pca import fit_components, fit_components_with_label_moments
from coldfit.operators.rank_correlation import compute_label_correlations
from coldfit.sources.scratch import materialize
from coldfit.sources.tables import read_table


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the property features and the label."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return collinearity.correlation_matrix(df, [*features, LABEL]).drop("n")


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the property features by their linear and rank correlation with critical temperature."""
    return compute_label_correlations(*read_samples(spark, data_dir, PROPERTIES), LABEL)


def collinear_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated property features and select a representative for each group."""
    return collinearity.collinear_groups(
        *read_samples(spark, data_dir, PROPERTIES), LABEL
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property feature's variance inflation factor, showing the need for regularization."""
    return collinearity.variance_inflation(*read_samples(spark, data_dir, PROPERTIES))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and whiskers of critical temperature by element count."""
    return boxplot.box_stats(_read_properties(spark, data_dir), ELEMENT_COUNT, LABEL)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of critical temperature by element count, using a sketch to avoid a sort."""
    return boxplot.approximate_box_stats(
        _read_properties(spark, data_dir), ELEMENT_COUNT, LABEL
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose critical temperature is outside the box plot fences for their element count."""
    df = select_columns(
        _read_properties(spark, data_dir), [KEY, "material_id", ELEMENT_COUNT, LABEL]
    )
    return boxplot.box_outliers(df, ELEMENT_COUNT, LABEL)


def element_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count, mean quantity and critical temperature statistics for each chemical element."""
    summary_df = profiling.summarize_label_by_presence(
        *read_samples(spark, data_dir, COMPOSITIONS), LABEL
    )
    return (
        read_table(spark, data_dir, ELEMENTS_TABLE)
        .join(summary_df, "feature", "left")
        .selectExpr(
            "feature",
            "symbol",
            "coalesce(n, 0) AS n_samples",
            "mean_quantity",
            "mean_label AS mean_temp",
            "median_label AS median_temp",
            "max_label AS max_temp",
        )
    )


def frequent_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four elements with at least 1% support, along with their lift and mean label."""
    itemsets_df = find_frequent_itemsets(
        *read_samples(spark, data_dir, COMPOSITIONS), LABEL, percent=1, largest=4
    )
    return itemsets_df.withColumnRenamed("mean_label", "mean_temp")


def repeat_measurement_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure within-material variation in critical temperature, the irreducible error of a material-level model."""
    stats_df = profiling.compute_within_group_variance(
        _read_properties(spark, data_dir), "material_id", LABEL
    )
    column_renames = {
        statistic: f"{statistic}_temp" for statistic in ("mean", "min", "max", "stddev")
    }
    return stats_df.withColumnsRenamed({"n": "n_samples", **column_renames})


def feature_label_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample scatter points of each property's weighted geometric mean against critical temperature."""
    return charts.feature_points(
        _read_properties(spark, data_dir), CHARTED_FEATURES, LABEL, keep=[KEY]
    )


def feature_label_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the eight feature scatter plots into 50x50 histograms so they can be rendered at any data size."""
    return charts.feature_density(
        _read_properties(spark, data_dir), CHARTED_FEATURES, LABEL, bins=50
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of 200 rows per element count, so rare counts remain visible in plots."""
    plot_cols = [ELEMENT_COUNT, *CHARTED_FEATURES, LABEL]
    valid_df = select_columns(
        _read_properties(spark, data_dir), [KEY, *plot_cols]
    ).filter(all_finite(plot_cols))
    return charts.stratified_sample(valid_df, ELEMENT_COUNT, KEY, size=200)


def pca_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for two 3D plots and one 2D plot of the property PCA scores, coloured by label."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    scores_df = fit_components(df, features).scores(df, [KEY, LABEL])
    return charts.component_points(
        scores_df, charts.STUDY_CHARTS, keep=[KEY], color_by=LABEL
    )


def pca_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the first three property PCA scores into a 3D grid with a count and mean colour per cell."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    scores_df = materialize(fit_components(df, features, count=3).scores(df, [LABEL]))
    return charts.component_density(scores_df, (0, 1, 2), bins=20, color_by=LABEL)


def pc_label_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scatter point per labelled sample of the first composition component against critical temperature."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    pca, label_moments = fit_components_with_label_moments(df, features, LABEL, count=1)
    label_range = (label_moments.low[-1], label_moments.high[-1])
    return charts.component_label_points(
        pca.scores(df, [KEY, LABEL]), 0, LABEL, [KEY], label_range
    )


def _read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROPERTIES.table)
