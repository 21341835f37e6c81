"""PCA queries over the stored tables, using five components by default.

Models are fitted on rows whose features are all finite, regardless of the label.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldfit.datasets import (
    COMPOSITIONS,
    DATASETS,
    ELEMENT_COUNT,
    ELEMENTS_TABLE,
    KEY,
    LABEL,
    PROPERTIES,
    PROPERTY_FAMILIES,
    READINGS_TABLE,
    Samples,
    read_samples,
)
from coldfit.functions.numeric import all_finite, column, finite_or_null
from coldfit.operators.clustering import cluster_points
from coldfit.operators.columns import union_tables
from coldfit.operators.joins import lookup_join
from coldfit.operators.moments import compute_moments
from coldfit.operators.pca import (
    PrincipalComponents,
    fit_components,
    fit_components_with_label_moments,
    unpivot_scores,
)
from coldfit.operators.quantiles import compute_class_auc
from coldfit.session import run_concurrently
from coldfit.sources.local import create_report_df
from coldfit.sources.outputs import Output
from coldfit.sources.scratch import scratch_scope
from coldfit.sources.tables import read_table

# SQL predicates that identify well-known superconductor families by their elements.
MATERIAL_FAMILIES = {
    "cuprate": "el_o > 0 AND el_cu > 0",
    "iron_based": "el_as > 0 AND el_fe > 0",
    "fullerene": "el_c > 0 AND (el_k > 0 OR el_rb > 0)",
}


def pca_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit and save the composition PCA model, and return its loadings with their scaling parameters."""
    pca = fit_components(*read_samples(spark, data_dir, COMPOSITIONS))
    Output.at(spark, output, "composition-components").publish_model(pca)
    return pca.loading_table(spark).drop("rank", "total_explained")


def pca_loadings_ranked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the property PCA model, and return each component's loadings ranked by magnitude."""
    pca = fit_components(*read_samples(spark, data_dir, PROPERTIES))
    Output.at(spark, output, "property-components").publish_model(pca)
    return pca.loading_table(spark).select("component", "feature", "loading", "rank")


def pca_custom_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save PCA models on centred and min-max scaled compositions, and return their ranked loadings.

    Both models are computed from a single pass over the data.
    """
    moments = compute_moments(*read_samples(spark, data_dir, COMPOSITIONS))
    scalings_output = Output.at(spark, output, "scalings")
    loadings_by_scaling = {}
    for scaling in ("centered", "min_max"):
        pca = PrincipalComponents.from_moments(moments, scaling=scaling)
        (scalings_output / scaling).publish_model(pca)
        eigenvalue = F.get(F.lit(pca.eigenvalues), "component").alias("eigenvalue")
        loadings_df = pca.loading_table(spark).filter(F.lit(pca.is_fitted))
        loadings_by_scaling[scaling] = loadings_df.select(
            "component", "feature", "loading", "rank", eigenvalue, "explained_ratio"
        )
    return union_tables("scaling", loadings_by_scaling)


def pca_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sample's composition PCA scores along with its formula and label."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    pca = fit_components(df, features)
    scores_df = pca.scores(df, [KEY, "material", LABEL])
    output_df = scores_df.select(
        KEY, *pca.score_names, "material", finite_or_null(LABEL)
    )
    return Output.at(spark, output, "composition-scores").publish_table(
        "scores", output_df
    )


def pca_scores_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the property PCA scores in long format, partitioned by component so each can be read separately."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    pca = fit_components(df, features)
    scores_df = unpivot_scores(pca.scores(df, [KEY]), [KEY], pca.score_names)
    return Output.at(spark, output, "property-scores").publish_table(
        "scores", scores_df, partition_by=["component"]
    )


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab reading to its sample's first two property PCA scores by key rather than by row position."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    scores_df = fit_components(df, features, count=2).scores(df, [KEY])
    readings_df = read_table(spark, data_dir, READINGS_TABLE).select(
        "reading_id", KEY, "lab_id", LABEL
    )
    joined_df = lookup_join(readings_df.dropDuplicates(["reading_id"]), scores_df, KEY)
    return joined_df.select(
        "reading_id", KEY, "lab_id", "pc0", "pc1", finite_or_null(LABEL)
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-component and cumulative explained variance ratios for both datasets."""
    return _union_dataset_reports(
        spark, data_dir, lambda samples: fit_components(*samples).variance_table(spark)
    )


def pca_components_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components needed to explain 80, 90, 95 and 99 percent of each dataset's variance."""
    return _union_dataset_reports(
        spark,
        data_dir,
        lambda samples: fit_components(*samples).needed_table(spark, [80, 90, 95, 99]),
    )


def pca_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each component's scores and critical temperature for both datasets."""

    def compute_correlations(samples: Samples) -> DataFrame:
        pca, label_moments = fit_components_with_label_moments(*samples, LABEL)
        return pca.label_correlation_table(spark, label_moments)

    return _union_dataset_reports(spark, data_dir, compute_correlations)


def pca_top_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each composition component's top five elements by loading magnitude, with class and sample count."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    top_loadings_df = (
        fit_components(df, features).loading_table(spark).filter(F.col("rank") <= 5)
    )
    top_features = sorted({row.feature for row in top_loadings_df.collect()})
    counts = (
        df.filter(all_finite(features))
        .agg(*(F.count_if(column(name) > 0) for name in top_features))
        .first()
    )
    return (
        top_loadings_df.join(
            create_report_df(
                spark, "feature string, n_samples bigint", zip(top_features, counts)
            ),
            "feature",
        )
        .join(read_table(spark, data_dir, ELEMENTS_TABLE), "feature", "left")
        .select(
            "component",
            "rank",
            "feature",
            "symbol",
            "element_class",
            "loading",
            "n_samples",
        )
    )


def pca_family_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each composition component's exact one-vs-rest AUC for cuprates, iron-based materials and fullerenes."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    pca = fit_components(df, features)
    families = list(MATERIAL_FAMILIES)
    flagged_df = df.withColumns(
        {family: F.expr(predicate) for family, predicate in MATERIAL_FAMILIES.items()}
    )
    scores_df = unpivot_scores(
        pca.scores(flagged_df, families), families, pca.score_names
    )
    with scratch_scope():
        auc_df = compute_class_auc(
            scores_df,
            ["component"],
            "score",
            {family: F.col(family) for family in families},
        )
        metrics_by_pair = {
            (family, component): metrics
            for component, family, *metrics in auc_df.collect()
        }
    pairs = product(families, range(len(pca.loadings)))
    schema = (
        "family string, component int, n_members bigint, mean_score double, auc double"
    )
    return create_report_df(
        spark,
        schema,
        [(*pair, *metrics_by_pair.get(pair, (0, None, None))) for pair in pairs],
    )


def pca_property_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each atomic property's contribution to each component, to distinguish structural from thermal ones."""
    pca = fit_components(*read_samples(spark, data_dir, PROPERTIES))
    return pca.family_table(
        spark, {ELEMENT_COUNT: [ELEMENT_COUNT], **PROPERTY_FAMILIES}
    )


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample anomaly scores: reconstruction error and distance from the centre in property PCA space."""
    df, features = read_samples(spark, data_dir, PROPERTIES)
    return fit_components(df, features).unusualness(df, [KEY])


def pca_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign samples to six clusters by composition PCA scores; write each cluster's centroid, size and mean label."""
    df, features = read_samples(spark, data_dir, COMPOSITIONS)
    pca = fit_components(df, features)
    assignments_df, clusters_df = cluster_points(
        pca.scores(df, [KEY, LABEL]), pca.score_names, 6, LABEL
    )
    Output.at(spark, output, "clusters").publish_table("clusters", clusters_df)
    return assignments_df.select(KEY, "cluster_no", "squared_distance")


def _union_dataset_reports(
    spark: SparkSession, data_dir: str, report: Callable[[Samples], DataFrame]
) -> DataFrame:
    report_dfs = run_concurrently(
        spark, lambda dataset: report(read_samples(spark, data_dir, dataset)), DATASETS
    )
    return union_tables(
        "dataset", {dataset.name: df for dataset, df in zip(DATASETS, report_dfs)}
    )
