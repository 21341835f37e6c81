"""Regression, PCA and exploratory analysis jobs. Each reads raw CSV lines and publishes one output version.

A version built from CSV lines also contains the ingested ``lines`` table, including quarantined lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from coldfit.datasets import (
    CHARTED_FEATURES,
    ELEMENT_COUNT,
    LABEL,
    PROPERTY_FAMILIES,
    feature_names,
)
from coldfit.errors import ColumnError
from coldfit.functions.folds import DEFAULT_FOLDS, Folds, hashed_folds, modulo_folds
from coldfit.functions.numeric import pack_columns
from coldfit.operators import boxplot, charts, pca
from coldfit.operators.charts import Chart
from coldfit.operators.collinearity import correlation_matrix
from coldfit.operators.columns import select_columns, union_tables
from coldfit.operators.estimators import cross_validate_regressor
from coldfit.operators.regression import LinearModel
from coldfit.operators.tuning import (
    DEFAULT_ELASTIC_NET_PARAMS,
    STUDY_REG_PARAMS,
    cross_validate,
    build_penalty_grid,
)
from coldfit.session import run_concurrently
from coldfit.sources.csv_ingest import CsvLayout, IngestResult, ingest
from coldfit.sources.outputs import Output, Version

# The properties for which a correlation matrix of their ten statistics is computed.
EXPLORED_FAMILIES = {
    name: PROPERTY_FAMILIES[name] for name in ("atomic_mass", "electronaffinity")
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the regression and PCA jobs. The defaults match the study.

    Every column is a feature except the IDs, the formula, the ``label`` and those in ``ignore``. If ``charts``
    is unset, it defaults to the study's charts that use only fitted components, coloured by the label.
    """

    label: str = LABEL
    ignore: tuple[str, ...] = ()
    folds: int = DEFAULT_FOLDS
    reg_params: tuple[float, ...] = STUDY_REG_PARAMS
    elastic_net_params: tuple[float, ...] = DEFAULT_ELASTIC_NET_PARAMS
    fit_intercept: bool = True
    standardization: bool = True
    components: int = pca.DEFAULT_COMPONENTS
    scaling: str = "standard"
    charts: tuple[Chart, ...] | None = None
    strict_headers: bool = False

    def features(self, layout: CsvLayout) -> list[str]:
        """Return the feature column names in the layout's schema."""
        return feature_names(
            layout.schema.names, [self.label, *self.ignore, *filter(None, [layout.key])]
        )

    def component_charts(self, layout: CsvLayout) -> list[Chart]:
        """The charts to draw. One that names an unknown column or no two or three fitted components is refused."""
        if self.charts is None:
            return [
                Chart(axes, self.label)
                for axes in charts.STUDY_CHARTS
                if max(axes) < self.components
            ]
        for chart in self.charts:
            if len(chart.axes) not in (2, 3) or not set(chart.axes) <= set(
                range(self.components)
            ):
                raise ValueError(
                    f"A chart needs two or three fitted components, not {chart.axes}."
                )
            if chart.color_by not in (None, *layout.schema.names):
                raise ColumnError(f"Unknown colour column: {chart.color_by}")
        return list(self.charts)


def run_regression(
    lines_df: DataFrame,
    layout: CsvLayout,
    output: Output,
    settings: Settings = Settings(),
) -> Version:
    """Ingest CSV lines and publish the output of :func:`write_regression`."""
    with output.publish() as version:
        write_regression(
            ingest(lines_df, layout, version, settings.strict_headers),
            layout,
            version,
            settings,
        )
    return version


def run_own_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    scaling: str,
    regressor: Callable[..., LinearModel],
    param_grid: Sequence[Mapping[str, Any]],
    folds: Folds,
    output: Output,
) -> Version:
    """Tune a custom regressor on typed rows; publish the ``model``, ``grid_scores`` and ranked ``coefficients``."""
    cv_result = cross_validate_regressor(
        df, features, label, scaling, regressor, param_grid, folds
    )
    with output.publish() as version:
        version.save("model", cv_result.model)
        version.write_tables(
            grid_scores=cv_result.score_table(output.spark),
            coefficients=cv_result.coefficient_table(output.spark),
        )
    return version


def run_components(
    lines_df: DataFrame,
    layout: CsvLayout,
    output: Output,
    settings: Settings = Settings(),
) -> Version:
    """Ingest CSV lines and publish the output of :func:`write_components`."""
    settings.component_charts(layout)
    with output.publish() as version:
        write_components(
            ingest(lines_df, layout, version, settings.strict_headers),
            layout,
            version,
            settings,
        )
    return version


def write_regression(
    delivery: IngestResult, layout: CsvLayout, version: Version, settings: Settings
) -> None:
    """Tune a linear model and write the ``model``, all ``grid_scores``, the ranked ``coefficients`` and a ``summary``.

    Folds are assigned by key, so all versions of a sample share a fold. Without a key, the values are hashed instead.
    """
    features = settings.features(layout)
    value_hash_folds = hashed_folds(
        pack_columns([*features, settings.label]), settings.folds
    )
    folds = modulo_folds(layout.key, settings.folds) if layout.key else value_hash_folds
    fit_options = (settings.fit_intercept, settings.standardization)
    param_grid = build_penalty_grid(
        settings.reg_params, settings.elastic_net_params, *fit_options
    )
    cv_result = cross_validate(
        delivery.rows(), features, settings.label, folds, param_grid
    )
    version.save("model", cv_result.model)
    version.save(
        "summary",
        {
            "n_rows": cv_result.model.n_rows,
            **vars(cv_result.model.penalty),
            "mean_r2": cv_result.mean_r2,
        },
    )
    version.write_tables(
        grid_scores=cv_result.score_table(version.spark),
        coefficients=cv_result.coefficient_table(version.spark),
    )


def write_components(
    delivery: IngestResult, layout: CsvLayout, version: Version, settings: Settings
) -> None:
    """Fit principal components and write the ``model``, its reports, the ``scores`` and their charts.

    The reports are ``variance``, ranked ``loadings`` and a ``summary``. The charts are
    ``component_charts`` and ``label_chart``.
    """
    df = delivery.rows(with_origin=True)
    key = layout.key or "line_id"
    label = settings.label
    features = settings.features(layout)
    chart_specs = settings.component_charts(layout)
    model, label_moments = pca.fit_components_with_label_moments(
        df, features, label, settings.components, settings.scaling
    )
    if model.is_fitted:
        version.save("model", model)
    version.save("summary", {"explained_variance": model.explained_ratios.sum()})
    passthrough_columns = [
        name
        for name in dict.fromkeys([label, *(chart.color_by for chart in chart_specs)])
        if name not in (None, key)
    ]
    projected_df = select_columns(
        model.scores(df, [key, *passthrough_columns]),
        [key, *model.score_names, *passthrough_columns],
    )
    scores_df = version.write_table("scores", projected_df)
    tables = {
        "variance": model.variance_table(version.spark),
        "loadings": model.loading_table(version.spark),
        "label_chart": charts.component_label_points(
            scores_df, 0, label, [key], (label_moments.low[-1], label_moments.high[-1])
        ),
    }
    if chart_specs:
        tables["component_charts"] = charts.component_points(
            scores_df, chart_specs, [key]
        )
    version.write_tables(**tables)


def run_exploration(
    lines_df: DataFrame,
    layout: CsvLayout,
    output: Output,
    families: Mapping[str, Sequence[str]] = EXPLORED_FAMILIES,
    strict_headers: bool = False,
    label: str = LABEL,
    group: str = ELEMENT_COUNT,
    charted: Sequence[str] = tuple(CHARTED_FEATURES),
) -> Version:
    """Ingest CSV lines and publish the data for exploratory charts. The defaults suit the properties dataset.

    The tables are each family's ``correlations``, the ``box_stats`` and ``box_outliers`` of the ``label`` per ``group``,
    and ``scatters`` of the label, partitioned by ``charted`` feature. Column names are lowercased.
    """
    layout, label, group = layout.in_lower_case(), label.lower(), group.lower()
    families = {
        family: [name.lower() for name in columns]
        for family, columns in families.items()
    }
    key = layout.key or "line_id"
    with output.publish() as version:
        df = ingest(lines_df, layout, version, strict_headers).rows(with_origin=True)

        def write_correlations() -> None:
            matrices = {
                family: correlation_matrix(df, columns)
                for family, columns in families.items()
            }
            version.write_table(
                "correlations", union_tables("family", matrices).coalesce(1)
            )

        def write_box_plot() -> None:
            stats_df = version.write_table(
                "box_stats", boxplot.box_stats(df, group, label)
            )
            plot_df = select_columns(df, [key, group, label])
            version.write_table(
                "box_outliers", boxplot.box_outliers(plot_df, group, label, stats_df)
            )

        def write_scatter_plots() -> None:
            points_df = charts.feature_points(
                df, [name.lower() for name in charted], label, [key]
            )
            version.write_table("scatters", points_df, partition_by=["feature"])

        run_concurrently(
            version.spark,
            lambda write: write(),
            [write_correlations, write_box_plot, write_scatter_plots],
        )
    return version
