"""Test the scans and shuffles in physical plans, which determine performance at scale."""

import re

import pytest

from coldfit.plans import (
    candidates,
    components,
    exploration,
    preparation,
    quality,
    regression,
    validation,
)
from tests.comparing import get_physical_plan


def get_shuffle_widths(plan):
    """Return the number of input columns for each shuffle in the plan."""
    return [int(width) for width in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]


@pytest.mark.parametrize(
    "query",
    [
        preparation.assemble_features,
        preparation.scale_features,
        quality.formula_mismatches,
        regression.prediction_contributions,
        regression.sample_influence,
        validation.out_of_fold_predictions,
        components.pca_reconstruction_error,
        exploration.box_outliers,
        exploration.feature_label_scatter,
        exploration.pca_scatter,
    ],
)
def test_row_level_queries_avoid_shuffles(spark, supplied_dir, capsys, query):
    plan = get_physical_plan(query(spark, supplied_dir), capsys)
    assert not get_shuffle_widths(plan) and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.table_alignment_check,
        regression.ridge_per_element_count,
        validation.residuals_by_element,
        components.attach_label,
        candidates.pca_project_candidates,
    ],
)
def test_columns_are_pruned_before_shuffles(spark, supplied_dir, capsys, query):
    assert (
        max(get_shuffle_widths(get_physical_plan(query(spark, supplied_dir), capsys)))
        <= 11
    )


@pytest.mark.parametrize(
    ("query", "width"),
    [
        (validation.kfold_split, 1),
        (exploration.repeat_measurement_spread, 2),
        (exploration.feature_label_density, 9),
        (preparation.assemble_custom, 11),
    ],
)
def test_scans_read_only_required_columns(spark, supplied_dir, capsys, query, width):
    scan_widths = re.findall(
        r"\) Scan parquet \nOutput \[(\d+)\]",
        get_physical_plan(query(spark, supplied_dir), capsys),
    )
    assert set(scan_widths) == {str(width)}


def test_preview_uses_predicate_pushdown(spark, supplied_dir, capsys):
    assert "LessThanOrEqual(sample_id" in get_physical_plan(
        preparation.preview(spark, supplied_dir), capsys
    )
