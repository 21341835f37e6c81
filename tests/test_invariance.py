"""Test that query results are invariant to input changes that should not affect them."""

import pytest

from coldfit.datasets import COMPOSITIONS, LABEL, PROPERTIES
from coldfit.plans import components, exploration, preparation, regression, validation
from coldfit.sources.tables import table_path
from tests import brute_force as brute
from tests.comparing import assert_rows_equal, to_pandas


@pytest.fixture(scope="module")
def restated_dir(awkward_dir, tmp_path_factory):
    """Write the same samples with rows shuffled, the label as the first column and features rescaled."""
    directory = tmp_path_factory.mktemp("restated")
    for dataset in (PROPERTIES, COMPOSITIONS):
        rows = brute.table(awkward_dir, dataset.table).sample(frac=1, random_state=0)
        rows[dataset.features] *= [
            10.0 ** (i % 7 - 3) for i in range(len(dataset.features))
        ]
        rows[[LABEL, *rows.columns.drop(LABEL)]].to_parquet(
            table_path(directory, dataset.table), index=False
        )
    return str(directory)


@pytest.mark.parametrize(
    ("query", "unchanged"),
    [
        (regression.ridge_fit, ["feature", "std_coefficient", "intercept"]),
        (regression.lasso_fit, ["feature", "std_coefficient", "intercept"]),
        (regression.lr_coefficients_ranked, ["feature", "std_rank"]),
        (validation.kfold_split, ["sample_id", "fold"]),
        (
            validation.cv_grid_search,
            ["reg_param", "elastic_net_param", "mean_r2", "is_best"],
        ),
        (components.pca_loadings_ranked, ["component", "feature", "loading", "rank"]),
        (exploration.variance_inflation, ["feature", "vif"]),
        (exploration.scatter_sample, ["sample_id", "weight"]),
    ],
)
def test_invariant_to_feature_scale_row_order_and_label_position(
    spark, awkward_dir, restated_dir, query, unchanged
):
    assert_rows_equal(
        query(spark, restated_dir).select(*unchanged),
        to_pandas(query(spark, awkward_dir)),
        unchanged[:2],
    )


def test_label_in_first_column_is_excluded_from_features(spark, restated_dir):
    sizes = (
        preparation.split_label(spark, restated_dir)
        .selectExpr("size(features)")
        .distinct()
    )
    assert sizes.collect() == [(len(COMPOSITIONS.features),)]


def test_out_of_fold_predictions_have_no_label_leakage(spark, awkward_dir, tmp_path):
    rows = brute.table(awkward_dir, PROPERTIES.table)
    rows.loc[rows["sample_id"] % 5 == 3, LABEL] *= -7
    rows.to_parquet(table_path(tmp_path, PROPERTIES.table))
    before, after = (
        validation.out_of_fold_predictions(spark, directory)
        .where("fold = 3")
        .select("sample_id", "prediction")
        for directory in (awkward_dir, str(tmp_path))
    )
    assert_rows_equal(after, to_pandas(before))
