"""Test that every query on empty tables either returns a result without NaNs or raises a clear error."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from coldfit import datasets, plans
from coldfit.errors import FoldError

NEED_SCORABLE_FOLDS = {
    "property_regression_job",
    "composition_regression_job",
    "full_study_job",
    "cv_grid_search",
    "cv_custom_estimator",
    "property_family_ablation",
}


@pytest.fixture(scope="module")
def empty_dir(supplied_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    dataset_tables = [
        name
        for dataset in datasets.DATASETS
        for name in (dataset.table, dataset.lines_table)
    ]
    for name in [
        *dataset_tables,
        datasets.CANDIDATES_TABLE,
        datasets.READINGS_TABLE,
        datasets.ELEMENTS_TABLE,
    ]:
        pq.write_table(
            pq.read_schema(f"{supplied_dir}/{name}.parquet").empty_table(),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize("name", plans.catalog())
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in NEED_SCORABLE_FOLDS:
        with pytest.raises(FoldError):
            plans.catalog()[name](spark, empty_dir)
        return
    for values in plans.catalog()[name](spark, empty_dir).toArrow().columns:
        assert not (
            pa.types.is_floating(values.type) and pc.any(pc.is_nan(values)).as_py()
        )
