"""Random forest regression, used as a nonlinear benchmark for linear models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from coldfit.functions.folds import DEFAULT_SEED
from coldfit.functions.numeric import all_finite, column
from coldfit.operators.columns import require_numeric

_ROWS_PER_TASK = 250_000
_MIN_PARTITIONS = 8


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    trees: int = 12,
    depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> PipelineModel | None:
    """Fit a random forest on the rows with finite features and label, or return ``None`` if there are none.

    The model's first stage holds the feature names. A forest trains all its trees together, one level per pass,
    whereas boosting needs separate passes for each tree. Spark's bootstrap sampling depends on row position, so
    rows are first repartitioned and sorted by their unique ``key``. This makes the model independent of the
    file layout and of any filtered-out rows.
    """
    require_numeric(rows, [*features, label])
    valid_df = rows.filter(all_finite([*features, label]))
    n_valid = valid_df.count()
    if not n_valid:
        return None
    forest = RandomForestRegressor(
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=forest.getFeaturesCol()
    )
    vectors_df = assembler.transform(valid_df).select(
        column(key), column(label), forest.getFeaturesCol()
    )
    n_partitions = max(math.ceil(n_valid / _ROWS_PER_TASK), _MIN_PARTITIONS)
    sorted_df = vectors_df.repartition(n_partitions, column(key)).sortWithinPartitions(
        column(key)
    )
    return PipelineModel([assembler, forest.fit(sorted_df)])
