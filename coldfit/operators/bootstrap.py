"""Bootstrap standard errors for regression coefficients, with all replicates computed in one pass.

Rows are assigned to random buckets by a hash of their key, and each replicate samples buckets with
replacement (Chamandy et al., 2012). Buckets are as independent as their rows, so this estimates the same
errors as resampling rows, while computing each row's cross-products once instead of once per replicate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.functions.folds import DEFAULT_SEED, hashed_folds
from coldfit.functions.numeric import pack_columns
from coldfit.linalg.arrays import finite_rows, positions_by_code
from coldfit.linalg.moments import Moments
from coldfit.operators.columns import require_numeric
from coldfit.operators.moments import Summaries, aggregate_summaries
from coldfit.operators.regression import Penalty, fit_summaries
from coldfit.sources.local import create_report_df

BUCKETS = 1024
# Z-score for a two-sided 95% normal confidence interval.
INTERVAL_Z_SCORE = 1.96


def bootstrap_errors(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    penalty: Penalty,
    replicates: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each feature's ``coefficient`` on all finite rows, bootstrap ``std_error`` and 95% confidence interval."""
    columns = [*features, label]
    require_numeric(df, columns)

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Summaries:
        bucket_sums = None
        for batch in batches:
            values, finite_mask = finite_rows(batch["values"], len(columns))
            if len(values):
                bucket_sums = bucket_sums or _BucketSums(
                    columns, origin=values.mean(axis=0)
                )
                bucket_sums.add(values, batch["bucket"].to_numpy()[finite_mask])
        if bucket_sums:
            # Every task derives the same weights from the seed. Replicate 0 uses each bucket once, giving the full fit.
            weights = np.random.default_rng(seed).multinomial(
                BUCKETS, np.full(BUCKETS, 1 / BUCKETS), replicates
            )
            yield from bucket_sums.replicates(np.vstack([np.ones(BUCKETS), weights]))

    packed = df.select(
        hashed_folds(key, BUCKETS, seed).number.alias("bucket"),
        pack_columns(columns).alias("values"),
    )
    fits = fit_summaries(
        aggregate_summaries(packed, summarize_partition, columns), columns, penalty
    )
    coefficient = F.col("coefficient")
    margin = INTERVAL_Z_SCORE * F.col("std_error")
    estimates = fits.groupBy("feature").agg(
        F.max(F.when(F.col("group") == 0, coefficient)).alias("coefficient"),
        F.stddev_samp(F.when(F.col("group") > 0, coefficient)).alias("std_error"),
    )
    return (
        create_report_df(df.sparkSession, "feature string", zip(features))
        .join(estimates, "feature", "left")
        .fillna({"coefficient": 0.0})
        .withColumns({"ci_low": coefficient - margin, "ci_high": coefficient + margin})
    )


class _BucketSums:
    """Per-bucket partial aggregates for the rows of one task.

    Rows are centred on a common ``origin`` and prefixed with a constant 1. A single ``products`` matrix
    then holds a bucket's count, sums and cross-products, so buckets can be merged by addition.
    """

    def __init__(self, columns: Sequence[str], origin: np.ndarray) -> None:
        self.columns, self.origin = tuple(columns), origin
        self.products = np.zeros((BUCKETS, len(columns) + 1, len(columns) + 1))
        self.low = np.full((BUCKETS, len(columns)), np.inf)
        self.high = np.full((BUCKETS, len(columns)), -np.inf)

    def add(self, values: np.ndarray, buckets: np.ndarray) -> None:
        shifted = np.column_stack([np.ones(len(values)), values - self.origin])
        for bucket, row_indices in positions_by_code(buckets):
            bucket_rows = shifted[row_indices]
            self.products[bucket] += bucket_rows.T @ bucket_rows
            self.low[bucket] = np.minimum(
                self.low[bucket], values[row_indices].min(axis=0)
            )
            self.high[bucket] = np.maximum(
                self.high[bucket], values[row_indices].max(axis=0)
            )

    def replicates(self, weights: np.ndarray) -> Summaries:
        """Yield this task's partial moments per replicate. Replicate i samples bucket j ``weights[i, j]`` times."""
        for replicate, total in enumerate(np.tensordot(weights, self.products, axes=1)):
            count = total[0, 0]
            sums = total[0, 1:]
            is_sampled = weights[replicate] > 0
            if count:
                low = self.low[is_sampled].min(axis=0)
                high = self.high[is_sampled].max(axis=0)
                mean = np.clip(self.origin + sums / count, low, high)
                scatter = total[1:, 1:] - np.outer(sums, sums) / count
                yield replicate, Moments(
                    self.columns, int(count), count, mean, scatter, low, high
                )
