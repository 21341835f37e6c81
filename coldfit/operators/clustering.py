"""K-means clustering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.errors import ConvergenceError
from coldfit.functions.folds import DEFAULT_SEED
from coldfit.functions.numeric import column, finite_or_null, pack_columns
from coldfit.sources.scratch import materialize, write_scratch

MOST_STARTS, MOST_ITERATIONS = 5, 200


def cluster_points(
    df: DataFrame,
    features: Sequence[str],
    n_clusters: int,
    label: str,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on finite points, producing ``n_clusters`` clusters if there are enough distinct points.

    Returns the points with their ``cluster_no`` and ``squared_distance`` to the centroid, and a per-cluster
    summary with the centroid (``center``), the row count (``n``) and the mean of the finite labels.
    Raises :class:`ConvergenceError` if every initialization fails to converge or leaves a cluster empty.
    """
    df = materialize(df)
    for assigned_df in _iter_converged_runs(df, features, n_clusters, seed):
        summary_scratch = write_scratch(
            assigned_df.groupBy("cluster_no").agg(
                F.array(*(F.avg(column(name)) for name in features)).alias("center"),
                F.count("*").alias("n"),
                F.avg(finite_or_null(label)).alias(f"mean_{label}"),
            )
        )
        n_found = summary_scratch.n_rows
        if (
            n_found == n_clusters
            or n_found
            == df.select(pack_columns(features)).distinct().limit(n_clusters).count()
        ):
            break
        summary_scratch.discard()
    else:
        raise ConvergenceError(
            f"None of {MOST_STARTS} starts gave {n_clusters} clusters in {MOST_ITERATIONS} steps."
        )
    summary_df = summary_scratch.table
    diffs = [column(name) - F.col("center")[i] for i, name in enumerate(features)]
    # Safe to broadcast: there is one centroid per cluster, regardless of the input size.
    joined_df = assigned_df.join(
        F.broadcast(summary_df.select("cluster_no", "center")), "cluster_no"
    )
    return (
        joined_df.withColumn(
            "squared_distance", sum(diff * diff for diff in diffs)
        ).drop("center"),
        summary_df,
    )


def _iter_converged_runs(
    df: DataFrame, features: Sequence[str], n_clusters: int, seed: int
) -> Iterator[DataFrame]:
    """Yield the cluster assignments of each run that converges. A run may occasionally leave a cluster empty."""
    has_variance = df.agg(
        *(F.min(column(name)) < F.max(column(name)) for name in features)
    ).first()
    if not any(has_variance):
        yield df.withColumn("cluster_no", F.lit(0))
        return
    vectors_df = df.withColumn("_point", array_to_vector(pack_columns(features)))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster_no",
        k=n_clusters,
        maxIter=MOST_ITERATIONS,
        tol=1e-3,
    )
    for attempt in range(MOST_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors_df)
        if model.summary.numIter < MOST_ITERATIONS:
            yield model.transform(vectors_df).drop("_point")
