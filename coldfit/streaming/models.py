"""Incrementally refit models on streaming samples, and score streaming candidates.

Each version stores the cumulative moments of all rows so far. Each micro-batch merges in its own moments and
refits, so no row is read twice and the model equals one fitted on the full dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldfit.linalg.moments import Moments
from coldfit.operators.merging import deduplicate_within_batches
from coldfit.operators.moments import compute_moments
from coldfit.operators.pca import PrincipalComponents, validate_component_count
from coldfit.operators.regression import LinearModel, Penalty, fit_moments
from coldfit.sources.outputs import Output, Version
from coldfit.sources.tables import read_parquet
from coldfit.streaming.sinks import append_to_table, publish_each_batch


def start_linear_refresh(
    samples: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a :class:`LinearModel` as ``model`` after each micro-batch."""
    return _start_refresh(
        samples,
        [*features, label],
        lambda moments: fit_moments(moments, penalty),
        output,
        interval,
    )


def start_component_refresh(
    samples: DataFrame,
    features: Sequence[str],
    n_components: int,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish :class:`PrincipalComponents`, including the scaling, as ``model`` after each micro-batch."""
    validate_component_count(n_components, features)
    return _start_refresh(
        samples,
        features,
        lambda moments: PrincipalComponents.from_moments(moments, n_components),
        output,
        interval,
    )


def start_scoring(
    candidates: DataFrame,
    model: LinearModel,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Score candidates and append one row per ``candidate_id`` to ``predictions``."""
    scored_df = model.transform(candidates).select(
        "candidate_id", "submitted_at", "material", "prediction"
    )
    deduplicated_df = deduplicate_within_batches(
        scored_df, "candidate_id"
    ).dropDuplicates(["candidate_id"])
    return append_to_table(deduplicated_df, output, "predictions", interval)


def read_predictions(output: Output) -> DataFrame:
    """Read the predictions written so far by :func:`start_scoring`."""
    return read_parquet(output.spark, f"{output.path}/predictions")


def _start_refresh(
    samples: DataFrame,
    columns: Sequence[str],
    fit: Callable[[Moments], object],
    output: Output,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(
        batch_df: DataFrame, previous: Version | None, version: Version
    ) -> None:
        previous_moments = (
            previous.load("moments", Moments) if previous else Moments.empty(columns)
        )
        moments = previous_moments + compute_moments(batch_df, columns)
        version.save("moments", moments)
        version.save("model", fit(moments))

    return publish_each_batch(samples, output, write_batch, interval)
