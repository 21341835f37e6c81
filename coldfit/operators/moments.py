"""Single-pass moment aggregation used to fit every model.

Each task reduces its rows to one :class:`Moments` per group with a matrix product. Only these partial
aggregates are shuffled, and executors merge them by tree aggregation, so a skewed group costs no more
than any other. Spark's built-in aggregates would need one expression per pair of columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegerType, StructType

from coldfit.functions.folds import Folds
from coldfit.functions.numeric import column, pack_columns
from coldfit.linalg.arrays import positions_by_code, to_matrix
from coldfit.linalg.moments import Moments
from coldfit.operators.columns import require_numeric
from coldfit.session import estimate_parallelism

Summaries = Iterable[tuple[Hashable, Moments]]
Summarizer = Callable[[Iterator[pa.RecordBatch]], Summaries]

# Factor by which the number of tasks per group shrinks at each level of the merge tree.
MERGE_FAN_IN = 32
# Maximum number of summaries a task buffers before flushing, to bound memory use.
GROUPS_PER_TASK = 512


def compute_moments(
    rows: DataFrame, columns: Sequence[str], weight: str | Column | None = None
) -> Moments:
    """Compute moments over rows where all ``columns`` are finite and the weight, if given, is positive."""
    return collect_summaries(
        compute_grouped_moments(rows, columns, F.lit(0), weight), columns, 1
    )[0]


def fold_moments(
    rows: DataFrame,
    columns: Sequence[str],
    folds: Folds,
    weight: str | Column | None = None,
) -> list[Moments]:
    """Compute the moments of each fold in a single pass. See :func:`compute_moments`."""
    invalid_fold_error = F.raise_error(
        f"A fold number is null or outside 0 to {folds.count - 1}."
    )
    fold_id = F.when(folds.number.between(0, folds.count - 1), folds.number).otherwise(
        invalid_fold_error
    )
    return collect_summaries(
        compute_grouped_moments(rows, columns, fold_id.cast("int"), weight),
        columns,
        folds.count,
    )


def compute_grouped_moments(
    rows: DataFrame,
    columns: Sequence[str],
    group: Column,
    weight: str | Column | None = None,
) -> DataFrame:
    """Compute moments over the finite rows of each group, without collecting them to the driver.

    See :func:`aggregate_summaries` for the output schema.
    """
    require_numeric(rows, columns)
    is_weighted = weight is not None
    weight_cols = [column(weight).cast("double").alias("weight")] if is_weighted else []
    packed_df = rows.select(
        group.alias("group"), pack_columns(columns).alias("values"), *weight_cols
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Summaries:
        for batch in batches:
            values = to_matrix(batch["values"], len(columns))
            valid_mask = np.isfinite(values).all(axis=1)
            if is_weighted:
                weights = batch["weight"].to_numpy(zero_copy_only=False)
                valid_mask &= np.isfinite(weights) & (weights > 0)
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            for code, indices in positions_by_code(groups.indices.to_numpy()):
                valid_indices = indices[valid_mask[indices]]
                moments = Moments.of(
                    columns,
                    values[valid_indices],
                    weights[valid_indices] if is_weighted else None,
                )
                yield groups.dictionary[code].as_py(), moments

    return aggregate_summaries(
        packed_df, summarize, columns, packed_df.schema["group"].dataType
    )


def aggregate_summaries(
    rows: DataFrame,
    summarize: Summarizer,
    columns: Sequence[str],
    group_type: DataType = IntegerType(),
) -> DataFrame:
    """Run ``summarize`` over each partition's Arrow batches and merge the partial summaries by group.

    The result has one row per ``group`` with its serialised ``summary``. Empty groups are omitted.
    """
    schema = (
        StructType()
        .add("group", group_type)
        .add("lane", "integer")
        .add("summary", "binary")
    )
    arrow_schema = to_arrow_schema(schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_partial_summaries(
            (
                partial
                for batch in batches
                for partial in deserialize_summaries(batch, columns)
            ),
            arrow_schema,
        )

    summaries_df = rows.mapInArrow(
        lambda batches: _merge_partial_summaries(summarize(batches), arrow_schema),
        schema,
    )
    for n_tasks in merge_levels(estimate_parallelism(rows.sparkSession)):
        shuffled_df = summaries_df.repartition(
            "group", F.col("lane") % n_tasks
        ).sortWithinPartitions("group")
        summaries_df = shuffled_df.mapInArrow(merge, schema)
    return summaries_df


def merge_levels(n_cores: int) -> list[int]:
    """Return the number of tasks per group at each level of the merge tree, decreasing to 1."""
    levels = [1]
    while levels[0] * MERGE_FAN_IN <= n_cores:
        levels.insert(0, levels[0] * MERGE_FAN_IN)
    return levels


def collect_summaries(
    summaries_df: DataFrame, columns: Sequence[str], n_groups: int
) -> list[Moments]:
    """Collect the summaries of groups 0 to ``n_groups - 1`` to the driver."""
    moments_by_group = dict(deserialize_summaries(summaries_df.toArrow(), columns))
    return [
        moments_by_group.get(group, Moments.empty(columns)) for group in range(n_groups)
    ]


def deserialize_summaries(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> Summaries:
    """Deserialise the output of :func:`aggregate_summaries` into ``(group, moments)`` pairs."""
    for group, payload in zip(table["group"], table["summary"]):
        yield group.as_py(), Moments.from_bytes(columns, payload.as_py())


def _merge_partial_summaries(
    partials: Summaries, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    totals: dict[Hashable, Moments] = {}

    def serialize_totals() -> pa.RecordBatch:
        partition_ids = [TaskContext.get().partitionId()] * len(totals)
        payloads = [total.to_bytes() for total in totals.values()]
        return pa.record_batch([list(totals), partition_ids, payloads], schema=layout)

    for group, partial in partials:
        if not partial.count:
            continue
        # NaN != NaN, so normalise NaN keys to a single object to make them share a dictionary entry.
        group = group if group == group else math.nan
        if group not in totals and len(totals) == GROUPS_PER_TASK:
            yield serialize_totals()
            totals.clear()
        totals[group] = totals[group] + partial if group in totals else partial
    if totals:
        yield serialize_totals()
