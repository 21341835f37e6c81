"""Deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldfit.functions.numeric import column
from coldfit.operators.columns import select_columns, unique_column_name
from coldfit.operators.joins import can_broadcast_keys, choose_join_strategy
from coldfit.sources.scratch import ScratchTable, write_scratch


def get_first_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_col = unique_column_name("place", df)
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(column(key)).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` sends every copy of a row to the same task. Running this first limits
    the skew to one copy per batch, however often the row is repeated.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate, df.schema)


def write_matched_keys(
    target_df: DataFrame, changes_df: DataFrame, key: str, n_changes: int | None = None
) -> ScratchTable:
    """Write the target keys that also appear in ``changes_df``, which may contain duplicates, to a scratch table.

    Only keys are read and shuffled. If they are integers and ``n_changes`` is known to be small, nothing is shuffled.
    """
    keys_df = changes_df.select(column(key))
    use_broadcast = n_changes is not None and can_broadcast_keys(n_changes)
    lookup_df = (
        F.broadcast(keys_df) if use_broadcast else keys_df.distinct().hint("merge")
    )
    return write_scratch(
        target_df.select(column(key)).join(lookup_df, key, "left_semi")
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    matched_keys: ScratchTable | None = None,
) -> DataFrame:
    """Upsert whole rows by ``key`` and add an ``outcome`` column: kept, updated or inserted.

    Both inputs must have one row per key. Unless supplied, ``matched_keys`` is computed by :func:`write_matched_keys`.
    If few keys match, they are broadcast and the target rows are not shuffled, however many rows are inserted.
    """
    matched_keys = matched_keys or write_matched_keys(target_df, changes_df, key)
    match_col = unique_column_name("match", target_df)
    keys_df = matched_keys.table.toDF(match_col).hint(
        choose_join_strategy(matched_keys)
    )
    unchanged_df = target_df.join(
        keys_df, column(key) == F.col(match_col), "left_anti"
    ).withColumn("outcome", F.lit("kept"))
    upserts_df = select_columns(changes_df, target_df.columns).join(
        keys_df, column(key) == F.col(match_col), "left"
    )
    outcome = F.when(F.col(match_col).isNull(), "inserted").otherwise("updated")
    merged_df = unchanged_df.unionByName(
        upserts_df.withColumn("outcome", outcome).drop(match_col)
    )
    return select_columns(merged_df, [*target_df.columns, "outcome"])
