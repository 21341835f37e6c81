"""Joins that broadcast based on measured table sizes and handle data skew by salting hot keys.

Spark chooses broadcast joins based on file sizes. Sparse Parquet is twenty times smaller on disk than in
memory, so that estimate is not used for any table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import column
from coldfit.operators.columns import unique_column_name
from coldfit.sources.scratch import ScratchTable, materialize, write_scratch

BROADCAST_ROWS = 1_000_000
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
ROWS_PER_SLICE = 100_000
# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def sort_merge_join(
    left_df: DataFrame, right_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two large DataFrames without hot keys using a sort-merge join, which can spill to disk."""
    return left_df.join(right_df.hint("merge"), key, how)


def choose_join_strategy(scratch: ScratchTable) -> str:
    """Return the join hint for a scratch table. It also applies to any table of equal or smaller size."""
    return (
        "broadcast"
        if scratch.n_rows <= BROADCAST_ROWS
        and scratch.n_bytes <= BROADCAST_THRESHOLD_BYTES
        else "merge"
    )


def can_broadcast_keys(count: int) -> bool:
    """Return whether a single column of ``count`` integer keys is small enough to broadcast."""
    return count <= BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | ScratchTable,
    key: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table that has at most one row per ``key``.

    The lookup is materialized and measured unless it is already a scratch table. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise hot keys are salted, and their lookup rows are replicated for each salt value. If
    the lookup already has a per-key row count, pass that column's name as ``size`` to avoid recomputing it.
    """
    scratch = lookup if isinstance(lookup, ScratchTable) else write_scratch(lookup)
    if choose_join_strategy(scratch) == "broadcast":
        return rows.join(F.broadcast(scratch.table), key, how)

    n_salts_col, salt_col = (
        unique_column_name(base_name, rows, scratch.table)
        for base_name in ("slices", "slice")
    )
    key_counts_df = (
        scratch.table.select(column(key), column(size))
        if size
        else rows.groupBy(column(key)).count()
    )
    hot_keys_df = F.broadcast(
        materialize(_get_hot_key_salt_counts(key_counts_df)).toDF(key, n_salts_col)
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    # Salting by input partition ID spreads even exact duplicates and is deterministic across task retries.
    # Null keys never match, so they can be spread out instead of being shuffled to a single partition.
    partition_id = F.spark_partition_id().cast("long")
    salt = F.when(column(key).isNull(), partition_id).otherwise(partition_id % n_salts)
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(salt_col, salt)
    replicated_df = scratch.table.join(hot_keys_df, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return sort_merge_join(
        salted_df.drop(n_salts_col),
        replicated_df.drop(n_salts_col),
        [key, salt_col],
        how,
    ).drop(salt_col)


def _get_hot_key_salt_counts(key_counts_df: DataFrame) -> DataFrame:
    hot_keys_df = (
        key_counts_df.toDF("key", "rows")
        .filter(F.col("rows") > ROWS_PER_SLICE)
        .orderBy(F.desc("rows"))
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys_df.select(
        "key", F.ceil(F.col("rows") / ROWS_PER_SLICE).alias("slices")
    )
