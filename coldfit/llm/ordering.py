"""Global row numbers and prefix sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldfit.operators.columns import unique_column_name
from coldfit.sources.local import create_report_df
from coldfit.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> tuple[DataFrame, int]:
    """Add ``output_col``: the exclusive prefix sum of the integer column ``weight``, or by default the 0-based row number.

    Also returns the grand total. The rows are range-partitioned, sorted and materialized, which keeps the partitions
    stable if an executor is lost. Only one total per partition is collected. Ties in ``order_by`` are broken by input
    partition id, so a large group of tied rows can be spread across partitions.
    """
    salt_col, partition_col, offset_col = (
        unique_column_name(stem, df) for stem in ("reader", "range", "base")
    )
    partitioned = (
        df.withColumn(salt_col, F.spark_partition_id())
        .repartitionByRange(*order_by, salt_col)
        .drop(salt_col)
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    indexed = indexed.withColumn(partition_col, F.shiftright(output_col, _ROW_BITS))

    totals = dict(
        sorted(indexed.groupBy(partition_col).agg(F.sum(weight or F.lit(1))).collect())
    )
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    joined = indexed.join(
        F.broadcast(
            create_report_df(
                df.sparkSession, f"{partition_col} long, {offset_col} long", offsets
            )
        ),
        partition_col,
    )
    if weight:
        local_sum = F.sum(weight).over(
            Window.partitionBy(partition_col).orderBy(output_col)
        ) - F.col(weight)
    else:
        local_sum = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return joined.withColumn(output_col, F.col(offset_col) + local_sum).drop(
        partition_col, offset_col
    ), sum(totals.values())
