"""Hilbert curve sharding, which lets a filter on any of several columns skip most files.

Each column is quantised into roughly equal-frequency cells. Rows are sorted by the Hilbert index of their cells, and
the sorted table is split into contiguous ranges. All transformations use native Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import column
from coldfit.llm.ordering import prefix_sums
from coldfit.operators.columns import require_columns, unique_column_name


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``shard``, ``slot`` (a contiguous, zero-based position within the shard) and ``curve_index`` to every row.

    Shard sizes differ by at most one row. ``dimensions`` are columns of any orderable type, each binned into
    ``2 ** bits`` cells using exact counts over all rows, with nulls sorting first. Rows with the same curve index are
    ordered by ``tie_break``, nulls first, and may span shards, so hot values do not cause skew. Duplicate rows each
    get their own slot. Input columns of any type are preserved, unless they share a name with one of the three added
    columns. Empty input produces empty output.
    """
    require_columns(df, [*dimensions, *tie_break])
    if shards < 1 or not 1 <= bits <= 12 or not 1 <= bits * len(dimensions) <= 62:
        raise ValueError(
            "Sharding takes at least one shard and one dimension, with 1 to 12 bits each and 62 in all."
        )
    curve_col = unique_column_name("curve", df)
    position_col = unique_column_name("place", df)
    cells = [
        _cell_index(
            column(name),
            F.lit(bounds).cast(f"array<{df.schema[name].dataType.simpleString()}>"),
            bits,
        )
        for name, bounds in zip(dimensions, _cell_bounds(df, dimensions, 2**bits))
    ]
    indexed_df = df.withColumn(curve_col, hilbert_index(cells, bits))
    ranked_df, n_rows = prefix_sums(
        indexed_df, [curve_col, *map(column, tie_break)], position_col
    )

    shard = _integer_divide(F.col(position_col) * shards, max(n_rows, 1))
    slot = F.col(position_col) - _integer_divide(shard * n_rows + shards - 1, shards)
    new_columns = {
        "shard": shard.cast("int"),
        "slot": slot,
        "curve_index": F.col(curve_col),
    }
    return ranked_df.withColumns(new_columns).drop(curve_col, position_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard, one slot range per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with integer coordinates below ``2 ** bits`` (Skilling, 2004)."""
    steps = F.array(
        *(
            F.struct(
                F.lit(bit).alias("bit"),
                F.lit(axis).alias("axis"),
                F.lit(2**bit - 1).alias("lower"),
            )
            for bit in reversed(range(bits))
            for axis in range(len(cells))
        )
    )

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the current bit is set; otherwise swap them with the current axis's."""
        first_coord = F.get(point, 0)
        current_coord = F.get(point, step["axis"])
        is_set = F.getbit(current_coord, step["bit"]) == 1
        swap_mask = F.when(is_set, 0).otherwise(
            first_coord.bitwiseXOR(current_coord).bitwiseAND(step["lower"])
        )

        def update_coord(coord: Column, axis: Column) -> Column:
            mask = F.when((axis == 0) & is_set, step["lower"]).when(
                (axis == 0) | (axis == step["axis"]), swap_mask
            )
            return coord.bitwiseXOR(mask.otherwise(0))

        return F.transform(point, update_coord)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(
                F.getbit(F.get(point, step["axis"]), step["bit"])
            )

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps, F.array(*cells).cast("array<int>"), invert_or_swap, decode_gray_code
    )


def _cell_bounds(
    df: DataFrame, dimensions: Sequence[str], n_cells: int
) -> list[list[Any]]:
    """Return the lower bound of each cell in each dimension: the minimum value in that cell or any later one.

    Each distinct value is assigned to a cell by the midpoint of its rank range.
    """
    names = [f"value_{axis}" for axis in range(len(dimensions))]
    values = df.select(
        *(column(dimension).alias(name) for dimension, name in zip(dimensions, names))
    )
    axis = F.coalesce(
        *(F.when(F.grouping(name) == 0, i) for i, name in enumerate(names))
    )
    counts = values.groupingSets([[name] for name in names], *names).agg(
        axis.alias("axis"), F.count("*").alias("n")
    )
    cumulative, total = prefix_sums(counts, ["axis", *names], "before", weight="n")

    n_rows = max(total // len(names), 1)
    cell = _integer_divide(
        (F.col("before") % n_rows * 2 + F.col("n")) * n_cells, 2 * n_rows
    )
    minima = (
        cumulative.groupBy("axis", cell.alias("cell"))
        .agg(*(F.min(name).alias(name) for name in names))
        .collect()
    )
    bounds: list[list[Any]] = [[] for _ in names]
    for row in sorted(minima, key=lambda row: row["cell"]):
        axis_bounds = bounds[row["axis"]]
        value = row[names[row["axis"]]]
        if value is not None:
            axis_bounds.extend([value] * (row["cell"] + 1 - len(axis_bounds)))
    return bounds


def _cell_index(value: Column, bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most ``value``. Nulls map to cell 0."""
    steps = F.lit([2**bit for bit in reversed(range(bits))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda cell, step: F.when(
            F.get(bounds, cell + step) <= value, cell + step
        ).otherwise(cell),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
