"""Exact k-nearest-neighbour join for low-dimensional data, where both sides may be large.

The space is partitioned into cells with similar numbers of reference points. Each query point is first
matched within its own cell, which bounds its search radius. Only other cells within that radius, usually
none, are then searched. Each task applies the same two steps to smaller bounding boxes, so the cost per
query barely grows with the data size, and only the nearest matches are emitted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldfit.functions.folds import DEFAULT_SEED, seeded_uniform
from coldfit.linalg.arrays import to_matrix
from coldfit.linalg.split_tree import SplitTree, nearest_within
from coldfit.session import estimate_parallelism
from coldfit.sources.scratch import materialize, write_scratch

POINTS_PER_CELL = 50_000
SEEKERS_PER_TASK = 50_000
# Cap at 2**16 cells to bound the size of the tree, its sample and the slice table. Larger inputs get larger cells.
MAX_TREE_DEPTH = 16

_MIN_POINTS_PER_CELL = 256
_SAMPLES_PER_CELL = 32
_MATCHES_SCHEMA = "id bigint, point array<double>, matches array<struct<distance: double, neighbour: bigint>>"


def find_nearest_neighbours(
    query_df: DataFrame, reference_df: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` nearest ``neighbour`` ids per query ``id``, with ``rank`` (from 1) and Euclidean ``distance``.

    Both inputs must have a unique bigint ``id`` and a finite ``point`` array. Ties go to the smaller id.
    """
    # Duplicate points cannot be split across cells, so keep only the smallest ids; the rest can never be returned.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("point"), "point").orderBy("id")
    )
    candidates = write_scratch(
        reference_df.withColumn("place", duplicate_rank)
        .filter(F.col("place") <= count)
        .drop("place")
    )
    tree = _fit_split_tree(candidates.table, candidates.n_rows)
    indexed_df = candidates.table.withColumn("cell", _assign_cell(tree))

    local_query_df = query_df.select(
        "id", "point", F.lit(math.inf).alias("radius"), _assign_cell(tree).alias("cell")
    )
    local_matches_df = materialize(_search_cells(local_query_df, indexed_df, count))
    radius = F.coalesce(F.get("matches", count - 1)["distance"], F.lit(math.inf))
    nearby_cells = _find_nearby_cells(_with_bounding_boxes(tree, indexed_df), radius)
    nearby_query_df = local_matches_df.select(
        "id", "point", radius.alias("radius"), F.explode(nearby_cells).alias("cell")
    )
    return (
        local_matches_df.union(_search_cells(nearby_query_df, indexed_df, count))
        .select("id", F.inline("matches"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("id").orderBy("distance", "neighbour")
            ),
        )
        .filter(F.col("rank") <= count)
        .select("id", "rank", "neighbour", "distance")
    )


def _fit_split_tree(reference_df: DataFrame, n_rows: int) -> SplitTree:
    n_cores = estimate_parallelism(reference_df.sparkSession)
    n_cells = max(
        n_rows / POINTS_PER_CELL, min(n_cores, n_rows / _MIN_POINTS_PER_CELL), 1
    )
    depth = min(math.ceil(math.log2(n_cells)), MAX_TREE_DEPTH)
    sample_df = reference_df.filter(
        seeded_uniform("id", DEFAULT_SEED) * n_rows < _SAMPLES_PER_CELL * 2**depth
    )
    return SplitTree.fit(
        _to_point_matrix(sample_df.select("point").toArrow()["point"]), depth
    )


def _with_bounding_boxes(tree: SplitTree, indexed_df: DataFrame) -> SplitTree:
    coordinates = [F.col("point")[axis] for axis in range(tree.dimensions)]
    lower_bounds, upper_bounds = (
        F.array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max)
    )
    bounds = indexed_df.groupBy("cell").agg(lower_bounds, upper_bounds).toArrow()
    return tree.enclosing(
        bounds[0].to_numpy(), *(to_matrix(bounds[i], tree.dimensions) for i in (1, 2))
    )


def _assign_cell(tree: SplitTree) -> Column:
    @F.arrow_udf("int")
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.home(_to_point_matrix(points)))

    return find_cell("point")


def _find_nearby_cells(tree: SplitTree, radius: Column) -> Column:
    @F.arrow_udf("array<int>")
    def find_cells_in_radius(points: pa.Array, radii: pa.Array) -> pa.Array:
        point_indices, cells = tree.reached(_to_point_matrix(points), radii.to_numpy())
        return _group_into_lists(point_indices, len(points), pa.array(cells))

    return find_cells_in_radius("point", radius)


def _search_cells(
    query_df: DataFrame, reference_df: DataFrame, count: int
) -> DataFrame:
    """Find the nearest matches within each query's ``cell`` and ``radius``, salting skewed cells across tasks."""
    query_df = materialize(query_df)
    slice_counts_df = query_df.groupBy("cell").agg(
        F.ceil(F.count("*") / SEEKERS_PER_TASK).alias("slices")
    )
    slice_lookup_df = F.broadcast(
        query_df.sparkSession.createDataFrame(slice_counts_df.toArrow())
    )
    salted_df = query_df.join(slice_lookup_df, "cell").withColumn(
        "slice", F.pmod(F.xxhash64("id"), "slices")
    )
    replicated_df = reference_df.join(slice_lookup_df, "cell").select(
        F.col("cell").alias("known_cell"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("known_slice"),
        F.col("id").alias("neighbour"),
        F.col("point").alias("known_point"),
    )

    def search(queries: pa.Table, references: pa.Table) -> pa.Table:
        references = references.sort_by("neighbour")
        nearest = nearest_within(
            _to_point_matrix(queries["point"]),
            queries["radius"].to_numpy(),
            _to_point_matrix(references["known_point"]),
            count,
        )
        neighbour_ids = references["neighbour"].to_numpy()[nearest.known]
        matches = pa.StructArray.from_arrays(
            [nearest.distances, neighbour_ids], ["distance", "neighbour"]
        )
        return queries.select(["id", "point"]).append_column(
            "matches", _group_into_lists(nearest.seekers, queries.num_rows, matches)
        )

    cogrouped = salted_df.groupBy("cell", "slice").cogroup(
        replicated_df.groupBy("known_cell", "known_slice")
    )
    return cogrouped.applyInArrow(search, _MATCHES_SCHEMA)


def _to_point_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(points, len(points[0]) if len(points) else 1)


def _group_into_lists(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array
) -> pa.Array:
    """Group values into one list per parent index from 0 to ``n_lists - 1``. Indices must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
