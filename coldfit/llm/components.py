"""Distributed and in-memory connected components for graphs with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.operators.joins import lookup_join
from coldfit.sources.scratch import ScratchTable, write_scratch


def connected_components(edges_df: DataFrame) -> ScratchTable:
    """Map each connected ``node`` to its ``component``, the smallest reachable id. Root nodes have no row.

    ``edges_df`` has two id columns; self-loops and nulls are ignored. In each iteration, every node takes its smallest
    neighbour as its parent, parent edges are shortcut to grandparents, and all other edges move to the parents of
    their endpoints (Liu and Tarjan, 2019). The edge count never grows, path lengths halve, and high-degree nodes are
    aggregated or split like any other skewed key.
    """
    endpoints = [F.col(name) for name in edges_df.columns]
    edges = write_scratch(_orient_edges(edges_df, *endpoints).distinct())
    while True:
        parents = write_scratch(
            edges.table.groupBy("node").agg(F.min("lower").alias("component"))
        )
        joined_df = with_component(
            with_component(edges.table, parents, "node", "parent"),
            parents,
            "lower",
            "above",
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        is_changed = ~is_parent_edge | (F.col("above") != F.col("lower"))
        if joined_df.filter(is_changed).count() == 0:
            edges.discard()
            return parents
        next_edges = write_scratch(_orient_edges(joined_df, src, F.col("above")))
        edges.discard()
        parents.discard()
        edges = next_edges


def with_component(
    df: DataFrame, components: ScratchTable, key: str, output_col: str = "component_id"
) -> DataFrame:
    """Add each row's component id by joining on ``key``. An unmatched id is its own component."""
    lookup = components._replace(table=components.table.toDF(key, output_col))
    return lookup_join(df, lookup, key, "left").withColumn(
        output_col, F.coalesce(output_col, key)
    )


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components of each index pair in place (union-find). Each label is its component's smallest index."""
    while (is_disjoint := labels[src] != labels[dst]).any():
        src = labels[src[is_disjoint]]
        dst = labels[dst[is_disjoint]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels[:] = grandparents


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
