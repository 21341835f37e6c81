"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The top of the tree is handled in Spark. Each distinct vector is assigned to its nearest centre and to one of that
centre's concentric shells, whose radii halve towards the centre. A vector skips the shells that are out of range and
counts those that are fully in range without pairwise comparison, so a tight cluster of any size takes linear work. The
remaining shells are searched in bounded tiles: each task builds one cover tree for a tile of query vectors (visitors)
and one for a tile of shell members (hosts), and traverses the two together.

Pruning depends on how clustered the vectors are. If they are spread uniformly over many dimensions, nothing can be
pruned and the work is quadratic in the number of vectors, though it is still distributed over bounded tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.llm.components import (
    connected_components,
    union_components,
    with_component,
)
from coldfit.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
    assign_centres,
)
from coldfit.operators.joins import lookup_join
from coldfit.sources.local import from_local
from coldfit.sources.scratch import materialize, materialize_and_clean_up

VECTORS_PER_TILE = 4096
# Maximum number of vectors sampled as candidate centres. The choice of centres affects performance, not the result.
MAX_CENTRES = 4096
_SHELLS_PER_CENTRE, _VECTORS_PER_STEP = 16, 256
_MATCHES_SCHEMA = "digest string, vec_id long, n_close long, linked_to long"


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    Only vectors of the same dimension are compared. A vector that is null, empty, zero or has a null or non-finite
    element has no links. A row with a null id has none either; it is kept and has a null component. Duplicate rows
    link to each other, and rows that share an id share a component. Other columns are ignored, and empty input gives
    an empty result.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold is a cosine between -1 and 1, both excluded.")

    def build_groups() -> DataFrame:
        hashed = vectors.select(
            F.col("vec_id").cast("long"),
            "embedding",
            _embedding_digest().alias("digest"),
        )
        by_digest = hashed.filter(F.col("digest").isNotNull()).groupBy("digest")
        points = materialize(
            by_digest.agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("weight"),
                F.first("embedding").alias("embedding"),
            )
        )
        dim_counts = points.groupBy(F.size("embedding")).count().collect()
        per_dim = [
            _find_matches(points.filter(F.size("embedding") == dim), count, threshold)
            for dim, count in dim_counts
        ]
        matches = materialize(
            reduce(
                DataFrame.union,
                per_dim or [vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA)],
            )
        )

        totals = matches.groupBy("digest").agg(
            F.min("vec_id").alias("first"), F.sum("n_close").alias("n_close")
        )
        counts = materialize(
            lookup_join(
                hashed.drop("embedding"),
                totals.filter(F.col("n_close") > 1),
                "digest",
                "left",
            )
        )
        edges = matches.select("vec_id", "linked_to").union(
            counts.select("vec_id", "first")
        )
        return with_component(counts, connected_components(edges), "vec_id").select(
            "vec_id",
            F.coalesce(F.col("n_close") - 1, F.lit(0)).alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )

    return materialize_and_clean_up(build_groups).table


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row has a null id or an invalid embedding."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.concat_ws(
            ":", *(F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in range(2))
        ),
    )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    points = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale to avoid overflow or underflow when squaring. Scaling by a power of two loses no precision.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _iter_vector_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTORS_PER_STEP):
            chunk = batch.slice(offset, _VECTORS_PER_STEP)
            yield chunk, _unit_vectors(chunk["embedding"])


def _find_matches(points: DataFrame, n_points: int, threshold: float) -> DataFrame:
    """Return each point's component edges, with partial counts summing to the weight in range, its own included."""
    radius = float(chord_distance(threshold))
    sample = points.orderBy(F.xxhash64("digest")).limit(
        min(MAX_CENTRES, math.ceil(n_points / VECTORS_PER_TILE / 2))
    )
    sample_vectors = _unit_vectors(
        sample.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    centres = sample_vectors[np.unique(assign_centres(sample_vectors, radius))]

    assigned = materialize(_assign_shells(points, centres, radius))
    shells = (
        assigned.groupBy("shell")
        .agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.sum("weight").alias("shell_weight"),
            F.min("vec_id").alias("shell_first"),
            F.ceil(F.count("*") / VECTORS_PER_TILE).alias("host_tiles"),
        )
        .toArrow()
    )
    routed = materialize(_with_routes(assigned, centres, shells, radius))
    # Every table broadcast from here on has at most one row per shell.
    shells_df = F.broadcast(from_local(points.sparkSession, shells))
    return _match_partial_shells(routed, shells_df, threshold).union(
        _count_covered_shells(routed, shells_df)
    )


def _assign_shells(points: DataFrame, centres: np.ndarray, radius: float) -> DataFrame:
    """Add each point's ``distance`` to its nearest centre and the ``shell`` it falls in."""
    outer_radii = (
        radius / 4 * 2.0 ** np.arange(_SHELLS_PER_CENTRE - 1) - 2 * DISTANCE_TOLERANCE
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, unit_vectors in _iter_vector_batches(batches):
            cosines = unit_vectors @ centres.T
            distances = chord_distance(cosines.max(axis=1))
            shell_ids = cosines.argmax(axis=1) * _SHELLS_PER_CENTRE + np.searchsorted(
                outer_radii, distances
            )
            yield chunk.append_column("shell", pa.array(shell_ids)).append_column(
                "distance", pa.array(distances)
            )

    new_columns = {"shell": F.lit(0).cast("long"), "distance": F.lit(0.0)}
    return points.mapInArrow(assign_batches, points.withColumns(new_columns).schema)


def _with_routes(
    points: DataFrame, centres: np.ndarray, shells: pa.Table, radius: float
) -> DataFrame:
    """Add the shells fully in range of each point (``covers``) and those that need to be searched (``visits``).

    Pairs across two shells are handled by the points of the wider shell, which may cover the narrower one entirely.
    """
    shells = shells.sort_by([("outer", "ascending"), ("shell", "ascending")])
    shell_ids, inner, outer = (
        shells[name].to_numpy() for name in ("shell", "inner", "outer")
    )
    centre_ids = shell_ids // _SHELLS_PER_CENTRE
    ranks = np.zeros(shell_ids.max() + 1, int)
    ranks[shell_ids] = np.arange(len(shell_ids))

    def to_shell_lists(mask: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()), shell_ids[np.nonzero(mask)[1]]
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, unit_vectors in _iter_vector_batches(batches):
            own_shells = chunk["shell"].to_numpy()
            own_centres = centres[own_shells // _SHELLS_PER_CENTRE]
            cosines = (unit_vectors @ centres.T)[:, centre_ids]
            distances = chord_distance(cosines)
            eligible = ranks[shell_ids] <= ranks[own_shells, None]
            in_range = (distances - outer <= radius + DISTANCE_TOLERANCE) & (
                inner - distances <= radius + DISTANCE_TOLERANCE
            )
            # Prune further: another centre's points lie beyond the hyperplane that bisects the two centres.
            margin = (unit_vectors * own_centres).sum(axis=1, keepdims=True) - cosines
            in_range &= (
                margin
                <= radius * chord_distance(own_centres @ centres.T)[:, centre_ids]
                + DISTANCE_TOLERANCE
            )
            covered = distances + outer < radius - DISTANCE_TOLERANCE
            covers = to_shell_lists(eligible & covered)
            visits = to_shell_lists(eligible & in_range & ~covered)
            yield chunk.append_column("covers", covers).append_column("visits", visits)

    new_columns = dict.fromkeys(["covers", "visits"], F.lit(None).cast("array<long>"))
    return points.mapInArrow(route_batches, points.withColumns(new_columns).schema)


def _explode_routes(routed: DataFrame, route_col: str) -> DataFrame:
    """Return one row per point and target shell. ``gives`` is its weight, or 0 in its own shell to count pairs once."""
    exploded = routed.select(
        "digest",
        "vec_id",
        "weight",
        "embedding",
        "shell",
        F.explode(route_col).alias("target"),
    )
    contribution = F.when(F.col("target") == F.col("shell"), 0).otherwise(
        F.col("weight")
    )
    return exploded.select(
        "digest",
        "vec_id",
        contribution.alias("gives"),
        "embedding",
        F.col("target").alias("shell"),
    )


def _count_covered_shells(routed: DataFrame, shells: DataFrame) -> DataFrame:
    covering = _explode_routes(routed, "covers")
    incoming_weights = F.broadcast(
        covering.groupBy("shell").agg(F.sum("gives").alias("received"))
    )
    covering_matches = covering.join(shells, "shell").select(
        "digest", "vec_id", "shell_weight", "shell_first"
    )
    covered = routed.join(incoming_weights, "shell").join(shells, "shell")
    return covering_matches.union(
        covered.select("digest", "vec_id", "received", "shell_first")
    )


def _match_partial_shells(
    routed: DataFrame, shells: DataFrame, threshold: float
) -> DataFrame:
    visitors = _explode_routes(routed, "visits")
    hosts = routed.withColumnRenamed("weight", "gives")
    tile_counts = F.broadcast(
        visitors.groupBy("shell").agg(
            F.ceil(F.count("*") / VECTORS_PER_TILE).alias("visitor_tiles")
        )
    )

    def assign_tiles(points: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            points.join(tile_counts, "shell")
            .join(shells, "shell")
            .select(
                *visitors.columns,
                F.lit(side == "host").alias("is_host"),
                F.pmod(F.xxhash64("digest"), f"{side}_tiles").alias(f"{side}_tile"),
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                    f"{other_side}_tile"
                ),
            )
        )

    def match_tiles(tile_pair: pa.Table) -> pa.Table:
        return _match_tile_pair(tile_pair, threshold)

    tile_pairs = assign_tiles(visitors, "visitor", "host").unionByName(
        assign_tiles(hosts, "host", "visitor")
    )
    return tile_pairs.groupBy("shell", "visitor_tile", "host_tile").applyInArrow(
        match_tiles, _MATCHES_SCHEMA
    )


def _match_tile_pair(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Count and link the visitor-host pairs that meet the threshold, working on pairs of cover tree nodes."""
    tile_pair = tile_pair.sort_by("vec_id")
    embeddings = tile_pair["embedding"]
    weights = tile_pair["gives"].to_numpy()
    sides = [
        np.flatnonzero(tile_pair["is_host"].to_numpy() == is_host)
        for is_host in (False, True)
    ]
    n_close = np.zeros(len(tile_pair), np.int64)
    labels = np.arange(len(tile_pair))
    if all(map(len, sides)):
        trees = [
            CoverTree(_unit_vectors(embeddings.take(side).combine_chunks()))
            for side in sides
        ]
        totals = [tree.totals(weights[side]) for tree, side in zip(trees, sides)]
        node_counts, node_matched = (
            [np.zeros(len(total), dtype) for total in totals]
            for dtype in (np.int64, bool)
        )
        for nodes in find_close_node_pairs(*trees, threshold):
            union_components(
                labels,
                *(
                    side[tree.centres[ids]]
                    for side, tree, ids in zip(sides, trees, nodes)
                ),
            )
            for this_side, other_side in ((0, 1), (1, 0)):
                np.add.at(
                    node_counts[this_side],
                    nodes[this_side],
                    totals[other_side][nodes[other_side]],
                )
                node_matched[this_side][nodes[this_side]] = True
        for side, tree, counts, is_matched in zip(
            sides, trees, node_counts, node_matched
        ):
            n_close[side] += counts[: len(side)]
            for node in np.flatnonzero(is_matched[len(side) :]) + len(side):
                members = side[tree.members[node]]
                n_close[members] += counts[node]
                union_components(labels, members, np.full_like(members, members[0]))
    point_counts = tile_pair.select(["digest", "vec_id"]).append_column(
        "n_close", pa.array(n_close)
    )
    matches = point_counts.append_column("linked_to", tile_pair["vec_id"].take(labels))
    return matches.filter((n_close > 0) | (labels != np.arange(len(tile_pair))))
