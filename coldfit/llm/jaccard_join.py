"""Exact Jaccard self-join and near-duplicate grouping of documents on word shingles, using count-vector R-trees.

1. Deduplicate documents with identical shingle sets.
2. Split the sets into blocks by prefix filtering, since no single tree could hold a corpus. Similar sets must share one
   of their rarest shingles, and sets that share one go to the block of the first document containing it (the leader).
3. Index each block's count vectors in an R-tree, which yields the candidate pairs that pass the overlap bound.
4. Only then shuffle the texts: those connected by candidate pairs go to one task, which verifies the pairs against the
   actual sets and skips any pair whose documents are already connected.

An oversized block is split into overlapping tiles, which connects a near-duplicate group of any size in linear work.
Members outside its largest component are then compared with every tile, so no link between components is missed.

Link counting can use neither optimisation: it compares every pair of tiles and verifies every candidate pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from coldfit.llm.batches import map_to_rows
from coldfit.llm.components import (
    connected_components,
    union_components,
    with_component,
)
from coldfit.llm.count_tree import is_similar, find_candidate_pairs
from coldfit.llm.shingles import (
    counter_indexes,
    pack_counts,
    shingle_frequencies,
    shingle_sets,
    unpack_counts,
)
from coldfit.llm.texts import sanitized_text
from coldfit.operators.columns import select_columns, unique_column_name
from coldfit.operators.joins import sort_merge_join, lookup_join
from coldfit.operators.merging import get_first_row_per_key
from coldfit.sources.scratch import (
    ScratchTable,
    materialize,
    materialize_and_clean_up,
    write_scratch,
)

DOCUMENTS_PER_TILE = 128
SHINGLES_PER_TILE = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking documents whose ``width``-word shingle sets have at least the given Jaccard ``similarity``.

    The other settings affect performance but never the result: count vectors have ``2 ** group_bits`` dimensions, and
    shingle frequencies are estimated with ``2 ** frequency_bits`` counters.
    """

    width: int = 5
    similarity: float = 0.8
    group_bits: int = 8
    frequency_bits: int = 22

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles have at least one word, and a similarity is above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.similarity).limit_denominator(10**6)


def similar_groups(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    A-Z is lower-cased, words are split on ASCII whitespace, and shingles are compared by 64-bit hash. A text shorter
    than the shingle width forms one shingle. A null or blank text has no shingles and no links. A row with a null id
    has no links and a null component. Rows that share an id form one document with the links of all their texts.
    Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """

    def build_groups() -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        profiles = materialize(_build_profiles(texts, config))
        sets, duplicate_edges = _deduplicate_sets(
            profiles.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        )
        components = _find_components(sets, duplicate_edges, texts, config)
        return with_component(
            profiles.select("doc_id", F.col("size").alias("n_shingles")),
            components,
            "doc_id",
        )

    return materialize_and_clean_up(build_groups).table


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`similar_groups`, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    keep_col = unique_column_name("leads", docs)

    def find_duplicate_ids() -> DataFrame:
        groups = similar_groups(docs, config).filter(F.col("doc_id").isNotNull())
        id_counts = groups.groupBy(
            "doc_id", (F.col("doc_id") == F.col("component_id")).alias(keep_col)
        ).count()
        return id_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")

    flagged = lookup_join(
        docs, materialize_and_clean_up(find_duplicate_ids), "doc_id", "left"
    )
    deduplicated = get_first_row_per_key(
        flagged.filter(F.col(keep_col)), "doc_id", [F.asc_nulls_last("text")]
    )
    return select_columns(
        flagged.filter(F.col(keep_col).isNull()).unionByName(deduplicated), docs.columns
    )


def link_counts(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each input row's ``doc_id`` and ``n_links``, the exact number of other rows linked to it.

    Links are defined as in :func:`similar_groups`, so a row with a null id or no words has none. Duplicate rows and
    rows that share an id count separately. Identical sets are compared once and weighted by their row count, but the
    work is quadratic in the size of a group of distinct near-duplicates. Other columns are ignored, and empty input
    gives an empty result.
    """

    def count_links() -> DataFrame:
        keyed = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        keyed = keyed.withColumn(
            "key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("text"))
        )
        # Ids may not be unique, so the join identifies each text by its hash.
        texts = keyed.filter(F.col("key").isNotNull()).select(
            F.col("key").alias("doc_id"), "text"
        )
        sets, duplicate_edges = _deduplicate_sets(
            materialize(_build_profiles(texts, config)).filter(F.col("size") > 0)
        )
        key_to_set = duplicate_edges.select(
            F.col("doc_id").alias("key"), F.coalesce("first", "doc_id").alias("one")
        )
        key_counts = materialize(key_to_set.groupBy("key", "one").count())
        weights = key_counts.groupBy(F.col("one").alias("other")).agg(
            F.sum("count").alias("n_rows")
        )

        pairs = _verified_pairs(_all_tile_pairs(sets, config), sets, texts, config)
        edges = pairs.union(pairs.select("other", "one")).union(
            weights.select("other", "other")
        )
        totals = (
            lookup_join(edges, weights, "other")
            .groupBy("one")
            .agg((F.sum("n_rows") - 1).alias("n_links"))
        )
        links_per_key = lookup_join(
            key_counts, totals.filter(F.col("n_links") > 0), "one"
        ).select("key", "n_links")
        joined = lookup_join(keyed.drop("text"), links_per_key, "key", "left")
        return joined.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))

    return materialize_and_clean_up(count_links).table


def _build_profiles(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Compute the size, digest, count vector and prefix (rarest shingles) of each row's shingle set.

    Any similar set contains at least one shingle of the prefix.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        shingle_frequencies(texts, config.width, config.frequency_bits)
    )
    max_distance = 1 - config.ratio

    def build_profile(doc_id: int | None, shingles: np.ndarray) -> tuple:
        order = np.argsort(
            frequencies.value[counter_indexes(shingles, config.frequency_bits)],
            kind="stable",
        )
        prefix = shingles[
            order[
                : len(shingles) * max_distance.numerator // max_distance.denominator + 1
            ]
        ].view(np.int64)
        return (
            doc_id,
            len(shingles),
            xxh3_128_digest(shingles),
            pack_counts(_count_vector(shingles, config)),
            prefix,
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from map(
                build_profile,
                batch["doc_id"].to_pylist(),
                shingle_sets(batch["text"], config.width),
            )

    return map_to_rows(
        texts,
        profile_batches,
        "doc_id long, size long, digest binary, counts binary, rarest array<long>",
    )


def _count_vector(shingles: np.ndarray, config: JaccardJoin) -> np.ndarray:
    return np.bincount(
        counter_indexes(shingles, config.group_bits), minlength=2**config.group_bits
    )


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one profile per distinct set, and edges from each duplicate to the first document with that set."""
    set_counts = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_rows")
    )
    flagged = lookup_join(
        profiles,
        set_counts.filter(F.col("n_rows") > 1),
        "digest",
        "left",
        size="n_rows",
    )
    canonical = flagged.filter(F.col("doc_id") == F.col("first")).dropDuplicates(
        ["digest"]
    )
    return flagged.filter(F.col("first").isNull()).unionByName(
        materialize(canonical)
    ), flagged.select("doc_id", "first")


def _build_candidate_blocks(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``leader`` (the block key), ``doc_id`` and ``size`` rows such that any two similar sets share a block."""
    size, position = F.col("size"), F.col("place")
    hashed = sets.withColumn("mark", F.xxhash64("digest"))
    postings = hashed.select(
        "doc_id", "size", "mark", F.posexplode("rarest").alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"),
        F.min("place").alias("earliest"),
        F.count("*").alias("n_holders"),
        F.bit_xor("mark").alias("marks"),
        (F.min("size") * ratio.denominator >= F.max("size") * ratio.numerator).alias(
            "like_sized"
        ),
    )
    shared_shingles = shingle_stats.filter(
        (F.col("n_holders") > 2) | ((F.col("n_holders") == 2) & F.col("like_sized"))
    )
    # Near-duplicates share many shingles. Among shingles with the same posting list, only the rarest is needed.
    block_shingles = shared_shingles.groupBy("leader", "marks", "n_holders").agg(
        F.min_by("shingle", "earliest").alias("shingle"),
        F.min("earliest").alias("earliest"),
    )
    # Positional filter: if this is the first shingle two sets share, earlier shingles in either only add to the union.
    can_match = (size - position) * ratio.denominator >= (
        size + F.col("earliest")
    ) * ratio.numerator
    members = lookup_join(
        postings.drop("mark"), block_shingles, "shingle", size="n_holders"
    ).filter(can_match)
    return members.select("leader", "doc_id", "size").distinct()


def _find_components(
    sets: DataFrame, duplicate_edges: DataFrame, texts: DataFrame, config: JaccardJoin
) -> ScratchTable:
    members = materialize_and_clean_up(
        lambda: _build_candidate_blocks(sets, config.ratio)
    ).table
    oversized = write_scratch(
        members.groupBy("leader")
        .agg(_tiles_needed().alias("tiles"))
        .filter(F.col("tiles") > 1)
    )

    # Tile oversized blocks twice with different salts, so that components found in separate tiles connect.
    salted_keys = [
        F.xxhash64("leader", F.lit(salt), _tile("tiles", salt)) for salt in range(2)
    ]
    task_keys = F.when(F.col("tiles").isNull(), F.array("leader")).otherwise(
        F.array(*salted_keys)
    )
    with_tile_counts = lookup_join(members, oversized, "leader", "left")
    tasks = with_tile_counts.select(
        F.explode(task_keys).alias("task"), "doc_id", F.col("doc_id").alias("known")
    )
    components = connected_components(
        _verified_links(tasks, sets, texts, config).union(duplicate_edges)
    )
    if not oversized.n_rows:
        return components

    oversized_members = with_component(
        lookup_join(members, oversized, "leader"), components, "doc_id", "known"
    )
    missed_edges = materialize_and_clean_up(
        lambda: _verified_links(
            _unmatched_tile_pairs(oversized_members), sets, texts, config
        )
    )
    return (
        connected_components(missed_edges.table.union(components.table))
        if missed_edges.n_rows
        else components
    )


def _unmatched_tile_pairs(oversized_members: DataFrame) -> DataFrame:
    """Build tasks pairing each tile of an oversized block with each tile of members outside its largest component."""
    component_sizes = oversized_members.groupBy("leader", "known").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max_by("known", F.struct("count", "known")).alias("largest")
    )
    unmatched = lookup_join(oversized_members, largest, "leader").filter(
        F.col("known") != F.col("largest")
    )
    tile_counts = write_scratch(
        unmatched.groupBy("leader").agg(_tiles_needed().alias("stray_tiles"))
    )

    def replicate_across_tiles(
        members: DataFrame, tile_count_col: str, *task_cols: Column | str
    ) -> DataFrame:
        tile_index = F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))
        replicated = lookup_join(members, tile_counts, "leader").withColumn(
            "each", tile_index
        )
        return replicated.select(
            F.xxhash64("leader", *task_cols).alias("task"), "doc_id", "known"
        )

    unmatched_tasks = replicate_across_tiles(
        unmatched, "tiles", _tile("stray_tiles"), "each"
    )
    return unmatched_tasks.union(
        replicate_across_tiles(oversized_members, "stray_tiles", "each", _tile("tiles"))
    )


def _all_tile_pairs(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Build tasks that compare each pair of a block's members once. Rows with the same ``known`` are not compared."""
    members = materialize_and_clean_up(
        lambda: _build_candidate_blocks(sets, config.ratio)
    ).table
    with_tile_counts = lookup_join(
        members, members.groupBy("leader").agg(_tiles_needed().alias("tiles")), "leader"
    )
    replicated = with_tile_counts.withColumn(
        "each", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    own_tile = _tile("tiles")
    other_tile = F.col("each")
    task_key = F.xxhash64(
        "leader", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
    )
    class_id = F.when(own_tile == other_tile, F.col("doc_id")).otherwise(
        (own_tile < other_tile).cast("long")
    )
    return replicated.select(task_key.alias("task"), "doc_id", class_id.alias("known"))


def _tiles_needed() -> Column:
    return F.ceil(
        F.greatest(F.count("*") / DOCUMENTS_PER_TILE, F.sum("size") / SHINGLES_PER_TILE)
    )


def _tile(tile_count_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), tile_count_col)


def _verified_links(
    tasks: DataFrame, sets: DataFrame, texts: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the edges between ``known`` components that connect all similar documents in each ``task``."""
    ratio = config.ratio

    def verify(
        doc_ids: np.ndarray, component_ids: np.ndarray, contents: list[str]
    ) -> Iterator[tuple]:
        doc_sets = list(
            shingle_sets(pa.array(contents, pa.large_string()), config.width)
        )
        components, classes = np.unique(component_ids, return_inverse=True)
        labels = np.arange(len(components))
        for i, j in zip(
            *find_candidate_pairs(
                np.array([_count_vector(s, config) for s in doc_sets]), classes, ratio
            )
        ):
            if labels[classes[i]] != labels[classes[j]]:
                overlap = len(
                    np.intersect1d(doc_sets[i], doc_sets[j], assume_unique=True)
                )
                if overlap and is_similar(
                    overlap, len(doc_sets[i]) + len(doc_sets[j]), ratio
                ):
                    union_components(labels, classes[[i]], classes[[j]])
        return (
            edge
            for edge in zip(components.tolist(), components[labels].tolist())
            if edge[0] != edge[1]
        )

    candidate_texts = _join_candidate_texts(
        tasks, sets, texts, config, lambda doc_ids, _: np.sort(doc_ids)
    )
    return _apply_per_task(candidate_texts, "text", verify, "node long, component long")


def _verified_pairs(
    tasks: DataFrame, sets: DataFrame, texts: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the distinct pairs of similar documents that share a ``task`` and have different ``known`` values in it."""
    ratio = config.ratio

    def build_cluster_key(doc_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        order = np.argsort(doc_ids)
        return np.concatenate([doc_ids[order], classes[order]])

    def verify(
        doc_ids: np.ndarray, classes: np.ndarray, contents: list[str]
    ) -> Iterator[tuple]:
        doc_sets = list(
            shingle_sets(pa.array(contents, pa.large_string()), config.width)
        )
        ids = doc_ids.tolist()
        for i, j in zip(
            *find_candidate_pairs(
                np.array([_count_vector(s, config) for s in doc_sets]), classes, ratio
            )
        ):
            overlap = len(np.intersect1d(doc_sets[i], doc_sets[j], assume_unique=True))
            if is_similar(overlap, len(doc_sets[i]) + len(doc_sets[j]), ratio):
                yield min(ids[i], ids[j]), max(ids[i], ids[j])

    candidate_texts = _join_candidate_texts(
        tasks, sets, texts, config, build_cluster_key
    )
    return materialize(
        _apply_per_task(
            candidate_texts, "text", verify, "one long, other long"
        ).distinct()
    )


def _join_candidate_texts(
    tasks: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    config: JaccardJoin,
    key_func: Callable[..., np.ndarray],
) -> DataFrame:
    """Join candidate clusters to their texts. Clusters with the same ``key_func(doc_ids, classes)`` share a ``task``."""
    ratio = config.ratio

    def find_candidate_clusters(
        doc_ids: np.ndarray, classes: np.ndarray, counts: list[bytes]
    ) -> Iterator[tuple]:
        """Group candidate pairs into clusters, keyed by their members so that duplicate clusters are verified once."""
        count_vectors = np.array(
            [unpack_counts(packed, 2**config.group_bits) for packed in counts]
        )
        left, right = find_candidate_pairs(count_vectors, classes, ratio)
        union_components(labels := np.arange(len(count_vectors)), left, right)
        for label in set(labels[left].tolist()):
            mask = labels == label
            cluster_id = xxh3_64_intdigest(key_func(doc_ids[mask], classes[mask])) >> 1
            yield from (
                (cluster_id, *member)
                for member in zip(doc_ids[mask].tolist(), classes[mask].tolist())
            )

    task_vectors = sort_merge_join(tasks, sets.select("doc_id", "counts"), "doc_id")
    clusters = _apply_per_task(
        task_vectors,
        "counts",
        find_candidate_clusters,
        "task long, doc_id long, known long",
    )
    tasks_per_doc = clusters.groupBy("doc_id", "known").agg(
        F.collect_set("task").alias("tasks")
    )
    return (
        lookup_join(texts, tasks_per_doc, "doc_id")
        .distinct()
        .withColumn("task", F.explode("tasks"))
    )


def _apply_per_task(
    rows: DataFrame, payload_col: str, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each task's ids, known components and payloads. Most tasks are tiny, so they share batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, members in groupby(records, itemgetter(0)):
            _, doc_ids, classes, payloads = zip(*members)
            if len(set(classes)) > 1:
                yield from func(np.array(doc_ids), np.array(classes), payloads)

    partitioned = (
        rows.select("task", "doc_id", "known", payload_col)
        .repartition("task")
        .sortWithinPartitions("task")
    )
    return map_to_rows(partitioned, process_partition, schema)
