"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its size. A random
offset is added to the cumulative sum of these values within each source, and a document is emitted once per integer in
its interval. Documents are sorted by size, so a source deviates from its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.llm.ordering import prefix_sums
from coldfit.llm.texts import word_count
from coldfit.operators.columns import select_columns, unique_column_name
from coldfit.operators.joins import lookup_join
from coldfit.sources.scratch import materialize, materialize_and_clean_up, write_scratch


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. ``budget`` times the total word count is allocated to the sources
    by weight. Each target is capped at ``most_epochs`` times the source's word count, and the excess is redistributed
    to the other sources, also by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    most_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.most_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute the sampling plan, with one row per input row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``. Sizes are word
    counts, 0 for a null or empty text. Null is treated as a regular source, and a source with no words gets target 0
    and no copies. Ties in size are broken by a hash of ``doc_id`` and text, so the result is deterministic under any
    partitioning. Duplicate rows and rows with a null id each count as a document. Other columns are ignored, and
    empty input gives an empty plan.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return _sample_documents(docs, mixture).select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Emit each row, with all its columns, once per copy assigned by :func:`plan_mix`.

    The plan is computed without the text column and joined back to the documents. Rows with the same id, text and
    source split their copies evenly.
    """
    hash_col, copies_col, count_col, index_col = (
        unique_column_name(stem, docs) for stem in ("draw", "copies", "rows", "place")
    )

    def aggregate_copies() -> DataFrame:
        totals = (
            _sample_documents(docs, mixture)
            .groupBy("draw")
            .agg(F.sum("copies"), F.count("*"))
        )
        return totals.toDF(hash_col, copies_col, count_col).filter(
            F.col(copies_col) > 0
        )

    plan = materialize_and_clean_up(aggregate_copies)
    keyed = docs.withColumn(hash_col, _sampling_hash(mixture.seed))
    sampled = lookup_join(
        keyed,
        plan._replace(table=plan.table.filter(F.col(count_col) == 1)),
        hash_col,
        size=count_col,
    )
    if (
        duplicate_plan := write_scratch(plan.table.filter(F.col(count_col) > 1))
    ).n_rows:
        duplicates, _ = prefix_sums(
            lookup_join(keyed, duplicate_plan, hash_col, size=count_col),
            [hash_col],
            index_col,
        )
        copies_per_row = F.floor(
            (F.col(copies_col) + F.col(index_col) % F.col(count_col)) / F.col(count_col)
        )
        sampled = sampled.unionByName(
            duplicates.withColumn(copies_col, copies_per_row).drop(index_col)
        )
    exploded = sampled.withColumn(
        index_col, F.explode(F.array_repeat(hash_col, F.col(copies_col).cast("int")))
    )
    return select_columns(exploded, docs.columns)


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text", "source")


def _sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    # A non-null join key that preserves the sort order of the sources, nulls last.
    stratum = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("stratum")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        stratum,
        word_count().alias("size"),
        _sampling_hash(mixture.seed).alias("draw"),
    )
    ranked, _ = prefix_sums(
        materialize(doc_sizes), ["stratum", "size", "draw"], "place"
    )
    sources = ranked.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"),
        F.min("place").alias("first_place"),
        F.count("*").alias("n_rows"),
    )
    joined = lookup_join(
        ranked, _with_targets(sources, mixture).drop("source"), "stratum", size="n_rows"
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # The integer part yields the same copies at any offset. Accumulate only the fraction so rounding cannot affect them.
    fraction = expected_copies - F.floor(expected_copies)
    rank_in_source = F.col("place") - F.col("first_place")
    offset = F.pmod(F.xxhash64(F.lit(mixture.seed), "stratum"), F.lit(2**32)) / 2**32
    extra_copies = F.floor((rank_in_source + 1) * fraction + offset) - F.floor(
        rank_in_source * fraction + offset
    )
    return joined.withColumn("copies", F.floor(expected_copies) + extra_copies)


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until uncapped sources absorb the excess."""
    weighted = _with_weights(sources, mixture.weights)
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(mixture.most_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum(size) * float(mixture.budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
        )
    ranked, _ = prefix_sums(sources, ["stratum"], "rank")
    weight_cycle = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", F.get(weight_cycle, (F.col("rank") % len(weights)).cast("int"))
    )
