"""Tests for source mixing: target sizes against exact arithmetic, and systematic sampling error bounds."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from coldfit.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

SOURCES = ["hot"] * 6 + ["Zed", "é", "", None, "a", "b", "🙂", "￮"]


def make_source_rows():
    rows = [
        (n, generate_prose(1 + n * 7 % 90, n), SOURCES[n % len(SOURCES)])
        for n in range(700)
    ]
    rows += [(700, "one row many times", "hot")] * 50
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (800, "", "silent"),
        (801, "one", "tiny"),
    ]


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if size_per_weight * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: size_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_each_source_is_within_one_document_of_target_size(spark, either_path):
    rows = make_source_rows()
    plan = plan_mix(with_conflicting_columns(documents(spark, rows))).collect()
    expected_rows = Counter(
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    )
    assert Counter(row[:3] for row in plan) == expected_rows

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = make_source_rows()
    docs = with_conflicting_columns(documents(spark, rows, partitions=1))
    mixed = mix_sources(docs)
    planned_copies = Counter()
    for row in plan_mix(documents(spark, rows, partitions=7)).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed.columns == docs.columns and set(collect_multiset(mixed)) <= set(
        collect_multiset(docs)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies


def test_plan_respects_source_weights_and_seed(spark):
    docs = documents(
        spark, [(n, "two words", ["a", None, "left out"][n % 3]) for n in range(300)]
    )
    plan, reseeded_plan = (
        plan_mix(docs, Mixture({"a": 3, None: 1}, budget=0.12, seed=seed))
        for seed in (0, 1)
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 54,
        None: 18,
        "left out": 0,
    }
    assert collect_multiset(plan) != collect_multiset(reseeded_plan)


def test_copies_are_capped_when_budget_exceeds_all_caps(spark):
    plan = plan_mix(
        documents(spark, [(1, "a b", "x"), (2, "c", "y")]), Mixture(budget=9)
    )
    assert [row.copies for row in plan.collect()] == [2, 2]


def test_empty_input_returns_empty_plan_and_mix(spark):
    assert (
        plan_mix(documents(spark, [])).isEmpty()
        and mix_sources(documents(spark, [])).isEmpty()
    )
