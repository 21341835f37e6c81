"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from coldfit.llm import jaccard_join
from coldfit.llm.count_tree import find_candidate_pairs
from coldfit.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    link_counts,
    similar_groups,
)
from tests.llm.corpora import (
    collect_multiset,
    components,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force(rows, width, percent):
    shingled_docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_docs, 2)
        if 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    component_ids = components(
        [doc_id for doc_id, _ in shingled_docs if doc_id is not None], links
    )
    return Counter(
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingled_docs
    )


def apply_random_edits(words, n_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for edit in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{edit}"
    return " ".join(edited)


def make_near_duplicate_rows():
    """Build clusters on both sides of the threshold, a transitive chain, a shared passage, exact duplicates and edge cases."""
    base = generate_words(120, "base")
    chain_words = generate_words(260, "chain")
    passage = " ".join(generate_words(80, "passage"))
    variant = apply_random_edits(base, 3, "cousin").split()
    texts = [
        *(apply_random_edits(base, i % 4, i) for i in range(90)),
        *(apply_random_edits(variant, i % 2, i + 100) for i in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 6)),
        *(f"{passage} {' '.join(generate_words(i, i))}" for i in range(40)),
        *(generate_prose(i, i) for i in range(1, 40)),
        *["Two Words", "two\twords ", "two words more", "ÄB", "äb"],
        *["one and the same text"] * 60,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (20_000, generate_prose(40_000, "long") + " end"),
        (20_001, generate_prose(35, "other")),
    ]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    result = similar_groups(
        with_conflicting_columns(documents(spark, rows)), JaccardJoin(4, 0.85)
    )
    assert collect_multiset(result) == brute_force(rows, 4, 85)


def test_groups_match_brute_force_with_small_tiles_and_few_hash_bits(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_TILE", 3)
    rows = make_near_duplicate_rows()
    result = similar_groups(
        documents(spark, rows), JaccardJoin(group_bits=3, frequency_bits=4)
    )
    assert collect_multiset(result) == brute_force(rows, 5, 80)


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_TILE", 16)
    rows = make_near_duplicate_rows()
    shingle_sets = [
        set() if doc_id is None else shingles(text, 4) for doc_id, text in rows
    ]
    n_links = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 85 * (len(a) + len(b) - len(a & b)):
            n_links.update([i, j])
    result = link_counts(
        with_conflicting_columns(documents(spark, rows)), JaccardJoin(4, 0.85)
    )
    assert collect_multiset(result) == Counter(
        (doc_id, n_links[index]) for index, (doc_id, _) in enumerate(rows)
    )
    assert link_counts(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{prefix}{i}" for i in range(20)] for prefix in "ab")
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([words_a, words_a[:17], words_b, words_b[:16]])
    ]
    result = similar_groups(documents(spark, rows), JaccardJoin(1, 0.85))
    assert sorted(collect_multiset(result)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(60, 1)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, generate_prose(60, 2)),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and not collect_multiset(
        deduplicated
    ) - collect_multiset(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 7, 8, 9, None]
    )


def test_empty_input_returns_no_groups(spark):
    result = similar_groups(documents(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id"] and result.isEmpty()
    )


@pytest.mark.parametrize("n_points", [1, 2, 17, 150])
def test_count_tree_candidate_pairs_match_brute_force(n_points):
    rng = np.random.default_rng(n_points)
    points = (
        rng.poisson(rng.uniform(1, 30, (6, 8)))[rng.integers(6, size=n_points)]
    ).astype(np.uint8)
    points += rng.integers(0, 6, points.shape, np.uint8)
    classes = rng.integers(n_points, size=n_points)
    expected = [
        (i, j)
        for i, j in combinations(range(n_points), 2)
        if classes[i] != classes[j]
        and 20 * np.minimum(points[i], points[j]).sum()
        >= 17 * np.maximum(points[i], points[j]).sum()
    ]
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in zip(*find_candidate_pairs(points, classes, Fraction(17, 20)))
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings", [{"width": 0}, {"similarity": 0}, {"similarity": 1.1}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JaccardJoin(**settings)
