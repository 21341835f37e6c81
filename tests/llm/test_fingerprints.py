"""Tests for I-Match fingerprints against a set-based reference implementation."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coldfit.llm.fingerprints import (
    fingerprint_texts,
    fit_lexicon,
    fingerprint_similarity,
    signatures,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def test_signatures_match_iff_lexicon_terms_match(spark, either_path):
    base = generate_prose(150, "base")
    variants = [
        base,
        base.upper(),
        " ".join(reversed(base.split())),
        f"{base} typoo",
        base[:700] + generate_prose(50, "tail"),
    ]
    rows = [
        *enumerate([*variants, *(generate_prose(150, seed) for seed in range(40))]),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    lexicon = fit_lexicon(docs, (math.log(3), math.log(len(rows) / 2)))
    fingerprints = fingerprint_texts(docs, lexicon).collect()
    text_by_digest = {digest(text): text for _, text in rows}
    expected_rows = Counter(
        (doc_id, len(text or ""), digest(text)) for doc_id, text in set(rows)
    )
    assert Counter(row[:3] for row in fingerprints) == expected_rows

    distinct_texts = {text or "" for _, text in rows}
    doc_freqs = Counter(term for text in distinct_texts for term in terms(text))
    band_terms = {
        term for term, n in doc_freqs.items() if 2 <= n <= len(distinct_texts) / 3
    }
    common_terms = {
        term for term, n in doc_freqs.items() if n > len(distinct_texts) / 3
    }
    terms_df = spark.createDataFrame([(term,) for term in doc_freqs], "term string")
    term_hashes = dict(
        terms_df.select(
            "term", F.shiftrightunsigned(F.xxhash64(F.lit(0), "term"), 1)
        ).collect()
    )
    assert dict(lexicon.terms.table.collect()) == {
        term_hashes[term]: term in common_terms for term in band_terms | common_terms
    }

    def get_term_subsets(text):
        doc_terms = terms(text)
        term_categories = dict.fromkeys(doc_terms & band_terms, "band")
        if len(doc_terms & common_terms) > len(doc_terms & band_terms):
            term_categories |= dict.fromkeys(doc_terms & common_terms, "common")
        if len(doc_terms - band_terms - common_terms) > 0.9 * len(doc_terms):
            term_categories |= dict.fromkeys(
                doc_terms - band_terms - common_terms, "rare"
            )
        subsets = defaultdict(set, all=set(term_categories) or text or "")
        for term, category in term_categories.items():
            subsets[
                category, math.floor(-8 * math.log2(term_hashes[term] / 2**63))
            ].add(term)
        return subsets

    fingerprint_subsets = [
        (row.fingerprint, get_term_subsets(text_by_digest[row.sha256]))
        for row in fingerprints
    ]
    pairs = [
        (
            left,
            right,
            sum(a[subset] == b[subset] for subset in a.keys() & b.keys())
            / len(a.keys() | b.keys()),
        )
        for (left, a), (right, b) in combinations(fingerprint_subsets, 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string, expected double")
    assert pairs_df.filter(
        ~fingerprint_similarity(F.col("one"), F.col("other")).eqNullSafe(
            F.col("expected")
        )
    ).isEmpty()

    by_id = {row.doc_id: row.fingerprint for row in fingerprints}
    similarities = {frozenset(pair[:2]): pair[2] for pair in pairs}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[3]
    assert similarities[frozenset([by_id[0], by_id[4]])] > max(
        similarities[frozenset([by_id[0], by_id[n]])] for n in range(5, 45)
    )


def similarity_to_first(docs, lexicon):
    fingerprints = fingerprint_texts(docs, lexicon)
    first = fingerprints.filter("doc_id = 0").first().fingerprint
    return dict(
        fingerprints.select(
            "doc_id", fingerprint_similarity(F.lit(first), F.col("fingerprint"))
        ).collect()
    )


def test_near_duplicates_stay_similar_when_a_third_of_the_corpus(spark):
    base = generate_prose(150, "base")
    variants = [
        base,
        base.upper(),
        base.replace(" ", " \n"),
        f"{base[: 2 * len(base) // 3]} {generate_prose(50, 'tail')}",
    ]
    near_duplicates = [*variants, *(f"{base} extra{i}" for i in range(36))]
    docs = documents(
        spark,
        list(
            enumerate(
                [*near_duplicates, *(generate_prose(150, seed) for seed in range(80))]
            )
        ),
    )
    similarities = similarity_to_first(docs, fit_lexicon(docs))
    assert (
        similarities[1] == similarities[2] == 1
        and min(similarities[doc_id] for doc_id in range(4, 40)) > 0.8
    )
    assert (
        similarities[3] > 0.2 > max(similarities[doc_id] for doc_id in range(40, 120))
    )


def test_exact_duplicates_do_not_change_lexicon(spark):
    texts = [generate_prose(50, seed) for seed in range(40)]
    baseline, with_duplicates = (
        fit_lexicon(documents(spark, list(enumerate(corpus))))
        for corpus in (texts, texts + texts[:1] * 20)
    )
    assert collect_multiset(baseline.terms.table) == collect_multiset(
        with_duplicates.terms.table
    )


def test_rare_term_text_is_similar_to_its_near_duplicates(spark):
    rare_text = " ".join(f"rare{i}" for i in range(60))
    texts = [
        rare_text,
        rare_text.upper(),
        f"{rare_text} extra",
        rare_text.replace("rare", "odd"),
        *(generate_prose(50, seed) for seed in range(36)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    similarities = similarity_to_first(
        docs, fit_lexicon(docs, (math.log(2), math.log(10)))
    )
    assert similarities[1] == 1 and similarities[2] > 0.8 and similarities[3] == 0


def test_out_of_lexicon_texts_match_only_their_duplicates(spark):
    docs = documents(spark, [(1, "one"), (2, "one"), (3, "two"), (4, ""), (5, None)])
    fingerprints = dict(
        fingerprint_texts(docs, fit_lexicon(docs))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
    )


def test_edge_case_signatures_hash_sorted_terms_by_category(spark, either_path):
    # The band, common and rare terms expected in each text's signature.
    signature_terms = {
        "the cat sat typoo": ("cat sat", "", ""),
        "The sat, the cat!": ("cat sat", "", ""),
        "the of dog": ("dog", "the of", ""),
        "of the": ("", "the of", ""),
        "-of dog-": ("dog", "", ""),
        "漢字 zyx": ("", "", "漢字 zyx"),
        **dict.fromkeys(["?!", "", None], ("", "", "")),
    }
    rows = [
        *enumerate(signature_terms),
        *enumerate(signature_terms),
        (0, "of the"),
        (None, "the of dog"),
        (None, None),
    ]
    docs = documents(spark, rows)
    fingerprints = fingerprint_texts(
        docs, fit_lexicon(docs, (math.log(4), math.log(4)))
    )

    def hash_and_sort_terms(category):
        hashes = F.transform(
            category, lambda term: F.shiftrightunsigned(F.xxhash64(F.lit(0), term), 1)
        )
        return F.sort_array(hashes, False)

    term_rows = [
        (doc_id, text or "", *map(str.split, signature_terms[text]))
        for doc_id, text in set(rows)
    ]
    categories = ["band", "common", "rare"]
    schema = ", ".join(
        [
            "doc_id long, text string",
            *(f"{category} array<string>" for category in categories),
        ]
    )
    doc_hash = F.when(
        F.size(F.concat(*categories)) > 0,
        F.xxhash64(*map(hash_and_sort_terms, categories)),
    ).otherwise(F.xxhash64("text"))
    expected = spark.createDataFrame(term_rows, schema).select(
        "doc_id", F.concat(F.lit("all:"), F.hex(doc_hash))
    )
    assert collect_multiset(
        fingerprints.select("doc_id", signatures(F.col("fingerprint"))[0])
    ) == collect_multiset(expected)


def count_aggregation_input_rows(df):
    """Return the input row count of the partial collect_set aggregation, which must buffer all of its input."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while "partial_collect_set" not in node.simpleString(100):
        node = node.children().head()
    node = node.children().head()
    while not node.metrics().contains("numOutputRows"):
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_aggregation_receives_one_row_per_text_and_one_per_rare_term(spark):
    def make_text(doc_id):
        return " ".join(
            [
                *(f"filler{n} topic{doc_id % 10}word{n}" for n in range(50)),
                f"typo{doc_id}",
            ]
        )

    docs = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(40)]
    ).repartition("doc_id")
    assert (
        count_aggregation_input_rows(
            fingerprint_texts(docs, fit_lexicon(docs, (math.log(2), math.log(20))))
        )
        == 40 + 40
    )


def test_empty_input_returns_no_fingerprints(spark):
    docs = documents(spark, [])
    assert fingerprint_texts(docs, fit_lexicon(docs)).isEmpty()


def test_rejects_reversed_band_bounds(spark):
    with pytest.raises(ValueError):
        fit_lexicon(documents(spark, []), (3, 1))
