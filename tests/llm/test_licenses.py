"""Tests for license scanning against a brute-force comparison of every block with every template."""

import random
import re
import string
from collections import Counter

import pytest

from coldfit.llm.license_notices import PHRASES, TEMPLATES
from coldfit.llm.licenses import matching_blocks, scan_licenses
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def split(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_all_matches(text, min_percent):
    words = split(text)
    for template_id, (label, template) in enumerate(TEMPLATES):
        template_words = set(split(template))
        stride = next(2**n for n in range(3, 20) if 2**n >= len(split(template)))
        for start in range(0, len(words), stride):
            n_matched = len(
                template_words.intersection(words[start : start + 2 * stride])
            )
            if 100 * n_matched >= min_percent * len(template_words):
                yield template_id, label, start, n_matched / len(template_words)


def make_notice_rows():
    """Build rows of synthetic prose containing rewrapped license notices, complete or with random words dropped."""
    rng, texts = random.Random(0), []
    for _, template in TEMPLATES:
        for drop_rate in (0, 0.1, 0.3):
            sampled_words = [
                word for word in template.split() if rng.random() >= drop_rate
            ]
            notice = "".join(
                word + rng.choice([" ", " ", "\n * "]) for word in sampled_words
            )
            texts.append(
                f"{generate_prose(rng.randrange(70), len(texts))} {notice}{generate_prose(rng.randrange(9), 0)}"
            )
    texts += [
        "CC BY cc-by, CC_BY; cc cc by",
        "ALL\nRIGHTS reserved",
        "all rights reservedé",
        "İ cc by",
        "cc",
        "ccby",
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "cc by"),
        (0, f"{generate_prose(30_000, 2)} Released under the MIT License"),
    ]


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_filters_preserve_all_matching_blocks(spark, percent):
    rows = make_notice_rows()
    result = matching_blocks(documents(spark, rows), containment=percent / 100).drop(
        "row_key"
    )
    assert collect_multiset(result) == Counter(
        (doc_id, *match)
        for doc_id, text in set(rows)
        for match in find_all_matches(text, percent)
    )


def test_scan_returns_phrase_positions_labels_and_score_per_row(spark, either_path):
    rows, expected = make_notice_rows(), Counter()
    for doc_id, text in rows:
        words, template_matches = split(text), list(find_all_matches(text, 90))
        phrase_matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        labels = sorted({match[1] for match in [*phrase_matches, *template_matches]})
        score = (
            1.0
            if phrase_matches
            else max((match[3] for match in template_matches), default=0.0)
        )
        expected[doc_id, len(words), tuple(phrase_matches), tuple(labels), score] += 1
    result = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert (
        Counter(
            (*row[:2], tuple(row.places), tuple(row.labels), row.score)
            for row in result
        )
        == expected
    )


def test_custom_templates_work_without_phrases(spark):
    result = scan_licenses(
        documents(spark, [(1, "For house use only.")]),
        [("house", "house use only")],
        {},
    )
    assert result.first().labels == ["house"]


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"templates": []}, {"templates": [("x", "...")]}, {"containment": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **settings)
