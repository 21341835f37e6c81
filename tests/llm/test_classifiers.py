"""Tests for the toxicity and quality classifiers, evaluated on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coldfit.llm.quality import (
    CHUNK_STRIDE,
    QualityModel,
    fit_quality,
    filter_by_quality,
    train_quality,
)
from coldfit.llm.toxicity import fit_toxicity, train_toxicity
from coldfit.llm.training import SampleLimits, labelled_sample, with_score
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)

# The toxic words and low-quality texts below are synthetic test data.
TOXIC_WORDS = ["zorblax", "quixwhump", "phlargh"]
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def insulting(seed, insults=TOXIC_WORDS):
    rng = random.Random(seed)
    words = generate_prose(40 + seed % 90, seed).split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def junk(seed):
    words = generate_words(30 + seed % 60, seed)
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:5] * 25)),
    ][seed % 4]


def make_examples(generate_text, seeds, label):
    texts = [
        generate_text(seed) if seed % 5 == 0 else generate_prose(20 + seed % 110, seed)
        for seed in seeds
    ]
    return pa.array(texts), np.array(
        [label if seed % 5 == 0 else 1 - label for seed in seeds], float
    )


@pytest.fixture(scope="module")
def toxicity():
    return train_toxicity(*make_examples(insulting, range(300), 1))


@pytest.fixture(scope="module")
def quality():
    return train_quality(*make_examples(junk, range(300), 0))


def test_held_out_accuracy(toxicity, quality):
    for model, generate_text, label in ((toxicity, insulting, 1), (quality, junk, 0)):
        texts, labels = make_examples(generate_text, range(1000, 1400), label)
        assert np.mean((model.probabilities(texts) >= 0.5) == labels) >= 0.99


def test_unseen_misspellings_are_toxic(toxicity):
    texts = [
        insulting(seed, ["zorblaxx", "QUIXWHUMPS", "phlarghh"])
        for seed in range(2000, 2040)
    ]
    assert np.mean(toxicity.probabilities(pa.array(texts)) >= 0.5) >= 0.9


def test_long_texts_are_scored_without_truncation(toxicity, quality):
    prefix = generate_prose(20_000, 1)
    clean_score, toxic_score = toxicity.probabilities(
        pa.array([prefix, f"{prefix} {' '.join(TOXIC_WORDS)}"])
    )
    prose_score, junk_score = quality.probabilities(
        pa.array([prefix, prefix + junk(0) * 1000])
    )
    assert toxic_score > clean_score and prose_score > 0.5 > junk_score


@pytest.mark.parametrize("n_words", [5_000, 20_000])
def test_constant_insult_rate_is_toxic_regardless_of_length(toxicity, n_words):
    clean_text = generate_prose(n_words, 1)
    words_with_insults = [
        TOXIC_WORDS[i // 60 % 3] if i % 60 == 0 else word
        for i, word in enumerate(clean_text.split())
    ]
    clean_score, toxic_score = toxicity.probabilities(
        pa.array([clean_text, " ".join(words_with_insults)])
    )
    assert clean_score < 0.5 <= toxic_score


def test_pattern_is_detected_across_chunk_boundaries():
    embedding = np.zeros((257, 1), np.float32)
    embedding[ord("#")] = 1
    detector = QualityModel(
        embedding,
        np.ones((1, 6, 1), np.float32),
        np.float32([-5]),
        np.array([99.0, 0]),
        -4.5,
    )
    texts = [
        ("a" * offset + "#" * 6).ljust(3 * CHUNK_STRIDE, "a")
        for offset in range(3 * CHUNK_STRIDE)
    ]
    assert (detector.probabilities(pa.array(texts)) > 0.9).all()
    assert (
        detector.probabilities(pa.array(["###", "###", "a" * 99 + "#####"])) < 0.1
    ).all()


def test_gradients_match_finite_differences():
    rng, (texts, labels) = np.random.default_rng(0), make_examples(junk, range(6), 0)
    model = QualityModel(
        *(rng.normal(0, 0.3, shape) for shape in [(257, 2), (3, 4, 2), 3, 6, ()])
    )

    def compute_loss(perturbed_model):
        probabilities = perturbed_model.probabilities(texts)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).sum()

    for name, gradient in zip(model._fields, model.gradients(texts, labels)[0]):
        step = rng.normal(0, 1e-8, np.shape(gradient))
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: getattr(model, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )


def test_with_score_matches_local_scoring_on_edge_case_rows(spark, toxicity, quality):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for model in (toxicity, quality):
        scored_df = with_score(docs, model)
        assert collect_multiset(scored_df.drop("score")) == collect_multiset(
            docs.drop("score")
        )
        for row in scored_df.collect():
            assert row.score == pytest.approx(
                model.probabilities(pa.array([row.text or ""]))[0], abs=1e-5
            )
        assert with_score(documents(spark, []), model).isEmpty()
    assert (
        quality.probabilities(pa.array([""])) == 0
        and toxicity.probabilities(pa.array([""])) < 0.5
    )


def test_quality_filter_keeps_passing_rows_unchanged(spark, quality):
    rows = [
        (1, generate_prose(80, 1)),
        (1, generate_prose(80, 1)),
        (None, generate_prose(50, 2)),
        (3, junk(4)),
        (4, ""),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_multiset(filter_by_quality(docs, quality)) == collect_multiset(
        docs.filter("doc_id = 1 OR doc_id IS NULL")
    )


def test_labelled_sample_skips_oversized_texts_and_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (None, "e"),
            (6, "long" * 99),
        ],
    )
    label_rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 7, 0),
        (None, 1, 0),
        (5, 1, 0),
        (6, 1, 0),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    texts, labels = labelled_sample(
        with_conflicting_columns(docs),
        labels_df,
        "quality",
        SampleLimits(text_bytes=50),
    )
    assert (texts.to_pylist(), labels.tolist()) == (["a", ""], [1, 0])


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2, 0) for doc_id in range(400)], LABELS_SCHEMA
    )
    sample, repartitioned_sample = (
        labelled_sample(
            documents(spark, rows, n), labels_df, "quality", SampleLimits(20)
        )[0]
        for n in (1, 5)
    )
    assert len(sample) == 20 and sample == repartitioned_sample


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_probability_is_one_half_without_labels(spark, fit):
    model = fit(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert model.probabilities(pa.array(["any text"])) == 0.5


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize("label", [0.0, 1.0])
def test_model_trained_on_single_class_predicts_that_class(train, label):
    model = train(
        pa.array([generate_prose(10, seed) for seed in range(9)]), np.full(9, label)
    )
    assert (model.probabilities(pa.array([generate_prose(30, 99)])) >= 0.5) == label
