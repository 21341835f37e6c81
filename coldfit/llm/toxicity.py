"""A toxicity classifier: mean-pooled subword embeddings and a linear softmax layer, trained jointly in NumPy.

Each word is a bag of character n-grams, and each text is the bag of all its words' n-grams (Joulin et al., 2017).
An unseen misspelling shares most of its n-grams, and therefore their embeddings, with the original word.

Toxicity depends on a few words, and the thousands of other n-grams in a text encourage overfitting. Each n-gram's
learning rate is therefore scaled by the confidence that it is associated with toxic texts. Embeddings of n-grams
with no such association stay zero.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coldfit.llm.texts import (
    WHITE_SPACE,
    batch_by_bytes,
    raw_bytes,
    splitmix64_mix,
    split_words,
)
from coldfit.llm.training import Adam, SampleLimits, labelled_sample, sigmoid

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21
EMBEDDING_SIZE = 8
# Number of zero vectors added to every average, so that one unusual word cannot dominate a very short text.
_SMOOTHING_NGRAMS = 500
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _NgramBags(NamedTuple):
    """A text-by-n-gram count matrix, factored into sparse text-by-word and word-by-n-gram matrices."""

    n_texts: int
    n_words: int
    text: np.ndarray
    text_word: np.ndarray
    occurrences: np.ndarray
    word: np.ndarray
    word_ngram: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-n-gram ``values`` for each text."""
        word_sums = np.bincount(self.word, values[self.word_ngram], self.n_words)
        return np.bincount(
            self.text, word_sums[self.text_word] * self.occurrences, self.n_texts
        )

    def per_ngram(self, values: np.ndarray, n_ngrams: int) -> np.ndarray:
        """Sum the per-text ``values`` for each n-gram, weighted by its number of occurrences in each text."""
        word_sums = np.bincount(
            self.text_word, values[self.text] * self.occurrences, self.n_words
        )
        return np.bincount(self.word_ngram, word_sums[self.word], n_ngrams)

    def sizes(self) -> np.ndarray:
        """Return the number of vectors averaged for each text, including the smoothing vectors."""
        n_ngrams = np.bincount(self.word, minlength=self.n_words)
        return (
            np.bincount(
                self.text, n_ngrams[self.text_word] * self.occurrences, self.n_texts
            )
            + _SMOOTHING_NGRAMS
        )

    def restricted(self, buckets: np.ndarray) -> _NgramBags:
        """Filter to the n-grams in the sorted ``buckets`` array and reindex them by their position in it."""
        ngram_mask = np.isin(self.word_ngram, buckets, kind="table")
        word_mask = np.isin(self.text_word, self.word[ngram_mask], kind="table")
        ngram_indices = np.searchsorted(buckets, self.word_ngram[ngram_mask])
        text_word_entries = (
            self.text[word_mask],
            self.text_word[word_mask],
            self.occurrences[word_mask],
        )
        return _NgramBags(
            self.n_texts,
            self.n_words,
            *text_word_entries,
            self.word[ngram_mask],
            ngram_indices,
        )


class ToxicityModel(NamedTuple):
    """Model parameters: active n-gram ``buckets``, their ``embedding``, and the softmax ``output`` and ``bias``."""

    buckets: np.ndarray
    embedding: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic. A text with no words is scored by the bias alone."""
        # The logits are linear in the mean embedding, so each vector can be projected before averaging.
        ngram_logits = np.zeros(2**BUCKET_BITS, np.float32)
        ngram_logits[self.buckets] = self.embedding @ (
            self.output[:, 1] - self.output[:, 0]
        )
        means = [
            bags.per_text(ngram_logits) / bags.sizes()
            for bags in map(_build_ngram_bags, batch_by_bytes(texts))
        ]
        return sigmoid(np.concatenate([[], *means]) + self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on a :func:`~coldfit.llm.training.labelled_sample` of the documents, joined to ``labels`` on ``doc_id``.

    With no labelled documents, the model scores every text 0.5. With only one class, it always predicts that class.
    Score texts with :func:`~coldfit.llm.training.with_score`.
    """
    return train_toxicity(*labelled_sample(docs, labels, label, bound), seed=seed)


def train_toxicity(
    texts: pa.Array,
    labels: np.ndarray,
    n_steps: int = 150,
    decay: float = 1e-5,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by gradient descent on class-balanced cross-entropy."""
    bags = _build_ngram_bags(texts)
    rng = np.random.default_rng(seed)
    sizes = bags.sizes()
    rates = _ngram_learning_rates(bags, labels)
    buckets = np.flatnonzero(rates)
    bags = bags.restricted(buckets)
    rates = rates[buckets, None]
    sample_weights = 0.5 / np.where(
        labels == 1, labels.sum(), len(labels) - labels.sum()
    )

    vectors = rng.normal(0, 0.01, (len(buckets), EMBEDDING_SIZE))
    output = rng.normal(0, 0.5, (EMBEDDING_SIZE, 2))
    bias = np.zeros(2)
    contrast = np.array([-1.0, 1.0])
    optimiser = Adam([vectors, output, bias], 0.1, n_steps)
    for _ in range(n_steps):
        embedding = rates * vectors
        direction = output @ contrast
        errors = sample_weights * (
            sigmoid(bags.per_text(embedding @ direction) / sizes + bias @ contrast)
            - labels
        )
        grad_ngram = bags.per_ngram(errors / sizes, len(buckets))
        grad_vectors = rates * np.outer(grad_ngram, direction)
        grad_output = np.outer(grad_ngram @ embedding, contrast)
        optimiser.step(
            [
                grad_vectors + decay * vectors,
                grad_output + decay * output,
                errors.sum() * contrast,
            ]
        )
    return ToxicityModel(buckets, rates * vectors, output, bias)


def _ngram_learning_rates(
    bags: _NgramBags, labels: np.ndarray, max_rate: float = 30
) -> np.ndarray:
    """Return a learning rate for each n-gram, based on the fraction of its occurrences that are in toxic texts.

    The rate grows with how far that fraction's Wilson lower bound (z = 2) exceeds the overall toxic fraction.
    """
    n_toxic, n_clean = (
        bags.per_ngram(class_mask, 2**BUCKET_BITS)
        for class_mask in (labels, 1 - labels)
    )
    n_total = n_toxic + n_clean
    lower_bound = (
        n_toxic + 2 - 2 * np.sqrt(n_toxic * n_clean / np.maximum(n_total, 1) + 1)
    ) / (n_total + 4)
    squared_excess = (
        np.maximum(lower_bound - n_toxic.sum() / max(n_total.sum(), 1), 0) ** 2
    )
    return max_rate * squared_excess / (squared_excess.max() or 1)


def _build_ngram_bags(texts: pa.Array) -> _NgramBags:
    vocabulary, codes, offsets = split_words(texts, _SEPARATORS)
    words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(vocabulary.cast(pa.string())), ">", ""
    )
    code_points = np.frombuffer(
        raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    chars_remaining = np.cumsum(lengths)[char_to_word] - np.arange(len(code_points))

    hashes, word_ids, ngrams = code_points, [], []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = hashes * _HASH_MULTIPLIER + np.roll(code_points, 1 - length)
        if length in NGRAM_LENGTHS:
            word_ids.append(char_to_word[chars_remaining >= length])
            ngrams.append(
                (
                    splitmix64_mix(hashes[chars_remaining >= length])
                    >> (64 - BUCKET_BITS)
                ).astype(np.int32)
            )

    pair_keys = np.repeat(np.arange(len(texts)), np.diff(offsets)) * len(words) + codes
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    text, text_word = np.divmod(unique_keys, len(words))
    return _NgramBags(
        len(texts),
        len(words),
        text,
        text_word,
        counts,
        np.concatenate(word_ids),
        np.concatenate(ngrams),
    )
