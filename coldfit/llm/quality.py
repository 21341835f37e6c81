"""A quality classifier: a small convolutional network over the bytes of a text, trained in NumPy.

A text is cut into chunks that overlap by a filter's width, so every run of bytes is seen. Bytes are embedded, learned
filters slide over each chunk, and each filter's strongest response there is kept. A logistic unit then weighs two
averages over all chunks, which suit texts of any length: of that response, and of whether it repeats the chunk before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.llm.texts import batch_by_bytes, raw_bytes
from coldfit.llm.training import (
    Adam,
    SampleLimits,
    labelled_sample,
    sigmoid,
    with_score,
)
from coldfit.operators.columns import unique_column_name

EMBEDDING_SIZE = 4
FILTER_WIDTH = 6
N_FILTERS = 32
CHUNK_STRIDE = 32
_PAD_ID = 256
# Every average takes in this many silent chunks, so that a text of a few words is not judged by chance.
_SMOOTHING_CHUNKS = 8
# A repeat counts about as much as a strong response, so that both kinds of average are learned at the same pace.
_REPEAT_STRENGTH = np.float32(5)
_CHUNKS_PER_PRODUCT, _TEXTS_PER_CLASS = 128, 8


class _ForwardPass(NamedTuple):
    chunks: np.ndarray
    owners: np.ndarray
    pooled: np.ndarray
    peaks: np.ndarray
    features: np.ndarray


class QualityModel(NamedTuple):
    """The learned arrays: a vector per byte value, the filters, and the weights of the pooled responses."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """How likely each whole text is of good quality; 0 for the empty text."""
        logits = [
            self._logits(self._forward(portion))
            for portion in batch_by_bytes(texts, 2**20)
        ]
        return sigmoid(np.concatenate([[], *logits])) * (
            np.diff(raw_bytes(texts)[1]) > 0
        )

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """The gradient of the summed cross-entropy with respect to each array, and each text's error."""
        chunks, owners, pooled, peaks, features = run = self._forward(
            texts, find_peaks=True
        )
        errors = sigmoid(self._logits(run)) - labels
        by_chunk = (errors / (np.bincount(owners) + _SMOOTHING_CHUNKS))[owners]
        by_pooled = np.outer(by_chunk, self.weights[: len(self.filters)]) * (pooled > 0)

        # Only the bytes under a filter's peak have a say. Sum their share per filter, place in it and byte value.
        n_values, (n_filters, width, _) = len(self.embedding), self.filters.shape
        under = sliding_window_view(chunks, width, axis=1)[
            np.arange(len(chunks))[:, None], peaks
        ]
        cells = (
            np.arange(n_filters * width).reshape(n_filters, width) * n_values + under
        )
        shares = np.bincount(
            cells.ravel(), by_pooled.repeat(width), n_filters * width * n_values
        )
        shares = shares.reshape(n_filters, width, n_values)
        by_embedding = np.tensordot(shares, self.filters, axes=([0, 1], [0, 1]))
        return [
            by_embedding,
            shares @ self.embedding,
            by_pooled.sum(axis=0),
            errors @ features,
            errors.sum(),
        ], errors

    def _logits(self, run: _ForwardPass) -> np.ndarray:
        return (run.features * self.weights).sum(axis=1) + self.bias

    def _forward(self, texts: pa.Array, find_peaks: bool = False) -> _ForwardPass:
        n_filters, width, _ = self.filters.shape
        chunks, owners = _chunk_texts(texts, width)
        pooled, peaks = (
            np.empty((len(chunks), n_filters), kind)
            for kind in (self.filters.dtype, np.intp)
        )
        for first in range(0, len(chunks), _CHUNKS_PER_PRODUCT):
            some = slice(first, first + _CHUNKS_PER_PRODUCT)
            embedded = self.embedding.take(chunks[some], axis=0)
            windows = sliding_window_view(embedded, width, axis=1).transpose(1, 0, 3, 2)
            responses = (
                windows.reshape(-1, self.filters[0].size)
                @ self.filters.reshape(n_filters, -1).T
            )
            responses = responses.reshape(CHUNK_STRIDE, -1, n_filters)
            pooled[some] = responses.max(axis=0)
            if find_peaks:
                peaks[some] = (responses == pooled[some]).argmax(axis=0)
        pooled = np.maximum(pooled + self.filter_bias, 0)
        firsts = np.searchsorted(owners, np.arange(len(texts)))
        repeated = np.abs(pooled - np.roll(pooled, 1, axis=0)) < 1e-5 * pooled
        repeated[firsts] = False
        totals = np.add.reduceat(
            np.hstack([pooled, repeated * _REPEAT_STRENGTH]), firsts, dtype=float
        )
        return _ForwardPass(
            chunks,
            owners,
            pooled,
            peaks,
            totals / (np.bincount(owners)[:, None] + _SMOOTHING_CHUNKS),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on a :func:`~coldfit.llm.training.labelled_sample` of the documents, matched with ``labels`` by id.

    Without any labelled document the model gives a text 0.5; with one class only, it gives it that class. A null or
    empty text always gets 0. Score texts with :func:`~coldfit.llm.training.with_score`.
    """
    return train_quality(*labelled_sample(docs, labels, label, bound), seed=seed)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns, repeats included."""
    score = unique_column_name("score", docs)
    return with_score(docs, model, score).filter(F.col(score) >= threshold).drop(score)


def train_quality(
    texts: pa.Array,
    labels: np.ndarray,
    n_steps: int = 600,
    decay: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit the network to whole texts. Batches draw evenly from both classes, and favour new and misjudged texts."""
    random = np.random.default_rng(seed)
    model = QualityModel(
        embedding=random.normal(0, 0.5, (_PAD_ID + 1, EMBEDDING_SIZE)).astype(
            np.float32
        ),
        filters=random.normal(0, 0.2, (N_FILTERS, FILTER_WIDTH, EMBEDDING_SIZE)).astype(
            np.float32
        ),
        filter_bias=np.zeros(N_FILTERS, np.float32),
        weights=np.zeros(2 * N_FILTERS),
        bias=np.zeros(()),
    )
    classes = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    optimiser = Adam(model, 0.03, n_steps)
    need = np.ones(len(labels))
    for _ in range(n_steps if classes else 0):
        batch = np.concatenate(
            [
                random.choice(own, _TEXTS_PER_CLASS, p=need[own] / need[own].sum())
                for own in classes
            ]
        )
        gradients, errors = model.gradients(texts.take(batch), labels[batch])
        optimiser.step(
            [gradient + decay * array for gradient, array in zip(gradients, model)]
        )
        need[batch] = 0.02 + 10 * np.abs(errors)
    # Even batches taught it even odds; these are the sample's own.
    return model._replace(
        bias=model.bias + np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )


def _chunk_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bytes, and the text of each. A text's last chunk ends with it; only a text shorter than one is padded."""
    data, offsets = raw_bytes(texts)
    length = CHUNK_STRIDE + width - 1
    last_starts = np.maximum(np.diff(offsets) - length, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    owners = np.repeat(np.arange(len(texts)), counts)
    numbers = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
    starts = offsets[owners] + np.minimum(numbers * CHUNK_STRIDE, last_starts[owners])
    chunks = sliding_window_view(np.pad(data, (0, length)), length)[starts].astype(
        np.uint16
    )
    chunks[np.arange(length) >= (offsets[owners + 1] - starts)[:, None]] = _PAD_ID
    return chunks, owners
