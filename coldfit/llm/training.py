"""Shared utilities for text classifiers: bounded training samples, an optimiser, and scoring on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldfit.functions.numeric import column
from coldfit.llm.texts import sanitized_text
from coldfit.operators.joins import lookup_join
from coldfit.operators.merging import get_first_row_per_key
from coldfit.sources.local import create_report_df
from coldfit.sources.scratch import materialize, scratch_scope


class TextModel(Protocol):
    """A fitted classifier whose size does not depend on the corpus."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text."""


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample: the number of labelled ``documents`` and their total ``text_bytes``."""

    documents: int = 10_000
    text_bytes: int = 16 * 2**20


@scratch_scope()
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, bound: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels in ``doc_id`` hash order, up to the limits in ``bound``.

    Labels other than 0 and 1 are ignored, as are labels with a null id or no matching document. If a document has both
    labels, 1 takes precedence. Rows are deduplicated by id, keeping the text that sorts first. Null text is treated as
    an empty string.
    """
    label_value = column(label).cast("double")
    valid_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_value).alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    labelled_df = lookup_join(
        texts, matched_labels.orderBy(*sample_order).limit(bound.documents), "doc_id"
    )
    candidates = materialize(
        get_first_row_per_key(labelled_df, "doc_id", [F.col("text")])
    )

    sample_ids, remaining_bytes = [], bound.text_bytes
    for doc_id, n_bytes in (
        candidates.select("doc_id", F.octet_length("text"))
        .orderBy(*sample_order)
        .collect()
    ):
        if n_bytes <= remaining_bytes:
            sample_ids.append((doc_id,))
            remaining_bytes -= n_bytes
    sample_df = candidates.join(
        F.broadcast(create_report_df(docs.sparkSession, "doc_id long", sample_ids)),
        "doc_id",
    )
    sample = sample_df.toArrow().sort_by("doc_id")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def with_score(
    docs: DataFrame, model: TextModel, output_col: str = "score"
) -> DataFrame:
    """Add the model's probability of label 1 for each full text, treating null text as an empty string.

    Scoring is row-wise, reads only the text and needs no shuffle, so ids and duplicates have no effect. Input columns
    are preserved, except that an existing ``output_col`` is overwritten. Empty input produces empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts), pa.float64())

    return docs.withColumn(output_col, F.arrow_udf(score, "double")(sanitized_text()))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the class logits."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to zero over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        step_size = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-10)
