"""Word shingles as 64-bit hashes, and a fixed-size sketch of their frequencies in a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from coldfit.llm.batches import map_batches
from coldfit.llm.texts import batch_by_bytes, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTERS_PER_STRIPE = 2**12


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    for batch in batch_by_bytes(texts):
        vocabulary, codes, offsets = split_words(batch)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )[codes]
        words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_hashes)
        )
        shingles = word_hashes
        for shift in range(1, width):
            shingles = shingles * _HASH_MULTIPLIER + np.roll(word_hashes, -shift) * (
                words_remaining > shift
            )
        for start, end in pairwise(offsets.tolist()):
            text_shingles = np.sort(
                shingles[start : min(end, max(start + 1, end - width + 1))]
            )
            is_duplicate = text_shingles[1:] == text_shingles[:-1]
            yield (
                np.delete(text_shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else text_shingles
            )


def shingle_frequencies(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Count each text's distinct shingles across the corpus, bucketed by the leading ``bits`` of their hash.

    A shingle shared by many texts stands out against the uniform background of hash collisions. Each task counts
    locally and the counters are merged by stripe, so only ``2 ** bits`` totals are collected at any corpus size.
    """
    stripe_length = min(2**bits, _COUNTERS_PER_STRIPE)

    def to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = pa.array(map(pack_counts, stripes.values()), pa.binary())
        return pa.record_batch(
            {"stripe": pa.array(stripes.keys(), pa.int32()), "counts": packed}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**bits, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                np.add.at(counters, counter_indexes(shingles, bits), np.uint32(1))
        yield to_batch(
            {
                i: stripe
                for i, stripe in enumerate(counters.reshape(-1, stripe_length))
                if stripe.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Counter()
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values()):
                stripes[stripe] += unpack_counts(counts, stripe_length).astype(
                    np.uint64
                )
        yield to_batch(stripes)

    schema = "stripe int, counts binary"
    partial_counts = map_batches(texts.select("text"), count_shingles, schema)
    totals = np.zeros((2**bits // stripe_length, stripe_length), np.float32)
    for stripe, counts in map_batches(
        partial_counts.repartition("stripe"), merge_counts, schema
    ).collect():
        totals[stripe] = unpack_counts(counts, stripe_length)
    return totals.ravel()


def counter_indexes(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Return the leading ``bits`` of each hash as a counter index."""
    return (shingles >> (64 - bits)).view(np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialise counts using the smallest unsigned integer type that fits them all."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpack_counts(packed: bytes, length: int) -> np.ndarray:
    """Deserialise the output of :func:`pack_counts`, given the number of counts."""
    return np.frombuffer(packed, f"u{len(packed) // length}")
