"""Text utilities: Spark column expressions, and byte- and word-level processing within a task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = string.whitespace.encode()


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text has a count of 0."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batch_by_bytes(texts: pa.Array, n_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Group whole texts into consecutive batches of about ``n_bytes`` to limit a task's working memory."""
    _, offsets = raw_bytes(texts)
    _, batch_starts = np.unique(offsets[:-1] // n_bytes, return_index=True)
    return (
        texts[start:end]
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


def split_and_encode(
    data: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split bytes at ``starts`` and dictionary-encode the segments, returning the dictionary and the indices."""
    offsets = np.append(starts, len(data)).astype(np.int64, copy=False)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = segments.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text into words on the ASCII ``separators``."""
    data, offsets = raw_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    vocabulary, codes = split_and_encode(
        np.compress(in_word, data), np.flatnonzero(np.compress(in_word, is_start))
    )
    return TokenizedTexts(
        vocabulary, codes, np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
