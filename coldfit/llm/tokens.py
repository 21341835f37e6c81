"""Encode texts as token ids, without truncation, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coldfit.llm.batches import release_memory
from coldfit.llm.texts import split_and_encode, batch_by_bytes, raw_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Word cache size, about 40 MB per process. Evicted words are re-tokenized, so this does not affect token ids.
REMEMBERED_WORDS = 1_000_000
_PORTION_BYTES, _WORDS_PER_CALL = 2**23, 1_000


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to :data:`DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a function that tasks call to get the per-process encoder singleton."""
    broadcast = spark.sparkContext.broadcast({"tokenizer": load_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["tokenizer"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Tokenizer wrapper that returns identical token ids, caching them per distinct word where that is safe.

    For a compatible byte-level tokenizer, texts are split at boundaries that merges never cross, and each segment's
    ids are cached. Any other tokenizer receives the full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )
        self._added = [token.content for token in added_tokens]
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order, without adding special tokens."""
        for batch in batch_by_bytes(texts, _PORTION_BYTES):
            # An added token terminates the preceding segment, which changes how whitespace is split there.
            if self._by_word and not any(
                pc.any(pc.match_substring(batch, token)).as_py()
                for token in self._added
            ):
                yield from self._encode_by_word(batch)
            else:
                yield from (
                    np.array(self._encoding(text).ids, np.uint32)
                    for text in batch.to_pylist()
                )
        release_memory()

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = raw_bytes(texts)
        starts = _safe_split_offsets(data, offsets)
        words, codes = split_and_encode(data, starts)
        ids_by_word = self._ids_of(words).take(codes)
        ids = ids_by_word.values.to_numpy()
        bounds = ids_by_word.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return (ids[start:end] for start, end in pairwise(bounds.tolist()))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        encoding = self._encoding(words.cast(pa.large_string()).to_pylist())
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )

    def _encoding(self, text: str | list[str]) -> Encoding:
        return self._tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where a text starts or the byte-level pre-tokenizer splits regardless of wider context."""
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_newline = data == 0x0A
    is_whitespace = is_newline | (data == 0x20)
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = is_whitespace[:-1] & is_graphic[1:]
    # Keep a text's trailing whitespace in one segment, regardless of how the next text begins.
    is_start[offsets[offsets > 0] - 1] = False
    is_start[1:] |= is_graphic[:-1] & is_whitespace[1:]
    is_start[1:] |= is_graphic[1:] & (
        is_newline[:-1] | is_alphanumeric[:-1] & ~is_alphanumeric[1:]
    )
    is_start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(is_start)
