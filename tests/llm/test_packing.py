"""Tests for sequence packing: token IDs round-trip, and best-fit placement matches a linear search."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldfit.llm import packing, tokens
from coldfit.llm.packing import OpenSequences, assemble_sequences, pack_documents
from coldfit.llm.tokens import Encoder, load_tokenizer
from coldfit.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\xa0 \x85\x1c\x00.,'#1aZé漢🙂_",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def test_per_word_encoding_matches_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    encoder = Encoder(tokenizer)
    for batch_index in range(60):
        fragments = FRAGMENTS if batch_index % 10 == 0 else FRAGMENTS[:-1]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14)))
            for _ in range(rng.randrange(400))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    other_tokenizer = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Some  Words, here", ""]
    expected = [
        other_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in Encoder(other_tokenizer).encode(pa.array(texts))
    ] == expected


@settings(max_examples=200)
@given(
    st.integers(1, 40).flatmap(
        lambda max_length: st.tuples(
            st.just(max_length), st.lists(st.integers(1, max_length), max_size=80)
        )
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences, sequence_lengths = OpenSequences(capacity), []
    for length in lengths:
        expected_offset = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        sequence_lengths += [0] * (not expected_offset)
        sequence_id, offset = sequences.place(length)
        assert offset == sequence_lengths[sequence_id] == expected_offset
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize("per_pool", [10_000, 40])
def test_every_token_is_packed_once(spark, tokenizer, monkeypatch, per_pool):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_POOL", per_pool)
    # The last three documents are one token under, exactly at, and one token over the sequence capacity.
    rows = [
        *((n, generate_prose(n, n)) for n in range(120)),
        *make_edge_case_rows(),
        *((200 + n, " a" * n) for n in (126, 127, 128)),
    ]
    packed_df = materialize(
        pack_documents(with_conflicting_columns(documents(spark, rows)), capacity=128)
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = sorted({0, *range(len(ids) % 128, len(ids), 128)})
        doc_chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected.update(
            (doc_id, index, start, len(chunk), chunk.tobytes())
            for index, (start, chunk) in doc_chunks
        )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
            for row in chunks
        )
        == expected
    )

    chunks_by_sequence = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_chunks = chunks_by_sequence[sequence.sequence_id]
        *offsets, length = accumulate(sequence.lengths, initial=0)
        assert offsets == [row.offset for row in sequence_chunks] and length <= 128
        assert sequence.ids == b"".join(
            row.ids for row in sequence_chunks
        ) and sequence.doc_ids == [row.doc_id for row in sequence_chunks]
    assert len(chunks_by_sequence) <= sum(row.length for row in chunks) / 128 + 4 * -(
        -len(rows) // per_pool
    )


def test_duplicate_rows_are_distributed_across_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_POOL", 100)
    chunks = pack_documents(documents(spark, [(1, "the same row")] * 600)).collect()
    assert max(Counter(row.sequence_id >> 32 for row in chunks).values()) < 150


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()
