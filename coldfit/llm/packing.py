"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The chunks are hashed into partitions of bounded size and sorted by
decreasing length. Each task then streams through its partition, assigning every chunk to the best-fitting open sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldfit.llm.batches import map_batches, map_to_rows
from coldfit.llm.texts import sanitized_text
from coldfit.llm.tokens import distribute_encoder
from coldfit.operators.columns import unique_column_name

CAPACITY = 2048
DOCUMENTS_PER_POOL = 2**15
_SEQUENCE_ID_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack the chunks with :func:`assign_sequences`."""
    return assign_sequences(
        chunk_documents(docs, tokenizer_file, capacity, eos_id), docs.count(), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into chunks of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``copy``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``eos_id``. Duplicate rows
    and rows with a null id each count as a document. ``copy`` is 0 unless the id has already occurred in the same
    batch; it is only a salt that spreads duplicates across partitions. Other columns are ignored, and empty input
    gives no chunks. The tokenizer file is read on the driver and sent to the executors.
    """
    if capacity < 1:
        raise ValueError("A sequence has to hold at least one token.")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            seen_doc_ids = set()
            encoded = get_encoder().encode(batch["text"])
            for doc_id, row_id, ids in zip(
                batch["doc_id"].to_pylist(), batch["row"].to_pylist(), encoded
            ):
                salt = row_id if doc_id in seen_doc_ids else 0
                seen_doc_ids.add(doc_id)
                yield from (
                    (doc_id, salt, *chunk)
                    for chunk in _chunk_token_ids(ids, eos_id, capacity)
                )

    row_id = F.monotonically_increasing_id().alias("row")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), row_id
    )
    return map_to_rows(
        texts,
        chunk_batches,
        "doc_id long, copy long, piece int, start long, length long, ids binary",
    )


def assign_sequences(
    chunks: DataFrame, n_documents: int, capacity: int = CAPACITY
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within that sequence, using best-fit decreasing bin packing.

    ``n_documents`` determines the number of partitions and may be an estimate. Ties in length are broken by ``doc_id``
    and ``piece``. All columns except ``copy`` are shuffled and kept, so drop ``ids`` first if only the layout is needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    partition_col = unique_column_name("pool", chunks)
    n_partitions = max(1, math.ceil(n_documents / DOCUMENTS_PER_POOL))
    keyed = chunks.withColumn(
        partition_col,
        F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(n_partitions)),
    ).drop("copy")
    ordered = keyed.repartitionById(n_partitions, F.col(partition_col).cast("int"))
    ordered = ordered.sortWithinPartitions(F.desc("length"), "doc_id", "piece")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            assignments = np.array(
                [sequences.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            local_ids, offsets = assignments.reshape(-1, 2).T
            sequence_ids = (
                batch[partition_col].to_numpy() << _SEQUENCE_ID_BITS
            ) + local_ids
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    zero = F.lit(0).cast("long")
    return map_batches(
        ordered,
        pack_partition,
        ordered.withColumns({"sequence_id": zero, "offset": zero}).schema,
    ).drop(partition_col)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, and its chunks' ``doc_ids`` and ``lengths`` for masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


class OpenSequences:
    """Partially filled sequences, indexed by a segment tree with one leaf per value of remaining capacity.

    Each node records whether any sequence's remaining capacity is in its range, so placing a chunk is O(log capacity).
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or to a new one if none fits. Return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {self._capacity}."
            )
        if remaining := self._tightest_room(length):
            sequence_id = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._update(remaining - length)
        return sequence_id, self._capacity - remaining

    def _tightest_room(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None.

        Walks up the tree until a range to the right is occupied, then descends to its leftmost occupied leaf.
        """
        node = self._first_leaf + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node + (not self._occupied[2 * node])
        return node - self._first_leaf

    def _update(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        occupied = bool(self._with_room[remaining])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            node, occupied = node // 2, occupied or self._occupied[node ^ 1]


def _chunk_token_ids(
    ids: np.ndarray, eos_id: int, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    encoded = ids.astype("<u4", copy=False).tobytes() + eos_id.to_bytes(4, "little")
    start = 0
    for chunk_index, end in enumerate(
        range(len(ids) % capacity + 1, len(ids) + 2, capacity)
    ):
        yield chunk_index, start, end - start, encoded[4 * start : 4 * end]
        start = end
