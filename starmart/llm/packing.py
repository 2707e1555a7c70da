"""Cost-balanced packing of documents into training sequences.

With cross-document attention masked, the cost of a sequence is the sum of a linear and a quadratic term for each
piece, and a training step is bottlenecked by its most expensive sequence. Documents are therefore assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

Each task packs its own partition in pools of bounded size. Texts are tokenized once, and neither texts nor
tokens are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import split_batches
from starmart.llm.corpus import Batches, map_batches, select_texts
from starmart.llm.token_counts import SLICE_BYTES, SharedTokenizer

POOL_TOKENS = 4 << 20
POOL_DOCUMENTS = 100_000
# Minimum input size per task, since every task adds some padding overhead.
MIN_TASK_BYTES = 4 << 20
SEQUENCES_PER_BATCH = 256
TOKEN_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_PIECE_SCHEMA = ", ".join(f"{name} long" for name in _PIECE_FIELDS)
SEQUENCE_SCHEMA = (
    f"sequence_id long, ids binary, cost double, pieces array<struct<{_PIECE_SCHEMA}>>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for one piece, normalized to the dense-layer cost of one token.

    A transformer layer of width d takes about 24 d^2 n operations in its dense layers and 2 d n^2 in causal
    attention. The defaults assume a width of 2,048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 2048)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A document is split only when it fits in no sequence. It then fills the sequence with the most free space, and
    the remainder is requeued by length. Ties are broken by lowest document index and lowest sequence index.
    """
    sequences: list[list[Piece]] = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(len(sequences))]
    space_heap: list[tuple[int, float, int]] = []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        length = -neg_size
        while space_heap and -space_heap[0][0] >= length:
            neg_size, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_size))
        while cost_heap and cost_heap[0][2] < length:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, seq_cost, seq_idx))
        if cost_heap:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        else:
            neg_size, seq_cost, seq_idx = heapq.heappop(space_heap)
            free_space = -neg_size
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        sequences[seq_idx].append(Piece(doc_idx, start, length))
        if free_space > length:
            heapq.heappush(
                cost_heap, (seq_cost + cost(length), seq_idx, free_space - length)
            )
    return sequences


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, token `ids` as little-endian uint32, `cost` and `pieces`.

    Each document is tokenized and terminated with `end_id`. A piece is a slice of `length` tokens beginning at
    `start` in the document and at `offset` in the sequence. Total padding per pool is less than `capacity` tokens.
    Sequence ids are unique but not consecutive.

    A null or empty text yields only `end_id`, and a very long text spans multiple sequences. All rows are packed,
    including duplicates and rows with null ids. Other columns are ignored, and empty input yields no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        SharedTokenizer(tokenizer)
    )

    def tokenize_documents(batches: Batches) -> Iterator[Document]:
        for batch in split_batches(batches, SLICE_BYTES):
            ids = broadcast_tokenizer.value.encoder.encode(batch["text"])
            ends = ids.offsets.to_numpy()[1:]
            tokens = np.insert(ids.values.to_numpy().astype(TOKEN_DTYPE), ends, end_id)
            yield from map(
                Document,
                batch["doc_id"].to_pylist(),
                np.split(tokens, ends + np.arange(len(ends)) + 1),
            )

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _iter_pools(tokenize_documents(batches), pool_tokens):
            sequences = balance_sequences(
                [len(document.ids) for document in pool], capacity, cost
            )
            for chunk in batched(sequences, SEQUENCES_PER_BATCH):
                yield _build_sequence_batch(pool, chunk, sequence_ids, cost)

    return map_batches(
        select_texts(_coalesce_small_partitions(docs)), pack_partition, SEQUENCE_SCHEMA
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into an index with one row per piece and a checksum of its token ids."""
    return sequences.select("sequence_id", "ids", "cost", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.expr(
            f"crc32(substring(ids, `offset` * {TOKEN_DTYPE.itemsize} + 1, length * {TOKEN_DTYPE.itemsize}))"
        ).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.col("cost").alias("sequence_cost"),
    )


def _coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle, since Spark spreads even a small table across all cores."""
    num_partitions = (
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        // MIN_TASK_BYTES
        + 1
    )
    return (
        docs.coalesce(num_partitions)
        if num_partitions < docs.sparkSession.sparkContext.defaultParallelism
        else docs
    )


def _iter_pools(
    documents: Iterator[Document], pool_tokens: int
) -> Iterator[list[Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= pool_tokens or len(pool) >= POOL_DOCUMENTS:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _build_sequence_batch(
    pool: Sequence[Document],
    sequences: Sequence[list[Piece]],
    sequence_ids: Iterator[int],
    cost: AttentionCost,
) -> pa.RecordBatch:
    token_buffers, piece_lists = [], []
    for sequence in sequences:
        token_slices, piece_records, offset = [], [], 0
        for doc_idx, start, length in sequence:
            doc_id, ids = pool[doc_idx]
            token_slices.append(ids[start : start + length])
            piece_records.append((doc_id, start, length, len(ids), offset))
            offset += length
        token_buffers.append(np.concatenate(token_slices).tobytes())
        piece_lists.append(piece_records)
    columns = {
        "sequence_id": pa.array([next(sequence_ids) for _ in sequences], pa.int64()),
        "ids": pa.array(token_buffers, pa.binary()),
        "cost": pa.array(
            [sum(cost(piece.length) for piece in sequence) for sequence in sequences],
            pa.float64(),
        ),
        "pieces": pa.array(piece_lists, _PIECES_ARROW_TYPE),
    }
    return pa.record_batch(columns)
