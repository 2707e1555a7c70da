from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import pstdev

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.packing import AttentionCost, balance_sequences, pack_sequences
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    prose,
    read_docs,
    write_documents,
)

COST = AttentionCost(quadratic=1 / 64)


def pack_balanced_reference(
    lengths: list[int], capacity: int
) -> list[list[tuple[int, int, int]]]:
    """Pack documents by brute force, scanning every sequence at each step instead of using heaps."""
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        free_space = [
            capacity - sum(piece[2] for piece in pieces) for pieces in sequences
        ]
        costs = [sum(COST(piece[2]) for piece in pieces) for pieces in sequences]
        target = min(
            range(len(sequences)),
            key=lambda n: (-min(free_space[n], -neg_length), costs[n]),
        )
        length = min(free_space[target], -neg_length)
        sequences[target].append((doc_index, start, length))
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=30), st.integers(1, 50))
def test_assigns_documents_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    assert balance_sequences(lengths, capacity + 4, COST) == pack_balanced_reference(
        lengths, capacity + 4
    )


def test_balances_costs_better_than_sequential_packing():
    rng, capacity = random.Random(1), 512
    lengths = [min(200, 1 + int(rng.lognormvariate(3.5, 1))) for _ in range(3000)]
    boundaries = sorted({*accumulate(lengths), *range(0, sum(lengths), capacity)})
    sequential_costs = Counter()
    for start, end in zip(boundaries, boundaries[1:]):
        sequential_costs[start // capacity] += COST(end - start)
    balanced_costs = [
        sum(COST(piece.length) for piece in pieces)
        for pieces in balance_sequences(lengths, capacity, COST)
    ]
    assert pstdev(balanced_costs) < pstdev(sequential_costs.values()) / 2
    assert max(balanced_costs) < max(sequential_costs.values())


def test_packs_all_edge_case_tokens_across_multiple_pools(spark, word_ids):
    sequences = pack_sequences(
        create_docs_df(spark, EDGE_CASE_DOCS),
        queries.WORD_TOKENIZER,
        end_id=2,
        capacity=64,
        pool_tokens=300,
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 64
        for doc_id, start, length, _, offset in sequence.pieces:
            packed_tokens.update(
                (doc_id, start + n, ids[offset + n]) for n in range(length)
            )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_DOCS
        for token in enumerate([*word_ids(text), 2])
    )


def test_small_files_do_not_increase_padding(spark, tmp_path):
    for doc_id in range(8):
        write_documents(tmp_path, [(doc_id, prose(20, doc_id))], name=str(doc_id))
    assert (
        queries.packed_pieces(spark, str(tmp_path))
        .select("sequence_id")
        .distinct()
        .count()
        == 1
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            create_docs_df(spark, []), queries.WORD_TOKENIZER, end_id=2
        ).collect()
        == []
    )


def test_packs_each_sample_token_once_with_minimal_padding(spark, sample_dir, word_ids):
    expected = {
        doc_id: np.array([*word_ids(text), 2], "<u4")
        for doc_id, text in read_docs(sample_dir)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length].tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        max(sequence_lengths.values()) <= 4096
        and sum(4096 - size for size in sequence_lengths.values()) < 4096
    )
