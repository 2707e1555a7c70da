from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.token_counts import TextEncoder, count_tokens
from starmart.llm.vocabulary import read_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, prose, read_docs

FRAGMENTS = [
    *(
        "the",
        "Word",
        "naïve",
        "e\u0301\u0323",
        "İ",
        "ΟΔΟΣ",
        "'s",
        "'ll",
        "'",
        "123",
        "!!",
        "|>",
    ),
    *("😀", "日本語", "\u1100\u1161"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "<|endoftext|>",
        "z" * 90,
        " " * 70,
        ".",
        ",",
        "~",
    ),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 120))) for _ in range(count)
    ]


@pytest.mark.parametrize("file", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunked_and_per_word_encoding_match_full_text_encoding(file):
    full_text_encoder = TextEncoder(read_tokenizer(file), chunk_chars=10**6)
    encoder = TextEncoder(read_tokenizer(file), chunk_chars=100, overlap_chars=45)
    texts = generate_edge_case_texts(200)
    expected = [
        next(full_text_encoder.encode_in_chunks(text)).ids.tolist() for text in texts
    ]
    assert [
        np.concatenate([chunk.ids for chunk in encoder.encode_in_chunks(t)]).tolist()
        for t in texts
    ] == expected
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_widens_overlap_only_when_it_contains_no_boundary(spark, word_ids):
    docs = [(1, prose(400, 1)), (2, f"{prose(30, 2)} {'abc' * 900} {prose(300, 3)}")]
    counts_df = count_tokens(
        create_docs_df(spark, docs),
        queries.WORD_TOKENIZER,
        chunk_chars=400,
        overlap_chars=100,
    )
    regular_row, long_word_row = counts_df.orderBy("doc_id").collect()
    assert [regular_row.n_tokens, long_word_row.n_tokens] == [
        len(word_ids(text)) for _, text in docs
    ]
    assert regular_row.n_chunks > 5 and regular_row.n_widenings == 0
    assert 0 < long_word_row.n_widenings < 10


def test_cache_eviction_between_batches_preserves_encoding(monkeypatch, word_ids):
    monkeypatch.setattr("starmart.llm.vocabulary.MAX_CACHE_BYTES", 500)
    encoder = TextEncoder(read_tokenizer(queries.WORD_TOKENIZER))
    for text in [prose(50, 1), prose(50, 2), prose(50, 1)]:
        assert encoder.encode(pa.array([text])).to_pylist() == [word_ids(text)]


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows(spark, word_ids, docs):
    counts_df = count_tokens(
        create_docs_df(spark, docs), queries.WORD_TOKENIZER
    ).select("doc_id", "n_bytes", "n_tokens")
    assert_same_rows(
        counts_df.collect(),
        [(n, len((text or "").encode()), len(word_ids(text))) for n, text in docs],
    )


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, word_ids):
    expected_counts = [
        (doc_id, len(word_ids(text))) for doc_id, text in read_docs(sample_dir)
    ]
    counts_df = queries.token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, count, count > 2048) for doc_id, count in expected_counts],
    )
