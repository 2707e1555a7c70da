"""Test byte- and word-level span deduplication and their indexes against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.corpus import MAX_DOC_ID
from starmart.llm.passages import Windows, find_candidate_passages
from starmart.llm.repeated_bytes import remove_repeated_bytes
from starmart.llm.repeated_words import remove_repeated_words
from starmart.llm.suffix_array import build_plcp_array, build_suffix_array
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    replace_words,
    create_docs_df,
    prose,
    read_docs,
)


def generate_repetitive_docs() -> list[Doc]:
    passage, rng = prose(120, 1), random.Random(1)
    texts = [
        *(
            f"{prose(rng.randint(0, 60), n)} {passage} {prose(rng.randint(0, 60), -n)}"
            for n in range(2, 14)
        ),
        *(replace_words(passage, 2, n) for n in range(10)),
        *(" ".join(passage.split()[:size]) for size in (49, 50, 51)),
        *(passage.encode()[:size].decode(errors="ignore") for size in (99, 100, 101)),
        *("q" * size for size in (99, 100, 101, 700)),
        *(" ".join(rng.choices("ab", weights=[30, 1], k=400)) for _ in range(6)),
        *[
            passage,
            passage.replace(" ", "\n "),
            prose(60, 20) + " ",
            (prose(55, 21) + " ") * 3,
            "r" * 101,
        ]
        * 2,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def compute_keep_masks(
    docs: list[Doc], tokenize, length: int, within_document: bool
) -> list[tuple]:
    """Return each document's ID, its tokens (bytes or words), and a mask of the tokens to keep."""
    rows = [
        (
            doc_id,
            MAX_DOC_ID if doc_id is None else doc_id,
            tokenize((text or "").encode()),
        )
        for doc_id, text in docs
    ]
    first_seen, results = {}, []
    for doc_id, sort_key, tokens in sorted(rows, key=lambda row: row[1]):
        mask = [True] * len(tokens)
        for start in range(len(tokens) - length + 1):
            position = (sort_key, start if within_document else 0)
            if (
                first_seen.setdefault(tokens[start : start + length], position)
                < position
            ):
                mask[start : start + length] = [False] * length
        results.append((doc_id, tokens, mask))
    return results


def expected_byte_dedup(docs: list[Doc], length: int) -> list[tuple]:
    return [
        (
            doc_id,
            len(data),
            mask.count(False),
            sum(not key for key, _ in groupby(mask)),
            bytes(compress(data, mask)),
        )
        for doc_id, data, mask in compute_keep_masks(
            docs, bytes, length, within_document=True
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from([b"\0", b"ab", b"aab", b"\xff"])).map(b"".join),
    )
)
def test_suffix_and_plcp_arrays_match_reference(text):
    text *= 3
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert build_plcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_matches_reference_on_long_repetitive_text():
    text = f"{prose(700, 1)}{'ab' * 900}{replace_words(prose(700, 1), 9, 1)}{'c' * 500}{prose(3, 2) * 90}".encode()
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=15), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_passages(passages, query, cutoff):
    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if any(query[start:end] in text for text in passages[:cutoff])
                ),
            ]
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        SuffixAutomaton(enumerate(passages)).matching_statistics(query, cutoff)
        == expected
    )


@pytest.mark.parametrize(
    "length, sizes",
    [
        (100, {}),
        (100, {"shard_bytes": 3000, "crowded_bytes": 400}),
        (7, {"shard_bytes": 20_000}),
    ],
)
def test_removes_repeated_bytes_regardless_of_sharding(
    spark, as_if_large, length, sizes
):
    docs = generate_repetitive_docs()
    deduped_df = remove_repeated_bytes(create_docs_df(spark, docs), length, **sizes)
    rows = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept"
    ).collect()
    assert_same_rows(rows, expected_byte_dedup(docs, length))


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"shard_bytes": 3000, "crowded_bytes": 900}),
        (3, {"broadcast_shards": 0}),
    ],
)
def test_removes_repeated_words_regardless_of_sharding(
    spark, as_if_large, length, sizes
):
    docs = [
        *generate_repetitive_docs(),
        (9006, f"{prose(80, 9006)} and more under the same id"),
    ]
    deduped_df = remove_repeated_words(create_docs_df(spark, docs), length, **sizes)
    expected = [
        (
            doc_id,
            len(tokens),
            mask.count(False),
            b" ".join(compress(tokens, mask)).decode(),
        )
        for doc_id, tokens, mask in compute_keep_masks(
            docs, lambda data: tuple(data.split()), length, within_document=False
        )
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept").collect(), expected
    )


def test_keeps_shared_span_once_for_distinct_texts_with_same_id(spark):
    shared = prose(40, 1)
    deduped_df = remove_repeated_bytes(
        create_docs_df(spark, [(1, f"{shared}!"), (1, f"{shared}?")])
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [
        0,
        len(shared.encode()),
    ]


def test_shared_boilerplate_does_not_cause_key_skew(spark):
    docs = [
        (n, f"{prose(20, n)} {prose(14, 0)} {prose(20, n + 1000)}")
        for n in range(1, 200)
    ]
    passages = find_candidate_passages(
        create_docs_df(spark, docs), Windows(100, 32, False, True), crowded_bytes=2000
    )
    assert passages.loads.agg(F.max("n_bytes")).first()[0] <= 2000


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_docs_df(spark, [])).collect() == []


def test_sample_byte_dedup_matches_reference(spark, sample_dir):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in expected_byte_dedup(read_docs(sample_dir), 100)
    ]
    assert_same_rows(
        queries.repeated_byte_removal(spark, sample_dir).collect(), expected
    )


def test_sample_word_dedup_matches_reference(assert_matches_definition):
    assert_matches_definition(queries.repeated_word_removal)
