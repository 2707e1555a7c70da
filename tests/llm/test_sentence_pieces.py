from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm import queries
from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.piece_lattice import NO_PIECE, Segmenter
from starmart.llm.sentence_pieces import PieceModel, decode, encode
from starmart.llm.vocabulary import read_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, read_docs

ALL_WORDS = [
    "".join(letters) for size in range(1, 9) for letters in product("ab", repeat=size)
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer(queries.PIECE_MODEL))


def segment_all_words(scores: dict[str, float], by_merges: bool) -> list[list[str]]:
    """Segment `ALL_WORDS` using the synthetic vocabulary in `scores`."""
    vocab = ["?", *scores]
    piece_ids = {piece: vocab.index(piece) for piece in scores}
    segmenter = Segmenter(
        piece_ids, np.array([0.0, *scores.values()]), unknown=0, by_merges=by_merges
    )
    offsets = lengths_to_offsets(np.array(list(map(len, ALL_WORDS))))
    ids_by_start = segmenter.segment(
        np.array(list(map(ord, "".join(ALL_WORDS)))), offsets
    )
    return [
        [vocab[piece] for piece in word if piece != NO_PIECE]
        for word in np.split(ids_by_start, offsets[1:-1])
    ]


@pytest.mark.parametrize("seed", range(5))
def test_unigram_segmentation_maximizes_score(seed):
    rng = random.Random(seed)
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in ["a", "b", *rng.sample(ALL_WORDS[2:30], 12)]
    }

    def find_best_score(word: str) -> float:
        return max(
            (
                scores[p] + find_best_score(word[len(p) :])
                for p in scores
                if word.startswith(p)
            ),
            default=0,
        )

    for word, pieces in zip(ALL_WORDS, segment_all_words(scores, by_merges=False)):
        assert "".join(pieces) == word
        assert sum(map(scores.get, pieces)) == pytest.approx(find_best_score(word))


@pytest.mark.parametrize("seed", range(20))
def test_bpe_matches_reference_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    scores = {
        piece: -float(rng.randint(1, 8))
        for piece in ["a", "b", *rng.sample(ALL_WORDS[2:62], 35)]
    }

    def apply_merges(word: str) -> list[str]:
        pieces = list(word)
        while merges := [
            (-scores[a + b], n)
            for n, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in scores
        ]:
            n = min(merges)[1]
            pieces[n : n + 2] = [pieces[n] + pieces[n + 1]]
        return pieces

    assert segment_all_words(scores, by_merges=True) == list(
        map(apply_merges, ALL_WORDS)
    )


def test_random_text_encoding_matches_sentencepiece(library):
    rng = random.Random(1)
    texts = [library.decode(rng.choices(range(259, 32_000), k=40)) for _ in range(300)]
    texts += [f"{character * size}a" for character in " =\n𠀀" for size in range(40)]
    assert PieceModel(read_tokenizer(queries.PIECE_MODEL)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, library, docs):
    encoded_df = encode(create_docs_df(spark, docs), queries.PIECE_MODEL)
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, library.encode(text or ""), True) for doc_id, text in docs],
    )
    assert_same_rows(
        decode(encoded_df, queries.PIECE_MODEL).collect(),
        [(doc_id, text or "") for doc_id, text in docs],
    )


def test_decodes_null_special_and_invalid_ids(spark, library):
    token_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, *token_ids, 2]),
        (3, [*token_ids, None, 99_999]),
        (4, [invalid_byte_id]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), queries.PIECE_MODEL
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "word",
        3: "word ⁇  ⁇ ",
        4: "\ufffd",
    }


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, library):
    rows_by_id = {
        row.doc_id: row for row in queries.piece_encodings(spark, sample_dir).collect()
    }
    for doc_id, text in read_docs(sample_dir):
        assert (
            rows_by_id[doc_id].ids == library.encode(text)
            and rows_by_id[doc_id].round_trip
        )
