"""SentencePiece encoding and decoding, with a batched Viterbi search in numpy.

The SentencePiece library loads the model file and normalizes the text. Token ids match the library's output for
BPE and unigram models that have byte fallback and no user-defined symbols.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
)
from starmart.llm.corpus import Batches, map_batches, select_texts
from starmart.llm.piece_lattice import Segmenter, apply_byte_fallback
from starmart.llm.vocabulary import ID_LIST_TYPE, WordCache, read_tokenizer

SPACE_MARK = "▁"
SLICE_BYTES = 4 << 20
# The search runs one step per character, which is only efficient across many words. Longer words use the library.
MAX_BATCHED_WORD_LENGTH = 4096
# An out-of-vocabulary character, prepended to a word to absorb the dummy prefix space that the library adds.
SENTINEL_CHAR = "\U0010fffd"


class PieceModel:
    """Encoding and decoding tables for one SentencePiece model, with `SPACE_MARK` replaced by a plain space."""

    def __init__(self, model_proto: bytes):
        self._definition = model_proto
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                "A model without byte fallback cannot give every text back"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            model.id_to_piece(n).replace(SPACE_MARK, " "): n
            for n in ids
            if not any(f(n) for f in special_checks)
        }
        scores = np.array([model.get_score(n) for n in ids])
        # Infer the model type from its scores: BPE merge ranks are integers, unigram log probabilities are not.
        self.segmenter = Segmenter(
            pieces, scores, model.unk_id(), by_merges=bool(np.all(scores % 1 == 0))
        )
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""

        surfaces = {token_id: piece.encode() for piece, token_id in pieces.items()}
        self.joins = _joinable_bytes(list(surfaces.values()))
        surfaces.update(
            {
                token_id: bytes([byte])
                for byte, token_id in enumerate(self.byte_ids.tolist())
            }
        )
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.surfaces = pa.array([surfaces.get(n, b"") for n in ids], pa.large_binary())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def encode(self, strings: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Encode each string as token ids, splitting words between bytes that are never adjacent in a piece."""
        space_mark = SPACE_MARK.encode()
        normalized = [
            self._library.normalize(text).replace(space_mark, b" ")
            for text in strings.cast("binary").to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_binary()))
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return (cache or WordCache()).encode(
            data, offsets, is_word_start, self.encode_words
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.large_string())
        is_oversized = pc.greater(pc.utf8_length(words), MAX_BATCHED_WORD_LENGTH)
        batched = pc.if_else(is_oversized, "", words)
        code_points = np.frombuffer(
            flatten_bytes(batched)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(batched).to_numpy())
        ids, id_offsets = apply_byte_fallback(
            self.segmenter.segment(code_points, offsets),
            code_points,
            self.segmenter.unknown,
            self.byte_ids,
        )
        encoded = pa.ListArray.from_arrays(id_offsets[offsets].astype(np.int32), ids)
        if not is_oversized.true_count:
            return encoded
        prefix_length = len(self._library.encode(SENTINEL_CHAR))
        oversized_ids = pa.array(
            [
                self._library.encode(SENTINEL_CHAR + word.as_py())[prefix_length:]
                for word in words.filter(is_oversized)
            ],
            ID_LIST_TYPE,
        )
        order = np.arange(len(words))
        order[pc.indices_nonzero(is_oversized)] = len(words) + np.arange(
            len(oversized_ids)
        )
        return pa.concat_arrays([encoded, oversized_ids]).take(order)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.segmenter.unknown
        )
        data, offsets = flatten_bytes(self.surfaces.take(ids))
        joined = unflatten_bytes(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        decoded = [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in joined.to_pylist()
        ]
        return pa.array(decoded, pa.string())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, and `round_trip` (whether they decode to the original).

    The round trip fails if normalization changes the text or if it contains U+2581, which decodes to a space.
    Does not shuffle. Null or empty text has no tokens, and long text is not truncated. Null document ids and
    duplicate rows pass through, other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_file)

    def encode_partition(batches: Batches) -> Batches:
        model = broadcast_model.value
        cache = WordCache()
        for batch in split_batches(batches, SLICE_BYTES):
            ids = model.encode(batch["text"], cache)
            round_trip = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return map_batches(
        select_texts(docs),
        encode_partition,
        "doc_id long, ids array<int>, round_trip boolean",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of `doc_id` and token `ids` into `doc_id` and `text`.

    A null or empty array decodes to an empty string. Control tokens are dropped, null or out-of-range ids decode
    as the model's unknown token, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = _broadcast_model(encoded.sparkSession, model_file)

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast_model.value.decode(batch["ids"]),
                }
            )

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_batches(rows, decode_partition, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(PieceModel(read_tokenizer(model_file)))


def _joinable_bytes(pieces: list[bytes]) -> np.ndarray:
    """Return a mask, indexed by 16-bit byte pair, of the pairs that can be adjacent within a piece or character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for first, second in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        joinable[first, second] = True
    return joinable.ravel()
