"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs on the order of a hundred bytes of memory per character, so large documents are encoded in
overlapping chunks. Tokens near a chunk boundary may be wrong. The tokenizer splits text into words in a single
left-to-right scan and never merges across words, so once two scans start a word at the same offset they agree from
there on. Adjacent chunks are spliced at such an offset; if their overlap has none, it is widened until one is found.
Memory usage is therefore bounded by the chunk size, or by the longest single word.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.arrays import flatten_bytes, run_start_mask, split_batches
from starmart.llm.corpus import Batches, map_batches, select_texts
from starmart.llm.vocabulary import ID_LIST_TYPE, WordCache, read_tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
SLICE_BYTES = 1 << 20
# A tokenizer call costs as much as encoding a word, so words are batched, each followed by this separator.
SEPARATOR = " ~"
WORDS_PER_CALL = 512
PUNCTUATION = ".,;:!?"
# A supported tokenizer must produce the same ids for this text whether it is encoded whole or word by word.
PROBE_TEXT = "It's one of the  1,234 tests:\n\n  naïve e\u0301 words , in the end. "


class Chunk(NamedTuple):
    """Tokens of `text[start:end]`. Word `n` starts at character offset `places[n]` and token index `firsts[n]`."""

    start: int
    end: int
    ids: np.ndarray
    places: np.ndarray
    firsts: np.ndarray


class TokenSegment(NamedTuple):
    """A contiguous run of a document's token ids, and the number of times its trailing overlap was widened."""

    ids: np.ndarray
    widenings: int


class TextEncoder:
    """Wrapper around a `tokenizers` model that encodes without adding special tokens, truncating or padding."""

    def __init__(
        self,
        definition: bytes,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        if not 0 < overlap_chars <= chunk_chars // 2:
            raise ValueError("The overlap must be positive, and at most half a chunk")
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A chunk boundary inside a special token or a contraction can affect words up to `_reach` characters away.
        specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._reach = 4 + max(map(len, specials), default=0)
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            [
                ord(char)
                for char in set(PUNCTUATION).difference(*specials)
                if self._splits_at(char)
            ]
        ] = True
        self._separator = self._ids([SEPARATOR])[0]
        self._cache = WordCache()
        if self.encode(pa.array([PROBE_TEXT]))[0].as_py() != self._ids([PROBE_TEXT])[0]:
            raise ValueError("This tokenizer's tokens reach across words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Words start at spaces adjacent to printable ASCII, and at punctuation that follows a lowercase letter.
        """
        data, offsets = flatten_bytes(texts)
        is_printable = np.pad((data > 0x20) & (data < 0x7F), 1)
        next_is_printable = is_printable[1:].copy()
        next_is_printable[offsets] = False
        is_word_start = (data == 0x20) & (is_printable[:-2] | next_is_printable[1:])
        is_word_start[1:] |= (
            (data[:-1] >= ord("a"))
            & (data[:-1] <= ord("z"))
            & self._ends_word[data[1:]]
        )
        return self._cache.encode(data, offsets, is_word_start, self._encode_words)

    def encode_in_chunks(self, text: str) -> Iterator[TokenSegment]:
        """Yield the token ids of a text of any length, one segment at a time."""
        left = self._chunk(text, 0, self.chunk_chars)
        first_token = 0
        widenings = 0
        start = self.chunk_chars - self.overlap_chars
        while left.end < len(text):
            right = self._chunk(
                text, start, left.end + self.chunk_chars - self.overlap_chars
            )
            splice_point = self._seam(text, left, right)
            if splice_point is None:
                left = self._chunk(text, left.start, left.end + (left.end - start))
                widenings += 1
            else:
                yield TokenSegment(left.ids[first_token : splice_point[0]], widenings)
                left, first_token = right, splice_point[1]
                widenings = 0
                start = right.end - self.overlap_chars
        yield TokenSegment(left.ids[first_token:], widenings)

    def _chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
        is_word_start = run_start_mask(np.array(encoding.word_ids, np.int64))
        # Normalisation can expand one character into two words, with no character offset between them to split at.
        is_word_start[1:] &= spans[1:, 0] >= spans[:-1, 1]
        word_starts = np.flatnonzero(is_word_start)
        return Chunk(
            start,
            min(end, len(text)),
            np.array(encoding.ids, np.int32),
            spans[word_starts, 0],
            word_starts,
        )

    def _seam(self, text: str, left: Chunk, right: Chunk) -> tuple[int, int] | None:
        """Return the token index in each chunk at which to splice them, or None if there is no safe point.

        A safe point starts a word that both chunks encode identically and that neither chunk boundary can affect.
        """
        offsets, left_idx, right_idx = np.intersect1d(
            left.places, right.places, return_indices=True
        )
        safe = (offsets >= right.start + self._reach) & (
            offsets <= left.end - self._reach
        )
        offsets = offsets[safe]
        left_pos = left.firsts[left_idx[safe]]
        right_pos = right.firsts[right_idx[safe]]
        for i in range(len(offsets) - 1):
            same_ids = np.array_equal(
                left.ids[left_pos[i] : left_pos[i + 1]],
                right.ids[right_pos[i] : right_pos[i + 1]],
            )
            if same_ids and not unicodedata.category(text[offsets[i]]).startswith("M"):
                return left_pos[i], right_pos[i]
        return None

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _splits_at(self, char: str) -> bool:
        """Return whether `char` starts a new word after a letter, with the same ids as at the start of a text."""
        combined, (letter_ids, char_ids) = self._chunk(f"a{char}", 0, 2), self._ids(
            ["a", char]
        )
        return (
            len(combined.places) == 2 and combined.ids.tolist() == letter_ids + char_ids
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        is_long = np.diff(offsets) > self.overlap_chars
        can_concat = (data[offsets[:-1]] == 0x20) & ~is_long
        strategies = [
            (can_concat, self._encode_together),
            (~can_concat & ~is_long, self._encode_each),
            (is_long, self._encode_long),
        ]
        encoded_batches = [
            encode([word.decode(errors="replace") for word in batch])
            for mask, encode in strategies
            for batch in batched(words.filter(mask).to_pylist(), WORDS_PER_CALL)
        ]
        order = np.concatenate([np.flatnonzero(mask) for mask, _ in strategies])
        return pa.concat_arrays(encoded_batches).take(np.argsort(order))

    def _encode_each(self, words: Sequence[str]) -> pa.ListArray:
        return pa.array(self._ids(words), ID_LIST_TYPE)

    def _encode_together(self, words: Sequence[str]) -> pa.ListArray:
        ids = np.array(self._ids([SEPARATOR.join([*words, ""])])[0], np.int32)
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        # A word's own tokens may include the separator id, which makes the split ambiguous.
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _encode_long(self, words: Sequence[str]) -> pa.ListArray:
        ids = [
            np.concatenate([segment.ids for segment in self.encode_in_chunks(word)])
            for word in words
        ]
        return pa.array(ids, ID_LIST_TYPE)


class SharedTokenizer:
    """A broadcastable tokenizer definition.

    Each worker builds its `encoder` once, so the word cache is reused across the job's tasks.
    """

    def __init__(self, path: str, **encoder_kwargs: int):
        self._definition = read_tokenizer(path)
        self._sizes = encoder_kwargs

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self._definition, **self._sizes)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count the tokens in each row, returning `doc_id`, `n_bytes`, `n_tokens`, `n_chunks` and `n_widenings`.

    `tokenizer_path` points to a `tokenizers` file. Counts match those from encoding each text whole, and no
    shuffle is needed. Null or empty texts have zero tokens. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    tokenizer = SharedTokenizer(
        tokenizer_path, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            encoder, texts = broadcast_tokenizer.value.encoder, batch["text"]
            is_long = pc.greater(pc.utf8_length(texts), chunk_chars)
            n_tokens = (
                encoder.encode(pc.if_else(is_long, "", texts))
                .value_lengths()
                .to_numpy()
                .astype(np.int64)
            )
            n_chunks = np.ones_like(n_tokens)
            n_widenings = np.zeros_like(n_tokens)
            for row in pc.indices_nonzero(is_long).to_pylist():
                stats = [
                    (len(seg.ids), 1, seg.widenings)
                    for seg in encoder.encode_in_chunks(texts[row].as_py())
                ]
                n_tokens[row], n_chunks[row], n_widenings[row] = np.sum(stats, axis=0)
            columns = [
                batch["doc_id"],
                pc.binary_length(texts).cast(pa.int64()),
                n_tokens,
                n_chunks,
                n_widenings,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_bytes", "n_tokens", "n_chunks", "n_widenings"]
            )

    return map_batches(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_chunks long, n_widenings long",
    )
