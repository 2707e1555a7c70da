"""Tokenizer file loading, and a cache that lets a task encode each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import unflatten_bytes

ID_LIST_TYPE = pa.list_(pa.int32())
# Limit the file size because tokenizers are broadcast.
MAX_FILE_BYTES = 64 << 20
MAX_CACHE_BYTES = 32 << 20
MAX_CHUNKS = 256

WordEncoder = Callable[[pa.Array], pa.ListArray]


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return file.read_bytes()


class WordCache:
    """Cache of token ids by word. Each call appends its new words as one chunk, so the cache grows without copying."""

    def __init__(self):
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_words: WordEncoder,
    ) -> pa.ListArray:
        """Return the token ids of each text, given the `data` and `offsets` from `flatten_bytes`.

        `is_word_start` marks the first byte of each word; no token may span these boundaries.
        `encode_words` is called only for cache misses.
        """
        if (
            sum(chunk.nbytes for chunk in self._words + self._ids) > MAX_CACHE_BYTES
            or len(self._words) > MAX_CHUNKS
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self._words) // 2
            del self._words[half:], self._ids[half:]
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary, encode_words).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(
        self, distinct_words: pa.Array, encode_words: WordEncoder
    ) -> pa.ListArray:
        # Arrow builds a hash table from the second argument on every call, so the cache, which is larger, goes first.
        hit_indices = pc.index_in(
            pa.chunked_array(self._words, pa.large_binary()), distinct_words
        ).combine_chunks()
        ids = (
            pa.chunked_array(self._ids, ID_LIST_TYPE)
            .filter(hit_indices.is_valid())
            .combine_chunks()
        )
        positions = np.full(len(distinct_words), -1)
        positions[hit_indices.drop_null().to_numpy()] = np.arange(len(ids))
        miss_indices = np.flatnonzero(positions < 0)
        if len(miss_indices):
            positions[miss_indices] = len(ids) + np.arange(len(miss_indices))
            new_words = distinct_words.take(miss_indices)
            self._ids.append(encode_words(new_words))
            self._words.append(new_words)
            ids = pa.concat_arrays([ids, self._ids[-1]])
        return ids.take(positions)
