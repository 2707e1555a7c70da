"""Hash bytes, words and n-grams, and find the fingerprints that occur more than once in a corpus."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from starmart.llm.corpus import MAX_DOC_ID

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
FINGERPRINT_SCHEMA = "key long, salt int, weight int"
# Keys are counted exactly up to this frequency.
RARE_KEY_THRESHOLD = 16
DOC_KEY_BITS = 44
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordOffsets(NamedTuple):
    """Start and end byte offsets of each word, plus the word indices that mark the boundaries between texts."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordOffsets:
    """Tokenize the output of `flatten_bytes` on ASCII whitespace."""
    is_word_byte = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    is_boundary = is_word_byte[:-1] != is_word_byte[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & is_word_byte[1:])
    ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
    return WordOffsets(starts, ends, np.searchsorted(starts, offsets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including `len(data)`, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(data: np.ndarray, words: WordOffsets) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    lengths = words.ends - words.starts
    chunk_counts = (lengths + 7) >> 3
    chunk_starts = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    bytes_left = np.repeat(words.ends, chunk_counts) - chunk_starts
    chunks = (
        uint64_windows(data)[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + bytes_left.view(np.uint64)),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `length` values by recursively combining half-length windows."""
    if length == 1:
        return values.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    num_windows = max(0, len(values) - length + 1)
    half_length = length // 2
    half_hashes = rolling_hashes(values, half_length)
    hashes = half_hashes[:num_windows] * np.uint64(
        pow(GOLDEN_RATIO_64, half_length, 2**64)
    )
    hashes += half_hashes[half_length : half_length + num_windows]
    if length % 2:
        hashes += values[length - 1 :]
        hashes *= np.uint64(GOLDEN_RATIO_64)
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def ticket(doc_id: Column, text_hash: Column) -> Column:
    """Build a compact key for joining findings back to their document. Collisions only cause extra matches."""
    return (
        F.when(doc_id == MAX_DOC_ID, text_hash)
        .otherwise(doc_id)
        .bitwiseAND(2**DOC_KEY_BITS - 1)
        .alias("ticket")
    )


def build_fingerprint_batch(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build input rows for `filter_repeated_keys`, salting keys that are hot within this batch to avoid skew.

    One row per hot key keeps salt 0, so its weight also marks the key as frequent for unsalted rows of other batches.
    """
    order = np.argsort(keys)
    counts = np.diff(np.flatnonzero(run_start_mask(keys[order])), append=len(keys))
    is_hot = counts > RARE_KEY_THRESHOLD
    hot_rows = order[np.repeat(is_hot, counts)]
    salts = np.zeros(len(keys), np.int32)
    weights = np.ones(len(keys), np.int32)
    salts[hot_rows], weights[hot_rows] = (
        concat_ranges(0, counts[is_hot]),
        RARE_KEY_THRESHOLD + 1,
    )
    return pa.record_batch(
        {"key": keys.view(np.int64), "salt": salts, "weight": weights, **columns}
    )


def filter_repeated_keys(fingerprints: DataFrame, **key_aggs: Column) -> DataFrame:
    """Keep fingerprints whose key occurs more than once, in a single shuffle. `key_aggs` are null for frequent keys."""
    key_window = Window.partitionBy("key", "salt")
    frequency = F.sum("weight").over(key_window)
    aggregates = {
        name: F.when(frequency <= RARE_KEY_THRESHOLD, aggregate.over(key_window))
        for name, aggregate in key_aggs.items()
    }
    counted = fingerprints.withColumns({"frequency": frequency, **aggregates})
    return counted.filter("frequency > 1").drop("salt", "weight", "frequency")
