"""Substring deduplication with suffix automata: remove long word sequences that occur in an earlier document.

The corpus is matched against itself. Shared passages are partitioned by key into reference shards, a suffix
automaton is built per shard, and each passage is streamed through the automaton for its key.

Automata for the hottest keys are broadcast so their many passages can be matched without a shuffle. Only these
are broadcast, to keep the size bounded. All other passages are shuffled to the task that builds their automaton.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.corpus import WORD_PATTERN, Batches, bind_once, map_batches, stored
from starmart.llm.passages import (
    HOT_KEY_BYTES,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    Windows,
    map_span_gaps,
    total_span_length,
    match_in_shards,
    find_candidate_passages,
    with_spans,
)
from starmart.llm.suffix_automaton import SuffixAutomaton

ANCHOR_WORDS = 8
SHARD_BYTES = 1 << 18
BROADCAST_SHARDS = 4
BROADCAST_KEYS = 4096


def remove_repeated_words(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    broadcast_shards: int = BROADCAST_SHARDS,
    crowded_bytes: int = HOT_KEY_BYTES,
) -> DataFrame:
    """Remove every sequence of at least `length` words that also occurs in an input document with a smaller id.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as word
    offsets, and the `kept` words joined by spaces. The result does not depend on shard size or count.

    Null text has no words, and long text is not truncated. Null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Other columns are ignored, and empty input produces
    an empty result.
    """
    windows = Windows(
        length, min(length, ANCHOR_WORDS), of_words=True, within_document=False
    )
    passages, spans, key_stats = find_candidate_passages(docs, windows, crowded_bytes)
    if shard_by_key := _assign_hot_keys_to_shards(
        key_stats, shard_bytes, broadcast_shards
    ):
        is_hot_key = F.expr(f"key IN ({', '.join(f'{key}L' for key in shard_by_key)})")
        spans = spans.unionByName(
            _match_by_broadcast(passages.filter(is_hot_key), shard_by_key, length)
        )
        passages = passages.filter(~is_hot_key)
    spans = spans.unionByName(
        match_in_shards(
            passages, windows, partial(_match_shard, length=length), shard_bytes
        )
    )

    def build_result(words: Column) -> Column:
        parts = map_span_gaps(
            F.size(words), lambda position, size: F.slice(words, position, size)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_join(F.flatten(parts), " ").alias("kept"),
        )

    result_columns = F.inline(
        F.array(
            bind_once(
                F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), build_result
            )
        )
    )
    cleaned = with_spans(docs, spans).select("doc_id", "spans", result_columns)
    return cleaned.select(
        "doc_id", "n_words", total_span_length().alias("n_removed"), "spans", "kept"
    )


def _assign_hot_keys_to_shards(
    key_stats: DataFrame, shard_bytes: int, n_shards: int
) -> dict[int, int]:
    """Greedily assign the most frequent keys to shards, with at most `shard_bytes` of passages per shard."""
    free_bytes = [shard_bytes] * n_shards
    shard_by_key = {}
    # Materialize first: a direct collect would fetch the top rows of every partition to the driver.
    top_keys = stored(
        key_stats.orderBy(F.desc("n_rows"), "key").limit(BROADCAST_KEYS)
    ).collect()
    for stats in sorted(top_keys, key=lambda stats: (-stats.n_rows, stats.key)):
        if free_bytes and stats.n_bytes <= max(free_bytes):
            shard_by_key[stats.key] = free_bytes.index(max(free_bytes))
            free_bytes[shard_by_key[stats.key]] -= stats.n_bytes
    return shard_by_key


def _match_by_broadcast(
    passages: DataFrame, shard_by_key: dict[int, int], length: int
) -> DataFrame:
    reference = (
        passages.groupBy("key", "passage").agg(F.min("place").alias("place")).collect()
    )
    automata = {
        shard: _build_automaton(
            (row.place, bytes(row.passage))
            for row in reference
            if shard_by_key[row.key] == shard
        )
        for shard in set(shard_by_key.values())
    }
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_partition(batches: Batches) -> Batches:
        for batch in batches:
            shard_ids = np.array(
                [shard_by_key[key] for key in batch["key"].to_pylist()]
            )
            for shard, automaton in broadcast_automata.value.items():
                yield _find_long_matches(
                    automaton, batch.filter(shard_ids == shard), length
                )

    return map_batches(passages, match_partition, SPAN_SCHEMA)


def _match_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    return _find_long_matches(
        _build_automaton(zip(shard["place"].to_pylist(), shard["passage"].to_pylist())),
        shard,
        length,
    )


def _build_automaton(passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
    first_occurrences: dict[bytes, int] = {}
    for place, passage in sorted(passages):
        first_occurrences.setdefault(passage, place)
    return SuffixAutomaton(
        (place, passage.split()) for passage, place in first_occurrences.items()
    )


def _find_long_matches(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Return the maximal spans of at least `length` words that match an earlier document."""
    place, version, start, end = (passages[name].to_numpy() for name in SPAN_COLUMNS)
    words = map(bytes.split, passages["passage"].to_pylist())
    match_lengths = np.fromiter(
        chain.from_iterable(map(automaton.matching_statistics, words, place.tolist())),
        np.int64,
    )
    last_indices = np.flatnonzero(
        (match_lengths >= length) & (np.diff(match_lengths, append=0) <= 0)
    )
    offsets = lengths_to_offsets(end - start)
    rows = np.searchsorted(offsets, last_indices, side="right") - 1
    span_ends = start[rows] + last_indices - offsets[rows] + 1
    return pa.record_batch(
        [
            place[rows],
            version[rows],
            span_ends - match_lengths[last_indices],
            span_ends,
        ],
        SPAN_COLUMNS,
    )
