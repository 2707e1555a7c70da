"""Suffix-array deduplication: keep only the first occurrence of each long byte substring in the corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import flatten_bytes, concat_ranges, run_start_mask
from starmart.llm.corpus import bind_once
from starmart.llm.passages import (
    HOT_KEY_BYTES,
    SPAN_COLUMNS,
    Windows,
    map_span_gaps,
    total_span_length,
    match_in_shards,
    find_candidate_passages,
    with_spans,
)
from starmart.llm.suffix_array import build_plcp_array, build_suffix_array

ANCHOR_BYTES = 32
SHARD_BYTES = 2 << 20
NO_POSITION = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    crowded_bytes: int = HOT_KEY_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that also starts earlier in the input.

    Occurrences are ordered by document id, then by offset. Returns one row per input row with `doc_id`,
    `n_bytes`, `n_removed`, the maximal removed `spans`, and the `kept` bytes, which may be cut mid-character.
    The result does not depend on shard size.

    Null text is treated as empty, and long text is not truncated. Null ids sort last, rows with the same id are
    ordered by text hash, and duplicate rows count as one document. Other columns are ignored, and empty input
    produces an empty result.
    """
    windows = Windows(
        length, min(length, ANCHOR_BYTES), of_words=False, within_document=True
    )
    passages = find_candidate_passages(docs, windows, crowded_bytes)
    spans = match_in_shards(
        passages.to_judge,
        windows,
        partial(repeats_in_shard, length=length),
        shard_bytes,
    )

    def remove_spans(data: Column) -> Column:
        # array_join accepts strings but not binary values. The casts preserve the underlying bytes.
        parts = map_span_gaps(
            F.length(data),
            lambda position, size: F.substring(data, position, size).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return with_spans(docs, spans.unionByName(passages.settled)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_span_length().alias("n_removed"),
        "spans",
        bind_once(F.col("text").cast("binary"), remove_spans).alias("kept"),
    )


def repeats_in_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans covered by byte windows that duplicate an earlier window in the shard."""
    shard = shard.sort_by(
        [("place", "ascending"), ("version", "ascending"), ("start", "ascending")]
    )
    place, version, start, end = (shard[name].to_numpy() for name in SPAN_COLUMNS)
    # Pack the document rank and offset into one sort key that orders windows across documents.
    passage_keys = np.cumsum(run_start_mask(place, version)) << 32 | start
    passages = shard["passage"].dictionary_encode()
    data, offsets = flatten_bytes(passages.dictionary)
    counts = end - start - length + 1
    positions = concat_ranges(offsets[passages.indices.to_numpy()], counts)
    window_keys = concat_ranges(passage_keys, counts)

    # Suffixes with the same `length`-byte prefix are adjacent in the suffix array, so each run gets one group id.
    suffixes = build_suffix_array(data)
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffixes] = np.cumsum(
        (build_plcp_array(data, suffixes) < length)[suffixes]
    )
    window_groups = group_ids[positions]
    min_keys = np.full(len(data) + 1, NO_POSITION)
    np.minimum.at(min_keys, window_groups, window_keys)

    duplicate_keys = window_keys[min_keys[window_groups] < window_keys]
    run_starts = np.flatnonzero(
        run_start_mask(duplicate_keys - np.arange(len(duplicate_keys)))
    )
    rows = np.searchsorted(passage_keys, duplicate_keys[run_starts], side="right") - 1
    span_starts = duplicate_keys[run_starts] & 0xFFFFFFFF
    span_ends = (
        span_starts + np.diff(run_starts, append=len(duplicate_keys)) + length - 1
    )
    return pa.record_batch(
        [place[rows], version[rows], span_starts, span_ends], SPAN_COLUMNS
    )
