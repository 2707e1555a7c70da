"""Co-locate duplicate windows of a corpus in shards of bounded size, without shuffling every window.

Each window is keyed by its minimizer: the minimum hash of the anchors (shorter n-grams) it contains. Identical
windows always share a key, and adjacent windows usually do. A passage is the text covered by consecutive windows
with the same key.

1. Shuffle only the keys to find those that occur more than once.
2. Extract the passages for those keys. Rare keys are remapped to a representative text chunk that contains them,
   so a duplicated page mostly shares one key and is shuffled as one passage instead of many overlapping ones.
3. Partition passages by key, so each shard can independently find the windows that have an earlier occurrence.

Hashes are only used to group candidates; shards compare the actual text. Skew from hot keys is limited in two
ways. Identical passages are deduplicated within each batch, and a key with too many distinct passages falls back
to shuffling individual windows, keyed by the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import flatten_bytes, run_start_mask, split_batches
from starmart.llm.corpus import (
    Batches,
    join_findings,
    doc_id_nulls_last,
    bind_once,
    map_batches,
    split_by_membership,
    stored,
    select_texts,
)
from starmart.llm.fingerprints import (
    FINGERPRINT_SCHEMA,
    DOC_KEY_BITS,
    build_fingerprint_batch,
    mix64,
    filter_repeated_keys,
    rolling_hashes,
    sliding_minimum,
    split_words,
    ticket,
    hash_words,
)
from starmart.operators.joins import broadcast_if_small

SLICE_BYTES = 2 << 20
WINDOWS_PER_STEP = 1 << 15
# A key is hot if the total size of its distinct passages exceeds this.
HOT_KEY_BYTES = 1 << 18
# Periodic text has the same key throughout, so it is split at roughly this interval.
PERIODIC_WINDOWS = 128
# A chunk id (`stretch`) is the document key (`ticket`) followed by the chunk index in the low CHUNK_BITS bits.
CHUNK_BYTES = 8192
CHUNK_BITS = 63 - DOC_KEY_BITS

# A document is identified by `place` (its id sort key) and `version` (a hash of its text).
SPAN_SCHEMA = "place long, version long, start long, end long"
SPAN_COLUMNS = ["place", "version", "start", "end"]
PASSAGE_SCHEMA = f"{SPAN_SCHEMA}, key long, passage binary"

# Takes a shard's passages and returns the spans of the windows that have an earlier occurrence.
SpanMatcher = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Windows:
    """Settings for windows of `length` words or bytes. `within_document` also matches earlier text in the same document."""

    length: int
    anchor: int
    of_words: bool
    within_document: bool

    def __post_init__(self):
        if not 0 < self.anchor <= self.length:
            raise ValueError(
                "Windows must not be empty, nor shorter than their anchors"
            )


class Runs(NamedTuple):
    """Parallel arrays of each passage's row index, key, span (in words or bytes) and byte range in `data`."""

    rows: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray


class Passages(NamedTuple):
    """Unresolved passages (`to_judge`), known duplicate spans (`settled`) and per-key `n_rows` and `n_bytes` (`loads`)."""

    to_judge: DataFrame
    settled: DataFrame
    loads: DataFrame


def find_candidate_passages(
    docs: DataFrame, windows: Windows, crowded_bytes: int = HOT_KEY_BYTES
) -> Passages:
    """Find all passages that may share a window with another passage or repeat one internally."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            runs = _compute_runs(data, offsets, windows)
            chunk_idx = (runs.first_bytes - offsets[runs.rows]) // CHUNK_BYTES
            yield build_fingerprint_batch(
                runs.keys,
                stretch=batch["ticket"].to_numpy()[runs.rows] << CHUNK_BITS | chunk_idx,
            )

    def extract_candidates(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            yield _extract_passages(batch, windows, batch["keys"].flatten())

    def extract_single_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches, 4 * SLICE_BYTES // windows.length):
            yield _extract_passages(batch, replace(windows, anchor=windows.length))

    keyed_docs = _with_doc_keys(docs).drop("doc_id")
    repeated_keys = filter_repeated_keys(
        map_batches(
            keyed_docs.select("ticket", "text"),
            compute_fingerprints,
            f"{FINGERPRINT_SCHEMA}, stretch long",
        ),
        home=F.min("stretch"),
    )
    by_document = repeated_keys.groupBy(
        F.shiftright("stretch", CHUNK_BITS).alias("ticket")
    )
    candidate_keys = stored(
        by_document.agg(F.collect_set(F.struct("key", "home")).alias("keys"))
    )
    candidate_docs = split_by_membership(keyed_docs, candidate_keys, F.col("ticket"))[
        0
    ].join(candidate_keys, "ticket")
    passages = stored(
        map_batches(
            candidate_docs.withColumn("start", F.lit(0)),
            extract_candidates,
            PASSAGE_SCHEMA,
        )
    )
    candidates = _split_resolved_passages(passages)
    hot_keys = candidates.loads.filter(F.col("n_bytes") > crowded_bytes).select("key")
    if hot_keys.isEmpty():
        return candidates
    hot_keys = broadcast_if_small(hot_keys)
    hot_passages, regular_passages = (
        candidates.to_judge.join(hot_keys, "key", how)
        for how in ("left_semi", "left_anti")
    )
    single_windows = map_batches(
        hot_passages.withColumnRenamed("passage", "text"),
        extract_single_windows,
        PASSAGE_SCHEMA,
    )
    return _split_resolved_passages(
        stored(single_windows)
        .unionByName(regular_passages)
        .unionByName(passages.filter("passage IS NULL"))
    )


def match_in_shards(
    passages: DataFrame, windows: Windows, matcher: SpanMatcher, shard_bytes: int
) -> DataFrame:
    """Return the spans found by `matcher`. Each partition is sorted by key and processed one shard at a time."""

    def match_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in split_batches(batches, shard_bytes, "passage"):
            shard = pa.concat_batches(
                [*carryover, batch.cast(carryover[0].schema) if carryover else batch]
            )
            keys = shard["key"].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            # A key with only one window cannot produce a match.
            is_singleton = run_start_mask(keys) & run_start_mask(keys[::-1])[::-1]
            is_singleton &= (
                shard["end"].to_numpy() - shard["start"].to_numpy() == windows.length
            )
            if not is_singleton[:last_key_start].all():
                yield matcher(
                    shard.slice(0, last_key_start).filter(
                        ~is_singleton[:last_key_start]
                    )
                )
            last_group = _deduplicate_passages(shard.slice(last_key_start), windows)
            yield last_group.filter(last_group["passage"].is_null()).select(
                SPAN_COLUMNS
            )
            carryover = [last_group.drop_null()]
        yield from map(matcher, carryover)

    return map_batches(
        passages.repartition("key").sortWithinPartitions("key"),
        match_partition,
        SPAN_SCHEMA,
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `spans` for each row, merging overlapping or adjacent (`start`, `end`) spans."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = spans.groupBy("place", "version").agg(
        *(F.collect_list(name).alias(name) for name in ("start", "end"))
    )
    merged_spans = bind_once(
        F.sort_array("start"),
        lambda starts: bind_once(
            F.sort_array("end"), lambda ends: merge_intervals(starts, ends)
        ),
    )
    doc_spans = stored(
        bounds.select(
            ticket(F.col("place"), F.col("version")),
            "version",
            merged_spans.alias("spans"),
        )
    )
    joined = join_findings(
        _with_doc_keys(docs).drop("place"), doc_spans, "ticket", "version"
    )
    return joined.select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )


def map_span_gaps(size: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(position, length)` to each gap before, between and after the `spans`. Positions are 1-based."""
    starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
    ends = F.array_append("spans.start", size.cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: func((start + 1).cast("int"), (end - start).cast("int")),
    )


def total_span_length() -> Column:
    """Return the total length of the `spans`."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    keyed_docs = select_texts(docs).withColumns(
        {"place": doc_id_nulls_last(), "version": F.xxhash64("text")}
    )
    return keyed_docs.select("*", ticket(F.col("place"), F.col("version")))


def _split_resolved_passages(passages: DataFrame) -> Passages:
    unresolved = passages.filter("passage IS NOT NULL")
    distinct_passages = unresolved.groupBy(
        "key", F.xxhash64("passage"), F.length("passage").alias("n_bytes")
    ).count()
    key_stats = distinct_passages.groupBy("key").agg(
        F.sum("count").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
    return Passages(
        unresolved,
        passages.filter("passage IS NULL").select(*SPAN_COLUMNS),
        stored(key_stats),
    )


def _compute_runs(data: np.ndarray, offsets: np.ndarray, windows: Windows) -> Runs:
    tokens = data
    if windows.of_words:
        words = split_words(data, offsets)
        tokens = hash_words(data, words)
        offsets = words.offsets
    # Each text has two regions: valid window starts, then positions where a window would overrun the text.
    region_bounds = np.column_stack(
        [offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - windows.length + 1)]
    ).ravel()
    passage_starts, keys = _find_passage_starts(tokens, region_bounds, windows)
    split_points = np.sort(np.concatenate([passage_starts, region_bounds]))
    starts = split_points[:-1]
    stops = split_points[1:]
    region_idx = np.searchsorted(region_bounds, starts, side="right") - 1
    is_valid = (region_idx % 2 == 0) & (starts < stops)
    rows = region_idx[is_valid] // 2
    starts = starts[is_valid]
    ends = stops[is_valid] + windows.length - 1
    keys = keys[np.searchsorted(passage_starts, starts, side="right") - 1].view(
        np.int64
    )
    byte_ranges = (
        (words.starts[starts], words.ends[ends - 1])
        if windows.of_words
        else (starts, ends)
    )
    return Runs(rows, keys, starts - offsets[rows], ends - offsets[rows], *byte_ranges)


def _find_passage_starts(
    tokens: np.ndarray, region_bounds: np.ndarray, windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and keys of the windows that start a passage.

    Two windows with the same key can be identical only if its anchor recurs. Passages are also split at such
    recurrences, so that the key is counted as repeated.
    """
    anchors_per_window = windows.length - windows.anchor + 1
    all_starts = [np.zeros(0, np.int64)]
    all_keys = [np.zeros(0, np.uint64)]
    for offset in range(0, len(tokens) - windows.length + 1, WINDOWS_PER_STEP):
        anchor_hashes = rolling_hashes(
            tokens[offset : offset + WINDOWS_PER_STEP + windows.length], windows.anchor
        )
        keys = sliding_minimum(anchor_hashes, anchors_per_window)
        is_start = run_start_mask(keys)
        recurrences = np.flatnonzero(
            ~is_start & (anchor_hashes[anchors_per_window - 1 :] == keys)
        )
        region_idx = np.searchsorted(region_bounds, offset + recurrences)
        is_start[
            recurrences[
                run_start_mask(
                    keys[recurrences], recurrences // PERIODIC_WINDOWS, region_idx
                )
            ]
        ] = True
        # Steps overlap by one window, so the previous step (if any) already handled this one.
        is_start[0] = offset == 0
        starts = np.flatnonzero(is_start)
        all_starts.append(offset + starts)
        all_keys.append(keys[starts])
    return np.concatenate(all_starts), np.concatenate(all_keys)


def _extract_passages(
    batch: pa.RecordBatch,
    windows: Windows,
    candidate_keys: pa.StructArray | None = None,
) -> pa.RecordBatch:
    """Extract passages, optionally only for `candidate_keys`. The `start` column is each text's offset in its document."""
    data, offsets = flatten_bytes(batch["text"])
    runs, content = _compute_runs(data, offsets, windows), data.tobytes()
    if candidate_keys is not None:
        runs = _filter_runs(runs, candidate_keys)
    passages = [
        content[start:end]
        for start, end in zip(runs.first_bytes.tolist(), runs.last_bytes.tolist())
    ]
    if windows.of_words:
        passages = [b" ".join(passage.split()) for passage in passages]
    doc_order, text_hash, base_offset = (
        batch[name].to_numpy()[runs.rows] for name in ("place", "version", "start")
    )
    columns = [
        doc_order,
        text_hash,
        base_offset + runs.starts,
        base_offset + runs.ends,
        runs.keys,
        pa.array(passages, pa.binary()),
    ]
    return _deduplicate_passages(
        pa.record_batch(columns, [*SPAN_COLUMNS, "key", "passage"]), windows
    )


def _filter_runs(runs: Runs, candidate_keys: pa.StructArray) -> Runs:
    """Keep the runs whose `key` is in `candidate_keys`.

    Keys with a representative chunk (`home`) are remapped to it, and adjacent runs that share one are merged.
    """
    key_idx = pc.index_in(runs.keys, candidate_keys.field("key"))
    matched_idx = np.flatnonzero(key_idx.is_valid())
    chunk_ids = (
        candidate_keys.field("home").take(key_idx.drop_null()).fill_null(-1).to_numpy()
    )
    keys = np.where(
        chunk_ids < 0,
        runs.keys[matched_idx],
        mix64(chunk_ids.view(np.uint64)).view(np.int64),
    )
    is_start = run_start_mask(
        keys, runs.rows[matched_idx], matched_idx - np.arange(len(matched_idx))
    ) | (chunk_ids < 0)
    first_idx = matched_idx[is_start]
    last_idx = matched_idx[np.roll(is_start, -1)]
    spans = (
        runs.starts[first_idx],
        runs.ends[last_idx],
        runs.first_bytes[first_idx],
        runs.last_bytes[last_idx],
    )
    return Runs(runs.rows[first_idx], keys[is_start], *spans)


def _deduplicate_passages(passages: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    """Null out passages that have an earlier occurrence in the batch, and drop passages from duplicate rows."""
    content_ids = passages["passage"].dictionary_encode().indices.to_numpy()
    columns = [
        content_ids,
        *(passages[name].to_numpy() for name in ("place", "version", "start")),
    ]
    order = np.lexsort(columns[::-1])
    sorted_ids, *position = (column[order] for column in columns)
    is_new_occurrence = (
        run_start_mask(sorted_ids, *position)
        if windows.within_document
        else run_start_mask(sorted_ids, position[0])
    )
    dense_ranks = np.cumsum(is_new_occurrence)
    is_duplicate = np.empty(len(order), bool)
    keep_mask = np.empty(len(order), bool)
    is_duplicate[order] = dense_ranks > np.maximum.accumulate(
        dense_ranks * run_start_mask(sorted_ids)
    )
    keep_mask[order] = run_start_mask(sorted_ids, *position)
    masked_passages = passages["passage"].take(
        pa.array(np.arange(len(order)), mask=is_duplicate)
    )
    return passages.set_column(
        passages.schema.get_field_index("passage"), "passage", masked_passages
    ).filter(keep_mask)
