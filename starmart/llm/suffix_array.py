"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays, in numpy."""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from starmart.llm.fingerprints import uint64_windows

PENDING = -1
# The fixed overhead of one vectorized batch is roughly this many sequential steps.
MIN_VECTORIZED_SLOTS = 128


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, by position, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position, so only
    the remaining (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)

    chunks = uint64_windows(data)
    max_lcp = size - np.maximum(irreducible, predecessors[irreducible])
    lcp = np.zeros(len(irreducible), np.int64)
    active = np.arange(len(irreducible))
    offset = 0
    while len(active):
        positions = irreducible[active]
        difference = (
            chunks[positions + offset] ^ chunks[predecessors[positions] + offset]
        )
        lcp[active] += np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        offset += 8
        active = active[(difference == 0) & (max_lcp[active] > offset)]
    return np.repeat(
        irreducible + np.minimum(lcp, max_lcp), np.diff(irreducible, append=size)
    ) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique 0 sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = buckets.induce(lms_positions[np.argsort(text[lms_positions])])
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = _rank_substrings(
        text,
        lms_positions[order],
        np.diff(lms_positions, append=len(text) - 1)[order] + 1,
    )
    if ranks.max() < len(ranks) - 1:
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = run_start_mask(lengths, text[starts], text[starts + lengths - 1])
    ties = np.flatnonzero(~differs)
    positions = concat_ranges(starts[ties], lengths[ties])
    prev_positions = positions + np.repeat(
        starts[ties - 1] - starts[ties], lengths[ties]
    )
    differs[ties] = np.logical_or.reduceat(
        text[positions] != text[prev_positions], lengths_to_offsets(lengths[ties])[:-1]
    )
    return np.cumsum(differs) - 1


class _Buckets:
    """Suffix array slots bucketed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        counts = np.bincount(2 * text + is_s_type, minlength=2 * (text.max() + 1))
        self.bounds = lengths_to_offsets(counts)[::2]
        self.holds_smaller = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        # For the L-type and S-type passes, map each suffix to the bucket of the suffix it induces, or 0 if none.
        self.induces_larger = np.append(np.int32(0), text[:-1] * ~is_s_type[:-1])
        self.induces_smaller = np.append(np.int32(0), text[:-1] * is_s_type[:-1])

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes, in order, at the ends of their buckets and induce all other suffixes from them."""
        # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass does not fill.
        slots = np.where(self.holds_smaller, np.int32(0), np.int32(PENDING))
        symbols = self.text[lms_positions]
        ends = np.cumsum(np.bincount(symbols))
        slots[
            self.bounds[symbols + 1] - ends[symbols] + np.arange(len(lms_positions))
        ] = lms_positions
        _induce_sort(slots, self.induces_larger, self.bounds[:-1].copy())
        slots[1:][self.holds_smaller[1:]] = PENDING
        reversed_slots = slots[::-1].copy()
        _induce_sort(reversed_slots, self.induces_smaller, len(slots) - self.bounds[1:])
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, target_buckets: np.ndarray, cursors: np.ndarray
) -> None:
    """Run one induced-sorting pass in place, appending each induced suffix to its bucket.

    All slots up to the next pending one are final, so they are processed as one vectorized batch. In repetitive
    text each slot fills the next, so batches are too small and the pass falls back to a sequential loop.
    """
    offset = 0
    lookahead = 1
    indices = np.arange(len(slots))
    while offset < len(slots):
        batch = slots[offset : offset + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == PENDING:
            batch = batch[:min_index]
        if len(batch) < MIN_VECTORIZED_SLOTS:
            _induce_sequentially(
                slots[offset : offset + MIN_VECTORIZED_SLOTS].data,
                slots.data,
                target_buckets.data,
                cursors.data,
            )
            offset = offset + MIN_VECTORIZED_SLOTS
            lookahead = 4096
            continue
        offset = offset + len(batch)
        lookahead = 4 * len(batch) + 4096
        buckets = target_buckets.take(batch)
        active = buckets.nonzero()[0]
        packed = buckets.take(active).astype(np.int64) << 32 | active
        packed.sort()
        buckets = packed >> 32
        ranks = indices[: len(packed)]
        target_slots = (
            cursors.take(buckets)
            + ranks
            - np.maximum.accumulate(ranks * run_start_mask(buckets))
        )
        slots[target_slots] = batch.take(packed & 0xFFFFFFFF) - 1
        np.add.at(cursors, buckets, 1)


def _induce_sequentially(
    batch: memoryview,
    slots: memoryview,
    target_buckets: memoryview,
    cursors: memoryview,
) -> None:
    for suffix in batch:
        if bucket := target_buckets[suffix]:
            slots[cursors[bucket]] = suffix - 1
            cursors[bucket] += 1
