"""Vectorized Viterbi segmentation of words into vocabulary pieces.

Words of equal length are batched as the columns of one array. The lattice is built by looking up their substring
hashes in the sorted piece keys, and one argmax per position determines the backpointers.

A unigram vocabulary scores a path by its log probabilities. A BPE vocabulary has merge ranks instead, and its
encoding is the unique path on which no adjacent pieces would have been merged across their boundary. All other
transitions score negative infinity, so the same search reproduces standard BPE merging exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, concat_ranges

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
CHARS_PER_STEP = 1 << 17
NO_PIECE = -1


class BoundaryHistory(NamedTuple):
    """Merge history of the first or last symbol of each piece as BPE builds the piece from its characters.

    In phase `n`, the boundary symbol has `sizes[piece, n]` characters and remains until the merge of rank
    `ranks[piece, n]` is applied. The final phase is the complete piece and has infinite rank.
    """

    sizes: np.ndarray
    ranks: np.ndarray


class Segmenter:
    """Viterbi segmenter for unigram and BPE vocabularies.

    `pieces` maps text to id. `scores[id]` is a log probability, or a negated merge rank if `by_merges` is set.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown: int,
        by_merges: bool,
    ):
        self.unknown = unknown
        self.longest = max(map(len, pieces))
        self.sizes = np.ones(len(scores), np.int64)
        self.sizes[list(pieces.values())] = list(map(len, pieces))
        self.heads = self.tails = None
        if by_merges:
            self.scores = np.zeros(len(scores))
            self.ranks = np.append(-scores, np.inf)
            pieces = self._trace_merges(pieces)
        else:
            self.scores = scores.copy()
            self.scores[unknown] = scores[list(pieces.values())].min() - 10
        self._index(pieces)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each code point, or `NO_PIECE`. `offsets` delimits the words."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 0]):
            word_starts = offsets[:-1][lengths == length]
            for chunk in np.array_split(
                word_starts,
                min(len(word_starts), -(-len(word_starts) * length // CHARS_PER_STEP)),
            ):
                positions = np.arange(length)[:, None] + chunk
                piece_ids[positions] = self._best_paths(
                    self._lattice(code_points[positions].astype(np.uint64))
                )
        return piece_ids

    def _trace_merges(self, pieces: Mapping[str, int]) -> dict[str, int]:
        """Record each piece's boundary histories and return the pieces reachable through BPE merges."""
        shape = (len(self.sizes), self.longest)
        self.heads, self.tails = (
            BoundaryHistory(
                np.ones(shape, np.int16), np.full(shape, np.inf, np.float32)
            )
            for _ in range(2)
        )
        ranks = dict(zip(pieces, self.ranks[list(pieces.values())].tolist()))
        reachable = {}
        for piece, piece_id in pieces.items():
            symbols, head, tail = list(piece), [[1, -np.inf]], [[1, -np.inf]]
            while merges := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in ranks
            ]:
                rank, i = min(merges)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                for phases, boundary_idx in ((head, 0), (tail, len(symbols) - 1)):
                    phases[-1][1] = max(phases[-1][1], rank)
                    if i == boundary_idx:
                        phases.append(
                            [len(symbols[i]), -np.inf if len(symbols) > 1 else np.inf]
                        )
            if len(symbols) == 1:
                reachable[piece] = piece_id
                for history, phases in ((self.heads, head), (self.tails, tail)):
                    (
                        history.sizes[piece_id, : len(phases)],
                        history.ranks[piece_id, : len(phases)],
                    ) = zip(*phases)
        return reachable

    def _index(self, pieces: Mapping[str, int]) -> None:
        """Build a sorted hash index of all piece prefixes, so a lookup also shows whether a longer match is possible."""
        hashes = {"": 0}
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                hashes[piece[:size]] = (
                    hashes[piece[: size - 1]] * HASH_MULTIPLIER
                    + ord(piece[size - 1])
                    + 1
                ) % 2**64
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("Two prefixes of this vocabulary have the same hash")
        prefixes = sorted(filter(None, hashes), key=hashes.get)
        self.keys = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        self.key_endings = np.array([ord(prefix[-1]) for prefix in prefixes], np.uint64)
        self.key_pieces = np.array(
            [pieces.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Build the lattice, where `lattice[size, end, word]` is the id of the piece of length `size` ending at `end`."""
        length, num_words = code_points.shape
        flat = code_points.ravel()
        lattice = np.full(
            (min(self.longest, length) + 2, (length + 1) * num_words),
            NO_PIECE,
            np.int32,
        )
        positions = np.arange(flat.size)
        hashes = np.zeros(flat.size, np.uint64)
        for size in range(1, len(lattice) - 1):
            last_chars = flat[positions]
            hashes = hashes * np.uint64(HASH_MULTIPLIER) + last_chars + np.uint64(1)
            slots = np.searchsorted(self.keys[:-1], hashes)
            # Equal hashes and last characters imply equal prefix hashes, so by induction there are no false positives.
            hits = np.flatnonzero(
                (self.keys[slots] == hashes) & (self.key_endings[slots] == last_chars)
            )
            positions = positions[hits] + num_words
            lattice[size, positions] = self.key_pieces[slots[hits]]
            num_in_bounds = np.searchsorted(positions, flat.size)
            positions = positions[:num_in_bounds]
            hashes = hashes[hits[:num_in_bounds]]
        char_pieces = lattice[1, num_words:]
        char_pieces[char_pieces == NO_PIECE] = self.unknown
        return lattice.reshape(-1, length + 1, num_words)

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        _, num_positions, num_words = lattice.shape
        columns = np.arange(num_words)
        best_scores = np.zeros((num_positions, num_words))
        backpointers = np.full((num_positions, num_words), self.unknown, np.int32)
        for end in range(1, num_positions):
            # Order candidates longest first, so ties resolve to the longer piece.
            candidates = lattice[min(end, self.longest) : 0 : -1, end]
            rows, word_idx = np.nonzero(candidates != NO_PIECE)
            pieces = candidates[rows, word_idx]
            starts = end - len(candidates) + rows
            path_scores = best_scores[starts, word_idx] + self.scores[pieces]
            if self.heads:
                path_scores[
                    self._merge_across(
                        lattice,
                        backpointers[starts, word_idx],
                        pieces,
                        starts,
                        word_idx,
                    )
                ] = -np.inf
            score_matrix = np.full(candidates.shape, -np.inf)
            score_matrix[rows, word_idx] = path_scores
            best_rows = score_matrix.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                score_matrix[best_rows, columns],
                candidates[best_rows, columns],
            )

        paths = np.full((num_positions - 1, num_words), NO_PIECE, np.int32)
        ends = np.full(num_words, num_positions - 1)
        while len(columns):
            pieces = backpointers[ends, columns]
            ends = ends - self.sizes[pieces]
            paths[ends, columns] = pieces
            ends, columns = ends[ends > 0], columns[ends > 0]
        return paths

    def _merge_across(
        self,
        lattice: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        boundaries: np.ndarray,
        word_idx: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the piece pairs that BPE would merge across their boundary before both are complete."""
        merged = np.zeros(len(left), bool)
        active_pairs = np.arange(len(left))
        tail_idx = left.astype(np.int64) * self.longest
        head_idx = right.astype(np.int64) * self.longest
        while len(active_pairs):
            tail_rank = self.tails.ranks.take(tail_idx)
            head_rank = self.heads.ranks.take(head_idx)
            head_size = self.heads.sizes.take(head_idx)
            size = np.minimum(
                self.tails.sizes.take(tail_idx) + head_size, len(lattice) - 1
            )
            rank = self.ranks[
                lattice[
                    size, boundaries[active_pairs] + head_size, word_idx[active_pairs]
                ]
            ]
            # When ranks tie, the leftmost merge is applied first.
            would_merge = (rank < tail_rank) & (rank <= head_rank)
            tail_first = tail_rank <= head_rank
            merged[active_pairs] = would_merge
            unresolved = np.flatnonzero(
                ~would_merge & (np.minimum(tail_rank, head_rank) < np.inf)
            )
            active_pairs = active_pairs[unresolved]
            tail_idx = (tail_idx + tail_first)[unresolved]
            head_idx = (head_idx + ~tail_first)[unresolved]
        return merged


def apply_byte_fallback(
    piece_ids: np.ndarray, code_points: np.ndarray, unknown: int, byte_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token ids with unknown characters encoded as UTF-8 bytes, and the token offset of each code point."""
    counts = (piece_ids != NO_PIECE).astype(np.int64)
    unknown_idx = np.flatnonzero(piece_ids == unknown)
    counts[unknown_idx] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[unknown_idx], side="right"
    )
    ids = np.repeat(piece_ids, counts)
    token_offsets = lengths_to_offsets(counts)
    utf8_bytes = (
        code_points[unknown_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
    )
    ids[concat_ranges(token_offsets[unknown_idx], counts[unknown_idx])] = byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return ids, token_offsets
