"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length form the columns of a matrix and are processed together. The hash of every substring is looked up
in the sorted piece keys; then, at each position, a vectorized argmax selects the best last piece and stores its length
as a backpointer.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, scores only rank merges, so summing
them would give the wrong segmentation. Instead, a transition scores 0 if BPE would leave the two adjacent pieces
unchanged, and negative infinity otherwise. Exactly one path uses only valid transitions, and it is the BPE segmentation
(Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from wickwork.llm import batches
from wickwork.llm.piece_model import NO_PIECE

_MATRIX_CHARACTERS = 2**16
# Long words are too rare to fill a matrix per length, so lengths are rounded up to this many significant bits.
_LENGTH_BITS = 4
_LONG_WORD_LENGTH = 24
_CACHE_BITS = 20


class Segmenter:
    """Segments words into pieces using the tables from ``piece_model.read_model``."""

    def __init__(self, model: SimpleNamespace) -> None:
        self._model = model
        self._steps = _BpeTransitions(model) if model.merges else None
        self._scores = (
            np.where(model.merges.reachable, 0, -np.inf).astype(np.float32)
            if model.merges
            else model.scores
        )
        if model.merges:
            self._scores[model.unknown] = 0

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of each normalized word."""
        data, offsets = batches.bytes_of(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        starts = self._with_seams(code_points, np.searchsorted(char_offsets, offsets))
        lengths = np.diff(starts)
        rounding_bits = np.maximum(np.frexp(lengths)[1] - _LENGTH_BITS, 0)
        padded_lengths = -(-lengths >> rounding_bits) << rounding_bits

        end_pieces = np.empty(len(code_points), np.int32)
        order = np.argsort(padded_lengths, kind="stable")
        for first, stop in pairwise(
            batches.run_offsets(padded_lengths[order]).tolist()
        ):
            padded_length = padded_lengths[order[first]]
            num_matrices = min(
                stop - first, (stop - first) * padded_length // _MATRIX_CHARACTERS + 1
            )
            for word_indices in np.array_split(order[first:stop], num_matrices):
                rows = np.arange(padded_length + 1)[:, None]
                mask = rows < lengths[word_indices]
                positions = starts[word_indices] + rows
                chars = (code_points.take(positions, mode="clip") + np.uint64(1)) * mask
                end_pieces[positions[mask]] = self._best_paths(
                    self._lattice(chars), lengths[word_indices]
                )[mask]
        return self._as_ids(end_pieces, data, char_offsets, offsets)

    def _with_seams(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Add split points in long words between characters that no piece spans, since every path must split there.

        This turns encoded data and scripts without spaces into many short columns instead of a single very long one.
        """
        lengths = np.diff(starts)
        long_words = np.flatnonzero(lengths > _LONG_WORD_LENGTH)
        candidates = batches.concat_ranges(
            starts[long_words] + 1, lengths[long_words] - 1
        )
        bigrams = (
            code_points[candidates - 1].astype(np.int64) << 32 | code_points[candidates]
        )
        return np.sort(
            np.concatenate(
                [
                    starts,
                    candidates[batches.lookup_sorted(self._model.bonds, bigrams) < 0],
                ]
            )
        )

    def _lattice(self, chars: np.ndarray) -> np.ndarray:
        """Build the piece id lattice, indexed by end position, length (descending) and word. The last row is padding."""
        positions = np.flatnonzero(chars)
        keys = np.zeros(len(positions), np.uint64)
        layers = []
        while len(positions):
            keys = keys * batches.GOLDEN + chars.take(positions)
            key_indices = batches.lookup_sorted(self._model.keys, keys)
            hits = np.flatnonzero(key_indices >= 0)
            positions = positions.take(hits)
            keys = keys.take(hits)
            if len(hits) or not layers:
                layers.append(
                    np.full(
                        chars.shape,
                        NO_PIECE if layers else self._model.unknown,
                        np.int32,
                    )
                )
                layers[-1].put(
                    positions, self._model.key_pieces.take(key_indices.take(hits))
                )
            positions += chars.shape[1]
        return np.stack(layers[::-1], axis=1)

    def _best_paths(self, lattice: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the best-path piece that ends at each position of each word, or ``NO_PIECE`` if none ends there."""
        num_positions, max_piece_length, num_words = lattice.shape
        best_scores = np.zeros((num_positions, num_words), np.float32)
        words = np.arange(num_words)
        last_pieces = np.full((num_positions, num_words), self._model.unknown, np.int32)
        backpointers = np.zeros((num_positions, num_words), np.int32)
        for end in range(1, num_positions):
            lookback = min(end, max_piece_length)
            pieces = lattice[end - 1, -lookback:]
            path_scores = best_scores[end - lookback : end] + self._scores.take(pieces)
            if self._steps:
                candidates = np.flatnonzero(path_scores == 0)
                allowed = self._steps.allowed(
                    last_pieces[end - lookback : end].take(candidates),
                    pieces.take(candidates),
                )
                path_scores.put(candidates[~allowed], -np.inf)
            choices = path_scores.argmax(axis=0)
            best_scores[end], last_pieces[end], backpointers[end] = (
                path_scores[choices, words],
                pieces[choices, words],
                lookback - choices,
            )

        paths = np.full((num_positions, num_words), NO_PIECE, np.int32)
        ends = lengths
        while len(words):
            paths[ends - 1, words] = last_pieces[ends, words]
            ends = ends - backpointers[ends, words]
            words, ends = words[ends > 0], ends[ends > 0]
        return paths

    def _as_ids(
        self,
        end_pieces: np.ndarray,
        data: np.ndarray,
        char_offsets: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Build each word's id list. Unknown characters use byte fallback if supported, else one unknown id per run."""
        is_unknown = np.repeat(
            end_pieces == self._model.unknown, np.diff(char_offsets, append=len(data))
        )
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_offsets] = end_pieces
        if self._model.byte_ids is None:
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[offsets] = False
            ids[is_unknown & follows_unknown[:-1]] = NO_PIECE
        else:
            ids[is_unknown] = self._model.byte_ids[data[is_unknown]]
        return batches.list_array(
            ids[ids != NO_PIECE], batches.lengths_to_offsets(ids != NO_PIECE)[offsets]
        )


class _BpeTransitions:
    """Checks which pieces can be adjacent under BPE, memoizing recent results in a fixed-size cache."""

    def __init__(self, model: SimpleNamespace) -> None:
        self._model = model
        self._memo = np.full(2**_CACHE_BITS, -1)

    def allowed(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * len(self._model.scores) + right_ids
        slots = (pair_keys.view(np.uint64) * batches.GOLDEN >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_allowed = self._stay_apart(
                *np.divmod(unique_keys, len(self._model.scores))
            )
            entries[misses] = self._memo[slots[misses]] = (
                unique_keys << 1 | is_allowed
            )[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, best and leftmost first; return whether no cross-boundary merge preempts them."""
        model, merges = self._model, self._model.merges
        is_allowed = np.ones(len(left_ids), bool)
        pending = np.flatnonzero(
            (left_ids != model.unknown) & (right_ids != model.unknown)
        )
        left_steps = left_ids[pending] * merges.scores.shape[1]
        right_steps = right_ids[pending] * merges.scores.shape[1]
        while len(pending):
            left_last = merges.lasts.take(left_steps)
            right_first = merges.firsts.take(right_steps)
            key_indices = batches.lookup_sorted(
                model.keys,
                merges.keys[left_last] * merges.shifts[right_first]
                + merges.keys[right_first],
            )
            cross_scores = model.scores[model.key_pieces[key_indices]]
            left_scores = merges.scores.take(left_steps)
            right_scores = merges.scores.take(right_steps)
            is_merged = (cross_scores > left_scores) & (cross_scores >= right_scores)
            is_allowed[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            advance_left = left_scores >= right_scores
            left_steps = (left_steps + advance_left)[is_active]
            right_steps = (right_steps + ~advance_left)[is_active]
            pending = pending[is_active]
        return is_allowed
