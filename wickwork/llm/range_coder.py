"""An adaptive, context-mixing range coder for blocks of token ids.

The probability of a block's next id is a weighted mixture of four predictors:

* order 2: the id that most recently followed the same two ids;
* order 1: the id that most recently followed the same id;
* order 0: all earlier ids in the block, weighted by frequency;
* a uniform distribution over the vocabulary.

Each id is encoded in the interval of the first predictor that covers it. Weights are based on each predictor's hit
count, tracked separately by whether the two contexts have been seen and whether their predictions agree. Orders 1 and
2 are updated after every id; the weights and order 0 are updated each time the block's history doubles in length.

Blocks share no state, so each can be decoded independently. This also allows vectorizing across blocks, which are
processed in lockstep as the columns of a matrix. Only integer arithmetic is used.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wickwork.llm import batches

MAX_VOCABULARY_SIZE = 2**22
MAX_BLOCK_LENGTH = 2**16

_PRECISION = 28
_FULL_RANGE, _LEAST_RANGE = 2**63 - 1, 2**31
_CONTEXT_BITS = 12
_FIRST_EPOCH_LENGTH = 16
_STATES, _PREDICTORS = 5, 4
_ORDER_0_INDEX = 2
# Number of blocks whose histories are sorted together; small enough to fit in the CPU cache.
_BLOCKS_PER_BATCH = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def get_id_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that fits all token ids plus a sentinel for missing values."""
    return np.dtype("<u2" if vocab_size < 2**16 else "<u4")


def _get_epoch_ranges(block_length: int) -> list[tuple[int, int]]:
    boundaries = (
        _FIRST_EPOCH_LENGTH << shift for shift in range(block_length.bit_length())
    )
    return list(
        pairwise(
            [
                0,
                *(boundary for boundary in boundaries if boundary < block_length),
                block_length,
            ]
        )
    )


class _ContextMixer:
    """Context tables and mixture weights for all blocks, updated identically by the encoder and the decoder.

    A *cell* is a (block, state, predictor) combination. Its interval in the code space starts at its entry in
    ``bases`` and is divided into equiprobable choices, whose width is its entry in ``units``.
    """

    def __init__(self, num_blocks: int, vocab_size: int) -> None:
        self._vocabulary = vocab_size
        self._followers = np.full(
            2 * num_blocks << _CONTEXT_BITS, vocab_size, get_id_dtype(vocab_size)
        )
        # Store each context's predictions contiguously across blocks, so frequent contexts stay in the CPU cache.
        self._tables = np.arange(num_blocks) + np.array(
            [[0], [num_blocks << _CONTEXT_BITS]]
        )
        self._hashes = np.zeros((2, num_blocks), np.uint32)
        self._slots = self._tables.copy()
        self._first_cells = np.arange(num_blocks) * _STATES * _PREDICTORS
        self._wins = np.ones(num_blocks * _STATES * _PREDICTORS, np.int32)
        self.bases = self.units = np.zeros(0, np.int32)

    def reweigh(self, history_length: int) -> None:
        """Reallocate the code space in proportion to hit counts, with ``history_length`` choices for order 0."""
        hit_counts = self._wins.reshape(-1, _PREDICTORS).astype(np.int64)
        num_choices = np.array([1, 1, history_length, self._vocabulary])
        allocations = (
            hit_counts
            * (2**_PRECISION - num_choices.sum())
            // hit_counts.sum(axis=1, keepdims=True)
        )
        units = allocations // np.maximum(num_choices, 1) + 1
        self.units = units.astype(np.int32).ravel()
        self.bases = (
            (np.cumsum(units * num_choices, axis=1) - units * num_choices)
            .astype(np.int32)
            .ravel()
        )

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-2 and order-1 predictions, and the index of the first cell for each block's state."""
        predictions = self._followers.take(self._slots)
        has_prediction = (predictions != self._vocabulary).view(np.uint8)
        states = has_prediction[0] + has_prediction[1] * (
            np.uint8(2) + (predictions[0] == predictions[1])
        )
        return predictions, self._first_cells + states * np.uint8(_PREDICTORS)

    def learn(self, ids: np.ndarray, cells: np.ndarray) -> None:
        """Update the model with each block's next id and the cell that encoded it."""
        for slots in self._slots:
            self._followers[slots] = ids
        np.add.at(self._wins, cells, np.int32(2))
        self._hashes[0] = self._hashes[1] + ids
        self._hashes[1] = ids
        self._hashes *= _HASH_MULTIPLIER
        np.add(
            self._tables,
            (self._hashes >> (32 - _CONTEXT_BITS)) * np.int64(len(ids)),
            out=self._slots,
        )


def _sort_history(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids sorted within each block and flattened, with the start and length of each run of equal ids."""
    ids = np.sort(history.astype(np.int32), axis=1).ravel()
    is_run_start = np.ones(len(ids) + 1, bool)
    is_run_start[1:-1] = ids[1:] != ids[:-1]
    is_run_start[:: history.shape[1]] = True
    offsets = np.flatnonzero(is_run_start)
    return ids, offsets[:-1], np.diff(offsets)


def _compute_spans_by_id(
    blocks: np.ndarray, start: int, stop: int, vocab_size: int
) -> np.ndarray:
    """Return each epoch id's run in its block's sorted history as ``offset << 16 | count``, or 0 if it is unseen."""
    spans = np.zeros((stop - start, len(blocks)), np.int32)
    lookup_table = np.zeros(_BLOCKS_PER_BATCH * vocab_size, np.int32)
    for batch_start in range(0, len(blocks) if start else 0, _BLOCKS_PER_BATCH):
        batch = blocks[batch_start : batch_start + _BLOCKS_PER_BATCH]
        ids, run_starts, counts = _sort_history(batch[:, :start])
        block_indices = run_starts // start
        keys = block_indices * vocab_size + ids[run_starts]
        lookup_table[keys] = (run_starts - block_indices * start) << 16 | counts
        lookup_keys = batch[:, start:stop] + vocab_size * np.arange(len(batch))[:, None]
        spans[:, batch_start : batch_start + len(batch)] = lookup_table.take(
            lookup_keys
        ).T
        lookup_table[keys] = 0
    return spans


def _compute_spans_by_position(history: np.ndarray) -> np.ndarray:
    """Return the run at each position of each block's sorted history as ``id << 32 | offset << 16 | count``."""
    num_blocks, length = history.shape
    spans = np.empty(num_blocks * length, np.int64)
    for batch_start in range(0, num_blocks if length else 0, _BLOCKS_PER_BATCH):
        ids, run_starts, counts = _sort_history(
            history[batch_start : batch_start + _BLOCKS_PER_BATCH]
        )
        runs = (
            ids[run_starts].astype(np.int64) << 32
            | (run_starts - run_starts // length * length) << 16
            | counts
        )
        spans[batch_start * length : batch_start * length + len(ids)] = np.repeat(
            runs, counts
        )
    return spans


def _transpose_tiled(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles because large strides cause CPU cache misses."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _BLOCKS_PER_BATCH):
        result[:, start : start + _BLOCKS_PER_BATCH] = matrix[
            start : start + _BLOCKS_PER_BATCH
        ].T
    return result


def encode(blocks: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row of ids independently, returning the concatenated 32-bit words and the word count per row."""
    num_blocks, block_length = blocks.shape
    mixer = _ContextMixer(num_blocks, vocab_size)
    low = np.zeros(num_blocks, np.int64)
    width = np.full(num_blocks, _FULL_RANGE)
    # Each word is stored with its carry bits, which are propagated to the preceding words at the end.
    output = np.zeros((block_length + 2) * num_blocks, np.int64)
    cursors = np.arange(num_blocks) + num_blocks
    for start, stop in _get_epoch_ranges(block_length):
        mixer.reweigh(start)
        for ids, spans in zip(
            _transpose_tiled(blocks[:, start:stop]),
            _compute_spans_by_id(blocks, start, stop, vocab_size),
        ):
            predictions, cells = mixer.predict()
            missed = predictions != ids
            both_missed = missed[0] & missed[1]
            is_unseen = both_missed & (spans == 0)
            cells += missed[0].view(np.uint8) + both_missed + is_unseen
            spans = spans * both_missed
            units = mixer.units.take(cells)
            width >>= _PRECISION
            low += width * (
                mixer.bases.take(cells) + units * ((spans >> 16) + ids * is_unseen)
            )
            width *= units * np.maximum(spans & 0xFFFF, 1)

            to_renormalize = np.flatnonzero(width < _LEAST_RANGE)
            low_values = low.take(to_renormalize)
            write_positions = cursors.take(to_renormalize)
            output[write_positions] = low_values & -_LEAST_RANGE
            cursors[to_renormalize] = write_positions + num_blocks
            low[to_renormalize] = (low_values & (_LEAST_RANGE - 1)) << 32
            width[to_renormalize] = width.take(to_renormalize) << 32
            mixer.learn(ids, cells)
    output[cursors] = low

    word_counts = cursors // num_blocks + 1
    words = output.view(np.uint64).reshape(-1, num_blocks)[: word_counts.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    return (
        _transpose_tiled(words.astype("<u4"))[
            np.arange(len(words)) < word_counts[:, None]
        ],
        word_counts,
    )


def decode(
    words: np.ndarray, word_counts: np.ndarray, block_length: int, vocab_size: int
) -> np.ndarray:
    """Decode the output of ``encode`` into rows of ``block_length`` ids."""
    num_blocks = len(word_counts)
    mixer = _ContextMixer(num_blocks, vocab_size)
    cursors = batches.lengths_to_offsets(word_counts)[:-1] + 1
    code = words[cursors - 1].astype(np.int64) << 32 | words[cursors]
    width = np.full(num_blocks, _FULL_RANGE)
    blocks = np.empty((num_blocks, block_length), get_id_dtype(vocab_size))
    for start, stop in _get_epoch_ranges(block_length):
        mixer.reweigh(start)
        history_spans = _compute_spans_by_position(blocks[:, :start])
        epoch_ids = np.empty((stop - start, num_blocks), blocks.dtype)
        for ids in epoch_ids:
            predictions, cells = mixer.predict()
            width >>= _PRECISION
            scaled_code = (code // width).astype(np.int32)
            predictors = sum(
                (scaled_code >= mixer.bases[offset:].take(cells)).view(np.uint8)
                for offset in (1, 2, 3)
            )
            cells += predictors
            bases = mixer.bases.take(cells)
            units = mixer.units.take(cells)
            choices = (scaled_code - bases) // units
            ids[:] = (
                predictions[0] * (predictors == 0)
                + predictions[1] * (predictors == 1)
                + choices.astype(ids.dtype)
            )

            order_0_blocks = np.flatnonzero(predictors == _ORDER_0_INDEX)
            spans = history_spans.take(
                order_0_blocks * start + choices.take(order_0_blocks)
            )
            ids[order_0_blocks] = spans >> 32
            choices[order_0_blocks] = spans >> 16 & 0xFFFF
            code -= width * (bases + units * choices)
            width *= units
            width[order_0_blocks] = width.take(order_0_blocks) * (spans & 0xFFFF)

            to_renormalize = np.flatnonzero(width < _LEAST_RANGE)
            cursors[to_renormalize] = read_positions = cursors.take(to_renormalize) + 1
            code[to_renormalize] = code.take(to_renormalize) << 32 | words.take(
                read_positions
            )
            width[to_renormalize] = width.take(to_renormalize) << 32
            mixer.learn(ids, cells)
        blocks[:, start:stop] = _transpose_tiled(epoch_ids)
    return blocks
