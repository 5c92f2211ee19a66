"""Utilities for processing Arrow batches in bounded-size slices inside Spark tasks.

Nested lists are stored as flat ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target sizes of the Arrow batches Spark sends and of the slices a task processes.
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2 * 2**20

_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# SplitMix64 increment and multipliers.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so their allocators would otherwise retain peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any) -> None:
        self._build = factory
        self._shipped = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shipped.value
        if "built" not in cache:
            release_memory()
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list. ``values`` is reordered in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def lookup_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(targets.shape, -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each list in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def values_of(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating nulls as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets; the inverse of ``values_of``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        (words[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        ^ (lengths.astype(np.uint64) * GOLDEN)
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_words = (
        words[starts[span_ids] + byte_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_words ^ (byte_offsets.astype(np.uint64) * _SECOND)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of marked bytes within a text, and the offsets of each text's runs."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:])
    return starts, ends + 1 - starts, np.searchsorted(starts, offsets)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def iter_slices(array: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes (texts) or elements (lists). Rows are never split."""
    offsets = (values_of if pa.types.is_list(array.type) else bytes_of)(array)[1]
    for start, stop in pairwise(run_offsets(offsets[:-1] // slice_size).tolist()):
        yield slice(start, stop)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``slice_size`` bytes of ``column``."""
    release_memory()
    for batch in batches:
        for row_slice in iter_slices(batch[column], slice_size):
            yield batch[row_slice]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a single-argument Arrow UDF that applies ``func`` to bounded-size slices of its input."""

    def apply(array):
        release_memory()
        return pa.concat_arrays(
            [func(array[row_slice]) for row_slice in iter_slices(array, slice_size)]
        )

    return F.arrow_udf(apply, result_type)
