"""SentencePiece encoding and decoding as column functions. Neither requires a shuffle."""

from __future__ import annotations

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from wickwork.llm import batches
from wickwork.llm.piece_model import SPACE, read_model
from wickwork.llm.pretokens import (
    WordCache,
    split_and_dictionary_encode,
    concat_token_ids,
)
from wickwork.llm.viterbi import Segmenter

_MAX_CACHED_WORDS = 150_000
_SLICE_BYTES = 2**20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder for a serialized unigram or BPE model, which is broadcast once."""

    def __init__(self, spark: SparkSession, model: bytes) -> None:
        self._codec = batches.WorkerSingleton(
            spark, BatchCodec, model, read_model(model)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, without BOS or EOS. Nulls are preserved, and empty text gives an empty array."""
        codec = self._codec
        return batches.sliced_udf(
            lambda texts: codec.get().encode(texts), "array<int>", _SLICE_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Nulls are preserved.

        Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8
        byte is replaced with U+FFFD.
        """
        codec = self._codec
        return batches.sliced_udf(
            lambda id_lists: codec.get().decode(id_lists), "string", _SLICE_BYTES // 4
        )(ids)


class BatchCodec:
    """Worker-side codec for Arrow batches. Each distinct word is segmented once and then cached."""

    def __init__(self, model: bytes, tables: SimpleNamespace) -> None:
        self._tables = tables
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._cache = WordCache(Segmenter(tables).segment, _MAX_CACHED_WORDS)
        self._surfaces = pa.array(
            tables.surfaces + [surface[1:] for surface in tables.surfaces], pa.binary()
        )
        blanks = (b"", b" ") if tables.trims_spaces else (b"",)
        self._visible = np.array([surface not in blanks for surface in tables.surfaces])

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._normalize(text or b"") for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = batches.bytes_of(pa.array(normalized, pa.binary()))
        padded, (first, second, third) = np.pad(data, 3), SPACE.encode()
        is_space = (
            (padded[:-3] == first) & (padded[1:-2] == second) & (padded[2:-1] == third)
        )
        split_mask = is_space[3:] & ~is_space[:-3]
        if self._tables.cuts_lines:
            split_mask |= (data == ord("\n")) | (padded[2:-4] == ord("\n"))
        return _propagate_nulls(
            texts,
            concat_token_ids(
                *split_and_dictionary_encode(data, offsets, split_mask), self._cache
            ),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = batches.values_of(id_lists)
        vocab_size = len(self._visible)
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._tables.unknown
        ).astype(np.int32)
        if self._tables.adds_first_space or self._tables.trims_spaces:
            non_blank = np.append(np.flatnonzero(self._visible.take(ids)), len(ids))
            stops = np.minimum(
                non_blank[np.searchsorted(non_blank, offsets[:-1])] + 1, offsets[1:]
            )
            leading = batches.concat_ranges(offsets[:-1], stops - offsets[:-1])
            ids[leading] += vocab_size * self._tables.opens_word[ids[leading]]
        data, byte_offsets = batches.bytes_of(self._surfaces.take(ids))
        raw = batches.binary_array(data, byte_offsets[offsets])
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            texts = pa.array(
                [
                    _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )
        return _propagate_nulls(id_lists, texts)


def _propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    return (
        pc.if_else(inputs.is_valid(), results, pa.scalar(None, results.type))
        if inputs.null_count
        else results
    )
