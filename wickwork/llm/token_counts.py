"""Exact token counts using a two-tier, map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent pre-tokens. Misses are
encoded by the tokenizer and stored in the second tier, a per-worker cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm import batches
from wickwork.llm.pretokens import MAX_CACHED_WORDS, PreTokenizer, WordCache

LOOKUP_TABLE_WORDS = 65_536

_SUMMARY_SCHEMA = "words array<binary>, counts array<bigint>"
# Number of partitions, each producing one summary, at each level of the merge tree.
_MERGE_TREE_PARTITIONS = (256, 8, 1)


def with_token_counts(
    docs: DataFrame,
    tokenizer_json: bytes,
    table_size: int = LOOKUP_TABLE_WORDS,
    cache_size: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` under a ``tokenizers`` definition.

    No special tokens are added, and any that appear literally in a text count as one token each. Null and empty texts
    have 0 tokens. Every row is counted independently, including duplicates. The broadcast table holds ``table_size``
    pre-tokens, at up to 48 bytes each, and each worker caches ``cache_size``; neither setting affects the counts.
    """
    spark = docs.sparkSession
    frequent_words = find_frequent_pre_tokens(docs, tokenizer_json, table_size)
    lengths = pc.list_value_length(
        PreTokenizer(tokenizer_json).encode(frequent_words)
    ).to_numpy()
    counter = batches.WorkerSingleton(
        spark,
        _TokenCounter,
        tokenizer_json,
        *_build_hash_table(_hash_words(frequent_words), lengths),
        cache_size,
    )
    count_udf = batches.sliced_udf(
        lambda texts: counter.get().count(texts), "bigint", batches.BATCH_BYTES
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def find_frequent_pre_tokens(
    docs: DataFrame, tokenizer_json: bytes, top_k: int
) -> pa.Array:
    """Return the approximate ``top_k`` most frequent pre-tokens across all texts.

    Avoids a shuffle by pre-token: each task keeps one top-k summary, and the summaries are merged by tree aggregation.
    """
    pre_tokenizer = batches.WorkerSingleton(
        docs.sparkSession, PreTokenizer, tokenizer_json
    )

    def count_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words, _ = pre_tokenizer.get().split(batch["text"])
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        is_candidate = (counts > 1) & (
            pc.binary_length(words.dictionary).to_numpy() <= 64
        )
        return words.dictionary.filter(is_candidate), counts[is_candidate]

    def summarize_partition(record_batches):
        return _summarize_counts(
            map(
                count_words,
                batches.split_batches(record_batches, "text", batches.BATCH_BYTES),
            ),
            top_k,
        )

    def merge_summaries(record_batches):
        chunks = batches.split_batches(record_batches, "counts", 4 * top_k + 1)
        return _summarize_counts(
            (
                (chunk["words"].flatten(), chunk["counts"].flatten().to_numpy())
                for chunk in chunks
            ),
            top_k,
        )

    summaries = docs.select("text").mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    for num_partitions in _MERGE_TREE_PARTITIONS:
        if (
            num_partitions == 1
            or num_partitions < docs.sparkSession.sparkContext.defaultParallelism
        ):
            summaries = summaries.repartition(num_partitions).mapInArrow(
                merge_summaries, _SUMMARY_SCHEMA
            )
    return summaries.toArrow()["words"].combine_chunks().flatten()


def _summarize_counts(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], top_k: int
) -> Iterator[pa.RecordBatch]:
    words = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch_words, batch_counts in partial_counts:
        combined = pa.concat_arrays([words, batch_words]).dictionary_encode()
        counts = np.bincount(
            combined.indices.to_numpy(), np.concatenate([counts, batch_counts])
        ).astype(np.int64)
        top_indices = np.argsort(-counts, kind="stable")[:top_k]
        words = combined.dictionary.take(top_indices)
        counts = counts[top_indices]
    offsets = np.array([0, len(words)])
    yield pa.record_batch(
        {
            "words": batches.list_array(words, offsets),
            "counts": batches.list_array(counts, offsets),
        }
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. 0 is reserved for empty slots."""
    data, offsets = batches.bytes_of(words)
    return np.maximum(batches.hash_spans(data, offsets[:-1], np.diff(offsets)), 1)


def _build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the key and length arrays of a linear-probing hash table with a load factor of at most 0.5."""
    capacity = 2 << len(keys).bit_length()
    slot_keys = np.zeros(capacity, np.uint64)
    slot_lengths = np.zeros(capacity, np.uint16)
    slots = (keys % capacity).astype(np.int64)
    while len(keys):
        is_empty = slot_keys[slots] == 0
        slot_keys[slots[is_empty]] = keys[is_empty]
        inserted = slot_keys[slots] == keys
        slot_lengths[slots[inserted]] = lengths[inserted]
        keys = keys[~inserted]
        lengths = lengths[~inserted]
        slots = (slots[~inserted] + 1) % capacity
    return slot_keys, slot_lengths


class _TokenCounter:
    """Counts tokens on one worker using the broadcast hash table and a local cache."""

    def __init__(
        self,
        tokenizer_json: bytes,
        slot_keys: np.ndarray,
        slot_lengths: np.ndarray,
        cache_size: int,
    ) -> None:
        self._pre_tokenizer = pre_tokenizer = PreTokenizer(tokenizer_json)
        self._slot_keys = slot_keys
        self._slot_lengths = slot_lengths
        self._cache = WordCache(
            lambda words: pc.list_value_length(pre_tokenizer.encode(words)), cache_size
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = (keys % len(self._slot_keys)).astype(np.int64)
        while len(pending):
            stored_keys = self._slot_keys[slots]
            is_hit = stored_keys == keys[pending]
            lengths[pending[is_hit]] = self._slot_lengths[slots[is_hit]]
            is_collision = ~is_hit & (stored_keys != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slot_keys)
        return lengths

    def count(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._pre_tokenizer.split(texts)
        lengths = self._look_up(_hash_words(words.dictionary))
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._cache.get(words.dictionary.take(misses)).to_numpy()
        return pa.array(batches.sums(lengths[words.indices.to_numpy()], offsets))
