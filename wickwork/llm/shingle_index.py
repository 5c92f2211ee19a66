"""Build the shingle sets and signatures used by the similarity join.

Each token's document frequency is computed over the whole corpus. Tokens are shuffled as packed arrays rather than one
per row: first by token bucket to be counted, and then, only if they occur in multiple documents, by document bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm import batches
from wickwork.llm.prefixes import SimilarityConfig, shingle_sets, signatures
from wickwork.llm.tables import deduplicate_by_doc_id
from wickwork.operators.skew import with_group_aggregates
from wickwork.session import temporarily
from wickwork.sources.files import stage

_SHINGLE_STATS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, token bigint, holders bigint"
)
_SETS_SCHEMA = "id bigint, size bigint, centrality double, tokens array<bigint>, signatures array<bigint>"
_MIN_SLICE_FREQUENCY = 4
# The token shuffle files dominate disk usage and are no longer needed once the sets are staged.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SizingConfig:
    """Partition sizing and skew settings. These do not affect the results.

    A task counts about ``bucket_tokens`` tokens at a time, and verifies against blocks of about ``block_tokens``.
    Up to ``hot_tokens`` tokens seen in at least ``hot_holders`` documents are treated as hot keys and are not shuffled
    to a single bucket for counting.
    """

    bucket_tokens: int = 500_000
    block_tokens: int = 200_000
    hot_holders: int = 1_000
    hot_tokens: int = 250_000


@dataclass(frozen=True)
class ShingleIndex:
    """``members`` maps ``(doc_id, n_shingles)`` to a ``representative``: the smallest id with the same non-empty set.

    ``sets`` contains the representatives with enough shared tokens to possibly match another set, with their ``id``,
    ``size``, shared ``tokens`` and ``signatures``. ``centrality`` increases with the frequency of a set's tokens.
    """

    members: DataFrame
    sets: DataFrame


def build_index(
    docs: DataFrame, similarity: SimilarityConfig, sizing: SizingConfig
) -> ShingleIndex:
    """Build the index in two passes over the texts and stage both of its tables."""
    texts = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id IS NOT NULL")
    )
    stats_df = stage(
        texts.mapInArrow(
            lambda batch_iter: _compute_shingle_stats(batch_iter, similarity.width),
            _SHINGLE_STATS_SCHEMA,
        )
    )
    digests = stats_df.filter("doc_id IS NOT NULL").select(
        "doc_id", "n_shingles", "digest"
    )
    grouped_df = with_group_aggregates(
        digests,
        ["digest"],
        ["doc_id"],
        first=(F.min, "doc_id"),
        copies=(F.sum, F.lit(1)),
    )
    members = stage(
        grouped_df.selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles > 0, first, doc_id) AS representative",
            "copies",
        )
    )
    num_buckets = (
        members.agg(F.sum("n_shingles")).first()[0] or 0
    ) // sizing.bucket_tokens + 1
    hot_tokens_bc = docs.sparkSession.sparkContext.broadcast(
        _find_hot_tokens(stats_df, sizing)
    )

    def partition_tokens(batch_iter):
        for batch in batches.split_batches(batch_iter, "text"):
            yield _partition_tokens(
                batch, similarity.width, hot_tokens_bc.value[0], num_buckets
            )

    def count_frequencies(postings):
        return _count_doc_frequencies(postings, *hot_tokens_bc.value, num_buckets)

    def compute_signatures(postings, representatives):
        return _compute_set_signatures(
            postings, representatives, similarity, sizing.hot_holders
        )

    postings_df = texts.mapInArrow(
        partition_tokens, "bucket bigint, owners binary, tokens binary"
    )
    shared_df = postings_df.groupBy("bucket").applyInArrow(
        count_frequencies, "bucket bigint, owners binary, tokens binary, holders binary"
    )
    representatives_df = members.filter("doc_id = representative").withColumn(
        "bucket", _assign_bucket(F.col("doc_id"), num_buckets)
    )
    with temporarily(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sets = stage(
            shared_df.groupBy("bucket")
            .cogroup(representatives_df.groupBy("bucket"))
            .applyInArrow(compute_signatures, _SETS_SCHEMA)
        )
    return ShingleIndex(members.drop("copies"), sets)


def _assign_bucket(doc_ids, num_buckets: int):
    """Hash document ids to buckets with one Lehmer generator step. Spark columns and NumPy arrays give equal results."""
    prime = 2**31 - 1
    return (doc_ids % prime + prime) * 48271 % prime % num_buckets


def _compute_shingle_stats(
    batch_iter: Iterator[pa.RecordBatch], shingle_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with its set's size and digest, and one row per token that is frequent in a slice."""
    for batch in batches.split_batches(batch_iter, "text"):
        tokens, offsets = shingle_sets(batch["text"], shingle_width)
        digests = [
            xxhash.xxh3_128_digest(tokens[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        doc_stats = pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
        )
        tokens.sort()
        runs = batches.run_offsets(tokens)
        frequent = np.flatnonzero(np.diff(runs) >= _MIN_SLICE_FREQUENCY)
        token_stats = pa.table(
            {
                "token": tokens[runs[frequent]],
                "holders": runs[frequent + 1] - runs[frequent],
            }
        )
        yield from pa.concat_tables(
            [doc_stats, token_stats], promote_options="default"
        ).to_batches()


def _find_hot_tokens(
    stats_df: DataFrame, sizing: SizingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent tokens, sorted, with approximate counts. Any order shared by all sets is valid."""
    counts_df = (
        stats_df.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(F.sum("holders").alias("holders"))
    )
    ranked_df = counts_df.filter(F.col("holders") >= sizing.hot_holders).orderBy(
        F.desc("holders"), "token"
    )
    hot_table = ranked_df.limit(sizing.hot_tokens).toArrow().sort_by("token")
    return hot_table["token"].to_numpy(), hot_table["holders"].to_numpy()


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's values from each column packed as raw bytes."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = batches.run_offsets(bucket_ids[order])
    packed = {
        name: batches.binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[offsets[:-1]]], **packed})


def _unpack_buckets(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    batches.release_memory()
    return [
        batches.bytes_of(table[name].combine_chunks())[0].view(np.int64)
        for name in column_names
    ]


def _partition_tokens(
    batch: pa.RecordBatch, shingle_width: int, hot_tokens: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition postings by token, except for hot tokens, which are partitioned by document to avoid skew."""
    tokens, offsets = shingle_sets(batch["text"], shingle_width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    bucket_ids = tokens % num_buckets
    is_hot = batches.lookup_sorted(hot_tokens, tokens) >= 0
    bucket_ids[is_hot] = _assign_bucket(doc_ids[is_hot], num_buckets)
    return _pack_buckets(bucket_ids, owners=doc_ids, tokens=tokens)


def _count_doc_frequencies(
    postings: pa.Table,
    hot_tokens: np.ndarray,
    hot_doc_freqs: np.ndarray,
    num_buckets: int,
) -> pa.Table:
    """Return the postings of tokens found in multiple documents, with their document frequency, bucketed by document."""
    doc_ids, tokens = _unpack_buckets(postings, "owners", "tokens")
    order = np.argsort(tokens)
    runs = batches.run_offsets(tokens[order])
    counts = np.diff(runs)
    hot_indices = batches.lookup_sorted(tokens[order[runs[:-1]]], hot_tokens)
    counts[hot_indices[hot_indices >= 0]] = hot_doc_freqs[hot_indices >= 0]
    doc_freqs = np.empty(len(tokens), np.int64)
    doc_freqs[order] = np.repeat(counts, np.diff(runs))
    doc_ids, tokens, doc_freqs = (
        column[doc_freqs > 1] for column in (doc_ids, tokens, doc_freqs)
    )
    return pa.table(
        _pack_buckets(
            _assign_bucket(doc_ids, num_buckets),
            owners=doc_ids,
            tokens=tokens,
            holders=doc_freqs,
        )
    )


def _compute_set_signatures(
    postings: pa.Table,
    representatives: pa.Table,
    similarity: SimilarityConfig,
    hot_threshold: int,
) -> pa.Table:
    representatives = representatives.sort_by("doc_id")
    set_ids, sizes, copy_counts = (
        representatives[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    doc_ids, tokens, doc_freqs = _unpack_buckets(
        postings, "owners", "tokens", "holders"
    )
    set_indices = batches.lookup_sorted(set_ids, doc_ids)
    selected = np.flatnonzero(set_indices >= 0)
    # Drop tokens found only in a set's exact duplicates. Hot tokens are kept because their counts are approximate.
    selected = selected[
        doc_freqs[selected]
        > np.minimum(copy_counts, hot_threshold - 1)[set_indices[selected]]
    ]
    shared_counts = np.bincount(set_indices[selected], minlength=len(set_ids))
    is_candidate = shared_counts >= np.maximum(similarity.least_overlap(sizes), 1)
    selected = selected[is_candidate[set_indices[selected]]]
    selected = selected[
        np.lexsort((tokens[selected], doc_freqs[selected], set_indices[selected]))
    ]
    tokens = tokens[selected]
    doc_freqs = doc_freqs[selected]
    offsets = batches.lengths_to_offsets(shared_counts[is_candidate])
    return pa.table(
        {
            "id": set_ids[is_candidate],
            "size": sizes[is_candidate],
            "centrality": np.add.reduceat(np.log(doc_freqs), offsets[:-1])
            / sizes[is_candidate],
            "tokens": batches.list_array(tokens, offsets),
            "signatures": batches.list_array(
                *signatures(tokens, doc_freqs, offsets, sizes[is_candidate], similarity)
            ),
        }
    )
