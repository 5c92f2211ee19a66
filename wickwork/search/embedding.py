"""Generate missing text embeddings in the same vector space as the existing log embeddings.

The original embedding model is unavailable, so a linear approximation is fitted to its output: a ridge
regression from hashed tokens to embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.vectors import (
    is_usable_vector,
    to_list_array,
    to_matrix,
    to_normalized_matrix,
)
from wickwork.search.text import tokens
from wickwork.search.vectors import assign_cells_by_dimension
from wickwork.session import get_max_shuffle_partitions

NUM_HASH_BUCKETS = 2048
DEFAULT_EMBEDDING_DIM = 64

# Small batches use few hash buckets, which keeps their design matrices small.
_TEXT_BATCH_SIZE = 500


def _hash_tokens(text_col: str) -> Column:
    """Map each token to a hash bucket and append bucket 0, which serves as the intercept."""
    hashed = F.transform(
        tokens(text_col), lambda token: F.pmod(F.hash(token), NUM_HASH_BUCKETS - 1) + 1
    )
    return F.array_append(F.coalesce(hashed, F.array()), 0).alias("buckets")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_TEXT_BATCH_SIZE)
    )


def _build_design_matrix(buckets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct bucket ids and an L2-normalized multi-hot matrix with one row per text."""
    bucket_ids, col_indices = np.unique(
        pc.list_flatten(buckets).to_numpy(), return_inverse=True
    )
    multi_hot = np.zeros((len(buckets), len(bucket_ids)), np.float32)
    multi_hot[
        np.arange(len(buckets)).repeat(pc.list_value_length(buckets).to_numpy()),
        col_indices,
    ] = 1
    return bucket_ids, multi_hot / np.linalg.norm(multi_hot, axis=1, keepdims=True)


def fit_encoder(logs: DataFrame, ridge: float = 0.1, seed: int = 42) -> np.ndarray:
    """Fit one weight vector per hash bucket, using the most common embedding dimension in the logs.

    Executors accumulate the normal equations over the logs that have an embedding, and only these bounded-size sums
    are collected to the driver. Buckets unseen in training keep a small random vector, so texts that share unseen
    tokens are still similar.
    """
    training_df = assign_cells_by_dimension(logs).filter("content != ''")
    most_common = (
        training_df.groupBy("cell").count().orderBy(F.desc("count"), "cell").first()
    )
    dim = most_common.cell if most_common else DEFAULT_EMBEDDING_DIM

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_HASH_BUCKETS, NUM_HASH_BUCKETS + dim))
        for batch in _split_batches(batches):
            bucket_ids, design = _build_design_matrix(batch["buckets"])
            sums[np.ix_(bucket_ids, bucket_ids)] += design.T @ design
            sums[bucket_ids, NUM_HASH_BUCKETS:] += design.T @ to_normalized_matrix(
                batch["embedding"]
            ).astype(np.float32)
        bucket_ids = np.flatnonzero(sums.diagonal())
        yield pa.record_batch(
            {"bucket": bucket_ids, "sums": to_list_array(sums[bucket_ids])}
        )

    totals = (
        training_df.filter(F.col("cell") == dim)
        .select(_hash_tokens("content"), "embedding")
        .coalesce(get_max_shuffle_partitions(logs.sparkSession))
        .mapInArrow(compute_partial_sums, "bucket bigint, sums array<double>")
        .groupBy("bucket")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
    )
    weights = np.random.default_rng(seed).normal(
        0, 0.01 / np.sqrt(dim), (NUM_HASH_BUCKETS, dim)
    )
    if totals.num_rows:
        bucket_ids = totals["bucket"].to_numpy()
        sums = to_matrix(totals["sums"])
        # Avoid ``np.linalg.solve``: it deadlocks on some OpenBLAS builds after the process has forked.
        eigvals, eigvecs = np.linalg.eigh(sums[:, bucket_ids])
        weights[bucket_ids] = (eigvecs / (eigvals + ridge)) @ (
            eigvecs.T @ (sums[:, NUM_HASH_BUCKETS:] + ridge * weights[bucket_ids])
        )
    return weights


def invalid_embedding_reason(dim: int) -> Column:
    """Return the reason a row's embedding is invalid for a search of dimension ``dim``, or null if it is valid."""
    return (
        F.when(F.col("embedding").isNull(), "missing")
        .when(~is_usable_vector(), "unusable")
        .when(F.size("embedding") != dim, "wrong_length")
    )


def encode(df: DataFrame, text_col: str, weights: np.ndarray) -> DataFrame:
    """Replace ``text_col`` with an L2-normalized ``embedding`` column."""
    weights_bc = df.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            bucket_ids, design = _build_design_matrix(batch["buckets"])
            vectors = design @ weights_bc.value[bucket_ids]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield batch.drop_columns("buckets").append_column(
                "embedding", to_list_array(vectors)
            )

    schema = f"{df.drop(text_col).schema.toNullable().toDDL()}, embedding array<float>"
    return (
        df.select("*", _hash_tokens(text_col))
        .drop(text_col)
        .mapInArrow(embed_batches, schema)
    )
