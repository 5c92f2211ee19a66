"""Exact cosine similarity search.

Each task scores its logs against the queries with batched matrix multiplication and emits only top-k
candidates. The full cross join is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.functions.vectors import is_usable_vector, to_normalized_matrix
from wickwork.operators.skew import collect_if_small, salt_groups
from wickwork.search.ranking import SCORE_DECIMALS, rank_hits, filter_positive_top_k
from wickwork.sources.files import stage

MAX_BROADCAST_QUERIES = 20_000

_HITS_SCHEMA = "request_id bigint, top_k int, log_id string, score double"
_QUERY_BLOCK_SIZE = 256
_LOG_BLOCK_SIZE = 10_000


def _split_by_cell(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each cell with its slice of the table, which must be sorted by ``cell``."""
    for cell, offset, count in zip(
        *np.unique(table["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield cell, table.slice(offset, count)


class _QueryBlock:
    """A block of queries from one cell, each with a running score threshold for top-k candidates."""

    def __init__(self, queries: pa.RecordBatch) -> None:
        self.names = queries.select(["request_id", "top_k"])
        self.vectors = to_normalized_matrix(queries["embedding"])
        self.wanted = queries["top_k"].cast(pa.int64()).fill_null(2**62).to_numpy()
        self.bar = np.full(len(queries), -(2**62))

    def contenders(self, log_ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        """Return each query's top-k candidates among these logs, which must be sorted by id for tie-breaking."""
        num_logs = len(vectors)
        scores = self.vectors @ vectors.T
        quantized_scores = np.floor(scores * 10**SCORE_DECIMALS + 0.5).astype(np.int64)
        sort_keys = quantized_scores * num_logs + np.arange(num_logs)[::-1]
        kth_idx = (num_logs - self.wanted).clip(0)
        kth_keys = np.partition(sort_keys, np.unique(kth_idx), axis=1)[
            np.arange(len(kth_idx)), kth_idx
        ]
        self.bar = np.where(
            self.wanted <= num_logs,
            np.maximum(self.bar, kth_keys // num_logs),
            self.bar,
        )
        query_idx, log_idx = np.nonzero(
            (sort_keys >= kth_keys[:, None]) & (quantized_scores >= self.bar[:, None])
        )
        hits = self.names.take(query_idx).append_column("log_id", log_ids.take(log_idx))
        return hits.append_column("score", pa.array(scores[query_idx, log_idx]))


def _score_batches(
    queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks_by_cell = {
        cell: [
            _QueryBlock(block) for block in cell_queries.to_batches(_QUERY_BLOCK_SIZE)
        ]
        for cell, cell_queries in _split_by_cell(queries.sort_by("cell"))
    }
    for batch in batches:
        for cell, logs in _split_by_cell(
            pa.table(batch).sort_by([("cell", "ascending"), ("log_id", "ascending")])
        ):
            log_ids, vectors = logs["log_id"].combine_chunks(), to_normalized_matrix(
                logs["embedding"]
            )
            yield from (
                block.contenders(log_ids, vectors)
                for block in blocks_by_cell.get(cell, ())
            )


def _score_tiles(
    queries: DataFrame, logs: DataFrame, queries_per_tile: int
) -> DataFrame:
    """Score a query set too large to broadcast by cogrouping every query slice with every log slice of its cell."""
    empty_hits = to_arrow_schema(StructType.fromDDL(_HITS_SCHEMA)).empty_table()

    def score_tile(tile_queries: pa.Table, tile_logs: pa.Table) -> pa.Table:
        hits = list(_score_batches(tile_queries, tile_logs.to_batches(_LOG_BLOCK_SIZE)))
        return pa.Table.from_batches(hits) if hits else empty_hits

    queries, query_slices = (
        df.withColumnRenamed("_slice", "_query_slice")
        for df in salt_groups(queries, ["cell"], ["request_id"], queries_per_tile)
    )
    logs, log_slices = salt_groups(logs, ["cell"], ["log_id"])
    left, right = (
        df.toDF(*df.columns).groupBy("cell", "_query_slice", "_slice")
        for df in (queries.join(log_slices, "cell"), logs.join(query_slices, "cell"))
    )
    return left.cogroup(right).applyInArrow(score_tile, _HITS_SCHEMA)


def contenders(
    queries: DataFrame, logs: DataFrame, broadcast_queries: int = MAX_BROADCAST_QUERIES
) -> DataFrame:
    """Return scored candidates: a superset of each query's ``top_k`` logs within its ``cell``.

    All embeddings must be usable, and those in the same cell must have the same dimension.
    """
    queries = queries.select("cell", "request_id", "top_k", "embedding")
    logs = logs.select("cell", "log_id", "embedding")
    collected_queries = collect_if_small(queries, broadcast_queries)
    if collected_queries is None:
        return _score_tiles(queries, logs, broadcast_queries)
    queries_bc = logs.sparkSession.sparkContext.broadcast(collected_queries)
    in_list = (
        ", ".join(map(str, collected_queries["cell"].unique().to_pylist())) or "NULL"
    )
    return logs.where(f"cell IN ({in_list})").mapInArrow(
        lambda batches: _score_batches(queries_bc.value, batches), _HITS_SCHEMA
    )


def assign_cells_by_dimension(df: DataFrame) -> DataFrame:
    """Keep rows with a usable embedding and set ``cell`` to its dimension, as only equal dimensions are comparable."""
    return df.where(is_usable_vector()).withColumn("cell", F.size("embedding"))


def search_vectors(
    searches: DataFrame, logs: DataFrame, broadcast_queries: int = MAX_BROADCAST_QUERIES
) -> DataFrame:
    """Return the ``top_k`` logs for each search by cosine similarity of their embeddings."""
    queries = assign_cells_by_dimension(filter_positive_top_k(searches))
    return rank_hits(
        stage(contenders(queries, assign_cells_by_dimension(logs), broadcast_queries)),
        queries,
    )
