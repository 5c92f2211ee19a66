"""Batch processing of log search and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.logs import EMBEDDINGS, validate_searches, embed_missing
from wickwork.search.index import build_index, search_index
from wickwork.search.ranking import get_first_logs, lookup_logs_by_id, add_log_content
from wickwork.search.text import search_text
from wickwork.search.vectors import search_vectors
from wickwork.sources.store import Store
from wickwork.sources.tables import read_table


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")


def _read_requests(
    spark: SparkSession, data_dir: str, kind: str = "search"
) -> DataFrame:
    return read_table(spark, data_dir, "log_requests").filter(f"kind = '{kind}'")


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``top_k`` logs in sequence order for each search request, ignoring its query."""
    return get_first_logs(
        validate_searches(
            _read_requests(spark, data_dir), Store.fresh(spark, "search")
        ),
        _read_logs(spark, data_dir),
    )


def log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the log for each ``get`` request by ID, returning an error if it is not found."""
    return lookup_logs_by_id(
        _read_requests(spark, data_dir, "get"), _read_logs(spark, data_dir)
    )


def log_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact nearest-neighbor search over the log embeddings for each request, using cosine similarity."""
    searches = validate_searches(
        _read_requests(spark, data_dir),
        Store.fresh(spark, "search"),
        needs_embedding=True,
    )
    logs = _read_logs(spark, data_dir)
    return add_log_content(search_vectors(searches, logs), logs)


def log_vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist an index of the log embeddings, then query it for approximate nearest neighbors."""
    store = Store.fresh(spark, "index")
    build_index(_read_logs(spark, data_dir), store)
    return search_index(_read_requests(spark, data_dir), store)


def log_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logs by TF-IDF similarity to each request's query text. Does not require embeddings."""
    return search_text(_read_requests(spark, data_dir), _read_logs(spark, data_dir))


def embed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and persist embeddings for the logs and queries that vector search would otherwise skip."""
    store = Store.fresh(spark, "embeddings")
    embed_missing(_read_logs(spark, data_dir), _read_requests(spark, data_dir), store)
    return store.read(EMBEDDINGS)
