"""Rank logs by TF-IDF cosine similarity to a text query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.skew import collect_if_small, join_lookup
from wickwork.search.ranking import rank_hits, filter_positive_top_k
from wickwork.session import tasks_for
from wickwork.sources.files import stage

# Broadcast the most frequent tokens within the size limit, so only the remainder is shuffled by token.
MAX_BROADCAST_TOKENS = 100_000
_MAX_COMMON_TOKEN_BYTES = 64

# Each task aggregates and sorts its logs' matches against all queries, so the match count sets the partition count.
MATCHES_PER_TASK = 2_000_000


def tokens(text_col: str) -> Column:
    """Lowercase a text column and tokenize it into runs of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def _compute_document_frequencies(logs: DataFrame) -> DataFrame:
    occurrences = logs.select(
        F.explode(F.array_distinct(tokens("content"))).alias("token")
    )
    doc_counts = occurrences.groupBy("token").agg(F.count("*").alias("n_logs"))
    return doc_counts.withColumn(
        "idf", F.log((logs.count() + 1) / (F.col("n_logs") + 1))
    )


def compute_idf(logs: DataFrame) -> DataFrame:
    """Compute the ``idf`` of each token in the logs. A token that appears in every log gets 0."""
    return _compute_document_frequencies(logs).drop("n_logs")


def _split_vocabulary(
    idf: DataFrame, common_tokens: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return a staged vocabulary's bounded broadcast subset, and the full vocabulary (None if the subset covers it)."""
    is_short_token = F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
    vocab_size, num_short_tokens = idf.agg(
        F.count("*"), F.count_if(is_short_token)
    ).first()
    if vocab_size == num_short_tokens <= common_tokens:
        return idf, None
    return (
        stage(idf.filter(is_short_token).orderBy("idf", "token").limit(common_tokens)),
        idf,
    )


def _compute_normalized_tfidf(
    df: DataFrame,
    keys: list[str],
    text_col: str,
    common_idf: DataFrame,
    full_idf: DataFrame | None,
) -> DataFrame:
    term_counts = (
        df.select(*keys, F.explode(tokens(text_col)).alias("token"))
        .groupBy(*keys, "token")
        .count()
    )
    with_idf = term_counts.join(F.broadcast(common_idf), "token", "left")
    if full_idf is not None:
        rare_terms = with_idf.filter("idf IS NULL").drop("idf").join(full_idf, "token")
        with_idf = with_idf.filter("idf IS NOT NULL").unionByName(rare_terms)
    weight = F.col("count") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    return with_idf.filter("idf > 0").select(
        *keys, "token", (weight / norm).alias("weight")
    )


def _prefilter_logs_by_terms(logs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Filter out logs with no query token during the scan, if there are few enough tokens to inline."""
    collected_tokens = collect_if_small(query_terms.select("token").distinct())
    if collected_tokens is None:
        return logs
    in_list = (
        ", ".join(f"'{token}'" for token in collected_tokens["token"].to_pylist())
        or "NULL"
    )
    return (
        logs.withColumn("tokens", tokens("content"))
        .filter(f"exists(tokens, t -> t IN ({in_list}))")
        .drop("tokens")
    )


def search_text(
    searches: DataFrame, logs: DataFrame, common_tokens: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Return the top logs for each search's ``query_text``. Only logs that share a token with it are scored."""
    searches = filter_positive_top_k(searches)
    frequencies = stage(_compute_document_frequencies(logs))
    vocabulary = _split_vocabulary(frequencies.drop("n_logs"), common_tokens)
    query_terms = stage(
        _compute_normalized_tfidf(
            searches, ["request_id", "top_k"], "query_text", *vocabulary
        )
    )
    match_count = (
        query_terms.join(frequencies, "token").agg(F.sum("n_logs")).first()[0] or 0
    )
    num_partitions = max(tasks_for(logs), -(-match_count // MATCHES_PER_TASK))
    # Term counts, norms and scores all group by log_id, so they can share a single shuffle.
    partitioned_logs = _prefilter_logs_by_terms(
        logs.select("log_id", "content"), query_terms
    ).repartition(num_partitions, "log_id")
    postings = _compute_normalized_tfidf(
        partitioned_logs, ["log_id"], "content", *vocabulary
    )
    matches = join_lookup(
        postings,
        query_terms.withColumnRenamed("weight", "in_query"),
        ["token"],
        ["log_id"],
    )
    scores = matches.groupBy("request_id", "top_k", "log_id").agg(
        F.expr("sum(weight * in_query) AS score")
    )
    return rank_hits(scores, searches)
