"""Top-k ranking and lookup of logs. A search with a null ``top_k`` has no result limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.ordering import with_row_numbers
from wickwork.operators.skew import join_lookup
from wickwork.sources.files import stage

SCORE_DECIMALS = 9

# Up to this limit, Spark keeps only each task's top rows before the shuffle (window group limit).
_MAX_SHALLOW_TOP_K = 1000


def filter_positive_top_k(searches: DataFrame) -> DataFrame:
    """Keep searches whose ``top_k`` is positive or null (unlimited)."""
    return searches.filter("top_k IS NULL OR top_k > 0")


def _get_top_k_stats(searches: DataFrame) -> tuple[int, bool]:
    """Return the largest ``top_k`` within ``_MAX_SHALLOW_TOP_K``, and whether any is larger or unlimited."""
    shallow_top_k = F.when(F.col("top_k") <= _MAX_SHALLOW_TOP_K, F.col("top_k"))
    max_shallow_k, has_deep_search = searches.agg(
        F.max(shallow_top_k), F.bool_or(shallow_top_k.isNull())
    ).first()
    return max_shallow_k or 0, bool(has_deep_search)


def rank_hits(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Rank each request's hits from 1 by descending rounded ``score``, then ``log_id``, and keep the ``top_k``.

    Requests with a large or null ``top_k`` are ranked in ranges across many tasks instead of in a single window.
    """
    max_shallow_k, has_deep_search = _get_top_k_stats(searches)
    with_distance = hits.withColumn(
        "_distance", -F.floor(F.col("score") * 10**SCORE_DECIMALS + 0.5)
    )
    order_cols = ("_distance", "log_id")
    is_shallow = (F.col("top_k") <= _MAX_SHALLOW_TOP_K).eqNullSafe(True)
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(*order_cols))
    ranked = (
        with_distance.filter(is_shallow)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_shallow_k)
    )
    if has_deep_search:
        deep_ranked = with_row_numbers(
            stage(with_distance.filter(~is_shallow)), ["request_id"], order_cols, "rank"
        )
        ranked = ranked.unionByName(deep_ranked.drop("rank_total"))
    top_hits = ranked.filter("top_k IS NULL OR rank <= top_k")
    return top_hits.selectExpr("request_id", "bigint(rank) AS rank", "log_id", "score")


def get_first_logs(searches: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the first ``top_k`` logs by ``log_seq`` for each search, ignoring its query."""
    searches = filter_positive_top_k(searches)
    max_shallow_k, has_deep_search = _get_top_k_stats(searches)
    logs = logs.select("log_seq", "log_id", "content")
    candidates = (
        logs if has_deep_search else logs.orderBy("log_seq").limit(max_shallow_k)
    )
    # The join below fans out each log per search, so even a small table is worth splitting into ranges.
    ranked = with_row_numbers(candidates, [], ["log_seq"], "rank", range_rows=100)

    # Use the rank's bit length as the join key, so fewer than half of the joined pairs are filtered out.
    tiers_sql = "explode(sequence(1, coalesce(length(bin(top_k)), 63))) AS _tier"
    request_tiers = searches.selectExpr("request_id", "top_k", tiers_sql)
    pairs = join_lookup(
        ranked.selectExpr("*", "length(bin(rank)) AS _tier"),
        request_tiers,
        ["_tier"],
        ["rank"],
    )
    top_hits = pairs.filter("top_k IS NULL OR rank <= top_k")
    return top_hits.select(
        "request_id", "rank", "log_id", F.lit(1.0).alias("score"), "content"
    )


def add_log_content(df: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each log's ``content`` by joining on ``log_id``."""
    return df.join(logs.select("log_id", "content"), "log_id").select(
        *df.columns, "content"
    )


def lookup_logs_by_id(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Look up each request's log by exact id, reporting an error if it is not found."""
    # An outer join cannot broadcast the requests. A semi join can, so a small request set avoids shuffling the logs.
    matched_logs = logs.join(requests, "log_id", "left_semi").select(
        "log_id", F.lit(1.0).alias("score"), "content"
    )
    return requests.join(matched_logs, "log_id", "left").selectExpr(
        "request_id",
        "log_id",
        "score IS NOT NULL AS found",
        "score",
        "content",
        "IF(score IS NULL, 'Log not found', NULL) AS error",
    )
