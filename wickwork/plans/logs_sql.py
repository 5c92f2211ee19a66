"""Brute-force DuckDB SQL equivalents of ``plans.logs``."""

_SEARCHES = "SELECT * EXCLUDE (log_id) FROM log_requests WHERE kind = 'search'"

_SCORE_RANK = (
    "row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, log_id)"
)

_IS_USABLE_EMBEDDING = """
len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""

LOG_HEAD = f"""
SELECT request_id, rank, log_id, 1.0::DOUBLE AS score, content
FROM ({_SEARCHES}) JOIN (SELECT *, row_number() OVER (ORDER BY log_seq) AS rank FROM log_entries)
    ON top_k IS NULL OR rank <= top_k
"""

LOG_LOOKUP = """
SELECT request_id, r.log_id, log_seq IS NOT NULL AS found, if(found, 1.0::DOUBLE, NULL) AS score, content,
       if(found, NULL, 'Log not found') AS error
FROM log_requests r LEFT JOIN log_entries l ON r.log_id = l.log_id WHERE kind = 'get'
"""

LOG_VECTOR_SEARCH = f"""
SELECT request_id, {_SCORE_RANK} AS rank, log_id, score, content
FROM (
    SELECT request_id, top_k, log_id, content,
           list_cosine_similarity(q.embedding::DOUBLE[], l.embedding::DOUBLE[]) AS score
    FROM ({_SEARCHES} AND {_IS_USABLE_EMBEDDING}) q
    JOIN (SELECT * FROM log_entries WHERE {_IS_USABLE_EMBEDDING}) l ON len(q.embedding) = len(l.embedding))
QUALIFY top_k IS NULL OR rank <= top_k
"""

LOG_TEXT_SEARCH = rf"""
WITH log_tokens AS (
    SELECT log_id, unnest(regexp_extract_all(lower(content), '[\p{{L}}\p{{N}}]+')) AS token FROM log_entries
), query_tokens AS (
    SELECT request_id, top_k, unnest(regexp_extract_all(lower(query_text), '[\p{{L}}\p{{N}}]+')) AS token
    FROM ({_SEARCHES})
), rarity AS (
    SELECT token, ln((SELECT count(*) + 1 FROM log_entries) / (count(DISTINCT log_id) + 1)) AS idf
    FROM log_tokens GROUP BY token
), l AS (
    SELECT log_id, token, sum(idf) AS w, sqrt(sum(w * w) OVER (PARTITION BY log_id)) AS norm
    FROM log_tokens JOIN rarity USING (token) GROUP BY log_id, token
), q AS (
    SELECT request_id, top_k, token, sum(idf) AS w, sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS norm
    FROM query_tokens JOIN rarity USING (token) GROUP BY request_id, top_k, token
)
SELECT request_id, {_SCORE_RANK} AS rank, log_id, score
FROM (
    SELECT request_id, top_k, log_id, sum(l.w * q.w / l.norm / q.norm) AS score
    FROM l JOIN q USING (token) WHERE l.w > 0 GROUP BY ALL)
QUALIFY top_k IS NULL OR rank <= top_k
"""
