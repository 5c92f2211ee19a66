"""DuckDB SQL equivalents of ``plans.insights``. The connection time zone must be UTC."""

from wickwork.plans.collection_sql import PROMPT_REQUESTS
from wickwork.plans.market_sql import SERIES, snapshot_sql

_REQUEST_CANDLES = f"""
SELECT r.*, start, close, volume
FROM (
    SELECT message_id, correlation_id, coalesce(nullif(provider, ''), 'VELMORAX') AS provider, product_id,
           ingest_ts AS as_of
    FROM ({PROMPT_REQUESTS}) WHERE status = 200
) r LEFT JOIN ({SERIES}) c
    ON r.provider = c.provider AND r.product_id = c.product_id
    AND start <= as_of AND start > as_of - INTERVAL 24 HOURS
"""

REQUEST_CONTEXT = snapshot_sql(
    _REQUEST_CANDLES, "message_id, provider, product_id, as_of"
)

INSIGHT_CONTEXT = snapshot_sql(
    _REQUEST_CANDLES, "message_id, correlation_id, provider, product_id"
)

CHAT_REQUESTS = """
WITH calls AS (
    SELECT DISTINCT call_id, prompt, api_style, model_name,
           CASE WHEN api_style IS NULL THEN 'unknown_client'
                WHEN api_style NOT IN ('chat', 'converse') THEN 'unsupported_style'
                WHEN coalesce(prompt, '') = '' THEN 'no_prompt'
           END AS error,
           coalesce(c.temperature, m.temperature, 0.7) AS heat,
           coalesce(c.max_tokens, m.max_tokens) AS tokens,
           coalesce(nullif(c.system_prompt, ''), m.system_prompt, 'You are a helpful AI assistant.') AS system_text
    FROM chat_calls c LEFT JOIN llm_configs m USING (client_name))
SELECT call_id, error, api_style, model_name, heat AS temperature, tokens AS max_tokens, NULL AS system_field,
       [{'role': 'system', 'content': system_text}, {'role': 'user', 'content': prompt}] AS messages
FROM calls WHERE error IS NULL AND api_style = 'chat'
UNION ALL
SELECT call_id, error, api_style, model_name, heat, nullif(tokens, 0),
       nullif(nullif(system_text, ''), 'You are a helpful AI assistant.'), [{'role': 'user', 'content': prompt}]
FROM calls WHERE error IS NULL AND api_style = 'converse'
UNION ALL
SELECT call_id, error, NULL, NULL, NULL, NULL, NULL, NULL FROM calls WHERE error IS NOT NULL
"""

RUN_CHAT_CALLS = f"""
SELECT call_id,
       CASE WHEN refusal IS NULL THEN min(call_id) OVER (
           PARTITION BY api_style, model_name, temperature, max_tokens, system_field, messages)
       END AS first_call_id,
       CASE WHEN length(prompt) <= 4000 THEN sha256(model_name || chr(10) || prompt) END AS response,
       CASE WHEN length(prompt) > 4000 THEN 'too_long' ELSE refusal END AS error
FROM (SELECT * RENAME (error AS refusal), messages[-1].content AS prompt FROM ({CHAT_REQUESTS}))
"""
