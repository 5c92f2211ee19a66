"""DuckDB SQL equivalents of the final results of ``plans.streams``. The connection time zone must be UTC."""

from wickwork.operators.orders import FILL_AMOUNTS, REQUESTED_AMOUNTS
from wickwork.plans.collection_sql import (
    COLLECT_CANDLES,
    COLLECT_ORDERS,
    DEAD_LETTERS,
    VALIDATE_PROMPT_REQUESTS,
    parse_amount_sql,
)
from wickwork.plans.insights_sql import REQUEST_CONTEXT
from wickwork.plans.market_sql import (
    HOURLY_BARS,
    LATEST_REPORTS,
    SERIES,
    VALID_TRADES,
    bars_sql,
    indicators_sql,
    snapshot_sql,
)

STREAM_DEDUPLICATE = "SELECT DISTINCT * FROM collection_messages"

STREAM_DEAD_LETTER = DEAD_LETTERS

STREAM_COLLECT = f"""
SELECT 'candles' AS route, provider, product_id, (trend = 'up')::INT AS label,
       [epoch(start), open, high, low, close, volume] AS features
FROM ({COLLECT_CANDLES})
UNION ALL
SELECT 'orders', provider, product_id, label, features FROM ({COLLECT_ORDERS})
"""

REQUEST_OUTCOMES = f"""
SELECT message_id, status, error, n_candles, rolling_avg, ema, rsi, (status = 200)::BIGINT AS n_notifications
FROM ({VALIDATE_PROMPT_REQUESTS}) LEFT JOIN ({REQUEST_CONTEXT}) USING (message_id)
"""

_AMOUNT_COLUMNS = [
    *(f"{parse_amount_sql(name)} AS {name}" for name in FILL_AMOUNTS),
    *(
        f"{parse_amount_sql(f'order_configuration.market_market_ioc.{name}')} AS {name}"
        for name in REQUESTED_AMOUNTS
    ),
]

STREAM_MERGE_ORDERS = f"""
SELECT provider, product_id, order_id, record_id, side, status, created_at, {", ".join(_AMOUNT_COLUMNS)}
FROM ({LATEST_REPORTS})
"""

_ON_TIME_TRADES = f"{VALID_TRADES} AND ingest_ts BETWEEN traded_at AND traded_at + INTERVAL 10 MINUTES"

STREAM_BARS = f"""
SELECT * FROM ({bars_sql(_ON_TIME_TRADES, "5 minutes")})
WHERE start + INTERVAL 15 MINUTES <= (SELECT max(traded_at) FROM ({_ON_TIME_TRADES}))
"""

STREAM_CORRECTED_BARS = HOURLY_BARS

_LAST_24H_PER_PRODUCT = f"""
SELECT *, max(start) OVER (PARTITION BY provider, product_id) AS as_of FROM ({SERIES})
QUALIFY start > as_of - INTERVAL 24 HOURS
"""

STREAM_INDICATORS = snapshot_sql(_LAST_24H_PER_PRODUCT, "provider, product_id, as_of")

STREAM_TRADE_INDICATORS = f"""
SELECT provider, product_id, start, close, rolling_avg, ema, rsi, bollinger_upper, bollinger_lower
FROM ({indicators_sql(STREAM_BARS)})
"""
