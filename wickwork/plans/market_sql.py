"""DuckDB SQL equivalents of ``plans.market``. The connection time zone must be UTC."""

from wickwork.functions.indicators import SNAPSHOT_INDICATORS

SERIES = """
SELECT provider, product_id, start, candle_id,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       ingest_ts
FROM candles WHERE isfinite(close)
QUALIFY row_number() OVER (
    PARTITION BY provider, product_id, start ORDER BY ingest_ts DESC, candle_id DESC) = 1
"""

_EMA_LAMBDA = "lambda e, x: x / 3 + 2 * e / 3"


def snapshot_sql(source_query: str, group_keys: str) -> str:
    """Build SQL that computes the eleven indicators over ``source_query``, grouped by ``group_keys``.

    A row with a null close only ensures that its group appears in the output.
    """
    indicator_exprs = ", ".join(
        f"CASE WHEN n_candles >= 5 THEN {name} END AS {name}"
        for name in SNAPSHOT_INDICATORS
    )
    return f"""
SELECT {group_keys}, n_candles, {indicator_exprs} FROM (
    SELECT *,
           list_transform(range(2, n_candles + 1), lambda i: greatest(c[i] - c[i - 1], 0)) AS gains,
           list_transform(range(2, n_candles + 1), lambda i: greatest(c[i - 1] - c[i], 0)) AS losses,
           list_sum(list_reverse(gains)[1:14]) AS g, list_sum(list_reverse(losses)[1:14]) AS l,
           list_avg(c[-5:]) AS rolling_avg,
           list_reduce(c, {_EMA_LAMBDA}) AS ema,
           CASE WHEN l > 0 THEN 100 * g / (g + l) END AS rsi,
           rolling_avg + 2 * list_stddev_samp(c[-5:]) AS bollinger_upper,
           rolling_avg - 2 * list_stddev_samp(c[-5:]) AS bollinger_lower,
           c[-1] - c[-2] AS price_change, v[-1] - v[-2] AS volume_change,
           list_max(c) AS daily_high, list_min(c) AS daily_low,
           list_sum(gains) AS buying_momentum, list_sum(losses) AS selling_momentum
    FROM (
        SELECT {group_keys}, count(close) AS n_candles,
               list(close ORDER BY start) AS c, list(volume ORDER BY start) AS v
        FROM ({source_query}) GROUP BY ALL))
"""


def indicators_sql(series_query: str) -> str:
    """Build SQL for all per-candle indicators. The EMA uses the last 200 closes, as older ones weigh under 1e-35."""
    return f"""
SELECT *,
       CASE WHEN count(*) OVER five = 5 THEN avg(close) OVER five END AS rolling_avg,
       rolling_avg + 2 * stddev_samp(close) OVER five AS bollinger_upper,
       rolling_avg - 2 * stddev_samp(close) OVER five AS bollinger_lower,
       list_reduce(history, {_EMA_LAMBDA}) AS ema,
       avg(gain) OVER fourteen AS avg_gain, avg(loss) OVER fourteen AS avg_loss,
       CASE WHEN avg_loss > 0 THEN 100 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM (
    SELECT *, close - lag(close) OVER w AS price_change, volume - lag(volume) OVER w AS volume_change,
           greatest(price_change, 0) AS gain, greatest(-price_change, 0) AS loss,
           list(close) OVER (w ROWS 199 PRECEDING) AS history
    FROM ({series_query}) WINDOW w AS (PARTITION BY provider, product_id ORDER BY start))
WINDOW five AS (PARTITION BY provider, product_id ORDER BY start ROWS 4 PRECEDING),
       fourteen AS (PARTITION BY provider, product_id ORDER BY start ROWS 13 PRECEDING)
"""


def bars_sql(trades_query: str, interval: str) -> str:
    """Build SQL that aggregates trades into OHLCV bars per ``interval``. Expects valid, deduplicated trades."""
    return f"""
SELECT provider, product_id, time_bucket(INTERVAL '{interval}', traded_at) AS start,
       first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close, sum(size) AS volume, count(*) AS n_trades
FROM ({trades_query}) GROUP BY ALL
"""


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses an ISO-8601 timestamp, truncated to microseconds, or is null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    truncated = rf"regexp_replace({column}, '(\.\d{{6}})\d+', '\1')"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({truncated} AS TIMESTAMPTZ) END"


VALID_TRADES = "SELECT DISTINCT * FROM trades WHERE isfinite(price) AND isfinite(size) AND price > 0 AND size > 0"

LATEST_REPORTS = f"""
SELECT *, {parse_timestamp_sql("created_time")} AS created_at FROM exchange_orders
QUALIFY row_number() OVER (
    PARTITION BY provider, product_id, order_id ORDER BY ingest_ts DESC, record_id DESC) = 1
"""

INDICATORS = indicators_sql(SERIES)

_LAST_DAY = f"SELECT * FROM ({SERIES}) WHERE start > (SELECT max(start) FROM candles) - INTERVAL 24 HOURS"

CANDLE_LOOKBACK = f"""
SELECT provider, product_id, start,
       row_number() OVER (PARTITION BY provider, product_id ORDER BY start) AS position,
       candle_id, open, high, low, close, volume
FROM ({_LAST_DAY})
"""

LATEST_PER_PRODUCT = f"""
SELECT * EXCLUDE (ingest_ts) FROM ({SERIES})
QUALIFY start = max(start) OVER (PARTITION BY provider, product_id)
"""

INDICATOR_SNAPSHOT = snapshot_sql(_LAST_DAY, "provider, product_id")

DAILY_INDICATOR_SNAPSHOTS = snapshot_sql(
    f"SELECT *, CAST(start AS DATE) AS day FROM ({SERIES})", "provider, product_id, day"
)

ROLLING_AVERAGE = (
    f"SELECT provider, product_id, start, close, rolling_avg FROM ({INDICATORS})"
)

EMA = f"SELECT provider, product_id, start, close, ema FROM ({INDICATORS})"

BOLLINGER_BANDS = f"""
SELECT provider, product_id, start, rolling_avg, bollinger_upper, bollinger_lower FROM ({INDICATORS})
"""

GAIN_LOSS = f"SELECT provider, product_id, start, gain, loss FROM ({INDICATORS})"

RSI = f"SELECT provider, product_id, start, avg_gain, avg_loss, rsi FROM ({INDICATORS})"

PRICE_VOLUME_CHANGE = f"SELECT provider, product_id, start, price_change, volume_change FROM ({INDICATORS})"

_TRAILING_24H_WINDOW = """
PARTITION BY provider, product_id ORDER BY epoch_us(start) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
"""

DAILY_HIGH_LOW = f"""
SELECT provider, product_id, start,
       count(*) OVER w AS n_candles, max(close) OVER w AS daily_high, min(close) OVER w AS daily_low
FROM ({SERIES}) WINDOW w AS ({_TRAILING_24H_WINDOW})
"""

MOMENTUM = f"""
SELECT provider, product_id, start, count(*) OVER ({_TRAILING_24H_WINDOW}) AS n_candles,
       coalesce(sum(greatest(onward, 0)) OVER earlier, 0) AS buying_momentum,
       coalesce(sum(greatest(-onward, 0)) OVER earlier, 0) AS selling_momentum
FROM (
    SELECT *, lead(close) OVER (PARTITION BY provider, product_id ORDER BY start) - close AS onward
    FROM ({SERIES}))
WINDOW earlier AS ({_TRAILING_24H_WINDOW} EXCLUDE CURRENT ROW)
"""

_PATTERN_FLAGS = f"""
SELECT provider, product_id, start,
       sound AND body <= 0.1::DOUBLE * (high - low) AS doji,
       sound AND body > 0 AND below >= 2 * body AND above <= body AS hammer,
       sound AND body > 0 AND above >= 2 * body AND below <= body AS shooting_star,
       coalesce(sound AND lag(sound AND close < open) OVER w
                AND open < lag(close) OVER w AND close > lag(open) OVER w, false) AS bullish_engulfing,
       coalesce(sound AND lag(sound AND close > open) OVER w
                AND open > lag(close) OVER w AND close < lag(open) OVER w, false) AS bearish_engulfing,
       lead(coalesce(close > open, false)) OVER w AS next_up
FROM (
    SELECT *, abs(close - open) AS body,
           high - greatest(open, close) AS above, least(open, close) - low AS below,
           coalesce(open IS NOT NULL AND high - low > 0 AND above >= 0 AND below >= 0, false) AS sound
    FROM ({SERIES}))
WINDOW w AS (PARTITION BY provider, product_id ORDER BY start)
"""

CANDLE_PATTERNS = f"SELECT * EXCLUDE (next_up) FROM ({_PATTERN_FLAGS})"

PATTERN_OUTCOMES = f"""
SELECT provider, product_id, pattern, count(*) AS n_occurrences, count(next_up) AS n_followed,
       count(*) FILTER (next_up) AS n_next_up, n_next_up / nullif(n_followed, 0) AS up_share
FROM ({_PATTERN_FLAGS})
UNPIVOT (holds FOR pattern IN (doji, hammer, shooting_star, bullish_engulfing, bearish_engulfing))
WHERE holds GROUP BY provider, product_id, pattern
"""

OHLCV_BARS = bars_sql(VALID_TRADES, "5 minutes")

HOURLY_BARS = bars_sql(VALID_TRADES, "1 hour")

RESAMPLE_CANDLES = f"""
SELECT provider, product_id, granularity, date_trunc(granularity, began) AS start,
       first(open ORDER BY began) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY began) AS close, sum(volume) AS volume, count(*) AS n_candles
FROM (SELECT * RENAME (start AS began), unnest(['hour', 'day']) AS granularity FROM ({SERIES}))
GROUP BY ALL
"""

TRADES_TO_SNAPSHOT = snapshot_sql(
    f"SELECT *, max(start) OVER () AS as_of FROM ({HOURLY_BARS}) QUALIFY start > as_of - INTERVAL 24 HOURS",
    "provider, product_id, as_of",
)

ORDER_MARKET_CONTEXT = f"""
SELECT o.provider, o.product_id, order_id, side, created_at,
       c.start AS candle_start, close, rolling_avg, ema, rsi
FROM ({LATEST_REPORTS}) o
LEFT JOIN (SELECT provider, product_id, start, close, rolling_avg, ema, rsi FROM ({INDICATORS})) c
    ON o.provider = c.provider AND o.product_id = c.product_id
    AND c.start <= created_at AND c.start > created_at - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY o.provider, o.product_id, order_id ORDER BY c.start DESC) = 1
"""
