"""DuckDB reference queries for ``plans.collection``. The connection's time zone must be UTC."""

from wickwork.operators.orders import FILL_AMOUNTS, REQUESTED_AMOUNTS
from wickwork.plans.market_sql import parse_timestamp_sql, snapshot_sql
from wickwork.schemas import CANDLE_FEATURES, OHLCV, ORDER_FEATURES

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a finite decimal number as a double, or null if it is invalid."""
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, ' *{NUMBER_PATTERN} *') AND isfinite({value}) THEN {value} END"


def parse_amount_sql(expr: str) -> str:
    """Return SQL that parses a finite decimal number as ``DECIMAL(38, 18)``, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *{NUMBER_PATTERN} *') THEN try_cast({expr} AS DECIMAL(38, 18)) END"


def assign_split_sql(key_expr: str) -> str:
    """Return SQL that assigns a 67/33 train/validation split from a seeded hash of ``key_expr``."""
    hash_expr = f"CAST('0x' || md5('42:' || {key_expr})[1:8] AS BIGINT)"
    return (
        f"CASE WHEN {hash_expr} < 0.67 * 4294967296 THEN 'train' ELSE 'validation' END"
    )


def _parse_bodies_sql(table: str, *members: str) -> str:
    field_names = ("provider", "product_id", "correlation_id", *members)
    columns = ", ".join(f"doc ->> '{name}' AS {name}" for name in field_names)
    return f"""
SELECT *, {columns} FROM (
    SELECT DISTINCT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM {table})
"""


def _payload_sql(name: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') = 'ARRAY' THEN json_extract(doc, '$.{name}[*]') END"


def _field_sql(name: str) -> str:
    return f"json_extract_string(element, '$.{name}')"


def _raw_field_sql(name: str, path: str = "") -> str:
    """Return SQL that extracts a field's original text.

    DuckDB parses an unquoted number as a double, so the exact digits are recovered from the message body.
    """
    literals = rf"""regexp_extract_all(doc, '"{name}"\s*:\s*({NUMBER_PATTERN})', 1)"""
    matching_literal = f"list_filter({literals}, lambda n: n::DOUBLE = try_cast({_field_sql(path + name)} AS DOUBLE))[1]"
    return f"CASE WHEN json_type(element, '$.{path}{name}') = 'DOUBLE' THEN {matching_literal} ELSE {_field_sql(path + name)} END"


_HAS_MISSING_IDS = "coalesce(provider, '') = '' OR coalesce(product_id, '') = '' OR coalesce(correlation_id, '') = ''"

_VALIDATED_MESSAGES = rf"""
SELECT *,
       CASE WHEN trim(coalesce(body, ''), ' ') = '' OR len(json_keys(doc)) = 0 THEN 'empty_body'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN {_HAS_MISSING_IDS} THEN 'missing_attributes'
            WHEN data_collection_type NOT IN ('historical', 'POSITION', '') THEN 'unsupported_type'
       END AS reason,
       CASE WHEN reason IS NULL THEN 200 WHEN reason = 'unsupported_type' THEN 400 ELSE 500 END AS status,
       CASE WHEN reason IS NULL THEN if(data_collection_type = 'historical', 'candles', 'orders') END AS route,
       {_payload_sql("candle_sticks")} AS sticks,
       {_payload_sql("entry_positions")} AS entries,
       {_payload_sql("exit_positions")} AS exits
FROM ({_parse_bodies_sql("collection_messages", "data_collection_type")})
"""

READ_MESSAGES = f"""
SELECT message_id, ingest_ts, doc IS NULL AS corrupt, CASE WHEN doc IS NULL THEN body END AS raw_body,
       provider, product_id, correlation_id, data_collection_type,
       len(sticks)::INT AS n_candles, len(entries)::INT AS n_entries, len(exits)::INT AS n_exits
FROM ({_VALIDATED_MESSAGES})
"""

VALIDATE_MESSAGES = (
    f"SELECT message_id, status, route, reason FROM ({_VALIDATED_MESSAGES})"
)

PROMPT_REQUESTS = f"""
SELECT *,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(correlation_id, '') = '' THEN 'Correlation ID is required'
            WHEN prompt IS DISTINCT FROM 'trend_analysis' THEN 'Unsupported prompt type'
            WHEN coalesce(product_id, '') = '' THEN 'Product ID is required'
       END AS reason,
       CASE WHEN reason IS NULL THEN 200 WHEN doc IS NULL THEN 500 ELSE 400 END AS status
FROM ({_parse_bodies_sql("prompt_messages", "prompt")})
"""

VALIDATE_PROMPT_REQUESTS = f"""
SELECT message_id, status, reason AS error, correlation_id, product_id, prompt AS prompt_type
FROM ({PROMPT_REQUESTS})
"""

TASKS = f"""
SELECT *,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN operation = 'stop' THEN NULL
            WHEN operation IS DISTINCT FROM 'run' THEN 'unknown_operation'
            WHEN {_HAS_MISSING_IDS} THEN 'missing_attributes'
            WHEN MODULE NOT IN ('feature_engineering.py', '', 'train.py', 'predict.py') THEN 'unknown_module'
       END AS reason,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN operation = 'stop' THEN 'stop'
            WHEN MODULE = 'train.py' THEN 'train' WHEN MODULE = 'predict.py' THEN 'predict' ELSE 'convert'
       END AS action
FROM ({_parse_bodies_sql("task_messages", "operation", "MODULE", "DATA_TYPE", "S3_CSV_KEY", "S3_LIBSVM_KEY")})
"""

DISPATCH_TASKS = f"""
SELECT message_id, action, reason, correlation_id,
       CASE WHEN action IN ('convert', 'train', 'predict') THEN provider || '/' || product_id END AS dataset_key
FROM ({TASKS})
"""

DEAD_LETTERS = " UNION ALL ".join(
    f"SELECT '{queue}' AS queue, message_id, ingest_ts, reason, body FROM ({validated_sql}) WHERE reason IS NOT NULL"
    for queue, validated_sql in {
        "collection": _VALIDATED_MESSAGES,
        "prompt": PROMPT_REQUESTS,
        "task": TASKS,
    }.items()
)

_ELEMENTS = f"""
SELECT *,
       CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT list_has_all(json_keys(element), required) THEN 'missing_field'
            WHEN route = 'orders' THEN NULL
            WHEN {_field_sql("open")} IS NULL OR {_field_sql("close")} IS NULL THEN 'null_price'
            WHEN NOT regexp_full_match(coalesce({_field_sql("start")}, ''), '[0-9]{{1,10}}') THEN 'bad_start'
       END AS reason
FROM (
    SELECT message_id, ingest_ts, provider, product_id, route, doc, coalesce(len(entries), 0) AS n_entries,
           if(route = 'candles', {list(CANDLE_FEATURES)}, {[*ORDER_FEATURES, "side"]}) AS required,
           unnest(payload) AS element, (generate_subscripts(payload, 1) - 1)::INT AS position
    FROM (SELECT *, if(route = 'candles', sticks, list_concat(entries, exits)) AS payload FROM ({_VALIDATED_MESSAGES}))
    WHERE route IS NOT NULL)
"""

QUARANTINED_POSITIONS = f"SELECT message_id, position, route, reason FROM ({_ELEMENTS}) WHERE reason IS NOT NULL"

_RAW_AMOUNTS = [
    *(f"{_raw_field_sql(name)} AS {name}" for name in FILL_AMOUNTS),
    *(
        f"{_raw_field_sql(name, 'order_configuration.market_market_ioc.')} AS {name}"
        for name in REQUESTED_AMOUNTS
    ),
]

UNION_POSITIONS = f"""
SELECT message_id, position, if(position < n_entries, 'entry', 'exit') AS leg, provider, product_id,
       {_field_sql("order_id")} AS order_id, {_field_sql("side")} AS side,
       {", ".join(f"{parse_amount_sql(name)} AS {name}" for name in (*FILL_AMOUNTS, *REQUESTED_AMOUNTS))},
       {parse_timestamp_sql(_field_sql("last_fill_time"))} AS last_fill_time
FROM (SELECT *, {", ".join(_RAW_AMOUNTS)} FROM ({_ELEMENTS}) WHERE route = 'orders')
WHERE reason IS DISTINCT FROM 'not_object'
"""

_CANDLES = f"""
SELECT message_id, position, provider, product_id,
       to_timestamp(try_cast({_field_sql("start")} AS BIGINT)) AS start,
       {", ".join(f"{parse_double_sql(_field_sql(name))} AS {name}" for name in OHLCV)},
       if(close > open, 'up', 'down') AS trend, ingest_ts
FROM ({_ELEMENTS}) WHERE route = 'candles' AND reason IS NULL
"""

EXTRACT_CANDLES = f"SELECT * EXCLUDE (ingest_ts) FROM ({_CANDLES})"

COLLECT_CANDLES = EXTRACT_CANDLES

COLLECT_ORDERS = f"""
SELECT message_id, position, provider, product_id, {assign_split_sql("message_id")} AS split,
       if({_field_sql("side")} = 'BUY', 0, 1) AS label,
       [{", ".join(f"coalesce({parse_double_sql(_field_sql(name))}, 0)" for name in ORDER_FEATURES)}] AS features
FROM ({_ELEMENTS}) WHERE route = 'orders' AND reason IS NULL
"""

_RETAINED_IDS = """
SELECT message_id FROM collection_messages
WHERE ingest_ts > (SELECT max(ingest_ts) FROM collection_messages) - INTERVAL 60 DAYS
"""

COLLECT_RETAIN_CONVERT = f"""
SELECT 'candles' AS route, provider, product_id,
       row_number() OVER (PARTITION BY provider, product_id ORDER BY ingest_ts, message_id, position) AS candle_no,
       NULL AS split, (trend = 'up')::INT AS label,
       list_transform([epoch(start), open, high, low, close, volume], lambda x: coalesce(x, 0)) AS features
FROM ({_CANDLES}) WHERE message_id IN ({_RETAINED_IDS})
UNION ALL
SELECT 'orders', provider, product_id, NULL, split, label, features
FROM ({COLLECT_ORDERS}) WHERE message_id IN ({_RETAINED_IDS})
"""

COLLECT_MARKET_DATA = f"""
SELECT m.provider, m.product_id, m.route, count(DISTINCT m.message_id) AS n_messages,
       count(e.position) - count(e.reason) AS n_stored, count(p.position) AS n_positive,
       count(e.reason) AS n_quarantined
FROM ({_VALIDATED_MESSAGES}) m
LEFT JOIN ({_ELEMENTS}) e ON m.message_id = e.message_id
LEFT JOIN (
    SELECT message_id, position FROM ({_CANDLES}) WHERE trend = 'up'
    UNION ALL SELECT message_id, position FROM ({COLLECT_ORDERS}) WHERE label = 1
) p ON e.message_id = p.message_id AND e.position = p.position
WHERE m.route IS NOT NULL GROUP BY ALL
"""

_COLLECTED_SERIES = f"""
SELECT *, max(start) OVER () AS as_of FROM ({_CANDLES}) WHERE close IS NOT NULL
QUALIFY start > as_of - INTERVAL 24 HOURS AND row_number() OVER (
    PARTITION BY provider, product_id, start ORDER BY ingest_ts DESC, message_id DESC, position DESC) = 1
"""

MESSAGES_TO_SNAPSHOT = snapshot_sql(_COLLECTED_SERIES, "provider, product_id, as_of")
