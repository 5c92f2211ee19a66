"""DuckDB reference queries for ``plans.datasets``. The connection's time zone must be UTC."""

from wickwork.functions.indicators import CANDLE_INDICATORS
from wickwork.plans.collection_sql import (
    NUMBER_PATTERN,
    TASKS,
    parse_double_sql,
    assign_split_sql,
)
from wickwork.plans.market_sql import INDICATORS, SERIES
from wickwork.schemas import OHLCV, ORDER_FEATURES

READ_DATASET_FILES = r"""
WITH files AS (
    SELECT *, string_split(path, '/') AS parts, len(parts) < 4 OR list_contains(parts, '') AS misplaced,
           list_filter(regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)?'), lambda piece: piece != '') AS pieces
    FROM dataset_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) = 1
)
SELECT path, generate_subscripts(pieces, 1)::INT AS line_no, misplaced, parts[1] AS provider,
       array_to_string(parts[2:-3], '/') AS product_id, parts[-2] AS folder, parts[-1] AS file_name,
       rtrim(unnest(pieces), chr(13) || chr(10)) AS line, modified_ts AS ingest_ts
FROM files WHERE NOT misplaced
UNION ALL
SELECT path, 0, misplaced, NULL, NULL, NULL, NULL, NULL, modified_ts FROM files WHERE misplaced
"""

_CSV_LINES = r"""
SELECT *, list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                         lambda f: regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1')) AS fields
FROM dataset_lines WHERE line <> ''
"""

CSV_RECORDS = f"""
SELECT *, if(folder = 'orders', 'order', 'candle') AS data_type, if(folder = 'orders', 8, 6) AS width,
       CASE WHEN len(fields) <> width + 1 THEN 'field_count'
            WHEN len(list_filter(fields[:-2], lambda f: f NOT IN ('', 'None') AND {parse_double_sql("f")} IS NULL)) > 0
                THEN 'bad_value'
            WHEN NOT list_contains(if(folder = 'orders', ['BUY', 'SELL'], ['up', 'down']), fields[-1])
                THEN 'bad_label'
            ELSE 'ok'
       END AS status
FROM ({_CSV_LINES}) WHERE folder IN ('historical', 'orders')
"""

READ_CSV_DATASETS = f"""
SELECT provider, product_id, data_type, file_name, line_no, status,
       CASE WHEN status = 'ok' THEN list_transform(fields[:-2], lambda f: {parse_double_sql("f")}) END AS numbers,
       CASE WHEN status = 'ok' THEN fields[-1] END AS label_text
FROM ({CSV_RECORDS})
"""

LIBSVM_RECORDS = f"""
SELECT *,
       coalesce({parse_double_sql("tokens[1]")} IN (0, 1), false)
           AND len(list_filter(tokens[2:], lambda t: NOT regexp_full_match(t, '0*[1-8]:({NUMBER_PATTERN}|None)?'))) = 0
           AND indices = list_sort(list_distinct(indices))
           AND len(list_filter(amounts, lambda v: NOT isfinite(v))) = 0 AS well_formed,
       CASE WHEN well_formed THEN (try_cast(tokens[1] AS DOUBLE) = 1)::INT END AS label,
       CASE WHEN well_formed
            THEN list_transform(range(1, 9), lambda i: coalesce(amounts[list_position(indices, i)], 0))
       END AS features
FROM (
    SELECT *, list_transform(tokens[2:], lambda t: try_cast(split_part(t, ':', 1) AS BIGINT)) AS indices,
           list_transform(tokens[2:], lambda t: try_cast(split_part(t, ':', 2) AS DOUBLE)) AS amounts
    FROM (SELECT *, regexp_extract_all(split_part(line, '#', 1), '[^ \t]+') AS tokens FROM dataset_lines))
WHERE folder IN ('train', 'validation', 'predict') AND len(tokens) > 0
"""

READ_LIBSVM = f"""
SELECT provider, product_id, folder, file_name, line_no, well_formed, label, features FROM ({LIBSVM_RECORDS})
"""


def _convert_csv_sql(folder: str, num_features: int, positive_label: str) -> str:
    return f"""
SELECT provider, product_id, file_name, line_no, if(fields[{num_features + 1}] = '{positive_label}', 1, 0) AS label,
       list_transform(range(1, {num_features + 1}), lambda i: coalesce({parse_double_sql("fields[i]")}, 0)) AS features
FROM ({_CSV_LINES}) WHERE folder = '{folder}'
"""


CONVERTED_ORDER_VECTORS = _convert_csv_sql("orders", 8, "SELL")

CONVERTED_CANDLE_VECTORS = _convert_csv_sql("historical", 6, "up")

RUN_CONVERSION_TASKS = f"""
SELECT message_id, kind AS data_type, target, status,
       CASE WHEN status = 'converted' THEN n END AS n_lines,
       CASE WHEN status = 'converted' THEN if(kind = 'order', sells, ups) END AS n_positive,
       status = 'converted' AND row_number() OVER (
           PARTITION BY target, status ORDER BY ingest_ts DESC, message_id DESC) = 1 AS is_current
FROM (
    SELECT *, coalesce(DATA_TYPE, 'order') AS kind, S3_LIBSVM_KEY AS target,
           CASE WHEN coalesce(S3_CSV_KEY, '') = '' OR coalesce(target, '') = '' THEN 'missing_key'
                WHEN kind NOT IN ('order', 'candle') THEN 'unsupported_data_type'
                WHEN path IS NULL THEN 'no_such_file' ELSE 'converted'
           END AS status
    FROM ({TASKS}) LEFT JOIN (
        SELECT concat_ws('/', l.provider, l.product_id, l.folder, l.file_name) AS path, count(fields) AS n,
               count(*) FILTER (fields[9] = 'SELL') AS sells, count(*) FILTER (fields[7] = 'up') AS ups
        FROM dataset_lines l LEFT JOIN ({_CSV_LINES}) USING (line_id) GROUP BY 1
    ) ON path = S3_CSV_KEY
    WHERE action = 'convert')
"""

DATASET_PROFILE = f"""
SELECT l.provider, l.product_id,
       count(label) FILTER (l.folder = 'train') AS training_samples,
       count(label) FILTER (l.folder = 'validation') AS validation_samples,
       count(*) FILTER (label = 1 AND l.folder = 'train') AS training_positives,
       count(*) FILTER (label = 1 AND l.folder = 'validation') AS validation_positives,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       coalesce(max(list_max(indices)) FILTER (well_formed AND l.folder = 'train'), 0)::INT AS feature_count
FROM dataset_lines l LEFT JOIN ({LIBSVM_RECORDS}) USING (line_id)
WHERE l.folder IN ('train', 'validation') GROUP BY 1, 2
"""

PACKED_LINES = """
SELECT provider, product_id, folder,
       row_number() OVER (PARTITION BY provider, product_id, folder ORDER BY file_name, line_no) AS position, line
FROM dataset_lines
"""

RETAIN_RECENT = """
SELECT provider, product_id, folder, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_expired,
       min(ingest_ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ingest_ts > max(ingest_ts) OVER () - INTERVAL 1440 HOURS AS kept FROM dataset_lines)
GROUP BY ALL
"""

MERGE_CANDLES = SERIES

REFRESH_INDICATOR_TABLE = f"""
SELECT provider, product_id, start, close, {", ".join(CANDLE_INDICATORS)} FROM ({INDICATORS})
"""

CANDLE_FEATURES = f"""
SELECT DISTINCT candle_id, provider, product_id,
       if(isfinite(open) AND isfinite(close) AND close > open, 'up', 'down') AS trend,
       (trend = 'up')::INT AS label,
       [floor(epoch(start)), {", ".join(f"if(isfinite({name}), {name}, 0)" for name in OHLCV)}] AS features
FROM candles
"""

ORDER_VECTORS = f"""
SELECT DISTINCT record_id, provider, product_id,
       [{", ".join(f"coalesce({parse_double_sql(name)}, 0)" for name in ORDER_FEATURES)}] AS features,
       if(side = 'BUY', 0, 1) AS collector_label, if(side = 'SELL', 1, 0) AS converter_label
FROM exchange_orders
"""

TRAIN_VALIDATION_SPLIT = f"""
SELECT DISTINCT record_id, provider, product_id, correlation_id, {assign_split_sql("correlation_id")} AS split
FROM exchange_orders
"""
