"""Column names and schemas shared across the package."""

# Composite key of a product, which is a listing at one provider. Both columns are matched exactly.
PRODUCT_KEY = ("provider", "product_id")

OHLCV = ("open", "high", "low", "close", "volume")

# Candle feature columns, in CSV field and feature vector order.
CANDLE_FEATURES = ("start", *OHLCV)

# Order amount columns, in CSV field and feature vector order.
ORDER_FEATURES = (
    "average_filled_price",
    "filled_value",
    "outstanding_hold_amount",
    "total_fees",
    "total_value_after_fees",
    "number_of_fills",
    "fee",
    "filled_size",
)

# A dataset is keyed by product and folder; its lines are ordered by file name and line number.
DATASET_KEY = (*PRODUCT_KEY, "folder")
LINE_ORDER_COLUMNS = ("file_name", "line_no")

QUEUE_SCHEMA = "message_id bigint, ingest_ts timestamp, body string"

INPUT_TABLES = {
    "trades": """
        trade_id bigint, provider string, product_id string, traded_at timestamp,
        price double, size double, ingest_ts timestamp""",
    "candles": """
        candle_id bigint, provider string, product_id string, start timestamp,
        open double, high double, low double, close double, volume double, ingest_ts timestamp""",
    "exchange_orders": """
        record_id bigint, order_id string, provider string, product_id string, correlation_id string,
        side string, status string, created_time string,
        average_filled_price string, filled_value string, outstanding_hold_amount string, total_fees string,
        total_value_after_fees string, number_of_fills string, fee string, filled_size string,
        order_configuration struct<market_market_ioc: struct<quote_size: string, base_size: string>>,
        ingest_ts timestamp""",
    "collection_messages": QUEUE_SCHEMA,
    "prompt_messages": QUEUE_SCHEMA,
    "task_messages": QUEUE_SCHEMA,
    "dataset_lines": """
        line_id bigint, provider string, product_id string, folder string, file_name string,
        line_no int, line string, ingest_ts timestamp""",
    "dataset_files": "file_id bigint, path string, content string, modified_ts timestamp",
    "model_scores": """
        score_id bigint, provider string, product_id string, model_version int, split string,
        label int, score double, scored_at timestamp""",
    "log_entries": "log_seq bigint, log_id string, content string, embedding array<float>",
    "log_requests": """
        request_id bigint, kind string, log_id string, query_text string, top_k int,
        embedding array<float>""",
    "llm_configs": """
        client_name string, api_style string, model_name string, temperature double, max_tokens int,
        system_prompt string""",
    "chat_calls": """
        call_id bigint, client_name string, prompt string, temperature double, max_tokens int,
        system_prompt string""",
}
