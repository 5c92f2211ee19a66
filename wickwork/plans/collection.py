"""Queries that parse and validate queue messages and ingest the candles and orders they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.collection import (
    BAD_ELEMENTS,
    CANDLES,
    ORDERS,
    collect,
    summarize_collection,
)
from wickwork.jobs.preparation import prepare_training_files, read_training_vectors
from wickwork.jobs.queues import dispatch
from wickwork.operators.candles import CANDLE_KEY, filter_lookback, newest
from wickwork.operators.elements import (
    bad_elements,
    validate_elements,
    extract_labelled_candles,
    extract_positions,
)
from wickwork.operators.messages import (
    COLLECTION_BODY_SCHEMA,
    judge_collection,
    judge_prompts,
    once,
    parse_bodies,
)
from wickwork.operators.snapshots import compute_snapshot
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import PRODUCT_KEY
from wickwork.sources.store import Store
from wickwork.sources.tables import read_for_parsing, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "collection_messages")


def _run_collector(spark: SparkSession, data_dir: str, *routes: str) -> Store:
    store = Store.fresh(spark, "collection")
    collect(read_table(spark, data_dir, "collection_messages"), store, routes)
    return store


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope of each collector message. Corrupt messages keep their raw body for inspection."""
    envelopes_df = parse_bodies(
        _messages(spark, data_dir), COLLECTION_BODY_SCHEMA
    ).selectExpr(
        "message_id",
        "ingest_ts",
        "corrupt",
        "IF(corrupt, body, NULL) AS raw_body",
        *PRODUCT_KEY,
        "correlation_id",
        "data_collection_type",
        "array_size(candle_sticks) AS n_candles",
        "array_size(entry_positions) AS n_entries",
        "array_size(exit_positions) AS n_exits",
    )
    return once(envelopes_df)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector message's status, with its route or rejection reason."""
    return once(
        judge_collection(_messages(spark, data_dir)).select(
            "message_id", "status", "route", "reason"
        )
    )


def validate_prompt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insight request's status and error message."""
    validated_df = judge_prompts(
        read_table(spark, data_dir, "prompt_messages")
    ).withColumnRenamed("reason", "error")
    return once(
        validated_df.select(
            "message_id",
            "status",
            "error",
            "correlation_id",
            "product_id",
            "prompt_type",
        )
    )


def dispatch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job requested by each task message. Rejected messages are also written to the dead-letter table."""
    tasks_df = dispatch(
        read_table(spark, data_dir, "task_messages"), Store.fresh(spark, "tasks")
    )
    return tasks_df.select(
        "message_id", "action", "reason", "correlation_id", "dataset_key"
    )


def extract_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trend-labelled candles from historical messages without storing them."""
    messages_df = once(read_table(spark, data_dir, "collection_messages"))
    return extract_labelled_candles(
        validate_elements(judge_collection(messages_df))
    ).drop("ingest_ts")


def union_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the entry and exit orders of all messages into one typed table with exact decimal amounts."""
    return extract_positions(once(read_table(spark, data_dir, "collection_messages")))


def quarantine_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid candles and orders to the quarantine table with a rejection reason, and read them back."""
    store = Store.fresh(spark, "quarantine")
    invalid_df = bad_elements(
        validate_elements(judge_collection(_messages(spark, data_dir)))
    )
    store.append({BAD_ELEMENTS: invalid_df.distinct()})
    return store.read(BAD_ELEMENTS)


def collect_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector for all routes and count the stored and quarantined records per product and route."""
    return summarize_collection(_run_collector(spark, data_dir, "candles", "orders"))


def collect_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trend-labelled candles of historical messages to each product's CSV dataset."""
    return (
        _run_collector(spark, data_dir, "candles")
        .read(CANDLES)
        .drop("ingest_ts", "date")
    )


def collect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the labelled orders of position messages to each product's train or validation dataset."""
    return _run_collector(spark, data_dir, "orders").read(ORDERS).drop("ingest_ts")


def collect_retain_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, apply 60-day retention, compact the files, convert the candles and read back the output."""
    store = Store.fresh(spark, "preparation")
    messages_df = read_table(spark, data_dir, "collection_messages")
    prepare_training_files(messages_df, store, store, newest(messages_df, "ingest_ts"))
    return read_training_vectors(store)


def messages_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest candles, then compute each product's current indicators from the last 24 hours of stored data."""
    candles_df = (
        _run_collector(spark, data_dir, "candles")
        .read(CANDLES)
        .filter("close IS NOT NULL")
    )
    as_of = newest(candles_df)
    series_df = get_latest_rows(
        filter_lookback(candles_df, as_of),
        CANDLE_KEY,
        ("ingest_ts", "message_id", "position"),
    )
    return compute_snapshot(
        series_df.withColumn("as_of", as_of), (*PRODUCT_KEY, "as_of")
    )
