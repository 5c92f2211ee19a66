"""Streaming job plans. Each replays its full input table in several micro-batches, with a stop and a restart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.jobs.collection import stored_vectors
from wickwork.jobs.conversion import load_samples
from wickwork.jobs.insights import (
    INSIGHTS,
    REQUESTS,
    create_dry_run_analyst,
    read_notifications,
)
from wickwork.jobs.pooled_training import train_forest
from wickwork.jobs.queues import DEAD_LETTERS
from wickwork.plans.insights import DEFAULT_PROVIDER
from wickwork.plans.models import ORDER_MODEL
from wickwork.sources.store import Store
from wickwork.sources.tables import create_literal_df, read_for_parsing, read_table
from wickwork.streaming import bars, indicators, orders, queues
from wickwork.streaming.replay import replay_tables
from wickwork.streaming.sinks import read_feed


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    start: Callable,
    store: Store | None = None,
    **inputs: str,
) -> Store:
    """Run a streaming job on replayed tables and return its store. ``inputs`` maps stream arguments to table names."""
    store = store or Store.fresh(spark, "stream")
    tables = {
        arg_name: read_table(spark, data_dir, table_name)
        for arg_name, table_name in inputs.items()
    }
    replay_tables(tables, partial(start, store=store))
    return store


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate collector messages by id, dropping redeliveries."""
    store = _run_replay_job(
        spark, data_dir, queues.start_deduplication, messages="collection_messages"
    )
    return store.read(queues.FIRST_DELIVERIES)


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated dead letters from all three queues, with their rejection reasons."""
    inputs = {
        "collection": "collection_messages",
        "prompt": "prompt_messages",
        "task": "task_messages",
    }
    return _run_replay_job(spark, data_dir, queues.start_dead_lettering, **inputs).read(
        DEAD_LETTERS
    )


def stream_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming collector and return every record in its datasets, parsed from the stored text."""
    return stored_vectors(
        _run_replay_job(
            spark, data_dir, queues.start_collector, messages="collection_messages"
        )
    )


def stream_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the streaming insight job and return each request's outcome and notification count."""
    read_candles = partial(read_table, spark, data_dir, "candles")
    store = Store.fresh(spark, "stream")
    analyst = create_dry_run_analyst(spark, DEFAULT_PROVIDER)
    start = partial(
        queues.start_insights, candles=read_candles, store=store, analyst=analyst
    )
    replay_tables(
        {"messages": read_table(spark, data_dir, "prompt_messages")},
        start,
        joined=[read_candles()],
    )
    insights = store.read(INSIGHTS).select(
        "message_id", "n_candles", "rolling_avg", "ema", "rsi", "prompt"
    )
    by_request = read_notifications(store).groupBy("message_id")
    notifications = by_request.agg(
        F.max("message").alias("message"), F.count("*").alias("n_notifications")
    )
    outcomes = store.read(REQUESTS).withColumnRenamed("reason", "error")
    return (
        outcomes.join(insights, "message_id", "left")
        .join(notifications, "message_id", "left")
        .fillna(0, "n_notifications")
    )


def stream_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of order reports into a typed table of each order's latest state."""
    store = _run_replay_job(
        spark, data_dir, orders.start_order_merge, reports="exchange_orders"
    )
    return store.read(orders.ORDERS).drop("ingest_ts")


def stream_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pooled buy/sell random forest, then use it to score the stream of order reports."""
    store = Store.fresh(spark, "stream")
    samples = load_samples(
        read_for_parsing(spark, data_dir, "dataset_lines"), store, ["train"]
    )
    if not train_forest(samples, store, ORDER_MODEL):
        return create_literal_df(spark, [], orders.ORDER_SCORES.schema)
    _run_replay_job(
        spark,
        data_dir,
        partial(orders.start_order_scoring, model=ORDER_MODEL),
        store,
        reports="exchange_orders",
    )
    return store.read(orders.ORDER_SCORES)


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into finalized 5-minute candles, allowing ten minutes for late trades."""
    return read_feed(
        _run_replay_job(spark, data_dir, bars.start_closed_bars, trades="trades"),
        bars.CLOSED_BARS,
    )


def stream_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into hourly candles, updating them whenever a late trade arrives."""
    store = _run_replay_job(spark, data_dir, bars.start_corrected_bars, trades="trades")
    return store.read(bars.CORRECTED_BARS).drop("first_sequence", "last_sequence")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven indicators over each product's latest 24 hours, updating them as candles arrive."""
    return _run_replay_job(
        spark, data_dir, indicators.start_snapshots, candles="candles"
    ).read(indicators.SNAPSHOTS)


def stream_trade_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running indicators for each finalized 5-minute candle of the trade stream."""
    store = _run_replay_job(
        spark, data_dir, indicators.start_trade_indicators, trades="trades"
    )
    return read_feed(store, indicators.BAR_INDICATORS)
