"""Streaming consumers for the message queues."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickwork.jobs.chat import ANSWERS
from wickwork.jobs.collection import MESSAGES, collect
from wickwork.jobs.insights import REQUESTS, Analyst, process_insight_requests
from wickwork.jobs.queues import DEAD_LETTERS
from wickwork.operators.messages import VALIDATORS, dead_letters
from wickwork.schemas import QUEUE_SCHEMA
from wickwork.sources.store import Store, Table
from wickwork.streaming.sinks import append_deduplicated, for_each_batch

FIRST_DELIVERIES = Table("first_deliveries", QUEUE_SCHEMA)


def start_deduplication(messages: DataFrame, store: Store) -> StreamingQuery:
    """Deduplicate messages by id, however late they or their duplicates arrive. Bodies are not inspected."""
    return append_deduplicated(messages, store, FIRST_DELIVERIES, ["message_id"])


def start_dead_lettering(store: Store, **queues: DataFrame) -> StreamingQuery:
    """Write rejected messages from the ``collection``, ``prompt`` and ``task`` queues to one dead-letter table."""
    rejected_dfs = (
        dead_letters(VALIDATORS[queue](messages), queue)
        for queue, messages in queues.items()
    )
    # Validate before deduplicating, so that only the ids of rejected messages need to be tracked.
    return append_deduplicated(
        reduce(DataFrame.union, rejected_dfs),
        store,
        DEAD_LETTERS,
        ["message_id", "queue"],
    )


def start_collector(messages: DataFrame, store: Store) -> StreamingQuery:
    """Run the collector on every micro-batch. Its ledger deduplicates redeliveries, so the query is stateless."""
    return for_each_batch(
        messages,
        store,
        "collector",
        lambda batch_df: collect(batch_df, store),
        [MESSAGES],
    )


def start_insights(
    messages: DataFrame,
    candles: Callable[[], DataFrame],
    store: Store,
    analyst: Analyst,
) -> StreamingQuery:
    """Run the insight job on every micro-batch, calling ``candles()`` each time to get the current candle table."""

    def process_batch(batch_df: DataFrame) -> None:
        process_insight_requests(batch_df, candles(), store, analyst)

    return for_each_batch(
        messages, store, "insights", process_batch, [REQUESTS, ANSWERS]
    )
