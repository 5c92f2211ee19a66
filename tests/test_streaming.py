"""Tests for streaming jobs beyond a plain replay: out-of-order arrival and a restart after every batch."""

from __future__ import annotations

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    collect_records,
    stopping_before_commit,
)
from wickwork.jobs.collection import stored_vectors
from wickwork.jobs.insights import INSIGHTS, create_dry_run_analyst, read_notifications
from wickwork.jobs.queues import DEAD_LETTERS
from wickwork.plans import streams_sql
from wickwork.plans.insights_sql import INSIGHT_CONTEXT
from wickwork.sources.tables import read_stream, read_table
from wickwork.streaming import bars, indicators, orders, queues, sinks
from wickwork.streaming.replay import running
from wickwork.streaming.sinks import read_feed


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that, for each batch, starts a streaming job, processes the batch and stops the job."""

    def run_batches(start_job, table: str, *batches: list[dict]) -> None:
        input_dir = tmp_path / f"{table}.parquet"
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(
                arrow_table(table, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            with running(
                start_job(read_stream(spark, str(tmp_path), table), store=store)
            ) as process_available:
                process_available()

    return run_batches


def make_overlapping_batches(table: str) -> tuple[list[dict], list[dict]]:
    """Shuffle the rows of an edge-case table and split them into two overlapping batches."""
    rows = awkward.tables()[table]
    random.Random(4).shuffle(rows)
    return rows[: len(rows) * 2 // 3], rows[len(rows) // 2 :]


@pytest.mark.parametrize(
    ("start", "table", "output", "sql"),
    [
        (
            queues.start_deduplication,
            "collection_messages",
            lambda store: store.read(queues.FIRST_DELIVERIES),
            streams_sql.STREAM_DEDUPLICATE,
        ),
        (
            queues.start_collector,
            "collection_messages",
            stored_vectors,
            streams_sql.STREAM_COLLECT,
        ),
        (
            orders.start_order_merge,
            "exchange_orders",
            lambda store: store.read(orders.ORDERS),
            streams_sql.STREAM_MERGE_ORDERS,
        ),
        (
            bars.start_corrected_bars,
            "trades",
            lambda store: store.read(bars.CORRECTED_BARS),
            streams_sql.STREAM_CORRECTED_BARS,
        ),
        (
            indicators.start_snapshots,
            "candles",
            lambda store: store.read(indicators.SNAPSHOTS),
            streams_sql.STREAM_INDICATORS,
        ),
    ],
    ids=["deduplication", "collector", "orders", "corrected_bars", "snapshots"],
)
def test_output_is_unaffected_by_reordering_redelivery_and_restarts(
    feed, store, data_dirs, start, table, output, sql
):
    feed(start, table, *make_overlapping_batches(table))
    assert_matches_sql(output(store), sql, data_dirs["awkward"])


def test_compaction_after_every_batch_preserves_snapshot_state(
    feed, store, data_dirs, monkeypatch
):
    for module in (sinks, indicators):
        monkeypatch.setattr(module, "MOST_COMMITS", 0)
    feed(indicators.start_snapshots, "candles", *make_overlapping_batches("candles"))
    snapshots = store.read(indicators.SNAPSHOTS)
    assert_matches_sql(snapshots, streams_sql.STREAM_INDICATORS, data_dirs["awkward"])
    assert store.read(indicators.RECENT_CANDLES).count() == sum(
        row["n_candles"] for row in collect_records(snapshots)
    )


def test_each_rejected_message_is_dead_lettered_once(feed, store, data_dirs):
    def start_job(task_stream, store):
        return queues.start_dead_lettering(store, task=task_stream)

    feed(start_job, "task_messages", *make_overlapping_batches("task_messages"))
    expected_sql = (
        f"SELECT * FROM ({streams_sql.STREAM_DEAD_LETTER}) WHERE queue = 'task'"
    )
    assert_matches_sql(store.read(DEAD_LETTERS), expected_sql, data_dirs["awkward"])


def test_each_request_produces_one_notification(spark, feed, store, data_dirs):
    read_candles = partial(read_table, spark, data_dirs["awkward"], "candles")
    start_job = partial(
        queues.start_insights,
        candles=read_candles,
        analyst=create_dry_run_analyst(spark, "VELMORAX"),
    )
    feed(start_job, "prompt_messages", *make_overlapping_batches("prompt_messages"))
    assert_matches_sql(
        read_notifications(store).join(store.read(INSIGHTS), "message_id"),
        INSIGHT_CONTEXT,
        data_dirs["awkward"],
    )


def test_batch_that_fails_before_commit_is_reprocessed(feed, store, data_dirs):
    first_batch, second_batch = make_overlapping_batches("trades")
    with stopping_before_commit(StreamingQueryException):
        feed(bars.start_corrected_bars, "trades", first_batch)
    feed(bars.start_corrected_bars, "trades", second_batch)
    assert_matches_sql(
        store.read(bars.CORRECTED_BARS),
        streams_sql.STREAM_CORRECTED_BARS,
        data_dirs["awkward"],
    )


def test_trade_at_watermark_is_included_and_latest_bars_stay_open(feed, store):
    def make_trade(
        trade_id: int, event_minute: float, ingest_minute: float, price: float = 1.0
    ) -> dict:
        timestamps = {
            "traded_at": at(minutes=event_minute),
            "ingest_ts": at(minutes=ingest_minute),
        }
        return {
            "trade_id": trade_id,
            **awkward.product_fields(0),
            **timestamps,
            "price": price,
            "size": 1.0,
        }

    feed(
        indicators.start_trade_indicators,
        "trades",
        [make_trade(1, 1, 1), make_trade(2, 12, 12)],
        [make_trade(2, 12, 12), *[make_trade(4, 1.9, 12)] * 2],
        [
            make_trade(3, 2, 12, 4.0),
            make_trade(4, 1.9, 12),
            make_trade(5, 12, 12, 0.0),
            make_trade(6, 99, 13),
            make_trade(7, 25, 25),
        ],
    )
    closed_bars = collect_records(read_feed(store, bars.CLOSED_BARS).orderBy("start"))
    assert [(row["start"], row["n_trades"], row["close"]) for row in closed_bars] == [
        (at(), 2, 4.0),
        (at(minutes=10), 1, 1.0),
    ]
    assert [
        row["ema"]
        for row in collect_records(
            read_feed(store, indicators.BAR_INDICATORS).orderBy("start")
        )
    ] == pytest.approx([4, 3])
    rejected_df = store.read(bars.REJECTED_TRADES).select("trade_id", "reason")
    assert sorted(map(tuple, rejected_df.collect())) == [
        (4, "late"),
        (5, "invalid"),
        (6, "from_the_future"),
    ]
