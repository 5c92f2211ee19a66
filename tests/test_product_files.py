"""Tests for preparing training files for many products, using synthetic messages."""

from __future__ import annotations

from pathlib import Path

from tests.awkward import message_body, queue, candle_payload
from tests.support import create_df
from wickwork.jobs.maintenance import retain
from wickwork.jobs.preparation import (
    prepare_training_files,
    retained_lines,
    read_training_vectors,
)
from wickwork.operators.candles import newest


def test_retained_file_and_listing_task_counts_stay_below_product_count(spark, store):
    body = {
        "provider": "P",
        "data_collection_type": "historical",
        "candle_sticks": [candle_payload()] * 2,
    }
    num_products = max(40, 3 * spark.sparkContext.defaultParallelism)
    bodies = [message_body(n, product_id=str(n), **body) for n in range(num_products)]
    messages = create_df(spark, "collection_messages", queue(bodies))
    prepare_training_files(messages, store, store, newest(messages, "ingest_ts"))
    assert 0 < len(list(Path(store.path).glob("retained*/**/part-*"))) < num_products

    vectors = read_training_vectors(store)
    tracker = spark.sparkContext.statusTracker()
    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks < num_products
    expected = [
        (str(n), candle_no) for n in range(num_products) for candle_no in (1, 2)
    ]
    assert sorted(vectors.select("product_id", "candle_no").collect()) == sorted(
        expected
    )

    assert retained_lines(store).count() == len(expected)
    retain(retained_lines(store), store, newest(messages, "ingest_ts"), days=1)
    assert retained_lines(store).count() == 2 * 24
