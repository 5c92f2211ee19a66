"""Test message parsing and the collection job. The malformed message bodies are synthetic."""

from __future__ import annotations

import json
import math
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import message_body, queue, candle_payload, order_payload
from tests.support import create_df, collect_records, stopping_before_commit
from wickwork.functions.features import assign_split
from wickwork.jobs.collection import BAD_ELEMENTS, collect, summarize_collection
from wickwork.jobs.queues import DEAD_LETTERS, dispatch
from wickwork.operators.elements import extract_positions
from wickwork.operators.messages import judge_collection

BODIES = [
    message_body(
        data_collection_type="historical",
        candle_sticks=[candle_payload(), "gap", candle_payload(close="n/a")],
    ),
    message_body(
        entry_positions=[order_payload(fee="")],
        exit_positions=[{"side": "SELL", "fee": 1.5}],
    ),
    "not json",
]


def messages(spark, bodies: list):
    return create_df(spark, "collection_messages", queue(bodies))


def read_stored_lines(store, folder: str) -> list[str]:
    paths = Path(store.path).glob(
        f"datasets/*/provider=VELMORAX/product_id=AAA-USD/folder={folder}/part-*"
    )
    return sorted(line for path in paths for line in path.read_text().splitlines())


def test_body_must_be_single_json_object(spark):
    valid = json.dumps(message_body())
    invalid_bodies = [
        f"{valid} x",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid},0]",
        f"[{valid}]",
        valid[:-1],
        '{"a": NaN}',
    ]
    validated_df = judge_collection(
        messages(spark, [f" \n{valid}\t", *invalid_bodies])
    ).orderBy("message_id")
    assert [
        row["reason"] for row in collect_records(validated_df.select("reason"))
    ] == [None, *["bad_json"] * len(invalid_bodies)]


def test_duplicate_json_key_uses_last_value(spark):
    body = json.dumps(message_body())[:-1] + ', "provider": "LAST"}'
    assert tuple(
        judge_collection(messages(spark, [body])).select("provider", "status").first()
    ) == ("LAST", 200)


def test_amounts_preserve_decimal_precision_in_any_notation(spark):
    amounts = {
        "102795.8999998081720639": Decimal("102795.8999998081720639"),
        "1.234567890123456789012e3": Decimal("1234.567890123456789012"),
        "0.1234567890123456785000000000000000000000001": Decimal(
            "0.123456789012345679"
        ),
        '" -5e-19 "': Decimal("-1e-18"),
        '"0e99"': 0,
        '"1e-999999999"': 0,
        "1e20": None,
        "true": None,
    }
    orders_json = ", ".join(f'{{"filled_size": {text}}}' for text in amounts)
    body = json.dumps(message_body())[:-1] + f', "exit_positions": [{orders_json}]}}'
    positions = collect_records(
        extract_positions(messages(spark, [body])).orderBy("position")
    )
    assert [row["filled_size"] for row in positions] == list(amounts.values())
    assert {row["leg"] for row in positions} == {"exit"}


def test_collector_writes_text_datasets_dead_letters_and_quarantine(spark, store):
    collect(messages(spark, BODIES), store)
    assert read_stored_lines(store, "historical") == [
        "1740787200,1.0,2.0,0.5,,9.0,down",
        "1740787200,1.0,2.0,0.5,1.5,9.0,up",
    ]
    assert read_stored_lines(store, "[tv]*") == [
        "0 1:1.0 2:2.0 3:3.0 4:4.0 5:5.0 6:6.0 7:0.0 8:8.0"
    ]
    assert [
        (row["reason"], row["body"])
        for row in collect_records(store.read(DEAD_LETTERS))
    ] == [("bad_json", "not json")]
    quarantined = {
        row["reason"]: json.loads(row["element"])
        for row in collect_records(store.read(BAD_ELEMENTS))
    }
    assert quarantined == {
        "not_object": "gap",
        "missing_field": {"side": "SELL", "fee": 1.5},
    }


def test_collect_writes_exactly_once_across_interrupted_partial_and_repeated_runs(
    spark, store
):
    with stopping_before_commit():
        collect(messages(spark, BODIES), store)
    collect(messages(spark, BODIES), store, routes=["orders"])
    collect(messages(spark, [*BODIES, BODIES[0]]), store)
    counts = {
        row["route"]: list(row.values())[3:]
        for row in collect_records(summarize_collection(store))
    }
    assert counts == {"candles": [2, 4, 2, 2], "orders": [1, 1, 0, 1]}
    assert store.read(DEAD_LETTERS).count() == 1


def test_rejected_tasks_are_dead_lettered_once(spark, store):
    tasks_df = messages(
        spark, [message_body(operation="run"), message_body(operation="fly")]
    )
    dispatch(tasks_df, store)
    assert dispatch(tasks_df, store).count() == 2
    assert [
        (row["queue"], row["reason"])
        for row in collect_records(store.read(DEAD_LETTERS))
    ] == [("task", "unknown_operation")]


def test_split_assigns_two_thirds_to_train_and_depends_on_seed(spark):
    num_rows = 40_000
    split = assign_split(F.col("id"))
    reseeded_split = assign_split(F.col("id"), seed=1)
    train_count, reassigned_count = (
        spark.range(num_rows)
        .agg(F.count_if(split == "train"), F.count_if(split != reseeded_split))
        .first()
    )
    assert train_count / num_rows == pytest.approx(0.67, abs=2.5 / math.sqrt(num_rows))
    assert reassigned_count / num_rows == pytest.approx(2 * 0.67 * 0.33, abs=0.02)
