"""Tests for prompts, model calls and notifications. All chat messages, URLs and tokens are synthetic test data."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from dataclasses import replace
from unittest import mock

import pytest

from tests.awkward import message_body, queue
from tests.support import create_df, collect_records
from wickwork.functions.indicators import SNAPSHOT_INDICATORS
from wickwork.functions.prompts import TEMPLATES, Template
from wickwork.jobs.chat import (
    ANSWERS,
    fetch_responses,
    deliver_outbox,
    delivery_outcomes,
    run_calls,
)
from wickwork.jobs.insights import (
    INSIGHTS,
    process_insight_requests,
    create_dry_run_analyst,
    read_notifications,
)
from wickwork.jobs.queues import DEAD_LETTERS
from wickwork.operators.chat import request_key, with_request
from wickwork.operators.insights import with_prompt
from wickwork.plans.insights import generate_live_insights
from wickwork.session import temporarily
from wickwork.sources import files
from wickwork.sources.clients import ServiceCallError, HostedModelClient, WebhookClient

CONTEXT_SCHEMA = f"prompt_type string, product_id string, {', '.join(f'{name} double' for name in SNAPSHOT_INDICATORS)}"

REQUEST = {
    "model_name": "tiny:1",
    "temperature": 0.0,
    "max_tokens": None,
    "system_field": None,
    "messages": [{"role": "user", "content": "Hello?"}],
}


@pytest.fixture
def calls_made(tmp_path):
    """A directory where clients record each call as a file, since they run in separate processes."""
    folder = tmp_path / "calls"
    folder.mkdir()
    return folder


def make_recording_client(folder, failing_on: str | None = None):
    def client(request: dict) -> str:
        prompt = request["messages"][-1]["content"]
        (folder / uuid.uuid4().hex).write_text(prompt)
        if failing_on and failing_on in prompt:
            raise TimeoutError
        return prompt.upper()

    return client


def read_recorded_calls(folder) -> list[str]:
    return sorted(path.read_text() for path in folder.iterdir())


def make_requests_df(spark, *product_indices: int):
    bodies = [
        *(message_body(index, prompt="trend_analysis") for index in product_indices),
        message_body(prompt="poem"),
    ]
    return create_df(spark, "prompt_messages", queue(bodies) * 2)


def test_prompt_uses_decimal_notation_and_omits_null_indicators(spark):
    values = {
        "rolling_avg": 12345678.916,
        "ema": 1e-7,
        "price_change": -0.001,
        "volume_change": 0.0,
        "daily_high": 1.0,
    }
    context_df = create_df(
        spark,
        CONTEXT_SCHEMA,
        [{"prompt_type": "trend_analysis", "product_id": "X%s", **values}],
    )
    (row,) = collect_records(with_prompt(context_df))
    assert row["facts"] == ["average", "ema", "price_change", "volume_change"]
    assert re.findall(r"-?\d+(?:\.\d+)?", row["prompt"]) == [
        "5",
        "12345678.92",
        "0",
        "0",
        "0",
        "100",
    ]
    assert row["prompt"].endswith("X%s.") and row["template_version"] == "1.0.0"


def test_template_is_selected_by_prompt_type(spark):
    templates = {
        **TEMPLATES,
        "news": Template("2.1", "Asks for news.", "About %s.", (), "Any news on %s?"),
    }
    (row,) = collect_records(
        with_prompt(
            create_df(
                spark, CONTEXT_SCHEMA, [{"prompt_type": "news", "product_id": "X"}]
            ),
            templates,
        )
    )
    assert (row["facts"], row["prompt"], row["template_version"]) == (
        [],
        "About X. Any news on X?",
        "2.1",
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_prompts_contain_context_values_and_responses_match_prompts(result, data):
    prompts = {
        row["message_id"]: row for row in result("render_prompts", data).to_pylist()
    }
    for context in result("request_context", data).to_pylist():
        facts = [
            f
            for f in TEMPLATES["trend_analysis"].facts
            if all(context[name] is not None for name in f.indicators)
        ]
        row = prompts[context["message_id"]]
        rendered_values = re.findall(
            r" (-?\d+(?:\.\d\d?)?)(?=\. | \(| a)",
            row["prompt"].replace(context["product_id"], ""),
        )
        assert row["facts"] == [fact.name for fact in facts]
        assert list(map(float, rendered_values)) == pytest.approx(
            [context[n] for f in facts for n in f.indicators], abs=0.00501
        )
    for query in ("generate_insights", "stream_insights"):
        messages = {
            row["message_id"]: row["message"]
            for row in result(query, data).to_pylist()
            if row["message"]
        }
        assert messages == {
            key: hashlib.sha256(row["prompt"].encode()).hexdigest()
            for key, row in prompts.items()
        }


def test_outbox_has_one_entry_per_insight_and_completed_training_task(result):
    insights = [
        ("insight", key) for key in result("request_context")["message_id"].to_pylist()
    ]
    completed = [
        row
        for row in result("run_training_tasks").to_pylist()
        if row["status"] == "completed"
    ]
    actual = [
        (row["kind"], row["message_id"])
        for row in result("notification_outbox").to_pylist()
    ]
    assert sorted(actual) == sorted(
        [*insights, *(("training_completion", row["message_id"]) for row in completed)]
    )


def test_run_calls_deduplicates_requests_and_retries_only_failures(
    spark, store, calls_made
):
    configs_df = create_df(
        spark,
        "llm_configs",
        [{"client_name": "c", "api_style": "chat", "model_name": "m"}],
    )
    calls_df = create_df(
        spark,
        "chat_calls",
        [
            {"call_id": n, "client_name": "c", "prompt": text}
            for n, text in enumerate("aab")
        ],
    )

    def run_and_collect(client) -> list[tuple]:
        return sorted(
            map(tuple, run_calls(calls_df, configs_df, store, client).collect())
        )

    succeeded = [(0, 0, "A", None), (1, 0, "A", None)]
    assert run_and_collect(make_recording_client(calls_made, failing_on="b")) == [
        *succeeded,
        (2, 2, None, "TimeoutError"),
    ]
    assert run_and_collect(make_recording_client(calls_made)) == [
        *succeeded,
        (2, 2, "B", None),
    ]
    assert read_recorded_calls(calls_made) == ["a", "b", "b"]


def test_failed_insight_is_retried_without_duplicate_notifications(
    spark, store, calls_made
):
    def run(**client_kwargs: str) -> tuple[list, list]:
        analyst = replace(
            create_dry_run_analyst(spark, "VELMORAX"),
            client=make_recording_client(calls_made, **client_kwargs),
        )
        process_insight_requests(
            make_requests_df(spark, 0, 0, 1),
            create_df(spark, "candles", []),
            store,
            analyst,
        )
        errors = [
            row["error"]
            for row in collect_records(store.read(INSIGHTS).orderBy("message_id"))
        ]
        return errors, sorted(
            row["message_id"] for row in collect_records(read_notifications(store))
        )

    assert run(failing_on="aaa-usd") == ([None, None, "TimeoutError"], [0, 1])
    assert run() == ([None, None, None], [0, 1, 2])
    assert len(read_recorded_calls(calls_made)) == 3
    assert [row["reason"] for row in collect_records(store.read(DEAD_LETTERS))] == [
        "Unsupported prompt type"
    ]


def test_delivers_only_responses_within_word_limit_that_mention_product(
    spark, store, calls_made
):
    def fake_client(request: dict) -> str:
        prompt = request["messages"][-1]["content"]
        return "007 " * 101 if "007" in prompt else "AAA-USD is calm."

    def fake_post(url: str, body: str, headers: dict, timeout: float) -> str:
        (calls_made / uuid.uuid4().hex).write_text(
            json.dumps([headers["X-Correlation-Id"], json.loads(body)])
        )
        return "{}"

    analyst = replace(
        create_dry_run_analyst(spark, "VELMORAX"), client=fake_client, screened=True
    )
    process_insight_requests(
        make_requests_df(spark, 0, 3, 4),
        create_df(spark, "candles", []),
        store,
        analyst,
    )
    errors = [
        row["error"]
        for row in collect_records(store.read(INSIGHTS).orderBy("message_id"))
    ]
    assert errors == [None, "product_not_named", "too_many_words"]

    for url in (None, "https://hooks.example", "https://hooks.example"):
        deliver_outbox(store, {"insight": WebhookClient(url, post=fake_post)})
    assert list(map(json.loads, read_recorded_calls(calls_made))) == [
        ["c0", {"message": "AAA-USD is calm.", "webhook_channel": "general"}]
    ]
    (outcome,) = collect_records(delivery_outcomes(store))
    assert (outcome["attempts"], outcome["delivered_run"], outcome["error"]) == (
        2,
        2,
        None,
    )


def test_second_delivery_run_retries_only_failures_for_both_notification_kinds(result):
    outcomes = result("deliver_notifications").to_pylist()
    outbox = result("notification_outbox").to_pylist()
    entries = [
        sorted((row["kind"], row["message_id"]) for row in rows)
        for rows in (outcomes, outbox)
    ]
    assert entries[0] == entries[1] and {kind for kind, _ in entries[0]} == {
        "insight",
        "training_completion",
    }
    for row in outcomes:
        hash_prefix = hashlib.sha256(row["correlation_id"].encode()).hexdigest()[0]
        expected = (
            (2, None, "unavailable")
            if hash_prefix == "0"
            else (2, 2, None) if hash_prefix in "123" else (1, 1, None)
        )
        assert (row["attempts"], row["delivered_run"], row["error"]) == expected


def test_interruption_between_buckets_preserves_committed_responses(
    spark, store, calls_made
):
    configs_df = create_df(
        spark,
        "llm_configs",
        [{"client_name": "c", "api_style": "chat", "model_name": "m"}],
    )
    calls_df = create_df(
        spark,
        "chat_calls",
        [{"call_id": n, "client_name": "c", "prompt": f"p{n % 30}"} for n in range(90)],
    )
    requests_df = with_request(calls_df, configs_df).withColumn(
        "request_key", request_key()
    )
    failing_touch = mock.Mock(
        wraps=files.touch, side_effect=[mock.DEFAULT, mock.DEFAULT, InterruptedError]
    )
    with mock.patch.object(files, "touch", failing_touch), pytest.raises(
        InterruptedError
    ):
        fetch_responses(
            requests_df, store, make_recording_client(calls_made), per_commit=8
        )
    committed_prompts = [
        row["response"].lower() for row in collect_records(store.read(ANSWERS))
    ]
    responses = collect_records(
        fetch_responses(
            requests_df, store, make_recording_client(calls_made), per_commit=8
        )
    )
    assert sorted(row["response"] for row in responses) == sorted(
        f"P{n}" for n in range(30)
    )
    assert committed_prompts and all(
        read_recorded_calls(calls_made).count(prompt) == 1
        for prompt in committed_prompts
    )


def test_live_insights_end_to_end_with_fake_transport(spark, data_dirs, calls_made):
    def fake_post(url: str, body: str, headers: dict, timeout: float) -> str:
        if url == "https://hooks.example":
            (calls_made / headers["Idempotency-Key"]).write_text(
                json.loads(body)["message"]
            )
            return "{}"
        content = json.loads(body)["messages"][-1]["content"]
        if url.endswith("converse"):
            return json.dumps(
                {
                    "output": {
                        "message": {"content": [{"text": content[0]["text"][-40:]}]}
                    }
                }
            )
        return json.dumps({"choices": [{"message": {"content": content[-40:]}}]})

    conf = {
        "spark.wickwork.model.url": "https://models.example",
        "spark.wickwork.webhook.url": "https://hooks.example",
    }
    with temporarily(spark, conf):
        actual = collect_records(
            generate_live_insights(spark, data_dirs["sample"], post=fake_post)
        )
    assert actual and all(
        row["delivered"] and row["product_id"] in row["insight"] for row in actual
    )
    posted = {path.name: path.read_text() for path in calls_made.iterdir()}
    assert posted == {f"insight-{row['message_id']}": row["insight"] for row in actual}


@pytest.mark.parametrize(
    ("request_", "path", "body", "reply"),
    [
        (
            REQUEST | {"api_style": "chat"},
            "chat/completions",
            {"model": "tiny:1", "messages": REQUEST["messages"], "temperature": 0.0},
            {"choices": [{"message": {"content": "Hi."}}]},
        ),
        (
            REQUEST
            | {"api_style": "converse", "max_tokens": 9, "system_field": "Be brief."},
            "model/tiny%3A1/converse",
            {
                "messages": [{"role": "user", "content": [{"text": "Hello?"}]}],
                "system": [{"text": "Be brief."}],
                "inferenceConfig": {"temperature": 0.0, "maxTokens": 9},
            },
            {"output": {"message": {"content": [{"text": "Hi."}]}}},
        ),
    ],
)
def test_hosted_model_client_supports_chat_and_converse_apis(
    request_, path, body, reply
):
    def fake_post(url: str, payload: str, headers: dict, timeout: float) -> str:
        assert (url, json.loads(payload)) == (f"https://models.example/{path}", body)
        assert headers == {"Authorization": "Bearer made-up"}
        return json.dumps(reply)

    client = HostedModelClient("https://models.example/", "made-up", post=fake_post)
    assert client(request_) == "Hi." and "made-up" not in repr(client)


def test_missing_endpoint_reports_error_and_generates_no_insight(result):
    with pytest.raises(ServiceCallError):
        HostedModelClient(None)(REQUEST)
    outcomes = (
        result("generate_live_insights")
        .select(["insight", "error", "delivered"])
        .to_pylist()
    )
    assert {tuple(row.values()) for row in outcomes} == {(None, "no_endpoint", False)}
