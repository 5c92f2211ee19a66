"""LLM pipelines: render prompts from indicators, build chat requests and call the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.indicators import SNAPSHOT_INDICATORS
from wickwork.jobs.chat import deliver_outbox, delivery_outcomes, run_calls
from wickwork.jobs.insights import (
    INSIGHTS,
    Analyst,
    process_insight_requests,
    create_dry_run_analyst,
    read_notifications,
)
from wickwork.jobs.queues import OUTBOX, OUTBOX_KINDS
from wickwork.jobs.training import run_training
from wickwork.operators.chat import REQUEST_COLUMNS, with_request
from wickwork.operators.insights import get_accepted_requests, with_context, with_prompt
from wickwork.operators.messages import judge_prompts, once
from wickwork.schemas import PRODUCT_KEY
from wickwork.sources.clients import (
    DigestClient,
    HostedModelClient,
    FlakyReceiver,
    Post,
    WebhookClient,
    post_json,
    get_service_settings,
)
from wickwork.sources.files import stage
from wickwork.sources.store import Store
from wickwork.sources.tables import read_for_parsing, read_table

# Used when a request does not specify a provider.
DEFAULT_PROVIDER = "VELMORAX"


def _build_request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = get_accepted_requests(
        judge_prompts(read_for_parsing(spark, data_dir, "prompt_messages")),
        DEFAULT_PROVIDER,
    )
    return with_context(
        stage(once(requests.drop("correlation_id"))),
        read_table(spark, data_dir, "candles"),
    )


def _answer_requests(spark: SparkSession, data_dir: str, analyst: Analyst) -> Store:
    store = Store.fresh(spark, "insights")
    messages = read_table(spark, data_dir, "prompt_messages")
    candles = read_table(spark, data_dir, "candles")
    process_insight_requests(messages, candles, store, analyst)
    return store


def _build_store_with_outbox(spark: SparkSession, data_dir: str) -> Store:
    store = _answer_requests(
        spark, data_dir, create_dry_run_analyst(spark, DEFAULT_PROVIDER)
    )
    tasks = read_table(spark, data_dir, "task_messages")
    lines = read_for_parsing(spark, data_dir, "dataset_lines")
    run_training(tasks, lines, store)
    return store


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each accepted insight request with its product's eleven indicators over the preceding 24 hours."""
    return _build_request_context(spark, data_dir).drop("prompt_type")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each accepted request and return it with the facts it contains."""
    prompts = with_prompt(_build_request_context(spark, data_dir))
    return prompts.select(
        "message_id", "product_id", "facts", "prompt", "template_version"
    )


def generate_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the insight job end to end and return each queued notification with its context and prompt."""
    store = _answer_requests(
        spark, data_dir, create_dry_run_analyst(spark, DEFAULT_PROVIDER)
    )
    context_columns = (
        "message_id",
        "correlation_id",
        *PRODUCT_KEY,
        "n_candles",
        *SNAPSHOT_INDICATORS,
        "prompt",
    )
    return (
        store.read(INSIGHTS)
        .select(*context_columns)
        .join(read_notifications(store), "message_id")
    )


def generate_live_insights(
    spark: SparkSession,
    data_dir: str,
    client_name: str = "desk_default",
    post: Post = post_json,
) -> DataFrame:
    """Generate each requested insight with a hosted model, screen the response and deliver it to a webhook.

    The session configs ``spark.wickwork.model.url`` and ``spark.wickwork.webhook.url`` set the endpoints, and each
    has an optional ``.token`` counterpart. If the model URL is unset, every request fails with ``no_endpoint``.
    If the webhook URL is unset, notifications stay in the outbox. ``post`` is the transport for both services
    and defaults to HTTP.
    """
    model_client = HostedModelClient(*get_service_settings(spark, "model"), post=post)
    analyst = Analyst(
        model_client,
        read_table(spark, data_dir, "llm_configs"),
        client_name,
        DEFAULT_PROVIDER,
        screened=True,
    )
    store = _answer_requests(spark, data_dir, analyst)
    webhook = WebhookClient(*get_service_settings(spark, "webhook"), post=post)
    if webhook.url:
        deliver_outbox(store, {"insight": webhook})
    deliveries = delivery_outcomes(store).selectExpr(
        "message_id", "delivered_run IS NOT NULL AS delivered"
    )
    insights = store.read(INSIGHTS).selectExpr(
        "message_id",
        "correlation_id",
        *PRODUCT_KEY,
        "model_name",
        "prompt",
        "response AS insight",
        "error",
    )
    return insights.join(deliveries, "message_id", "left").fillna({"delivered": False})


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both queues and return the pending notifications: dry-run insights and training completion records."""
    return _build_store_with_outbox(spark, data_dir).read(OUTBOX)


def deliver_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run delivery of the whole outbox in two runs, where the second retries only failed deliveries.

    The stub receiver rejects a quarter of all correlation IDs on the first run and a sixteenth on both runs.
    """
    store = _build_store_with_outbox(spark, data_dir)
    for failing_digits in ("0123", "0"):
        deliver_outbox(
            store, dict.fromkeys(OUTBOX_KINDS, FlakyReceiver(failing_digits))
        )
    return delivery_outcomes(store)


def chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request for each model call in its client's API format, or return a validation error."""
    calls = read_table(spark, data_dir, "chat_calls").dropDuplicates(["call_id"])
    return with_request(calls, read_table(spark, data_dir, "llm_configs")).select(
        "call_id", "error", *REQUEST_COLUMNS
    )


def run_chat_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all model calls, deduplicated by request, against a stub client with a 4,000-character prompt limit."""
    client = DigestClient(sign_model=True, longest_prompt=4000)
    calls = read_for_parsing(spark, data_dir, "chat_calls")
    configs = read_table(spark, data_dir, "llm_configs")
    return run_calls(calls, configs, Store.fresh(spark, "chat"), client)
