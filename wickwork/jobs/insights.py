"""The insight job: prompts an LLM with a day of indicators for each request and queues the notifications."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.indicators import SNAPSHOT_INDICATORS
from wickwork.functions.prompts import MAX_WORDS, TEMPLATES, Template
from wickwork.jobs.chat import fetch_responses
from wickwork.jobs.queues import (
    DEAD_LETTERS,
    OUTBOX,
    build_outbox_rows,
    filter_unprocessed,
)
from wickwork.operators.chat import request_key, with_client_request
from wickwork.operators.insights import get_accepted_requests, with_context, with_prompt
from wickwork.operators.messages import dead_letters, judge_prompts
from wickwork.operators.skew import join_lookup
from wickwork.schemas import INPUT_TABLES
from wickwork.sources.clients import Client, DigestClient
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table
from wickwork.sources.tables import create_literal_df

# Processed requests, either rejected or notified. A request whose model call failed remains pending.
REQUESTS = Table(
    "insight_requests",
    "message_id bigint, status int, reason string",
    sort_by=("message_id",),
)

INSIGHTS = Table(
    "insights",
    f"""message_id bigint, correlation_id string, provider string, product_id string, as_of timestamp,
    n_candles bigint, {", ".join(f"{name} double" for name in SNAPSHOT_INDICATORS)},
    prompt string, template_version string, model_name string, response string, error string""",
    key=("message_id",),
)


@dataclass(frozen=True)
class Analyst:
    """LLM settings for generating insights: ``client_name`` selects a row of ``configs`` and ``client`` makes the calls.

    If ``screened`` is set, responses that are too long or do not mention the product are recorded but not published.
    """

    client: Client
    configs: DataFrame
    client_name: str
    default_provider: str
    channel: str = "general"
    screened: bool = False
    templates: Mapping[str, Template] = field(default_factory=lambda: TEMPLATES)


def create_dry_run_analyst(spark: SparkSession, default_provider: str) -> Analyst:
    """Create an offline ``Analyst`` that responds with the digest of each prompt."""
    config = {"client_name": "dry_run", "api_style": "chat", "model_name": "sha256"}
    configs = create_literal_df(spark, [config], INPUT_TABLES["llm_configs"])
    return Analyst(DigestClient(), configs, "dry_run", default_provider)


def _response_validation_error() -> Column:
    word_count = F.regexp_count("response", F.lit(r"\S+"))
    mentions_product = F.contains(F.lower("response"), F.lower("product_id"))
    return F.when(word_count > MAX_WORDS, "too_many_words").when(
        ~mentions_product, "product_not_named"
    )


def process_insight_requests(
    messages: DataFrame, candles: DataFrame, store: Store, analyst: Analyst
) -> None:
    """Process pending requests: dead-letter the rejected ones and write an insight and a notification for the rest.

    Model responses are committed first, so rerunning an interrupted job does not pay for the same calls again.
    """
    with staging(store.spark):
        validated = stage(
            judge_prompts(
                filter_unprocessed(messages, store, REQUESTS), analyst.templates
            )
        )
        context = with_context(
            get_accepted_requests(validated, analyst.default_provider), candles
        )
        calls = with_client_request(
            with_prompt(context, analyst.templates),
            analyst.configs,
            analyst.client_name,
        )
        calls = stage(calls.withColumn("request_key", request_key()))

        responses = fetch_responses(
            calls.filter("error IS NULL"), store, analyst.client
        ).withColumnRenamed("error", "failure")
        error = F.coalesce(
            "error",
            "failure",
            _response_validation_error() if analyst.screened else F.lit(None),
        )
        results = join_lookup(calls, responses, ["request_key"], ["message_id"], "left")
        with store.commit() as commit:
            insights = commit.append(INSIGHTS, results.withColumn("error", error))
            payload = (
                F.col("response").alias("message"),
                F.lit(analyst.channel).alias("webhook_channel"),
            )
            commit.write_all(
                {
                    OUTBOX: build_outbox_rows(
                        insights.filter("error IS NULL"), "insight", *payload
                    ),
                    DEAD_LETTERS: dead_letters(validated, "prompt"),
                    REQUESTS: validated.join(
                        insights.filter("error IS NOT NULL"), "message_id", "left_anti"
                    ),
                }
            )


def read_notifications(store: Store) -> DataFrame:
    """Read the insight notifications from the outbox and parse their JSON payloads into columns."""
    payload = F.from_json("payload", "message string, webhook_channel string").alias(
        "payload"
    )
    return (
        store.read(OUTBOX)
        .filter("kind = 'insight'")
        .select("message_id", payload)
        .select("message_id", "payload.*")
    )
