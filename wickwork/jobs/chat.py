"""Batch LLM calls and webhook deliveries, with results persisted so that successful calls are not repeated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.jobs.queues import OUTBOX
from wickwork.operators.chat import (
    REQUEST_COLUMNS,
    call_client_per_row,
    request_key,
    with_request,
)
from wickwork.operators.skew import join_lookup
from wickwork.sources.clients import Client
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table

# Approximate number of calls per commit, which bounds how many an interrupted job has to repeat.
CALLS_PER_COMMIT = 10_000

# One row per attempt, partitioned by the first hex digit of its key. A request has at most one successful row.
ANSWERS = Table(
    "answers",
    """request_key string, api_style string, model_name string, temperature double, max_tokens int,
    system_field string, messages array<struct<role: string, content: string>>, response string, error string,
    bucket int""",
    partition_by=("bucket",),
    sort_by=("request_key",),
)

# One row per delivery attempt, with its run number. An outbox entry has at most one successful row.
DELIVERIES = Table(
    "deliveries",
    "kind string, message_id bigint, run int, response string, error string",
)
_OUTBOX_KEY = ("kind", "message_id")


def _call_and_commit(
    df: DataFrame,
    key_cols: Sequence[str],
    store: Store,
    table: Table,
    client: Client,
    max_concurrency: int,
    per_commit: int,
) -> DataFrame:
    """Call the client for each row in hash-partitioned batches, committing each batch, and return the stored results."""
    pending = stage(df)
    num_batches = -(-pending.count() // per_commit)
    pending = pending.withColumn(
        "_part", F.pmod(F.xxhash64(*key_cols), F.lit(max(num_batches, 1)))
    )
    if num_batches > 1:
        pending = stage(pending.hint("rebalance", "_part"), ("_part",))
    folders = []
    for batch_id in range(num_batches):
        with store.commit() as commit:
            commit.write_all(
                {
                    table: call_client_per_row(
                        pending.filter(F.col("_part") == batch_id).drop("_part"),
                        client,
                        max_concurrency,
                    )
                }
            )
        folders.append(commit.folder(table.name))
    return store.read_folders(table, folders).drop("commit")


def fetch_responses(
    requests: DataFrame,
    store: Store,
    client: Client,
    max_concurrency: int = 64,
    per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Return the ``response`` or ``error`` per ``request_key``, sending only distinct requests with no cached response."""
    result_cols = ("request_key", "response", "error")
    pending = requests.select("request_key", *REQUEST_COLUMNS).dropDuplicates(
        ["request_key"]
    )
    pending = pending.withColumn(
        "bucket", F.expr("int(conv(left(request_key, 1), 16, 10))")
    )
    cached = store.read(ANSWERS).filter("error IS NULL")
    if store.folders(ANSWERS.name):
        pending = stage(pending)
        bucket_filter = F.col("bucket").isin(
            [row.bucket for row in pending.select("bucket").distinct().collect()]
        )
        cached = stage(
            cached.filter(bucket_filter)
            .select(*result_cols)
            .join(pending, "request_key", "left_semi")
        )
        pending = pending.join(cached, "request_key", "left_anti")
    attempts = _call_and_commit(
        pending, ["request_key"], store, ANSWERS, client, max_concurrency, per_commit
    )
    return cached.select(*result_cols).union(attempts.select(*result_cols))


def run_calls(
    calls: DataFrame,
    configs: DataFrame,
    store: Store,
    client: Client,
    max_concurrency: int = 64,
) -> DataFrame:
    """Run the calls and return each result, with ``first_call_id`` set to the lowest ID among identical requests."""
    requests = stage(
        with_request(calls, configs)
        .withColumn("request_key", request_key())
        .drop("prompt")
    )
    valid_requests = requests.filter("error IS NULL")
    responses = fetch_responses(valid_requests, store, client, max_concurrency)
    call_keys = valid_requests.select("call_id", "request_key").distinct()
    first_calls = valid_requests.groupBy("request_key").agg(
        F.min("call_id").alias("first_call_id")
    )
    results = join_lookup(
        call_keys,
        first_calls.join(responses, "request_key"),
        ["request_key"],
        ["call_id"],
    ).drop("request_key")
    rejected = (
        requests.filter("error IS NOT NULL").select("call_id", "error").distinct()
    )
    return results.unionByName(rejected, allowMissingColumns=True)


def deliver_outbox(
    store: Store,
    clients_by_kind: Mapping[str, Client],
    max_concurrency: int = 16,
    per_commit: int = CALLS_PER_COMMIT,
) -> None:
    """Attempt each undelivered outbox entry once using the client for its kind, and record the result.

    Entries whose kind has no client remain pending.
    """
    clients_by_kind, attempts = dict(clients_by_kind), store.read(DELIVERIES)
    run_number = (attempts.agg(F.max("run")).first()[0] or 0) + 1
    entries = (
        store.read(OUTBOX)
        .filter(F.col("kind").isin(*clients_by_kind))
        .withColumn("run", F.lit(run_number))
    )
    pending = entries.join(
        attempts.filter("error IS NULL"), list(_OUTBOX_KEY), "left_anti"
    )

    def send_entry(entry: dict) -> str:
        return clients_by_kind[entry["kind"]](entry)

    with staging(store.spark):
        _call_and_commit(
            pending,
            _OUTBOX_KEY,
            store,
            DELIVERIES,
            send_entry,
            max_concurrency,
            per_commit,
        )


def delivery_outcomes(store: Store) -> DataFrame:
    """Return each outbox entry with its ``attempts`` count and either its ``delivered_run`` or its latest ``error``."""
    outcomes = (
        store.read(DELIVERIES)
        .groupBy(*_OUTBOX_KEY)
        .agg(
            F.expr("int(count(*)) AS attempts"),
            F.expr("max(IF(error IS NULL, run, NULL)) AS delivered_run"),
            F.expr("max_by(error, run) AS error"),
        )
    )
    return (
        store.read(OUTBOX)
        .join(outcomes, list(_OUTBOX_KEY), "left")
        .fillna(0, "attempts")
    )
