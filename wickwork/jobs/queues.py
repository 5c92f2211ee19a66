"""Shared tables and helpers for the three queue consumers: message deduplication, dead letters and the outbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.operators.messages import dead_letters, judge_tasks
from wickwork.operators.pruning import build_range_filter
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table

DEAD_LETTERS = Table(
    "dead_letters",
    "queue string, message_id bigint, ingest_ts timestamp, reason string, body string",
)

OUTBOX = Table(
    "outbox", "kind string, message_id bigint, correlation_id string, payload string"
)
OUTBOX_KINDS = ("insight", "training_completion")

TASKS = Table(
    "tasks",
    """message_id bigint, ingest_ts timestamp, action string, reason string, correlation_id string,
    provider string, product_id string, dataset_key string, data_type string, source string, target string""",
)


def filter_unprocessed(
    df: DataFrame,
    store: Store,
    processed_table: Table,
    key_cols: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Deduplicate on ``key_cols`` and drop rows whose key is already in ``processed_table``.

    The table scan is pruned to ranges around the batch's IDs (the first key column). For a queue, these cover
    the most recent messages and any redeliveries, so duplicates are detected no matter how late they arrive.
    """
    deduplicated = df.dropDuplicates(list(key_cols))
    if not store.folders(processed_table.name):
        return deduplicated
    processed_keys = (
        store.read(processed_table)
        .select(*key_cols)
        .filter(build_range_filter(df, key_cols[0]))
    )
    return deduplicated.join(processed_keys, list(key_cols), "left_anti")


def build_outbox_rows(df: DataFrame, kind: str, *members: Column | str) -> DataFrame:
    """Build one outbox entry per row, serializing the ``members`` columns as its JSON payload."""
    payload = F.to_json(F.struct(*members)).alias("payload")
    return df.select(F.lit(kind).alias("kind"), "message_id", "correlation_id", payload)


def dispatch(messages: DataFrame, store: Store) -> DataFrame:
    """Validate and record new task messages, dead-letter the rejected ones and return all recorded tasks."""
    with staging(store.spark):
        validated = stage(judge_tasks(filter_unprocessed(messages, store, TASKS)))
        tasks = validated.withColumnsRenamed(
            {"S3_CSV_KEY": "source", "S3_LIBSVM_KEY": "target"}
        )
        tasks = tasks.withColumn("data_type", F.coalesce("DATA_TYPE", F.lit("order")))
        store.append({TASKS: tasks, DEAD_LETTERS: dead_letters(validated, "task")})
    return store.read(TASKS)
