"""Parse and validate messages from the three queues. Validation is row-wise, so it works in batch and streaming.

Each validator adds a ``reason`` column, which is null for accepted messages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.prompts import TEMPLATES
from wickwork.operators.columns import with_computed

_ID_FIELDS = "provider: string, product_id: string, correlation_id: string"

COLLECTION_BODY_SCHEMA = f"""struct<{_ID_FIELDS}, data_collection_type: string,
    candle_sticks: array<variant>, entry_positions: array<variant>, exit_positions: array<variant>>"""
PROMPT_BODY_SCHEMA = f"struct<{_ID_FIELDS}, prompt: string>"
TASK_BODY_SCHEMA = f"""struct<{_ID_FIELDS}, operation: string,
    MODULE: string, DATA_TYPE: string, S3_CSV_KEY: string, S3_LIBSVM_KEY: string>"""

# Map collection types to routes and task modules to actions. The "" key also matches missing and null values.
ROUTES = {"historical": "candles", "POSITION": "orders", "": "orders"}
ACTIONS = {
    "feature_engineering.py": "convert",
    "train.py": "train",
    "predict.py": "predict",
    "": "convert",
}

_EMPTY_BODY_PATTERN = r"\A(?: *+|[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+)\z"


def once(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by ``message_id``, never by content."""
    return messages.dropDuplicates(["message_id"])


def parse_bodies(messages: DataFrame, schema: str) -> DataFrame:
    """Parse JSON bodies, adding ``corrupt`` (the body is not exactly one JSON object) and a column per schema field.

    A field of the wrong type is null, except that string columns accept any value as JSON text. For duplicate keys,
    the last value is used if the session has ``DEFAULT_SPARK_CONF`` applied; otherwise the body is marked corrupt.
    """
    # Spark stops parsing after the first JSON value. Wrapping the body in an array, followed by its own checksum,
    # detects any trailing content.
    parse_expr = "try_parse_json(concat('[', body, ',', _checksum, ']'))"
    checksum_matches = "try_variant_get(_framed, '$[1]', 'bigint') = _checksum"
    return (
        messages.selectExpr("*", "xxhash64(body) AS _checksum")
        .transform(with_computed, _framed=F.expr(parse_expr))
        .transform(
            with_computed,
            _body=F.when(
                F.expr(checksum_matches), F.try_variant_get("_framed", "$[0]", schema)
            ),
        )
        .selectExpr(*messages.columns, "_body IS NULL AS corrupt", "_body.*")
    )


def is_blank(*col_names: str) -> Column:
    """Return whether any of the given columns is null or an empty string."""
    return F.expr(" OR ".join(f"coalesce({name}, '') = ''" for name in col_names))


def _look_up(col_name: str, mapping: dict[str, str]) -> Column:
    lookup_key = F.coalesce(col_name, F.lit(""))
    return F.coalesce(
        *(F.when(lookup_key == key, value) for key, value in mapping.items())
    )


def judge_collection(messages: DataFrame) -> DataFrame:
    """Validate collector messages, adding an HTTP-style ``status`` and either a ``route`` or a rejection ``reason``."""
    route = _look_up("data_collection_type", ROUTES)
    reason = (
        F.when(F.coalesce("body", F.lit("")).rlike(_EMPTY_BODY_PATTERN), "empty_body")
        .when(F.col("corrupt"), "bad_json")
        .when(
            is_blank("provider", "product_id", "correlation_id"), "missing_attributes"
        )
        .when(route.isNull(), "unsupported_type")
    )
    is_accepted = F.col("reason").isNull()
    status = (
        F.when(is_accepted, 200)
        .when(F.col("reason") == "unsupported_type", 400)
        .otherwise(500)
    )
    validated = parse_bodies(messages, COLLECTION_BODY_SCHEMA).withColumn(
        "reason", reason
    )
    return validated.withColumns(
        {"status": status, "route": F.when(is_accepted, route)}
    )


def judge_prompts(
    messages: DataFrame, prompt_types: Iterable[str] = TEMPLATES
) -> DataFrame:
    """Validate insight requests, adding ``status`` and, for rejected requests, the error message as ``reason``."""
    reason = (
        F.when(F.col("corrupt"), "bad_json")
        .when(is_blank("correlation_id"), "Correlation ID is required")
        .when(
            ~F.col("prompt_type").isin(*prompt_types).eqNullSafe(True),
            "Unsupported prompt type",
        )
        .when(is_blank("product_id"), "Product ID is required")
    )
    status = (
        F.when(F.col("reason").isNull(), 200).when(F.col("corrupt"), 500).otherwise(400)
    )
    parsed = parse_bodies(messages, PROMPT_BODY_SCHEMA).withColumnRenamed(
        "prompt", "prompt_type"
    )
    return parsed.withColumn("reason", reason).withColumn("status", status)


def judge_tasks(messages: DataFrame) -> DataFrame:
    """Validate task messages, adding an ``action``: convert, train, predict, stop, or reject with a ``reason``."""
    module_action = _look_up("MODULE", ACTIONS)
    is_stop = F.col("operation") == "stop"
    reason = (
        F.when(F.col("corrupt"), "bad_json")
        .when(is_stop, None)
        .when(~F.col("operation").eqNullSafe("run"), "unknown_operation")
        .when(
            is_blank("provider", "product_id", "correlation_id"), "missing_attributes"
        )
        .when(module_action.isNull(), "unknown_module")
    )
    action = (
        F.when(F.col("reason").isNotNull(), "reject")
        .when(is_stop, "stop")
        .otherwise(module_action)
    )
    dataset_key = F.when(
        ~F.col("action").isin("reject", "stop"),
        F.concat_ws("/", "provider", "product_id"),
    )
    validated = parse_bodies(messages, TASK_BODY_SCHEMA).withColumn("reason", reason)
    return validated.withColumn("action", action).withColumn("dataset_key", dataset_key)


VALIDATORS = {
    "collection": judge_collection,
    "prompt": judge_prompts,
    "task": judge_tasks,
}


def dead_letters(validated: DataFrame, queue: str) -> DataFrame:
    """Return the rejected messages with their original bodies so that they can be replayed."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select(
        F.lit(queue).alias("queue"), "message_id", "ingest_ts", "reason", "body"
    )
