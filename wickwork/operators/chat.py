"""Build model requests from a DataFrame of prompts and send DataFrame rows to a client."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.operators.messages import is_blank
from wickwork.sources.clients import Client

# Defaults used when neither the call nor the client config sets a value.
DEFAULT_TEMPERATURE = 0.7
DEFAULT_SYSTEM_TEXT = "You are a helpful AI assistant."

OVERRIDABLE_SETTINGS = ("temperature", "max_tokens", "system_prompt")
REQUEST_COLUMNS = (
    "api_style",
    "model_name",
    "temperature",
    "max_tokens",
    "system_field",
    "messages",
)


def with_request(calls: DataFrame, configs: DataFrame) -> DataFrame:
    """Add either an ``error`` or the ``REQUEST_COLUMNS`` to rows with a ``client_name`` and a ``prompt``.

    Any ``OVERRIDABLE_SETTINGS`` set on a call take precedence over the client config. The ``chat`` style sends the
    system prompt as the first message; ``converse`` sends it in a separate field, unless it is empty or the default.
    """
    return _build(
        calls.join(
            configs.select("client_name", F.struct("*").alias("_config")),
            "client_name",
            "left",
        )
    )


def with_client_request(
    calls: DataFrame, configs: DataFrame, client_name: str
) -> DataFrame:
    """Like ``with_request``, but for calls to a single client, which avoids the join."""
    config = (
        configs.filter(F.col("client_name") == client_name)
        .select(F.struct("*"))
        .scalar()
    )
    return _build(calls.withColumn("_config", config))


def _build(calls: DataFrame) -> DataFrame:
    overrides = {
        name: F.col(name) if name in calls.columns else F.lit(None)
        for name in OVERRIDABLE_SETTINGS
    }
    config = F.col("_config")
    is_chat = config.api_style == "chat"
    error = (
        F.when(config.isNull(), "unknown_client")
        .when(~config.api_style.isin("chat", "converse"), "unsupported_style")
        .when(is_blank("prompt"), "no_prompt")
    )
    system_prompt = F.coalesce(
        F.nullif(overrides["system_prompt"], F.lit("")),
        config.system_prompt,
        F.lit(DEFAULT_SYSTEM_TEXT),
    )
    max_tokens = F.coalesce(overrides["max_tokens"], config.max_tokens)

    def build_message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    user_message = build_message("user", F.col("prompt"))
    request = {
        "api_style": config.api_style,
        "model_name": config.model_name,
        "temperature": F.coalesce(
            overrides["temperature"], config.temperature, F.lit(DEFAULT_TEMPERATURE)
        ),
        "max_tokens": F.when(is_chat | (max_tokens != 0), max_tokens),
        "system_field": F.when(
            ~is_chat & ~system_prompt.isin("", DEFAULT_SYSTEM_TEXT), system_prompt
        ),
        "messages": F.when(
            is_chat, F.array(build_message("system", system_prompt), user_message)
        ).otherwise(F.array(user_message)),
    }
    return calls.withColumn("error", error).select(
        *(
            name
            for name in calls.columns
            if name not in (*OVERRIDABLE_SETTINGS, "_config")
        ),
        "error",
        *(
            F.when(F.col("error").isNull(), request[name]).alias(name)
            for name in REQUEST_COLUMNS
        ),
    )


def request_key() -> Column:
    """Return a hash that matches only for identical requests; null for rows with an ``error``."""
    # Adding zero normalizes a temperature of -0.0 to 0.0.
    key_columns = (
        (F.col(name) + 0.0).alias(name) if name == "temperature" else name
        for name in REQUEST_COLUMNS
    )
    return F.when(
        F.col("error").isNull(), F.sha2(F.to_json(F.struct(*key_columns)), 256)
    )


def call_client_per_row(
    df: DataFrame, client: Client, max_concurrency: int = 64
) -> DataFrame:
    """Call ``client`` for each row and add its ``response`` or ``error``. A failed call does not affect other rows.

    At most ``max_concurrency`` calls are in flight across the cluster. Write the result before using it:
    every evaluation repeats the calls, as does the retry of a lost task.
    """
    num_partitions = min(
        max_concurrency, df.sparkSession.sparkContext.defaultParallelism
    )

    def try_call(row: dict) -> tuple[str | None, str | None]:
        try:
            response = client(row)
        except Exception as exc:
            return None, str(exc) or type(exc).__name__
        return (response, None) if isinstance(response, str) else (None, "no_text")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_concurrency // num_partitions) as pool:
            for batch in batches:
                results = list(pool.map(try_call, batch.to_pylist()))
                for index, name in enumerate(("response", "error")):
                    batch = batch.append_column(
                        name,
                        pa.array([result[index] for result in results], pa.string()),
                    )
                yield batch

    output_schema = f"{df.schema.toNullable().toDDL()}, response string, error string"
    return df.repartition(num_partitions).mapInArrow(process_partition, output_schema)
