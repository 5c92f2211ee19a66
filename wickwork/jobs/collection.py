"""Ingestion of queue messages into per-product datasets of labelled candles and orders."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.lines import candle_csv_line, libsvm_line
from wickwork.functions.times import utc_date
from wickwork.jobs.queues import DEAD_LETTERS, filter_unprocessed
from wickwork.operators.datasets import NUM_ORDER_FEATURES, parse_csv, parse_libsvm
from wickwork.operators.elements import (
    bad_elements,
    validate_elements,
    extract_labelled_candles,
    extract_labelled_orders,
)
from wickwork.operators.messages import dead_letters, judge_collection
from wickwork.schemas import DATASET_KEY, PRODUCT_KEY
from wickwork.sources.files import stage, staging
from wickwork.sources.store import Store, Table

_ELEMENT_KEY = ("message_id", "position")
_LINEAGE_SCHEMA = "message_id bigint, position int, provider string, product_id string"

MESSAGES = Table(
    "collected_messages",
    "message_id bigint, status int, route string, provider string, product_id string",
    sort_by=("message_id",),
)
BAD_ELEMENTS = Table(
    "bad_elements",
    "message_id bigint, position int, route string, reason string, element string",
)
CANDLES = Table(
    "collected_candles",
    f"""{_LINEAGE_SCHEMA}, start timestamp, open double, high double, low double, close double, volume double,
    trend string, ingest_ts timestamp, date date""",
    partition_by=("date",),
    sort_by=(*PRODUCT_KEY, "start", *_ELEMENT_KEY),
    spread="ordered",
)
ORDERS = Table(
    "collected_orders",
    f"{_LINEAGE_SCHEMA}, split string, label int, features array<double>, ingest_ts timestamp",
)

# Text export of the candles and orders for other tools: CSV in "historical", LIBSVM in "train" and "validation".
DATASETS = Table(
    "datasets",
    "provider string, product_id string, folder string, line string",
    "text",
    partition_by=DATASET_KEY,
    sort_by=_ELEMENT_KEY,
    spread="ordered",
)


def collect(
    messages: DataFrame, store: Store, routes: Collection[str] = ("candles", "orders")
) -> None:
    """Ingest unprocessed messages and their elements in a single commit.

    Rejected messages are dead-lettered and invalid elements are quarantined. Accepted messages outside the
    given ``routes`` are left for another run. Processed message IDs are recorded in the same commit, so reruns
    and redeliveries are idempotent.
    """
    validated = judge_collection(filter_unprocessed(messages, store, MESSAGES))
    validated = validated.filter(F.col("route").isNull() | F.col("route").isin(*routes))
    with staging(store.spark):
        elements = stage(validate_elements(validated))
        outputs = {
            MESSAGES: elements.filter("position IS NULL OR position = 0"),
            DEAD_LETTERS: dead_letters(elements, "collection"),
            BAD_ELEMENTS: bad_elements(elements),
        }
        line_dfs = []
        if "candles" in routes:
            outputs[CANDLES] = extract_labelled_candles(elements).withColumn(
                "date", utc_date("start")
            )
            line_dfs.append(_candle_lines(outputs[CANDLES]))
        if "orders" in routes:
            outputs[ORDERS] = extract_labelled_orders(elements)
            line_dfs.append(_order_lines(outputs[ORDERS]))
        store.append({**outputs, DATASETS: reduce(DataFrame.union, line_dfs)})


def _to_dataset_lines(df: DataFrame, folder: Column, line: Column) -> DataFrame:
    return df.select(
        *_ELEMENT_KEY,
        "ingest_ts",
        *PRODUCT_KEY,
        folder.alias("folder"),
        line.alias("line"),
    )


def _candle_lines(candles: DataFrame) -> DataFrame:
    return _to_dataset_lines(candles, F.lit("historical"), candle_csv_line())


def _order_lines(orders: DataFrame) -> DataFrame:
    return _to_dataset_lines(orders, F.col("split"), libsvm_line(NUM_ORDER_FEATURES))


def collected_lines(store: Store) -> DataFrame:
    """Return all collected candles and orders in the ``dataset_lines`` schema that every dataset job accepts.

    Each message maps to one file, and file names sort by ``ingest_ts``, then by ``message_id``.
    """
    lines = _candle_lines(store.read(CANDLES)).union(_order_lines(store.read(ORDERS)))
    # Flip the sign bit so that the hex strings sort in numeric order.
    timestamp_hex, message_id_hex = (
        f"lpad(hex({expr} ^ shiftleft(1L, 63)), 16, '0')"
        for expr in ("unix_micros(ingest_ts)", "message_id")
    )
    return lines.selectExpr(
        "xxhash64(message_id, position) AS line_id",
        *DATASET_KEY,
        f"{timestamp_hex} || '-' || {message_id_hex} AS file_name",
        "position + 1 AS line_no",
        "line",
        "ingest_ts",
    )


def stored_vectors(store: Store) -> DataFrame:
    """Read the text datasets and parse each line into its route, label and features."""
    lines = store.read(DATASETS)
    candles = parse_csv(lines.filter("folder = 'historical'"), "candle").selectExpr(
        "'candles' AS route",
        *PRODUCT_KEY,
        "int(label_text = 'up') AS label",
        "numbers AS features",
    )
    orders = parse_libsvm(lines.filter("folder != 'historical'"))
    return candles.union(
        orders.selectExpr("'orders' AS route", *PRODUCT_KEY, "label", "features")
    )


def summarize_collection(store: Store) -> DataFrame:
    """Count accepted messages, dataset lines, positive labels and quarantined elements per product and route."""
    accepted = store.read(MESSAGES).filter("status = 200")
    quarantine_counts = (
        store.read(BAD_ELEMENTS).groupBy("message_id").agg(F.count("*").alias("bad"))
    )
    messages = accepted.join(quarantine_counts, "message_id", "left").select(
        *PRODUCT_KEY, "route", "message_id", "bad"
    )
    lines = store.read(DATASETS).selectExpr(
        *PRODUCT_KEY,
        "IF(folder = 'historical', 'candles', 'orders') AS route",
        "IF(folder = 'historical', endswith(line, ',up'), startswith(line, '1 ')) AS positive",
    )
    return (
        messages.unionByName(lines, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY, "route")
        .agg(
            F.count("message_id").alias("n_messages"),
            F.count("positive").alias("n_stored"),
            F.count_if("positive").alias("n_positive"),
            F.coalesce(F.sum("bad"), F.lit(0)).alias("n_quarantined"),
        )
    )
