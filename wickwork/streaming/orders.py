"""Streaming jobs that merge and score order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.features import predicted_class
from wickwork.functions.numbers import AMOUNT_TYPE
from wickwork.ml.pooled import load_model, with_score
from wickwork.operators.orders import (
    EXACT_AMOUNTS,
    ORDER_KEY,
    REPORT_VERSION,
    build_order_samples,
    parse_reports,
)
from wickwork.schemas import ORDER_FEATURES, PRODUCT_KEY
from wickwork.sources.store import Store, Table
from wickwork.streaming.sinks import append_deduplicated, for_each_batch

ORDERS = Table(
    "orders",
    f"""provider string, product_id string, order_id string, record_id bigint, side string, status string,
    created_at timestamp, {", ".join(f"{name} {AMOUNT_TYPE}" for name in EXACT_AMOUNTS)}, ingest_ts timestamp""",
    key=ORDER_KEY,
    version=REPORT_VERSION,
)

ORDER_SCORES = Table(
    "order_scores",
    "record_id bigint, provider string, product_id string, label int, score double, predicted int",
)


def start_order_merge(reports: DataFrame, store: Store) -> StreamingQuery:
    """Upsert each order's latest state. Rows are versioned, so a late, stale report never replaces a newer one."""

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert({ORDERS: batch_df})

    return for_each_batch(
        parse_reports(reports), store, "orders", upsert_batch, [ORDERS]
    )


def start_order_scoring(
    reports: DataFrame, store: Store, model: str, version: str | None = None
) -> StreamingQuery:
    """Score every report once with a saved model."""
    loaded_model = load_model(store, model, version)

    def score_reports(df: DataFrame) -> DataFrame:
        return with_score(build_order_samples(df), loaded_model).withColumn(
            "predicted", predicted_class(F.col("score"))
        )

    input_df = reports.select(
        "record_id", *PRODUCT_KEY, "ingest_ts", "side", *ORDER_FEATURES
    )
    return append_deduplicated(
        input_df, store, ORDER_SCORES, ["record_id"], score_reports
    )
