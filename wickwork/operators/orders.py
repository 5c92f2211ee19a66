"""Parse the exchange's order reports, whose fields are all strings, into typed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.features import collector_label, order_vector
from wickwork.functions.numbers import parse_amount
from wickwork.functions.times import parse_instant
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import PRODUCT_KEY

ORDER_KEY = ("order_id", *PRODUCT_KEY)
REPORT_VERSION = ("ingest_ts", "record_id")

FILL_AMOUNTS = ("average_filled_price", "filled_size", "filled_value", "total_fees")
REQUESTED_AMOUNTS = ("quote_size", "base_size")
EXACT_AMOUNTS = (*FILL_AMOUNTS, *REQUESTED_AMOUNTS)


def parse_exact_amounts() -> list[Column]:
    """Parse the filled and requested amounts as decimals, without loss of precision."""
    paths = (
        *FILL_AMOUNTS,
        *(
            f"order_configuration.market_market_ioc.{name}"
            for name in REQUESTED_AMOUNTS
        ),
    )
    return [
        parse_amount(F.col(path)).alias(name)
        for path, name in zip(paths, EXACT_AMOUNTS)
    ]


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each order, regardless of its status or when it arrived."""
    return get_latest_rows(reports, ORDER_KEY, REPORT_VERSION)


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse each report's creation time and amounts; unparseable values become null."""
    created_at = parse_instant(F.col("created_time")).alias("created_at")
    return reports.select(
        *PRODUCT_KEY,
        "order_id",
        "record_id",
        "side",
        "status",
        created_at,
        *parse_exact_amounts(),
        "ingest_ts",
    )


def build_order_samples(reports: DataFrame) -> DataFrame:
    """Convert reports to labelled feature vectors."""
    label = collector_label(F.col("side")).alias("label")
    features = order_vector().alias("features")
    return reports.select("record_id", *PRODUCT_KEY, "ingest_ts", label, features)
