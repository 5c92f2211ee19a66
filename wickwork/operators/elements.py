"""Extract candles and orders from accepted collector messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.features import (
    collector_label,
    assign_split,
    order_vector,
    trend,
)
from wickwork.functions.numbers import parse_double
from wickwork.functions.times import parse_instant
from wickwork.operators.columns import with_computed
from wickwork.operators.messages import judge_collection
from wickwork.operators.orders import EXACT_AMOUNTS, parse_exact_amounts
from wickwork.schemas import CANDLE_FEATURES, OHLCV, ORDER_FEATURES, PRODUCT_KEY

_LINEAGE_COLUMNS = ("message_id", "position", *PRODUCT_KEY)

_POSITION_SCHEMA = """struct<order_id: string, side: string, last_fill_time: string,
    average_filled_price: string, filled_size: string, filled_value: string, total_fees: string,
    order_configuration: struct<market_market_ioc: struct<quote_size: string, base_size: string>>>"""

_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_UNQUOTED_AMOUNT_PATTERN = (
    rf'("(?:{"|".join(EXACT_AMOUNTS)})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})'
)


def _explode_payload(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the route's payload into one row per ``element``, or one with a null ``position`` if there are none.

    For orders, the payload is the entry positions followed by the exit positions.
    """
    orders = (
        "concat(coalesce(entry_positions, array()), coalesce(exit_positions, array()))"
    )
    payload = f"CASE route WHEN 'candles' THEN candle_sticks WHEN 'orders' THEN {orders} END AS payload"
    messages = validated.selectExpr(
        "message_id", "ingest_ts", *PRODUCT_KEY, "route", *extra_cols, payload
    )
    return messages.selectExpr(
        "*", "posexplode_outer(payload) AS (position, element)"
    ).drop("payload")


def validate_elements(validated: DataFrame) -> DataFrame:
    """Flatten validated messages and validate each element, keeping one row for a message with no elements.

    A valid element becomes a typed ``candle`` or ``order``. An invalid one gets an error code in ``flaw`` and its
    JSON text in ``element``, without affecting the rest of the message. Unparseable amounts are not errors: they
    become null or 0. ``body`` is retained only for rejected messages.
    """

    def is_missing_any(*names: str) -> str:
        """Build a SQL predicate for whether any of the fields is absent; an explicit null counts as present.

        Telling the two apart requires the JSON keys, which are read only for the few elements with a null field.
        """
        any_null = " OR ".join(f"fields.{name} IS NULL" for name in names)
        return f"({any_null}) AND size(array_except(array{names}, json_object_keys(to_json(element)))) > 0"

    error_expr = rf"""CASE
        WHEN position IS NULL THEN NULL
        WHEN fields IS NULL THEN 'not_object'
        WHEN route = 'orders' THEN IF({is_missing_any(*ORDER_FEATURES, "side")}, 'missing_field', NULL)
        WHEN {is_missing_any(*CANDLE_FEATURES)} THEN 'missing_field'
        WHEN fields.open IS NULL OR fields.close IS NULL THEN 'null_price'
        WHEN coalesce(fields.start, '') NOT RLIKE r'\A[0-9]{{1,10}}\z' THEN 'bad_start'
        WHEN schema_of_variant(variant_get(element, '$.start')) NOT IN ('STRING', 'BIGINT') THEN 'bad_start'
    END"""
    fields_ddl = ", ".join(
        f"{name}: string" for name in (*CANDLE_FEATURES, *ORDER_FEATURES, "side")
    )
    candle = F.struct(
        F.expr("timestamp_seconds(try_cast(fields.start AS bigint)) AS start"),
        *(parse_double(F.col(f"fields.{name}")).alias(name) for name in OHLCV),
    )
    order = F.struct(
        collector_label(F.col("fields.side")).alias("label"),
        order_vector([F.col(f"fields.{name}") for name in ORDER_FEATURES]).alias(
            "features"
        ),
    )
    return (
        _explode_payload(
            validated, "status", "reason", "IF(reason IS NULL, NULL, body) AS body"
        )
        .transform(
            with_computed, fields=F.col("element").try_cast(f"struct<{fields_ddl}>")
        )
        .transform(with_computed, flaw=F.expr(error_expr))
        .withColumn("element", F.expr("IF(flaw IS NULL, NULL, to_json(element))"))
        .withColumn("candle", F.when(_is_storable("candles"), candle))
        .withColumn("order", F.when(_is_storable("orders"), order))
        .drop("fields")
    )


def bad_elements(elements: DataFrame) -> DataFrame:
    """Return the elements that failed validation, with the rejection reason."""
    return elements.filter("flaw IS NOT NULL").selectExpr(
        "message_id", "position", "route", "flaw AS reason", "element"
    )


def _is_storable(route: str) -> Column:
    return F.expr(f"route = '{route}' AND position IS NOT NULL AND flaw IS NULL")


def extract_labelled_candles(elements: DataFrame) -> DataFrame:
    """Return the valid candles with their ``trend``; non-numeric and non-finite values are null."""
    candles = elements.filter(_is_storable("candles")).select(
        *_LINEAGE_COLUMNS, "candle.*", "ingest_ts"
    )
    return candles.withColumn("trend", trend())


def extract_labelled_orders(elements: DataFrame, seed: int = 42) -> DataFrame:
    """Return the valid orders as labelled feature vectors; all orders in a message get the same ``split``."""
    split = assign_split(F.col("message_id"), seed=seed).alias("split")
    return elements.filter(_is_storable("orders")).select(
        *_LINEAGE_COLUMNS, split, "order.*", "ingest_ts"
    )


def extract_positions(messages: DataFrame) -> DataFrame:
    """Extract every order object from raw messages as a typed row with exact amounts; missing fields are null."""
    # Quote amounts first: a JSON number with an exponent or very many digits would be parsed as a double.
    quoted = messages.withColumn(
        "body", F.regexp_replace("body", _UNQUOTED_AMOUNT_PATTERN, '$1"$2"')
    )
    return (
        _explode_payload(
            judge_collection(quoted).filter("route = 'orders'"),
            "array_size(entry_positions) AS n_entries",
        )
        .transform(with_computed, members=F.col("element").try_cast(_POSITION_SCHEMA))
        .filter("members IS NOT NULL")
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "IF(position < n_entries, 'entry', 'exit') AS leg",
            "members.*",
        )
        .select(
            "message_id",
            "position",
            "leg",
            *PRODUCT_KEY,
            "order_id",
            "side",
            *parse_exact_amounts(),
            parse_instant(F.col("last_fill_time")).alias("last_fill_time"),
        )
    )
