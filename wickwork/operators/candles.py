"""Clean and deduplicate raw candles into a time series per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null, is_finite
from wickwork.functions.times import DAY, seconds, utc_date
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import PRODUCT_KEY

# ``start`` comes first because Spark sorts fastest when the leading key is numeric and has high cardinality.
CANDLE_KEY = ("start", *PRODUCT_KEY)
CANDLE_VERSION = ("ingest_ts", "candle_id")


def filter_usable_candles(candles: DataFrame) -> DataFrame:
    """Keep candles with a finite close, replacing NaN and infinity in the other OHLCV columns with null."""
    cleaned_columns = {
        name: finite_or_null(name) for name in ("open", "high", "low", "volume")
    }
    return candles.filter(is_finite("close")).withColumns(cleaned_columns)


def clean_series(candles: DataFrame) -> DataFrame:
    """Deduplicate candles by product and start, keeping the most recently ingested usable version."""
    return get_latest_rows(filter_usable_candles(candles), CANDLE_KEY, CANDLE_VERSION)


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the latest usable candle for each product in a single pass, without building the full series."""
    return get_latest_rows(
        filter_usable_candles(candles), PRODUCT_KEY, ("start", *CANDLE_VERSION)
    )


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max timestamps as literals to allow predicate pushdown; both are null if ``df`` is empty."""
    bounds_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(value).cast("bigint")) for value in bounds_micros
    )
    return min_time, max_time


def newest(df: DataFrame, time_col: str = "start") -> Column:
    """Return the latest timestamp, used instead of wall-clock time to keep results reproducible."""
    return get_time_bounds(df, time_col)[1]


def starts_within(candles: DataFrame, after: Column, until: Column) -> Column:
    """Return a predicate for ``after < start <= until``.

    If ``candles`` has a ``date`` column, the predicate also filters on it to enable partition pruning.
    """
    in_range = (F.col("start") > after) & (F.col("start") <= until)
    return (
        in_range & F.col("date").between(utc_date(after), utc_date(until))
        if "date" in candles.columns
        else in_range
    )


def filter_by_start(candles: DataFrame, after: Column, until: Column) -> DataFrame:
    """Keep the candles that match ``starts_within``."""
    return candles.filter(starts_within(candles, after, until))


def filter_lookback(
    candles: DataFrame, as_of: Column, lookback_seconds: int = DAY
) -> DataFrame:
    """Keep the candles that start in the ``lookback_seconds`` up to and including ``as_of``."""
    return filter_by_start(candles, as_of - seconds(lookback_seconds), as_of)
